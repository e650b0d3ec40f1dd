SELECT cohort_month, partner_short_code,
    count(*) AS registered,
    count(*) FILTER (reached_legal_details_pass) AS passed_legal,
    count(*) FILTER (reached_legal_details_pass AND added_payment_method) AS added_method,
    count(*) FILTER (reached_legal_details_pass AND added_payment_method AND completed_first_payment) AS paid,
    count(*) FILTER (completed_first_payment) - paid AS paid_out_of_order,
    count(*) FILTER (completed_first_payment) / registered AS activation_rate,
    median(days_reg_to_first_payment)::DOUBLE AS median_days_to_first_payment
FROM mart_activation_funnel
GROUP BY 1, 2
