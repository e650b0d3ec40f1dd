WITH declared (table_name, column_name, check_name, severity) AS (
    SELECT keyed, 'id', unnest(['unique', 'not_null']), 'error'
    FROM (
        SELECT unnest(['organizations', 'users', 'counterparties', 'registry_counterparties', 'bills',
            'invoices', 'payments', 'card_transactions', 'chargebacks', 'support_tickets', 'subscriptions'])
            AS keyed
    )
    UNION ALL VALUES
        ('organizations', 'partner_id', 'not_null', 'error'),
        ('organizations', 'current_plan_id', 'not_null', 'error'),
        ('users', 'primary_organization_id', 'not_null', 'error'),
        ('counterparties', 'organization_id', 'not_null', 'error'),
        ('bills', 'organization_id', 'not_null', 'error'),
        ('payments', 'amount_usd', 'not_null', 'error'),
        ('payments', 'direction', 'accepted_values', 'error'),
        ('card_transactions', 'transaction_type', 'accepted_values', 'error'),
        ('card_transactions', 'outcome', 'accepted_values', 'error'),
        ('sanctions_screenings', 'outcome', 'accepted_values', 'error'),
        ('organizations', 'account_status', 'accepted_values', 'warn'),
        ('bills', 'status', 'accepted_values', 'warn'),
        ('invoices', 'status', 'accepted_values', 'warn'),
        ('payments', 'status', 'accepted_values', 'warn'),
        ('subscriptions', 'status', 'accepted_values', 'warn')
), found (table_name, column_name, check_name) AS (
    SELECT source_name, 'id', 'unique' FROM source_ids GROUP BY source_name, id HAVING count(id) > 1
    UNION ALL SELECT source_name, 'id', 'not_null' FROM source_ids WHERE id IS NULL
    UNION ALL SELECT table_name, column_name, 'not_null' FROM check_not_null
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM check_accepted_values
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT declared.*, count(found.check_name) AS failures
    FROM declared LEFT JOIN found USING (table_name, column_name, check_name)
    GROUP BY ALL
)
