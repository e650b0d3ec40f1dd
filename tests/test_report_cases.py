"""Report edge cases with hand-computed expected values."""

from datetime import date

import pytest

from tests.helpers import at, rows
from tillmark.metrics.dashboards import (
    metrics_interchange,
    metrics_org,
    metrics_support,
)
from tillmark.plans.exports import export_chargebacks
from tillmark.quality.audits import orphan_reference_audit, unreadable_value_audit
from tillmark.quality.findings import (
    check_accepted_values,
    check_not_null,
    check_unique,
    quality_report_staging,
)
from tillmark.quality.freshness import feed_freshness
from tillmark.reports.finance.card_volume import (
    holiday_volume_lift,
    processor_daily_volume,
)
from tillmark.reports.finance.merchants import (
    merchant_volume_concentration,
    org_unit_economics,
)
from tillmark.reports.finance.payments import payment_reversals
from tillmark.reports.growth.activation import kyc_step_dropoff
from tillmark.reports.growth.payback import campaign_payback
from tillmark.reports.growth.retention import (
    churn_survival_curves,
    payment_cohort_retention,
)
from tillmark.reports.revenue.health import (
    churn_score_calibration,
    health_band_history,
    health_band_transitions,
    pre_churn_login_trend,
)
from tillmark.reports.revenue.subscriptions import (
    plan_migration_matrix,
    subscription_lineage,
)
from tillmark.reports.risk.chargebacks import (
    chargeback_outcomes,
    chargeback_vintage_curves,
    merchant_chargeback_watchlist,
    risk_threshold_tradeoff,
)
from tillmark.reports.risk.related import linked_org_groups
from tillmark.reports.risk.sanctions import (
    sanctions_exposure_hops,
    sanctions_false_positive_rates,
    sanctions_payment_delay,
)
from tillmark.reports.support.tickets import (
    release_incident_impact,
    support_backlog_daily,
    ticket_spike_detection,
)
from tillmark.staging.views import publish_staging_views

CUSTOMER = {
    "display_name": "Acme",
    "account_status": "active",
    "created_at": at("2026-01-01"),
}
SALE = {"transaction_type": "sale", "outcome": "approved", "amount_usd": 100.0}


def snapshots(org_id, *bands):
    return [
        {"organization_id": org_id, "score_date": f"2026-{day}", "health_band": band}
        for day, band in bands
    ]


def test_band_transitions_compare_consecutive_month_end_bands(spark, tables):
    volatile_scores = snapshots(
        1, ("01-05", "red"), ("01-26", "green"), ("02-23", "red"), ("02-23", "yellow")
    )
    stable_scores = snapshots(
        2, ("01-05", "green"), ("02-02", "green"), ("02-09", "green"), ("04-06", "red")
    )
    transitions_df = health_band_transitions(
        spark, tables(customer_health_scores=volatile_scores + stable_scores)
    )
    expected = [
        (date(2026, 2, 1), "green", band, 1, 0.5) for band in ("green", "yellow")
    ]
    assert rows(transitions_df.drop("avg_score_change")) == expected


def test_band_history_uses_latest_daily_score_and_treats_null_as_band(spark, tables):
    scores = snapshots(
        1,
        ("01-05", "green"),
        ("01-12", "red"),
        ("01-12", "green"),
        ("01-19", None),
        ("03-02", "green"),
    )
    history_df = health_band_history(spark, tables(customer_health_scores=scores))
    assert rows(
        history_df, "valid_from", "valid_to", "health_band", "snapshots", "is_current"
    ) == [
        (date(2026, 1, 5), date(2026, 1, 19), "green", 2, False),
        (date(2026, 1, 19), date(2026, 3, 2), None, 1, False),
        (date(2026, 3, 2), None, "green", 1, True),
    ]


def test_freshness_uses_feed_specific_timestamp_columns(spark, tables):
    source_dir = tables(
        payments=[
            {"loaded_at": at(ts)}
            for ts in ("2026-06-01", "2026-06-29", "2026-06-29 12:00", "2026-07-01")
        ],
        sanctions_screenings=[{"screened_at": "2026-05-01"}, {"screened_at": "n/a"}],
        kyc_kyb_check_steps=[{"started_at": "2026-06-28 12:00:00"}],
        campaign_attributions=[{"touchpoint_at": at("2026-06-29 23:00")}],
    )
    assert rows(feed_freshness(spark, source_dir).drop("last_seen_at")) == [
        ("billing_payments", "loaded_at", 0, 0, None, "error"),
        ("card_transactions", "loaded_at", 0, 0, None, "error"),
        ("chargebacks", "loaded_at", 0, 0, None, "error"),
        ("kyc_kyb_check_steps", "completed_at or started_at", 0, 1 / 28, 36, "warn"),
        ("org_records", "touchpoint_at or created_at", 1, 0, 1, "pass"),
        ("payments", "loaded_at", 1, 1 / 28, 12, "pass"),
        ("sanctions_screenings", "screened_at", 0, 0, 60 * 24, "error"),
    ]


def test_release_loss_rate_includes_only_customers_observed_for_full_horizon(
    spark, tables
):
    churn_dates = ["2026-06-29", None, "2026-06-25", "2026-03-01"]
    tickets = [
        (1, 1, "2026-04-01"),
        (1, 2, "2026-04-01"),
        (1, 3, "2026-04-02"),
        (1, 4, "2026-04-01"),
    ]
    tickets += [(2, 2, "2026-06-24"), (3, 2, "2026-06-30")]
    source_dir = tables(
        organizations=[CUSTOMER | {"churned_at": day} for day in churn_dates],
        support_tickets=[
            {"linked_release_id": str(rel_id), "organization_id": org, "created_at": ts}
            for rel_id, org, ts in tickets
        ],
    )
    count_columns = ("affected_customers", "observed_customers", "lost_customers")
    impact = rows(
        release_incident_impact(spark, source_dir),
        "release_id",
        *count_columns,
        "loss_rate",
    )
    assert impact == [(1, 3, 2, 1, 0.5), (2, 1, 0, 0, None)]


def test_risk_tradeoff_excludes_sales_within_dispute_window(spark, tables):
    sales = [
        ("2026-03-02", 0.95),
        ("2026-03-02", 0.949),
        ("2026-01-01", 0.95),
        ("2026-03-02 00:00:01", 0.95),
    ]
    source_dir = tables(
        card_transactions=[
            SALE | {"created_at": ts, "risk_score": risk, "platform_fee_amount": 3.0}
            for ts, risk in sales
        ],
        chargebacks=[{"card_transaction_id": 1}],
    )
    tradeoff_df = risk_threshold_tradeoff(spark, source_dir)
    assert rows(
        tradeoff_df,
        "threshold",
        "declined_sales",
        "avoided_disputes",
        "net_benefit_usd",
    ) == [
        (0.9, 3, 1, 94.0),
        (0.95, 2, 1, 97.0),
    ]


def test_reversal_requires_previously_completed_payment(spark, tables):
    versions = [
        (1, "completed", "01-01"),
        (1, "completed", "01-03"),
        (1, "returned", "01-11 23:59"),
    ]
    versions += [(2, "completed", "01-01"), (3, "returned", "01-05")]
    versions += [(4, "refunded", "01-01"), (4, "completed", "01-02")]
    payments = [
        {"id": id_, "status": status, "loaded_at": at(f"2026-{ts}"), "amount_usd": 5.0}
        for id_, status, ts in versions
    ]
    assert rows(payment_reversals(spark, tables(payments=payments))) == [
        (None, None, 3, 1, 1 / 3, 5.0, 10.0)
    ]


def test_campaign_payback_occurs_when_cumulative_revenue_equals_spend(spark, tables):
    touchpoint = {
        "organization_id": 1,
        "marketing_campaign_id": 1,
        "attribution_model": "last_touch",
    }
    source_dir = tables(
        marketing_campaigns=[{"spend_usd": "300", "started_at": "2025-12-20"}] * 2,
        campaign_attributions=[touchpoint],
        subscriptions=[
            {
                "organization_id": 1,
                "status": "active",
                "mrr_usd": 100.0,
                "started_at": "2026-01-15",
            }
        ],
    )
    payback_df = campaign_payback(spark, source_dir)
    assert rows(
        payback_df, "campaign_id", "revenue_usd", "payback_month", "months_to_payback"
    ) == [
        (1, 600.0, date(2026, 3, 1), 3),
        (2, 0.0, None, None),
    ]


def test_survival_curves_censor_active_customers_at_current_tenure(spark, tables):
    churned = [
        CUSTOMER | {"account_status": "churned", "churned_at": ts}
        for ts in ("2026-01-11", "2026-01-21", None)
    ]
    source_dir = tables(
        organizations=[*churned, CUSTOMER, CUSTOMER | {"created_at": at("2026-06-20")}]
    )
    curve = rows(
        churn_survival_curves(spark, source_dir), "tenure_day", "at_risk", "survival"
    )
    assert curve == [(10, 4, 0.75), (20, 2, pytest.approx(0.375))]


def test_vintage_curves_count_each_sale_once_and_ignore_disputes_before_sale(
    spark, tables
):
    disputes = [(1, "2026-05-01"), (1, "2026-06-01"), (2, "2026-04-29")]
    source_dir = tables(
        card_transactions=[SALE | {"created_at": "2026-04-30 23:59:59"}] * 2,
        chargebacks=[
            {"card_transaction_id": sale_id, "received_at": ts}
            for sale_id, ts in disputes
        ],
    )
    curve = rows(
        chargeback_vintage_curves(spark, source_dir),
        "months_after",
        "disputed_usd",
        "cumulative_rate",
    )
    assert curve == [(0, 0.0, 0.0), (1, 100.0, 0.5), (2, 100.0, 0.5)]


def test_backlog_ages_tickets_after_seven_days_and_drops_them_on_end_date(
    spark, tables
):
    end_dates = [
        {},
        {"resolved_at": "2026-06-27"},
        {"closed_at": "2026-06-28"},
        {"resolved_at": "2026-06-01"},
    ]
    tickets = [{"created_at": "2026-06-20", **end} for end in end_dates]
    backlog_df = support_backlog_daily(spark, tables(support_tickets=tickets))
    daily_counts = [
        row[1:] for row in rows(backlog_df, "date_day", "backlog", "aged_backlog")
    ]
    assert daily_counts == [(3, 0)] * 7 + [(2, 2), (1, 1), (1, 1)]


def test_kyc_first_attempt_is_earliest_across_all_org_checks(spark, tables):
    attempts = [(1, "passed", "02", None), (2, "failed", "01", "blurry")]
    attempts += [(3, "passed", "01", None), (4, "failed", "01", "aged")]
    source_dir = tables(
        organizations=[CUSTOMER] * 3,
        kyc_kyb_checks=[{"organization_id": org} for org in (1, 1, 2, 3)],
        kyc_kyb_check_steps=[
            {
                "kyc_kyb_check_id": check_id,
                "status": status,
                "started_at": f"2026-01-{day}",
                "failure_reason": reason,
            }
            | {"step_name": "industry"}
            for check_id, status, day, reason in attempts
        ],
    )
    assert rows(kyc_step_dropoff(spark, source_dir)) == [
        (None, "industry", 4, 4, 3, 2, 1, 1 / 3, "aged")
    ]


def test_daily_volume_fills_date_gaps_and_uses_28_day_trailing_window(spark, tables):
    sales = [
        SALE | {"processor_id": id_, "created_at": ts}
        for id_, ts in ((1, "2026-01-31"), (2, "2026-02-28"))
    ]
    df = processor_daily_volume(spark, tables(card_transactions=sales)).where(
        "processor_id = 1"
    )
    actual = [
        row[1:]
        for row in rows(
            df,
            "date_day",
            "month_to_date_usd",
            "trailing_28d_usd",
            "trailing_28d_share",
        )
    ]
    assert actual == [(100, 100, 1), *[(0, 100, 1)] * 27, (0, 0, 0)]


def test_holiday_season_excludes_october_and_leap_year_has_305_baseline_days(
    spark, tables
):
    amounts = {"2024-10-31 23:59:59": 305.0, "2024-11-01": 122.0, "2025-10-01": 1.0}
    source_dir = tables(
        card_transactions=[
            SALE | {"created_at": ts, "amount_usd": usd} for ts, usd in amounts.items()
        ]
    )
    assert rows(holiday_volume_lift(spark, source_dir)) == [
        (None, 2024, 1, 1, 2.0, 1.0, 2.0)
    ]


def test_concentration_breaks_ties_by_id_and_excludes_volume_rounding_to_zero(
    spark, tables
):
    volumes = {3: 25.0, 2: 25.004, 1: 50.0, 4: 0.004}
    sales = [
        SALE | {"organization_id": org, "amount_usd": usd}
        for org, usd in volumes.items()
    ]
    assert rows(
        merchant_volume_concentration(spark, tables(card_transactions=sales))
    ) == [
        (1, 50.0, 1, 0.5, 34),
        (2, 25.0, 2, 0.75, 67),
        (3, 25.0, 3, 1.0, 100),
    ]


def test_unit_economics_avoids_join_fanout(spark, tables):
    org_key = {"organization_id": 1}
    payment = org_key | {
        "status": "completed",
        "platform_fee_amount": 0.3,
        "third_party_fee_amount": "0.1",
    }
    source_dir = tables(
        organizations=[CUSTOMER] * 2,
        payments=[
            payment,
            payment,
            payment | {"id": 2, "status": "returned", "loaded_at": at("2026-02-01")},
        ],
        card_transactions=[
            SALE | org_key | {"platform_fee_amount": 3.0, "interchange_amount": 2.0}
        ]
        * 2,
        support_tickets=[org_key] * 2,
    )
    assert rows(org_unit_economics(spark, source_dir).drop("account_status")) == [
        (1, 1, 0.2, 2, 2.0, 2.2, 0, 2, 1.1),
        (2, 0, 0.0, 0, 0.0, 0.0, 0, 0, None),
    ]


def test_cohort_retention_counts_reactivated_orgs(spark, tables):
    payments = [
        (1, "2026-04-30"),
        (2, "2026-04-01"),
        (1, "2026-06-30 23:59:59"),
        (2, "2026-07-01"),
    ]
    outbound = {"direction": "outbound", "status": "completed"}
    source_dir = tables(
        payments=[
            outbound | {"organization_id": org, "completed_at": ts}
            for org, ts in payments
        ]
    )
    assert rows(
        payment_cohort_retention(spark, source_dir), "months_since", "retention"
    ) == [(0, 1), (1, 0), (2, 0.5)]


def test_login_trend_counts_weeks_before_churn_and_calibration_uses_90_day_horizon(
    spark, tables
):
    risk_by_date = {
        "2026-01-01": 0.7,
        "2026-01-02": 0.7,
        "2026-03-25": 0.69,
        "2026-03-26": 0.69,
        "2026-04-02": 0.9,
    }
    source_dir = tables(
        organizations=[
            CUSTOMER | {"account_status": "churned", "churned_at": "2026-04-01"}
        ],
        customer_health_scores=[
            {"organization_id": 1, "score_date": day, "churn_risk_score": risk}
            for day, risk in risk_by_date.items()
        ],
    )
    trend = rows(
        pre_churn_login_trend(spark, source_dir),
        "weeks_before",
        "snapshot_count",
        "high_risk_share",
    )
    assert trend == [(0, 1, 0), (1, 1, 0), (12, 2, 1)]
    bins = rows(
        churn_score_calibration(spark, source_dir),
        "score_bin",
        "hit_rate",
        "alert_precision",
        "alert_recall",
    )
    assert bins == [(6, 1, 0.75, 1), (7, 0.5, 0.5, 1 / 3)]


def test_self_referencing_subscription_is_circular_and_excluded_from_migrations(
    spark, tables
):
    chain = [("99", 10.0), ("1", 20.0), ("2", None), ("4", 5.0), ("4", 5.0)]
    source_dir = tables(
        subscriptions=[
            {"upgraded_from_subscription_id": id_, "mrr_usd": usd} for id_, usd in chain
        ]
    )
    assert rows(plan_migration_matrix(spark, source_dir)) == [
        (None, None, None, 3, 1, 1, 35.0, 25.0)
    ]
    lineage = rows(
        subscription_lineage(spark, source_dir),
        "subscription_id",
        "depth",
        "original_mrr_usd",
        "is_circular",
    )
    assert lineage == [
        *[(n, n - 1, 10.0, False) for n in (1, 2, 3)],
        (4, None, None, True),
        (5, None, None, True),
    ]


def test_watchlist_flags_merchant_only_when_90_day_rate_exceeds_twice_baseline(
    spark, tables
):
    org_key = {"organization_id": 1}
    source_dir = tables(
        organizations=[{"industry_id": 1}],
        industries=[{"typical_chargeback_rate": 0.25}],
        card_transactions=[
            SALE | org_key | {"created_at": ts}
            for ts in ["2026-01-01"] + ["2026-02-01"] * 5
        ],
        chargebacks=[
            org_key | {"received_at": f"2026-{day}"}
            for day in ("01-01", "03-31", "03-31", "04-01")
        ],
    )
    watchlist = rows(
        merchant_chargeback_watchlist(spark, source_dir),
        "received_date",
        "rate_90d",
        "is_flagged",
    )
    assert [row[1:] for row in watchlist] == [(1, False), (0.5, False), (0.6, True)]


def test_response_at_deadline_is_on_time_and_win_rate_excludes_open_disputes(
    spark, tables
):
    base = {
        "received_at": "2026-01-01",
        "respond_by": "2026-01-10",
        "responded_at": "2026-01-10",
    }
    resolutions = [
        ("won", "2026-01-02"),
        ("accepted", "2026-01-03 12:00:00"),
        ("open", None),
    ]
    disputes = [
        base | {"status": status, "resolved_at": ts} for status, ts in resolutions
    ]
    outcomes_df = chargeback_outcomes(
        spark, tables(chargebacks=[*disputes, base | {"responded_at": "2026-01-11"}])
    )
    assert rows(
        outcomes_df,
        "response",
        "chargeback_count",
        "win_rate",
        "median_days_to_resolve",
    ) == [
        ("late", 1, None, None),
        ("on_time", 3, 0.5, 1.75),
    ]


def test_orgs_are_linked_transitively_except_through_unknown_orgs(spark, tables):
    check_users = [
        (1, "7"),
        (2, "7"),
        (2, "8"),
        (3, "8"),
        (5, "8"),
        (5, "9"),
        (4, "9"),
        (1, None),
        (4, None),
    ]
    source_dir = tables(
        organizations=[
            CUSTOMER,
            CUSTOMER,
            CUSTOMER | {"account_status": "suspended"},
            CUSTOMER,
        ],
        kyc_kyb_checks=[{"organization_id": org} for org in range(1, 6)],
        kyc_kyb_check_steps=[
            {"kyc_kyb_check_id": check_id, "user_id": user_id}
            for check_id, user_id in check_users
        ],
    )
    assert rows(linked_org_groups(spark, source_dir)) == [
        (1, 1, 3, 1),
        (2, 1, 3, 1),
        (3, 1, 3, 1),
        (4, 4, 1, 0),
    ]


def test_exposure_propagates_through_shared_payees_from_nearest_origin_with_lowest_id(
    spark, tables
):
    org_payees = [(1, 70), (2, 70), (3, 70), (3, 80), (4, 80), (5, 90)]
    outbound = {"direction": "outbound", "status": "completed"}
    source_dir = tables(
        sanctions_screenings=[
            {"organization_id": org, "outcome": "confirmed_match"} for org in (2, 1, 6)
        ],
        payments=[
            outbound | {"organization_id": org, "counterparty_id": payee}
            for org, payee in org_payees
        ],
    )
    assert rows(sanctions_exposure_hops(spark, source_dir)) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 2, 1),
        (6, 0, 6),
    ]


def test_sanctions_reports_deduplicate_redelivered_screenings(spark, tables):
    match = {
        "id": 1,
        "screening_list_version": "v2026.03",
        "outcome": "potential_match",
    }
    completed = {"status": "completed", "initiated_at": at("2026-01-01")}
    completions = [
        ("1", "2026-01-04 01:00:00"),
        ("n/a", "2026-01-04 00:59:59"),
        (None, None),
    ]
    source_dir = tables(
        sanctions_screenings=[
            match,
            match,
            match | {"id": 2, "outcome": "clear"},
            {"screening_list_version": "v1"},
        ],
        payments=[
            completed | {"sanctions_screening_id": id_, "completed_at": ts}
            for id_, ts in completions
        ],
    )
    df = sanctions_false_positive_rates(spark, source_dir)
    assert rows(
        df, "screening_count", "false_positive_rate", "other_versions_rate"
    ) == [(1, 0, 0.5), (2, 0.5, 0)]
    delays = rows(
        sanctions_payment_delay(spark, source_dir),
        "screening_result",
        "payment_count",
        "over_72h_count",
    )
    assert delays == [
        ("not_screened", 1, 0),
        ("potential_match", 1, 1),
        ("unmatched", 1, 0),
    ]


def test_ticket_spike_must_exceed_three_times_prior_28_day_average(spark, tables):
    days = (
        ["2026-01-01"] * 56
        + ["2026-01-29"] * 6
        + ["2026-01-30"] * 5
        + ["2026-01-31"] * 4
    )
    tickets = [
        {"created_at": day, "linked_release_id": str(index % 2)}
        for index, day in enumerate(days)
    ]
    spikes_df = ticket_spike_detection(spark, tables(support_tickets=tickets))
    actual = rows(spikes_df, "ticket_date", "is_spike", "top_release_id")
    assert [row[1:] for row in actual] == [(True, 1), (False, 1), (True, 0), (False, 1)]


def test_audits_and_checks_count_duplicate_rows(spark, tables):
    payment = {
        "id": 1,
        "organization_id": 9,
        "direction": "Outbound",
        "completed_at": "n/a",
    }
    others = [
        {"id": id_, "amount_usd": 0.0, "completed_at": text}
        for id_, text in ((2, " "), (3, "2026"), (4, None))
    ]
    source_dir = tables(payments=[payment, payment, *others])
    table_filter = "table_name = 'payments'"
    audit_df = unreadable_value_audit(spark, source_dir).where(
        f"{table_filter} AND column_name = 'completed_at'"
    )
    assert rows(audit_df) == [
        ("payments", "completed_at", "timestamp", 1, 1, 0, 3, "n/a")
    ]
    assert rows(orphan_reference_audit(spark, source_dir).where(table_filter))[0][
        2:
    ] == (5, 3, 2, 1)
    assert rows(check_unique(spark, source_dir)) == [("payments", 1, 2)]
    assert (
        rows(check_not_null(spark, source_dir)) == [("payments", "amount_usd", 1)] * 2
    )
    assert rows(check_accepted_values(spark, source_dir)) == [
        ("payments", "direction", "Outbound", 2)
    ]
    failed_checks = rows(
        quality_report_staging(spark, source_dir).where("failures > 0"),
        "column_name",
        "failures",
    )
    assert failed_checks == [("amount_usd", 2), ("direction", 1), ("payment_id", 1)]


def test_staging_view_keeps_duplicates_and_export_deduplicates(spark, tables):
    source_dir = tables(chargebacks=[{"id": 1, "status": "accepted"}] * 2)
    views_df = publish_staging_views(spark, source_dir).where("row_count > 0")
    assert rows(views_df, "view_name", "row_count") == [("stg_chargebacks", 2)]
    assert spark.table("stg_chargebacks").count() == 2
    assert rows(
        export_chargebacks(spark, source_dir), "chargeback_id", "merchant_lost"
    ) == [(1, True)]


def test_dashboard_metrics_apply_filters_and_grains(spark, tables):
    source_dir = tables(
        organizations=[CUSTOMER, CUSTOMER, CUSTOMER | {"account_status": "churned"}],
        subscriptions=[
            {"organization_id": org, "status": "active", "mrr_usd": 30.0}
            for org in (1, 3)
        ],
        processors=[{"name": "One"}, {"name": "Two"}],
        card_transactions=[
            SALE
            | {
                "organization_id": 1,
                "processor_id": id_,
                "interchange_rate_bps": 100 * id_,
            }
            for id_ in (1, 1, 2)
        ],
        support_tickets=[
            {"created_at": "2026-01-10", "priority": priority}
            for priority in ("high", "urgent", "low")
        ],
    )
    assert rows(metrics_org(spark, source_dir), "org_count", "avg_mrr_per_org") == [
        (2, 15.0)
    ]
    assert rows(
        metrics_interchange(spark, source_dir),
        "total_card_volume",
        "avg_interchange_bps",
    ) == [(300.0, 150.0)]
    assert rows(
        metrics_support(spark, source_dir), "metric_time", "total_support_tickets"
    ) == [(date(2026, 1, 4), 2)]
