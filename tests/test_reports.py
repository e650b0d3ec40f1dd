"""Check reports with no SQL equivalent against brute-force results, and verify invariants of the other reports."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    at,
    executed_plan,
    collect_as_dict,
    read_raw_rows,
    rows,
    run_sql,
)
from tillmark.reports.finance.card_volume import (
    approx_distinct_payers,
    card_volume_by_plan_at_sale,
    interchange_mix_shift,
)
from tillmark.reports.finance.merchants import top_merchants_by_industry_month
from tillmark.reports.finance.payments import approx_payment_time_percentiles
from tillmark.reports.growth.attribution import (
    attribution_removal_effects,
    multi_touch_attribution,
)
from tillmark.reports.revenue.recurring import mrr_movements, net_revenue_retention
from tillmark.reports.risk.related import (
    card_transaction_families,
    duplicate_payment_suspects,
)
from tillmark.reports.risk.sanctions import screening_audit_sample
from tillmark.statements import render_statement

SALE = {"organization_id": 1, "transaction_type": "sale", "outcome": "approved"}


@pytest.fixture(params=["awkward", "large_sample"])
def either(request):
    return request.getfixturevalue(request.param)


def test_payer_estimates_are_within_five_percent(spark, either):
    payers, sale_counts = defaultdict(set), Counter()
    sales = run_sql(render_statement("approved_sales"), either).select(
        ["processor_id", "txn_month", "counterparty_id"]
    )
    for sale in sales.to_pylist():
        if sale["processor_id"] is not None and sale["txn_month"]:
            group_key = (
                sale["processor_id"],
                sale["txn_month"].year * 12 + sale["txn_month"].month,
            )
            sale_counts[group_key] += 1
            payers[group_key] |= {sale["counterparty_id"]} - {None}

    estimates = approx_distinct_payers(spark, either).collect()
    assert len(estimates) == len(sale_counts)
    for row in estimates:
        month_index = row.txn_month.year * 12 + row.txn_month.month
        assert row.sale_count == sale_counts[row.processor_id, month_index]
        for estimate, window_months in (
            (row.payers_month, 1),
            (row.payers_3m, 3),
            (row.payers_to_date, 200),
        ):
            exact = len(
                set().union(
                    *[
                        payers[row.processor_id, month_index - lag]
                        for lag in range(window_months)
                    ]
                )
            )
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_percentile_rank_error_is_within_half_a_percent(spark, either):
    durations = defaultdict(list)
    for payment in run_sql(render_statement("current_payments"), either).to_pylist():
        start = payment["initiated_at"]
        end = payment["completed_at"]
        if payment["status"] == "completed" and start and end and end >= start:
            quarter = date(start.year, start.month - (start.month - 1) % 3, 1)
            durations[payment["delivery_method_id"], quarter].append(
                (end - start).total_seconds() / 3600
            )

    estimates = approx_payment_time_percentiles(spark, either).collect()
    assert len(estimates) == len(durations)
    for row in estimates:
        hours = sorted(durations[row.delivery_method_id, row.initiated_quarter])
        n = len(hours)
        assert (row.payment_count, row.max_hours) == (n, pytest.approx(hours[-1]))
        for quantile, estimate in (
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9


def test_audit_sample_is_stratified_weighted_and_uniform(spark, either):
    strata = defaultdict(set)
    for screening in read_raw_rows(either, "sanctions_screenings"):
        strata[screening["screening_list_version"], screening["outcome"]].add(
            screening["id"]
        )

    sampled = screening_audit_sample(spark, either).collect()
    assert Counter((row.screening_list_version, row.outcome) for row in sampled) == {
        stratum: min(len(ids), 25) for stratum, ids in strata.items()
    }
    assert len({row.screening_id for row in sampled}) == len(sampled)
    assert sum(row.weight for row in sampled) == pytest.approx(
        sum(map(len, strata.values()))
    )
    relative_ranks = [
        (
            sorted(strata[row.screening_list_version, row.outcome]).index(
                row.screening_id
            )
            + 0.5
        )
        / row.stratum_size
        for row in sampled
        if row.stratum_size > 25
    ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.2 / math.sqrt(len(relative_ranks))


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(
    spark, awkward, tables
):
    screenings = read_raw_rows(awkward, "sanctions_screenings") * 2
    random.Random(1).shuffle(screenings)
    sampled = rows(screening_audit_sample(spark, awkward, per_stratum=5))
    assert (
        rows(
            screening_audit_sample(
                spark, tables(sanctions_screenings=screenings), per_stratum=5
            )
        )
        == sampled
    )
    assert (
        rows(screening_audit_sample(spark, awkward, per_stratum=5, seed=1)) != sampled
    )


@pytest.mark.parametrize(
    "job",
    [top_merchants_by_industry_month, screening_audit_sample],
    ids=lambda job: job.__name__,
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward, as_if_large, job):
    assert re.search("WindowGroupLimit .* Partial", executed_plan(job(spark, awkward)))


def read_journeys(source_dir):
    orgs = {
        org["org_id"]: org
        for org in run_sql(
            render_statement("stg_organizations"), source_dir
        ).to_pylist()
    }
    touchpoints_by_org = defaultdict(set)
    all_touchpoints = run_sql(
        render_statement("campaign_attributions"), source_dir
    ).drop_columns("attribution_model")
    for touchpoint in all_touchpoints.drop_null().to_pylist():
        org, ts = orgs.get(touchpoint["organization_id"]), touchpoint["touchpoint_at"]
        if (
            org
            and org["is_customer_org"]
            and org["org_created_at"]
            and ts <= org["org_created_at"]
        ):
            touchpoints_by_org[org["org_id"]].add(
                (ts, touchpoint["marketing_campaign_id"], touchpoint["id"])
            )
    for org_id, touchpoints in touchpoints_by_org.items():
        converted = orgs[org_id]["account_status"] in (
            "active",
            "past_due",
            "churned",
            "suspended",
        )
        yield [
            "start",
            *[campaign_id for _, campaign_id, _ in sorted(touchpoints)],
            "won" if converted else "lost",
        ]


def test_removal_effects_match_per_campaign_markov_chain_solution(spark, either):
    edge_counts = Counter(
        edge for path in read_journeys(either) for edge in zip(path, path[1:])
    )
    states = {
        state: index
        for index, state in enumerate({state for edge in edge_counts for state in edge})
    }
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in edge_counts.items():
        transition_matrix[states[source], states[target]] = count
    conversions = transition_matrix[:, states["won"]].sum()
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)

    def compute_conversion_probability(removed_campaign=None):
        masked_matrix = transition_matrix * [
            state != removed_campaign for state in states
        ]
        return np.linalg.inv(np.eye(len(states)) - masked_matrix)[
            states["start"], states["won"]
        ]

    baseline = compute_conversion_probability()
    effects = {
        state: 1 - compute_conversion_probability(state) / baseline
        for state in states
        if isinstance(state, int)
    }
    expected = [
        (
            campaign_id,
            baseline,
            baseline * (1 - effect),
            effect,
            conversions * effect / sum(effects.values()),
        )
        for campaign_id, effect in sorted(effects.items())
    ]
    assert np.array(rows(attribution_removal_effects(spark, either))) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_removal_effects_are_null_without_conversions(spark, tables):
    source_dir = tables(
        organizations=[
            {
                "display_name": "Acme",
                "account_status": "trial",
                "created_at": at("2025-02-01"),
            }
        ],
        campaign_attributions=[
            {
                "organization_id": 1,
                "marketing_campaign_id": 7,
                "touchpoint_at": at("2025-01-01"),
            }
        ],
    )
    assert rows(attribution_removal_effects(spark, source_dir)) == [
        (7, 0.0, 0.0, None, None)
    ]


@pytest.mark.parametrize(
    "job",
    [
        approx_distinct_payers,
        approx_payment_time_percentiles,
        screening_audit_sample,
        attribution_removal_effects,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_each_attribution_model_allocates_one_credit_per_org(spark, awkward):
    credits_df = multi_touch_attribution(spark, awkward)
    totals = credits_df.agg(
        *[F.sum(name) for name in credits_df.columns if name.endswith("_credit")]
    ).first()
    assert list(totals) == pytest.approx([len(list(read_journeys(awkward)))] * 4)


def test_mix_and_rate_effects_sum_to_pooled_rate_change(spark, sample):
    by_quarter = interchange_mix_shift(spark, sample).groupBy(
        "txn_quarter", "pooled_rate_bps"
    )
    effects = rows(
        by_quarter.agg(
            F.sum(F.col("mix_effect_bps") + F.col("rate_effect_bps")).alias("effect")
        )
    )
    assert len(effects) > 8
    for (_, previous_rate, _), (_, current_rate, effect) in zip(effects, effects[1:]):
        assert effect == pytest.approx(current_rate - previous_rate, abs=1e-9)


def test_plan_at_sale_falls_back_to_older_plan_when_newer_plan_ends(spark, tables):
    days = ["2025-01-09", "2025-02-01", "2025-03-01", "2025-04-01"]
    source_dir = tables(
        plans=[{"id": 1, "tier": "starter"}, {"id": 2, "tier": "growth"}],
        subscriptions=[
            {"organization_id": 1, "plan_id": 1, "started_at": "2025-01-10"},
            {
                "organization_id": 1,
                "plan_id": 2,
                "started_at": "2025-03-01",
                "canceled_at": "2025-04-01",
            },
        ],
        card_transactions=[SALE | {"created_at": day} for day in days],
    )
    tiers = collect_as_dict(
        card_volume_by_plan_at_sale(spark, source_dir), "txn_month", "plan_tier"
    )
    assert list(tiers.values()) == [None, "starter", "growth", "starter"]


def test_mrr_movements_reconcile_opening_and_closing_balances(spark, tables):
    periods = [
        (50.0, "2026-01-31", "2026-04-01"),
        (30.0, "2026-02-01", "2026-03-15"),
        (20.0, "2026-06-01", None),
    ]
    columns = ("mrr_usd", "started_at", "canceled_at")
    source_dir = tables(
        subscriptions=[
            dict(zip(columns, period), organization_id=1) for period in periods
        ]
    )
    assert [row[1:] for row in rows(mrr_movements(spark, source_dir))] == [
        (0, 50, 0, 0, 0, 0, 50, 1),
        (50, 0, 0, 30, 0, 0, 80, 1),
        (80, 0, 0, 0, 30, 0, 50, 1),
        (50, 0, 0, 0, 0, 50, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0),
        (0, 0, 20, 0, 0, 0, 20, 1),
    ]
    retention = rows(
        net_revenue_retention(spark, source_dir, months=1),
        "mrr_month",
        "net_retention",
        "gross_retention",
    )
    assert [row[1:] for row in retention] == [(1.6, 1.0), (0.625, 0.625), (0.0, 0.0)]


def test_duplicate_payments_with_same_timestamp_link_only_to_previous_payment(
    spark, tables, as_if_large
):
    payment = {
        "organization_id": 1,
        "counterparty_id": 2,
        "currency_code": "USD",
        "amount": 9.0,
    }
    payment |= {
        "direction": "outbound",
        "status": "completed",
        "initiated_at": at("2026-01-01"),
    }
    later_payments = [
        payment | {"initiated_at": at(ts)}
        for ts in ("2026-01-02", "2026-01-03 00:00:00.000001")
    ]
    suspects_df = duplicate_payment_suspects(
        spark, tables(payments=[payment] * 2000 + later_payments)
    )
    assert collect_as_dict(suspects_df, "payment_id", "previous_payment_id") == {
        id_: id_ - 1 for id_ in range(2, 2002)
    }


def test_refund_of_voided_capture_is_flagged_as_over_refund(spark, tables):
    chain = [
        ("auth", None, 10.0),
        ("capture", "1", 10.0),
        ("void", "2", 10.0),
        ("refund", "2", -4.0),
    ]
    transactions = [
        SALE
        | {
            "transaction_type": txn_type,
            "parent_transaction_id": parent_id,
            "amount_usd": amount,
        }
        for txn_type, parent_id, amount in [*chain, ("sale", "99", 1.0)]
    ]
    families_df = card_transaction_families(
        spark, tables(card_transactions=transactions)
    )
    assert rows(families_df) == [(1, 1, "auth", 4, 2, 0.0, 4.0, True)]
