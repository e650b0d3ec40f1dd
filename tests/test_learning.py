"""Tests for the ML models, using holdout data and brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_results,
    at,
    collect_as_dict,
    read_raw_rows,
    rows,
    run_sql,
)
from tillmark.learning.anomalies import payment_anomaly_scores
from tillmark.learning.churn import build_churn_examples, churn_prediction
from tillmark.learning.disputes import chargeback_prediction
from tillmark.learning.forecast import card_volume_forecast
from tillmark.learning.routing import predict_ticket_area, ticket_routing
from tillmark.learning.segments import USAGE_FEATURES, org_usage_segments
from tillmark.learning.store import ModelStore
from tillmark.learning.topics import ticket_topic_discovery
from tillmark.operators.frames import create_local_df
from tillmark.statements import render_statement
from tillmark.storage.tables import StoredTable
from tillmark.warehouse import Warehouse


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_beats_supplied_score(store, labels, probabilities):
    auc_by_scorer = collect_as_dict(store.report.read(), "scorer", "roc_auc")
    assert min(labels.sum(), (~labels).sum()) >= 100
    assert auc_by_scorer["model"] == pytest.approx(
        compute_roc_auc(labels, probabilities)
    )
    assert auc_by_scorer["model"] > auc_by_scorer["supplied"] + 0.02
    assert 0.5 < probabilities.mean() / labels.mean() < 2
    assert probabilities.between(0, 1).all()


def test_churn_model_beats_supplied_score_on_holdout_quarter(
    spark, large_sample, target
):
    scored = churn_prediction(spark, large_sample, target).toPandas()
    assert_beats_supplied_score(
        ModelStore(spark, target, "churn_model"),
        scored.churned,
        scored.churn_probability,
    )


def test_churn_candidates_and_labels(spark, awkward):
    cutoff = at("2026-04-01")
    snapshots = run_sql(render_statement("health_snapshots"), awkward).to_pylist()
    recently_scored = {
        row["org_id"]
        for row in snapshots
        if 1 <= (cutoff.date() - row["score_date"]).days <= 28
    }
    expected = {
        org["org_id"]: bool(
            org["churned_at"] and org["churned_at"] < cutoff + timedelta(90)
        )
        for org in run_sql(render_statement("stg_organizations"), awkward).to_pylist()
        if org["is_customer_org"]
        and org["org_id"] in recently_scored
        and (org["churned_at"] or cutoff) >= cutoff
    }
    assert (
        collect_as_dict(
            build_churn_examples(Warehouse(spark, awkward), [cutoff.date()]),
            "org_id",
            "churned",
        )
        == expected
    )


def test_churn_features_exclude_data_on_or_after_cutoff(spark, tables):
    def build_examples(*days):
        source_dir = tables(
            organizations=[{"display_name": "Acme"}],
            customer_health_scores=[
                {"organization_id": 1, "score_date": d, "health_score": int(d[-2:])}
                for d in days
            ],
            support_tickets=[{"organization_id": 1, "created_at": day} for day in days],
        )
        return build_churn_examples(Warehouse(spark, source_dir), [date(2026, 4, 1)])

    assert_same_results(
        build_examples("2026-03-31", "2026-04-01", "2026-05-05"),
        build_examples("2026-03-31"),
    )


def test_dispute_model_beats_supplied_score_on_holdout_sales(
    spark, large_sample, target
):
    mature = (
        chargeback_prediction(spark, large_sample, target).where("is_mature").toPandas()
    )
    assert_beats_supplied_score(
        ModelStore(spark, target, "dispute_model"),
        mature.disputed,
        mature.dispute_probability,
    )


def test_holdout_labels_do_not_leak_into_dispute_probabilities(spark, awkward, tables):
    scored_df = chargeback_prediction(spark, awkward)
    probabilities = collect_as_dict(
        scored_df, "card_transaction_id", "dispute_probability"
    )
    sales = run_sql(render_statement("approved_sales"), awkward).to_pylist()
    holdout_sales = [
        sale
        for sale in sales
        if sale["txn_date"] and sale["txn_date"] >= date(2025, 7, 1)
    ]
    assert set(probabilities) == {sale["card_transaction_id"] for sale in holdout_sales}

    train_chargebacks = [
        row
        for row in read_raw_rows(awkward, "chargebacks")
        if row["card_transaction_id"] not in probabilities
    ]
    unchanged = {
        table: read_raw_rows(awkward, table)
        for table in ("card_transactions", "organizations")
    }
    masked_df = chargeback_prediction(
        spark, tables(chargebacks=train_chargebacks, **unchanged)
    )
    assert (
        masked_df.where("disputed").isEmpty()
        and not scored_df.where("disputed").isEmpty()
    )
    assert collect_as_dict(
        masked_df, "card_transaction_id", "dispute_probability"
    ) == pytest.approx(probabilities, abs=1e-6)


def test_routing_is_accurate_on_holdout_tickets_and_uses_only_subject(
    spark, sample, target
):
    routed = (
        ticket_routing(spark, sample, target)
        .where("feature_area IS NOT NULL")
        .toPandas()
    )
    store = ModelStore(spark, target, "routing_model")
    report = store.report.read().first()
    assert report.labelled_tickets == len(routed) >= 200
    assert report.accuracy == pytest.approx(
        (routed.feature_area == routed.predicted_area).mean()
    )
    assert report.accuracy > report.commonest_area_share + 0.3

    subjects = [
        "credit note is stuck",
        " CREDIT \t note  Is stuck",
        "zzz " * 20_000 + "credit note",
        "請求書 ⚠",
        "",
        None,
    ]
    predictions = predict_ticket_area(
        store.load(),
        create_local_df(spark, enumerate(subjects), "id int, subject string"),
    )
    actual = [
        row[1:] for row in rows(predictions, "id", "predicted_area", "confidence")
    ]
    assert actual[0] == actual[1]
    assert actual[0][0] == actual[2][0] == "invoicing"
    assert all(area is not None and 0 <= confidence <= 1 for area, confidence in actual)


def test_routing_does_not_normalize_area_labels(spark, tables):
    labelled = [
        {"feature_area": area, "subject": subject}
        for area, subject in (("", "blank"), ("Login ", "password"))
    ]
    tickets = [
        ticket | {"created_at": day}
        for day in ("2025-12-31 23:59:59", "2026-01-01")
        for ticket in labelled
    ]
    unlabelled = {"subject": "password", "created_at": "2025-01-01"}
    routed = ticket_routing(spark, tables(support_tickets=[*tickets, unlabelled]))
    assert collect_as_dict(routed, "ticket_id", "predicted_area") == {
        3: "",
        4: "Login ",
        5: "Login ",
    }


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, large_sample, target
):
    segments = org_usage_segments(spark, large_sample, target).toPandas()
    snapshots = run_sql(render_statement("health_snapshots"), large_sample).to_pandas()
    latest = (
        snapshots.sort_values("score_date")
        .groupby("org_id")
        .tail(1)
        .set_index("org_id")
        .loc[segments.org_id]
    )
    assert len(segments) == snapshots.org_id.nunique()
    assert list(latest.health_score_id) == list(segments.health_score_id)
    points = np.log1p(
        latest[list(USAGE_FEATURES)].fillna(0).clip(lower=0).to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        while not np.array_equal(
            labels, nearest := compute_distances(labels).argmin(axis=1)
        ):
            labels = nearest
        return (compute_distances(labels).min(axis=1) ** 2).sum()

    assignments = segments.segment.to_numpy()
    assert set(assignments) == set(range(5))
    assert segments.distance.to_numpy() == pytest.approx(
        compute_distances(assignments)[np.arange(len(points)), assignments]
    )
    assert (compute_distances(assignments).argmin(axis=1) == assignments).mean() >= 0.97
    assert (segments.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )
    assert StoredTable(spark, f"{target}/usage_segments/means").read().count() == 5


def test_orgs_with_identical_features_share_one_segment(spark, tables):
    scores = [
        {
            "organization_id": org_id,
            "score_date": "2026-01-01",
            "login_count_30d": -org_id,
        }
        for org_id in range(3)
    ]
    assert (
        rows(
            org_usage_segments(spark, tables(customer_health_scores=scores)),
            "segment",
            "distance",
        )
        == [(0, 0)] * 3
    )


def test_forecast_matches_least_squares_fit(spark, awkward):
    industry_by_org = {
        org["id"]: org["industry_id"] for org in read_raw_rows(awkward, "organizations")
    }
    volumes = defaultdict(Counter)
    for sale in run_sql(render_statement("approved_sales"), awkward).to_pylist():
        if (
            industry_by_org.get(sale["org_id"])
            and sale["txn_date"]
            and sale["txn_date"] < date(2026, 6, 30)
        ):
            volumes[industry_by_org[sale["org_id"]]][sale["txn_date"]] += (
                sale["amount_usd"] or 0
            )

    days = pd.date_range(min(min(series) for series in volumes.values()), "2026-12-31")
    design_matrix = np.column_stack(
        [np.ones(len(days)), np.arange(len(days)), days.month >= 11]
    )
    train_mask = days < "2026-06-30"
    expected = []
    for industry, series in sorted(volumes.items()):
        coefficients = np.linalg.lstsq(
            design_matrix[train_mask], [series[day] for day in days[train_mask].date]
        )[0]
        for month in range(7, 13):
            predicted = (
                design_matrix[(days.year == 2026) & (days.month == month)]
                @ coefficients
            )
            expected.append((industry, month, predicted.sum(), *coefficients[1:]))
    forecast = card_volume_forecast(spark, awkward).withColumn(
        "forecast_month", F.month("forecast_month")
    )
    assert np.array(rows(forecast)) == pytest.approx(np.array(expected), rel=1e-8)


def test_forecast_is_null_without_holiday_season_in_training_data(spark, tables):
    sale = {
        "organization_id": 1,
        "transaction_type": "sale",
        "outcome": "approved",
        "created_at": "2026-01-01",
    }
    forecast = card_volume_forecast(
        spark, tables(organizations=[{"industry_id": 3}], card_transactions=[sale])
    )
    assert (
        rows(forecast, "forecast_usd", "daily_trend_usd", "holiday_effect_usd")
        == [(None, None, None)] * 6
    )


def make_daily_payment(day, org_id=1, amount=100.0, hour=14):
    payment = {
        "organization_id": org_id,
        "counterparty_id": org_id,
        "delivery_method_id": org_id,
        "amount_usd": amount,
    }
    return payment | {
        "initiated_at": at("2025-01-01") + timedelta(days=day, hours=hour)
    }


def test_payments_deviating_from_org_baseline_rank_highest(spark, tables, as_if_large):
    rng = random.Random(1)
    # Each anomaly for org 1 is normal behavior for org 2.
    payments = [
        make_daily_payment(300, amount=90_000.0),
        make_daily_payment(301) | {"counterparty_id": 2},
    ]
    payments += [
        make_daily_payment(302) | {"delivery_method_id": 2},
        make_daily_payment(304, hour=2),
    ]
    payments += [
        make_daily_payment(day, amount=100 * rng.uniform(0.9, 1.1))
        for day in range(300)
    ]
    payments += [
        make_daily_payment(day, 2, 90_000 * rng.uniform(0.9, 1.1), 2)
        for day in range(300)
    ]

    scores = payment_anomaly_scores(spark, tables(payments=[*payments, {}]))
    review_queue = rows(
        scores, "review_rank", "payment_id", "main_reason", "anomaly_score"
    )
    assert [rank for rank, *_ in review_queue] == list(range(1, len(payments) + 2))
    assert {id_: reason for _, id_, reason, _ in review_queue[:4]} == {
        1: "amount",
        2: "payee",
        3: "rail",
        4: "timing",
    }
    assert review_queue[-1][1:] == (len(payments) + 1, None, 0.0)


def test_payment_burst_to_new_payee_ranks_highest_without_changing_prior_scores(
    spark, tables, as_if_large
):
    baseline = [
        make_daily_payment(day) | {"counterparty_id": day % 10} for day in range(100)
    ]
    burst = [
        make_daily_payment(100, hour=14 + minute / 60) | {"counterparty_id": 77}
        for minute in range(12)
    ]
    before, after = (
        payment_anomaly_scores(spark, tables(payments=batch))
        for batch in (baseline, baseline + burst)
    )
    top_ranked_df = after.where("review_rank <= 12 AND payee_surprise > 2")
    assert rows(top_ranked_df, "payment_id") == [(id_,) for id_ in range(101, 113)]
    assert rows(after.where("payment_id <= 100").drop("review_rank")) == rows(
        before.drop("review_rank")
    )


def test_every_payment_gets_one_finite_score(spark, awkward):
    scores = rows(payment_anomaly_scores(spark, awkward), "payment_id", "anomaly_score")
    assert [id_ for id_, _ in scores] == sorted(
        {payment["id"] for payment in read_raw_rows(awkward, "payments")}
    )
    assert all(0 <= score < float("inf") for _, score in scores)


def test_topic_discovery_needs_no_stop_words_and_flags_emerging_topic(spark, tables):
    # The ticket subjects are synthetic.
    rng = random.Random(1)

    def make_ticket(area, topic, week):
        subject = f"{rng.choice(['', 'Re: ', 'HELP '])}{topic} {rng.choice(['keeps failing', 'is stuck', 'question'])}"
        return {
            "feature_area": area,
            "subject": subject,
            "created_at": str(date(2026, 1, 4) + timedelta(weeks=week)),
        }

    recurring = [
        ("billing", "credit note"),
        ("billing", "renewal"),
        ("login", "password"),
        ("Login ", "team access"),
    ]
    tickets = [
        make_ticket(area, topic, week)
        for area, topic in recurring
        for week in range(20)
        for _ in range(2)
    ]
    tickets += [make_ticket("login", "passkey", 19) for _ in range(12)]
    tickets += [make_ticket("billing", "renewal", 19) for _ in range(15)]
    tickets += [
        make_ticket(None, "credit note", 19),
        make_ticket("login", "", 19),
        {"created_at": "n/a"},
    ]

    weekly = ticket_topic_discovery(spark, tables(support_tickets=tickets))
    assert weekly.agg(F.sum("ticket_count")).first()[0] == len(tickets) - 1
    assert rows(
        weekly.where("ticket_week = '2026-05-17'"),
        "feature_area",
        "topic",
        "ticket_count",
        "trend",
    ) == [
        ("billing", "credit note", 3, "recurring"),
        ("billing", "renewal", 17, "surging"),
        ("login", None, 1, "occasional"),
        ("login", "passkey", 12, "emerging"),
        ("login", "password", 2, "recurring"),
        ("login", "team access", 2, "recurring"),
    ]


def test_upload_incident_topics_are_flagged_as_surging(spark, large_sample):
    weekly = ticket_topic_discovery(spark, large_sample)
    surges = weekly.where(
        "ticket_week = '2025-08-17' AND trend = 'surging' AND feature_area = 'ocr_upload'"
    )
    assert {"pdf import", "receipt photo", "scanned bill"} <= {
        topic for (topic,) in rows(surges, "topic")
    }


@pytest.mark.parametrize(
    "job",
    [
        churn_prediction,
        chargeback_prediction,
        ticket_routing,
        org_usage_segments,
        card_volume_forecast,
        payment_anomaly_scores,
        ticket_topic_discovery,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
