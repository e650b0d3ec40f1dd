"""How many rows the jobs move, as Spark's event log has it."""

from datetime import timedelta

import pytest

from tests.helpers import at, append_raw_file, measure_row_metrics
from tillmark.catalog import MODELS
from tillmark.learning.anomalies import payment_anomaly_scores
from tillmark.plans.build import build_models
from tillmark.plans.current_payments import merge_payments
from tillmark.reports.finance.card_volume import card_volume_by_plan_at_sale
from tillmark.streaming.aggregates import stream_latest_health
from tillmark.streaming.chargeback_matching import stream_chargeback_matching
from tillmark.streaming.decline_bursts import stream_decline_bursts
from tillmark.streaming.processor_hourly import stream_processor_hourly
from tillmark.warehouse import Warehouse


def sale(id_, outcome="declined"):
    """All sales lie in one month, so a larger store has larger partitions and not more of them."""
    moment = at("2026-01-01") + timedelta(hours=id_ % 700)
    kind = {"transaction_type": "sale", "outcome": outcome}
    return {"id": id_, "organization_id": id_ % 997, "created_at": str(moment), **kind}


def dispute(id_):
    return {"id": id_, "card_transaction_id": abs(id_), "received_at": "2026-02-10"}


def of_org(id_):
    return {"id": id_, "organization_id": abs(id_)}


INCREMENTAL_JOBS = {
    merge_payments: {"payments": of_org},
    stream_latest_health: {"customer_health_scores": of_org},
    stream_processor_hourly: {"card_transactions": sale},
    stream_decline_bursts: {"card_transactions": sale},
    stream_chargeback_matching: {"card_transactions": sale, "chargebacks": dispute},
}


@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_a_small_batch_costs_little_more_in_a_store_ten_times_as_large(
    spark, tmp_path, job
):
    def run(name, ids):
        # A stream remembers which files it has read, but a merge takes all that it is given.
        folder = (
            tmp_path / name / (str(len(ids)) if job is merge_payments else "source")
        )
        for feed, make in INCREMENTAL_JOBS[job].items():
            append_raw_file(folder, feed, list(map(make, ids)))
        return measure_row_metrics(
            spark, lambda: job(spark, str(folder), str(tmp_path / name / "target"))
        )

    run("small", range(10_000))
    run("large", range(100_000))
    small, large = (run(name, [5_000, -5_001]) for name in ("small", "large"))
    assert 0 < large.read < min(4 * small.read, 10_000)
    assert large.shuffled + large.written < 10_000


def test_one_shuffle_of_the_ids_checks_a_source_and_its_staging_model(
    spark, tables, target
):
    warehouse = Warehouse(spark, tables(card_transactions=list(map(sale, range(5000)))))
    model = MODELS["stg_card_transactions"]
    moved = measure_row_metrics(
        spark, lambda: build_models(warehouse, [model], target, model.inputs).collect()
    )
    assert 5000 <= moved.read < 5100 and 5000 <= moved.shuffled < 5100


def test_volume_by_plan_writes_no_copy_of_the_sales(spark, tables, as_if_large):
    sales = [
        sale(id_, "approved") | {"organization_id": id_ % 5} for id_ in range(5000)
    ]
    folder = tables(
        card_transactions=sales,
        subscriptions=[{"organization_id": 1, "started_at": "2026-01-15"}],
    )
    moved = measure_row_metrics(
        spark, lambda: card_volume_by_plan_at_sale(spark, folder).collect()
    )
    assert moved.read < 5200 and moved.shuffled < 10_500 and moved.written < 50


def test_all_habits_of_a_payment_take_one_pass(spark, tables, as_if_large):
    dated = {"initiated_at": at("2026-01-01")}
    payments = [
        dated | {"organization_id": n % 200, "counterparty_id": n % 7}
        for n in range(5000)
    ]
    folder = tables(payments=payments)
    # One shuffle picks the versions, two lay out the histories, and two rank the queue.
    assert measure_row_metrics(
        spark, lambda: payment_anomaly_scores(spark, folder).collect()
    ).shuffled < 5.5 * len(payments)
