"""Each stream must end with its batch answer, however its rows arrive and wherever it is stopped."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_results,
    at,
    append_raw_file,
    failing_write,
    read_raw_rows,
    rows,
    run_sql,
)
from tillmark.operators.frames import create_local_df
from tillmark.sources.conform import SchemaError
from tillmark.statements import render_statement
from tillmark.storage.tables import StoredTable
from tillmark.streaming.aggregates import stream_latest_health, stream_support_mart
from tillmark.streaming.chargeback_matching import stream_chargeback_matching
from tillmark.streaming.decline_bursts import stream_decline_bursts
from tillmark.streaming.ledger import Ledger
from tillmark.streaming.processor_hourly import stream_processor_hourly
from tillmark.streaming.runner import Pace
from tillmark.streaming.stuck_payments import stream_stuck_payments

# Each job with the feeds that it reads and the tables that it writes, in the order in which it writes them.
STREAMS = {
    stream_processor_hourly: (
        ["card_transactions"],
        ["processor_hourly", "sale_id_ledger"],
    ),
    stream_latest_health: (["customer_health_scores"], ["latest_health"]),
    stream_support_mart: (
        ["support_tickets"],
        ["live_support_tickets_by_feature_week"],
    ),
    stream_chargeback_matching: (
        ["card_transactions", "chargebacks"],
        ["card_ledger", "chargeback_matches"],
    ),
    stream_decline_bursts: (
        ["card_transactions"],
        ["decline_ledger", "decline_bursts"],
    ),
    stream_stuck_payments: (["payments"], ["payments_under_way", "stuck_payments"]),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_shuffled_deliveries_into_partition_folders_and_a_stop_after_each_write(
    spark, awkward, tmp_path, target, job
):
    feeds, written = STREAMS[job]
    shuffled = {feed: read_raw_rows(awkward, feed) for feed in feeds}
    for records in shuffled.values():
        random.Random(1).shuffle(records)

    def deliver_part(part):
        day = f"load_date=2026-06-2{part}"
        return [
            append_raw_file(tmp_path / "source", feed, records[part::3], day)
            for feed, records in shuffled.items()
        ][0]

    source = deliver_part(0)
    assert_same_results(
        job(spark, source, target), run_sql(render_statement(job.__name__), source)
    )
    deliver_part(1)
    for table in written:
        with failing_write(table, after_commit=True):
            job(spark, source, target)
    deliver_part(2)
    assert_same_results(
        job(spark, source, target), run_sql(render_statement(job.__name__), awkward)
    )


@parametrize_streams
def test_a_feed_without_files_gives_an_empty_table(spark, tmp_path, job):
    for feed in STREAMS[job][0]:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


def test_a_ledger_takes_each_batch_once_and_merges_small_folders(spark, target):
    batches = [
        create_local_df(spark, [(id_, date(2026, 1, 1))], "id int, month date")
        for id_ in range(8)
    ]
    ledger = Ledger(batches[0], target, "id", merge_after=3)
    for batch_id, batch in enumerate(batches):
        assert (
            rows(ledger.add(batch, batch_id))
            == rows(ledger.add(batch, batch_id))
            == rows(batch)
        )
    assert rows(ledger.read([date(2026, 1, 1)]), "id") == [(id_,) for id_ in range(8)]
    assert len(ledger.table.folders()) == 4


def declines(*minutes):
    """Declines of one merchant, at minutes counted from an hour before a month ends."""
    times = {
        minute: at("2026-01-31 23:00") + timedelta(minutes=minute) for minute in minutes
    }
    decline = {
        "organization_id": 1,
        "transaction_type": "sale",
        "outcome": "declined",
        "amount_usd": 0.1,
    }
    return [
        decline | {"id": m, "created_at": str(time), "card_last4": str(m % 2)}
        for m, time in times.items()
    ]


def test_late_declines_join_bursts_across_a_month_end(spark, tmp_path, target):
    def after(*minutes):
        source = append_raw_file(
            tmp_path / "source", "card_transactions", declines(*minutes)
        )
        return rows(
            stream_decline_bursts(spark, source, target),
            "started_at",
            "decline_count",
            "attempted_usd",
        )

    first = at("2026-01-31 23:00")
    second = at("2026-02-01 00:31")
    assert after(*range(0, 82, 9), *range(91, 200, 9), 209, 218) == [
        (first, 10, 1.0),
        (second, 13, 1.3),
    ]
    assert after(86, 81) == [(first, 24, 2.4)]
    assert after(204) == [(first, 27, 2.7)]


def test_a_late_decline_completes_a_burst_of_rows_too_few_to_be_stored(spark, tmp_path):
    append_raw_file(tmp_path, "card_transactions", declines(30, 39, 48, 57))
    source = append_raw_file(tmp_path, "card_transactions", declines(66))
    bursts = stream_decline_bursts(spark, source, pace=Pace(files_per_batch=1))
    assert rows(bursts, "decline_count", "distinct_cards") == [(5, 2)]


def test_a_payment_gets_stuck_as_the_clock_advances_and_an_old_version_cannot_reopen_it(
    spark, tmp_path, target
):
    def after(id_, status, loaded):
        version = {
            "id": id_,
            "status": status,
            "initiated_at": at("2026-01-01"),
            "loaded_at": at(loaded),
        }
        source = append_raw_file(tmp_path / "source", "payments", [version])
        return rows(
            stream_stuck_payments(spark, source, target), "payment_id", "hours_open"
        )

    assert after(1, "processing", "2026-01-06 00:00") == []
    assert after(2, "completed", "2026-01-06 00:01") == [(1, 120)]
    assert after(1, "completed", "2026-01-07 00:00") == []
    assert after(1, "initiated", "2026-01-02 00:00") == []


def test_with_an_interval_a_stream_keeps_taking_new_files_and_folders(
    spark, tmp_path, target
):
    source = str(tmp_path / "source")
    (tmp_path / "source" / "customer_health_scores.parquet").mkdir(parents=True)
    table = StoredTable(spark, f"{target}/latest_health")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_latest_health, spark, source, target, Pace(interval="1 second")
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for id_ in (1, 2):
                score = {"id": id_, "organization_id": 1}
                append_raw_file(
                    tmp_path / "source", "customer_health_scores", [score], f"day={id_}"
                )
                query.processAllAvailable()
            assert rows(table.read(), "health_score_id", "snapshots_seen") == [(2, 2)]
        finally:
            query.stop()
    assert job.result().count() == 1


def test_a_stream_holds_its_files_against_the_declared_schema(spark, tables, tmp_path):
    folder = tables(customer_health_scores=[{"organization_id": 1}])
    scores = spark.read.parquet(f"{folder}/customer_health_scores.parquet")
    typed = scores.withColumn("score_date", F.lit(date(2026, 1, 1)))
    typed.write.parquet(f"{tmp_path}/typed/customer_health_scores.parquet")
    assert rows(stream_latest_health(spark, f"{tmp_path}/typed"), "score_date") == [
        (date(2026, 1, 1),)
    ]

    scores.drop("health_band").write.parquet(
        f"{tmp_path}/broken/customer_health_scores.parquet"
    )
    with pytest.raises(SchemaError, match="health_band"):
        stream_latest_health(spark, f"{tmp_path}/broken")


def test_a_stream_leaves_the_session_settings_alone(spark, empty):
    before = spark.conf.getAll
    stream_latest_health(spark, empty)
    assert spark.conf.getAll == before
