"""Tests for the generic operators against brute-force references, with groups spanning many partitions."""

import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import executed_plan, collect_as_dict, rows
from tillmark.operators.frames import create_local_df
from tillmark.operators.graph import (
    connected_components,
    find_nearest_origins,
    find_roots,
)
from tillmark.operators.histories import with_history_features
from tillmark.operators.intervals import build_precedence_timeline, point_in_time_join
from tillmark.operators.joins import (
    join_lookup,
    join_lookup_salted,
    with_group_aggregates,
)
from tillmark.operators.markov import compute_expected_visits
from tillmark.operators.medians import counts_and_median
from tillmark.operators.ordered import (
    max_aggregate,
    row_count,
    with_running_aggregates,
    total,
)
from tillmark.operators.picks import deduplicate, latest_per_key, latest_version
from tillmark.operators.series import min_subquery, fill_gaps
from tillmark.session import spark_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_key(rng):
    return rng.choices([0, None, rng.randint(1, 40)], [5, 2, 3])[0]


def test_latest_per_key_ranks_nulls_lowest_and_returns_entire_row(spark):
    data = [
        (1, None, 9, "undated"),
        (1, 5, 1, "tied"),
        (1, 5, 2, None),
        (2, None, 3, "a"),
        (2, None, 4, "b"),
    ]
    df = create_local_df(spark, data, "key int, time int, id int, note string")
    assert rows(latest_per_key(df, ["key"], ["time", "id"])) == [
        (1, 5, 2, None),
        (2, None, 4, "b"),
    ]


def test_latest_version_preserves_null_values(spark):
    df = create_local_df(
        spark,
        [(1, 1, 5.0), (1, 2, None), (1, 2, None)],
        "id int, version int, amount double",
    )
    assert rows(latest_version(df, "id", "version")) == [(1, 2, None)]


def test_deduplicate_does_not_sort(spark):
    df = create_local_df(
        spark,
        [(1, "a", 1.0)] * 3 + [(2, None, None)],
        "id int, note string, amount double",
    )
    deduplicated_df = deduplicate(df, "id")
    assert rows(deduplicated_df) == [(1, "a", 1.0), (2, None, None)]
    assert "Sort" not in executed_plan(deduplicated_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_accumulate_across_partitions(spark, keys):
    rng = random.Random(2)
    data = [
        (skewed_key(rng), rng.randint(0, 9), id_, rng.choice([None, -3, 1, 20]))
        for id_ in range(1500)
    ]
    result = with_running_aggregates(
        create_local_df(spark, data, "key int, time int, id int, amount int"),
        keys,
        [F.desc("time"), "id"],
        before={
            "rank": row_count(),
            "earlier": total(F.col("amount")),
            "highest": max_aggregate(F.col("id")),
        },
        overall={"whole": total(F.col("amount"))},
    )

    groups = defaultdict(list)
    for row in sorted(data, key=lambda row: (-row[1], row[2])):
        groups[row[0] if keys else None].append(row)
    expected = []
    for group_rows in groups.values():
        ids, amounts = [row[2] for row in group_rows], [
            row[3] or 0 for row in group_rows
        ]
        expected += [
            (id_, i, sum(amounts[:i]), max(ids[:i], default=None), sum(amounts))
            for i, id_ in enumerate(ids)
        ]
    assert rows(result, "id", "rank", "earlier", "highest", "whole") == sorted(expected)


def test_median_is_exact(spark):
    rng = random.Random(3)
    data = [
        (skewed_key(rng), rng.choice([None, 1.0, rng.uniform(-9, 9)]))
        for _ in range(1200)
    ] + [(99, None)]
    df = create_local_df(spark, data, "key int, x double")
    result = counts_and_median(
        df, ["key"], {"negative": F.col("x") < 0}, F.col("x"), "median"
    )

    values = {
        key: [x for row_key, x in data if row_key == key and x is not None]
        for key, _ in data
    }
    assert collect_as_dict(result, "key", "median") == {
        key: statistics.median(xs) if xs else None for key, xs in values.items()
    }
    assert collect_as_dict(result, "key", "negative") == {
        key: sum(x < 0 for x in xs) for key, xs in values.items()
    }


def test_point_in_time_join_selects_highest_precedence_active_period(spark):
    rng = random.Random(4)
    periods = []
    for id_ in range(400):
        start = rng.randint(0, 300)
        end = rng.choices(
            [None, start + rng.randint(-2, 6), start + rng.randint(0, 200)], [1, 30, 4]
        )[0]
        periods.append(
            (
                rng.choice([0, 0, rng.randint(1, 30)]),
                rng.choices([start, None], [20, 1])[0],
                end,
                id_,
            )
        )
    events = [(skewed_key(rng), rng.randint(-5, 520), id_) for id_ in range(1500)]

    # Times are day offsets that extend past both ends of the expected date range passed to the join.
    timestamps = {
        name: F.date_add(F.lit(date(2025, 1, 1)), name).cast("timestamp_ntz")
        for name in ("start", "end", "time")
    }
    offsets_df = create_local_df(spark, periods, "key int, start int, end int, id int")
    periods_df = offsets_df.withColumns(
        {name: timestamps[name] for name in ("start", "end")}
    )
    timeline = build_precedence_timeline(
        periods_df, "key", "start", "end", F.struct("start", "id")
    )
    result = point_in_time_join(
        create_local_df(spark, events, "key int, time int, event int").withColumn(
            "time", timestamps["time"]
        ),
        timeline.selectExpr("key", "since", "until", "claim.id AS winner"),
        "key",
        "time",
        (date(2025, 3, 1), date(2025, 9, 15)),
    )

    def find_expected_period_id(key, time):
        candidates = [
            period for period in periods if period[0] == key and period[1] is not None
        ]
        active = [
            (start, id_)
            for _, start, end, id_ in candidates
            if start <= time and (end is None or end > time)
        ]
        return max(active, default=(None, None))[1]

    assert rows(result, "event", "winner") == [
        (event, find_expected_period_id(key, time)) for key, time, event in events
    ]


def test_fill_gaps_keeps_null_keys(spark):
    data = [("a", date(2025, 1, 1), 2), (None, date(2025, 1, 2), 5)]
    totals = create_local_df(spark, data, "key string, day date, n int")
    filled = fill_gaps(
        totals, ["key"], "day", min_subquery(totals, "day"), F.lit(date(2025, 1, 3))
    )
    assert [n for *_, n in rows(filled)] == [0, 5, 0, 2, 0, 0]
    assert fill_gaps(
        totals, ["key"], "day", min_subquery(totals, "day"), F.lit(date(2024, 1, 1))
    ).isEmpty()


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: 150 for node in range(1000, 1400)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001} | {
        node: node - 1 for node in range(2004, 2100)
    }
    parents |= {node: rng.randint(3000, 3300) for node in range(3000, 3280)}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        create_local_df(spark, parents.items(), "node bigint, parent bigint")
    )
    assert rows(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_connected_components_handles_shuffled_path_star_and_random_edges(spark):
    rng = random.Random(6)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(500, 800)],
        (5000, 5000),
    ]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components = connected_components(
        create_local_df(spark, edges + edges[:50], "a bigint, b bigint")
    )
    assert rows(components) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_find_nearest_origins_uses_shortest_path_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(7)
    memberships = [(rng.randint(0, 150), rng.randint(0, 90)) for _ in range(260)] + [
        (m, 500) for m in range(140, 400)
    ]
    origins = [3, 3, 17, 9000]

    expected = {origin: (0, origin) for origin in origins}
    for hops in range(1, 100):
        origins_by_group = defaultdict(list)
        for member, group in memberships:
            if member in expected and expected[member][0] == hops - 1:
                origins_by_group[group].append(expected[member][1])
        for member, group in memberships:
            if group in origins_by_group:
                candidate = (hops, min(origins_by_group[group]))
                expected[member] = min(expected.get(member, candidate), candidate)

    result = find_nearest_origins(
        create_local_df(spark, memberships, "m bigint, g bigint"),
        create_local_df(spark, zip(origins), "m bigint"),
    )
    assert rows(result) == sorted(
        (member, *nearest) for member, nearest in expected.items()
    )


def test_expected_visits_equal_sum_of_transition_matrix_powers(spark):
    transition_matrix = np.array([[0.9, 0.05, 0.0], [0.3, 0.0, 0.6], [0.0, 0.0, 0.0]])
    transitions = [
        (10 * int(i), 10 * int(j), float(transition_matrix[i, j]))
        for i, j in zip(*np.nonzero(transition_matrix))
    ]
    visits = compute_expected_visits(
        create_local_df(spark, [(20,), (0,), (10,)], "state bigint"),
        create_local_df(
            spark, transitions, "source bigint, target bigint, weight double"
        ),
    )
    actual = np.zeros((3, 3))
    for source, target, weight in visits.collect():
        actual[source // 10, target // 10] = weight
    assert actual == pytest.approx(
        sum(np.linalg.matrix_power(transition_matrix, n) for n in range(2000)),
        rel=1e-10,
    )


def test_join_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    events = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key", "hash(id) AS x"
    )
    means = events.groupBy("key").agg(F.avg("x").alias("mean"))
    above_mean_df = (
        join_lookup(events, means, ["key"])
        .groupBy("key")
        .agg(F.count_if(F.col("x") > F.col("mean")))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with spark_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(above_mean_df)


def test_group_aggregates_match_window_functions_and_salt_hot_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 9 THEN id ELSE id % 7 + 9 END"
    events = spark.range(6000).selectExpr(f"{key_expr} AS key", "id")
    result = with_group_aggregates(
        events, ["key"], ["id"], "size > 1", size=F.count("*"), least=F.min("id")
    )
    window = "OVER (PARTITION BY key)"
    windowed = events.selectExpr(
        "*", f"count(*) {window} AS size", f"min(id) {window} AS least"
    )
    assert rows(result) == rows(windowed.where("size > 1"))
    rows_per_partition = (
        result.select("key", F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(collect_as_dict(rows_per_partition, "task", "count").values()) < 1500


def test_history_features_match_brute_force_scan_of_prior_events(spark):
    rng = random.Random(1)
    choices = [
        [1, 1, 1, 2, 3, None],
        [*range(40), None],
        [*range(25), None],
        ["a", "a", "b", None],
    ]
    events = [(id_, *map(rng.choice, choices)) for id_ in range(400)]
    df = create_local_df(
        spark, events, "id int, key int, time int, payee int, rail string"
    )
    actual = with_history_features(
        df, "key", "time", "id", {"id_sum": total(F.col("id"))}, ["payee", "rail"]
    ).collect()
    actual.sort(key=lambda row: (row.time is None, row.time, row.id))
    assert len(actual) == len(events)
    for position, row in enumerate(actual):
        prior_events = [event for event in actual[:position] if event.key == row.key]
        assert row.id_sum == sum(event.id for event in prior_events)
        for column in (name for name in ("payee", "rail") if row[name] is not None):
            values = [
                event[column] for event in prior_events if event[column] is not None
            ]
            first_seen = next(
                (event.time for event in prior_events if event[column] == row[column]),
                None,
            )
            expected = [
                len(values),
                len(set(values)),
                values.count(row[column]),
                first_seen,
            ]
            assert [
                row[f"{column}_{suffix}"]
                for suffix in ("events", "values", "uses", "since")
            ] == expected


def test_salted_join_matches_unsalted_join(spark):
    events = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("nullif(id, 7) AS key", "string(id) AS name")
    subset_df = events.where("id % 2 = 0")
    salted_df = join_lookup_salted(
        subset_df, lookup_df, ["key"], ["id"], "left", among=events
    )
    assert rows(salted_df) == rows(join_lookup(subset_df, lookup_df, ["key"], "left"))
