"""Test generic operators against brute-force results on skewed data (one key holds at least a third of the rows)."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE
from clickmill.operators import joins
from clickmill.operators.graphs import connected_components, trace_roots
from clickmill.operators.ordering import (
    MIN_RANGE_ROWS_SETTING,
    with_rank,
    with_running_totals,
    top_k,
)
from clickmill.operators.percentiles import exact_percentiles
from clickmill.operators.timelines import prune_hours_for_top_k, with_trailing_counts
from tests.builders import at, frame
from tests.support import get_physical_plan, collect_sorted_tuples

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_max_task_row_fraction(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        partition_id
        for partition_id, *_ in collect_sorted_tuples(
            df.select(F.spark_partition_id(), "*")
        )
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("piece_rows", [1, 25, 10_000])
def test_running_totals_are_independent_of_range_boundaries(
    spark, configure, piece_rows
):
    configure(
        {MIN_RANGE_ROWS_SETTING: str(piece_rows), "spark.sql.shuffle.partitions": "100"}
    )
    rng = Random(2)
    keys = ["hot"] * 6 + [None, None, "", '"\\', "\U0001f600", "ｚ"]
    rows = [
        (
            rng.choice(keys),
            at(microseconds=rng.randrange(5)),
            row_id,
            rng.choice([None, -3, 1, 8]),
        )
        for row_id in range(400)
    ]
    source_df = frame(spark, rows, "key string, ts timestamp, id int, value int")
    result_df = with_running_totals(
        source_df,
        ["key"],
        ["ts", "id"],
        {"total": F.col("value")},
        {"low": F.col("value")},
    )

    expected = []
    for key, ts, row_id, _ in rows:
        window_values = [
            row[3]
            for row in rows
            if row[0] == key and row[1:3] <= (ts, row_id) and row[3] is not None
        ]
        expected.append((row_id, sum(window_values), min(window_values, default=None)))
    assert collect_sorted_tuples(result_df.select("id", "total", "low")) == expected


def test_running_totals_distribute_hot_key_with_identical_timestamps(spark, configure):
    configure({**FORCE_SHUFFLE_CONF, MIN_RANGE_ROWS_SETTING: "50"})
    skewed_df = spark.range(10_000).withColumns(
        {"key": F.lit("hot"), "ts": F.lit(at())}
    )
    assert (
        get_max_task_row_fraction(
            with_running_totals(skewed_df, ["key"], ["ts", "id"], {"number": F.lit(1)})
        )
        < 0.25
    )


def test_trailing_counts_exclude_window_lower_bound(spark):
    rows = [
        (1, at(seconds=second), row_id)
        for row_id, second in enumerate([0, 0, 299.999, 300])
    ]
    counts_df = with_trailing_counts(
        frame(spark, rows, "site int, ts timestamp, id int"),
        "site",
        "ts",
        "id",
        5 * MINUTE,
    )
    assert collect_sorted_tuples(counts_df.select("id", "event_count")) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 2),
    ]


def test_top_k_matches_prefix_of_full_ranking(spark, configure):
    configure({MIN_RANGE_ROWS_SETTING: "10"})
    rows = [(f"n{i}", i % 7) for i in range(200)]
    source_df = frame(spark, rows, "name string, score int")
    expected = [
        (rank, *row)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[1], row[0])), 1)
    ]
    assert collect_sorted_tuples(with_rank(source_df, "score", ["name"])) == expected
    assert collect_sorted_tuples(top_k(source_df, 9, "score", ["name"])) == expected[:9]


@pytest.mark.parametrize(("k", "kept"), [(1, 3), (3, 3), (4, 6), (99, 12)])
def test_prune_hours_for_top_k_keeps_whole_hours(spark, k, kept):
    events_df = frame(
        spark, [(at(minutes=20 * step),) for step in range(12)], "ts timestamp"
    )
    assert prune_hours_for_top_k(events_df, k).count() == kept


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_plain_join_and_distributes_hot_key(
    spark, configure, how
):
    configure(FORCE_SHUFFLE_CONF)
    facts_df = spark.range(6000).selectExpr(
        "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS detail")
    joined_df = joins.salted_lookup_join(facts_df, lookup_df, "key", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(lookup_df, "key", how)
    )
    assert get_max_task_row_fraction(joined_df) < 0.25


@pytest.mark.parametrize("at_most", [4, joins.MAX_BROADCAST_KEYS + 1])
def test_anti_and_semi_joins_broadcast_only_small_batches(spark, configure, at_most):
    configure(FORCE_SHUFFLE_CONF)
    stored_df = spark.range(5).toDF("key")
    batch_df = frame(spark, [(4, 1), (9, 3), (9, 2), (8, 4)], "key bigint, arrival int")
    new_df = joins.anti_join_stored(
        batch_df, stored_df, ["key"], at_most, first_by=["arrival"]
    )
    assert collect_sorted_tuples(new_df) == [(8, 4), (9, 2)]
    assert collect_sorted_tuples(
        joins.semi_join_stored(stored_df, batch_df, ["key"], at_most)
    ) == [(4,)]
    assert ("Broadcast" in get_physical_plan(new_df)) == (at_most == 4)


def test_percentiles_are_exact(spark, configure):
    configure({MIN_RANGE_ROWS_SETTING: "10"})
    rng = Random(3)
    groups = {
        "one": [5],
        "equal": [7] * 40,
        "mixed": [rng.randrange(-300, 300) for _ in range(999)],
    }
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x bigint",
    )
    percentiles = {"low": 1, "median": 50, "tail": 95, "high": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(pct * len(values) / 100) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]
    assert (
        collect_sorted_tuples(exact_percentiles(df, ["key"], "x", percentiles))
        == expected
    )


def test_connected_components_handles_long_chains_stars_and_random_graphs(spark):
    rng = Random(4)
    shuffled = rng.sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(2999, leaf) for leaf in range(2000, 2300)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]

    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(frame(spark, edges, "node int, neighbour int"))
        )
        == expected
    )


def test_trace_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 258)} | {
        node: 200 for node in range(300, 500)
    }
    parents |= {600: 601, 601: 600, 602: 601, 700: 701, 701: 702, 702: 700}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = trace_roots(frame(spark, parents.items(), "node int, parent int"))
    assert collect_sorted_tuples(roots_df) == [
        (node, parent, *find_root_and_depth(node))
        for node, parent in sorted(parents.items())
    ]
