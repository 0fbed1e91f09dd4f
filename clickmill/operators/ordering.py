"""Running totals and ranks that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickmill.functions.json_text import LOSSLESS_JSON_OPTIONS
from clickmill.functions.numbers import null_to_zero

# Spark config key for the minimum average number of rows per range partition.
MIN_RANGE_ROWS_SETTING = "spark.clickmill.minPieceRows"
DEFAULT_MIN_RANGE_ROWS = 20_000

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 100_000


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Return sorted, JSON-encoded bounds that split the rows into balanced ranges, at most one per shuffle partition.

    As in Spark's range partitioning, the bounds come from a size-limited random sample. They affect
    only how work is distributed, never the result.
    """
    conf = df.sparkSession.conf
    row_count = df.count()
    num_ranges = min(
        row_count // int(conf.get(MIN_RANGE_ROWS_SETTING, str(DEFAULT_MIN_RANGE_ROWS))),
        int(conf.get("spark.sql.shuffle.partitions")),
    )
    if num_ranges < 2:
        return []
    fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, row_count) / row_count
    sample_df = (
        df.select("_position")
        .sample(fraction, seed=1)
        .orderBy("_position")
        .limit(2 * _MAX_SAMPLES)
    )
    sort_keys = [
        sort_key
        for (sort_key,) in sample_df.select(
            F.to_json("_position", LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]
    return [sort_keys[len(sort_keys) * i // num_ranges] for i in range(1, num_ranges)]


def _parse_range_bounds(df: DataFrame, bounds: Sequence[str]) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(bounds)}]"),
        ArrayType(df.schema["_position"].dataType),
        LOSSLESS_JSON_OPTIONS,
    )


def _with_range_id(df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add the range ID ``_piece`` (the number of bounds at or before each row) by binary search, one bit per step."""
    range_id = F.col("_piece")
    df = df.withColumn("_piece", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = _parse_range_bounds(df, bounds[2**bit - 1 :: 2 ** (bit + 1)])
        in_upper_half = F.get(midpoints, range_id) <= F.col("_position")
        df = df.withColumn(
            "_piece", 2 * range_id + F.when(in_upper_half, 1).otherwise(0)
        )
    return df


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and minima per key, including the current row. Empty sums are 0.

    A plain window would send all rows of a key to one task. Instead, rows are range-partitioned and aggregated
    in parallel, then combined with prefix totals from the key's earlier ranges. Only keys that contain a range
    bound need prefix totals, so there are at most two such rows per bound, few enough to broadcast.

    ``order_by`` is ascending and should be unique within each key. ``df`` is read several times, so
    materialize it first if it is expensive to compute.
    """
    minima = minima or {}
    aggregations = [(name, F.sum, null_to_zero(value)) for name, value in sums.items()]
    aggregations += [(name, F.min, value) for name, value in minima.items()]
    output_cols = [*df.columns, *sums, *minima]

    # Match the type of the bounds, whose fields are all nullable, to avoid a cast in every comparison.
    sort_key_type = df.select(*keys, *order_by).schema.toNullable()
    keyed_df = df.withColumn(
        "_position", F.struct(*keys, *order_by).cast(sort_key_type)
    )
    bounds = _sample_range_bounds(keyed_df)
    ranged_df = _with_range_id(keyed_df, bounds).drop("_position")
    running_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = {
        name: agg_fn(value).over(running_window) for name, agg_fn, value in aggregations
    }
    if not bounds:
        return ranged_df.withColumns(local_totals).select(output_cols)

    # A struct makes the join null-safe, and the constant field keeps it non-empty when there are no keys.
    join_key = F.struct(F.lit(0).alias("_any"), *keys).alias("_key")
    boundary_keys = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.inline(_parse_range_bounds(keyed_df, bounds)))
        .select(join_key)
    )
    prefix_window = (
        Window.partitionBy("_key")
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        ranged_df.select("*", join_key)
        .join(F.broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_key", "_piece")
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in aggregations))
        .select(
            "_key",
            "_piece",
            *(
                agg_fn(name).over(prefix_window).alias(f"_{name}")
                for name, agg_fn, _ in aggregations
            ),
        )
    )
    return (
        ranged_df.repartitionById(len(bounds) + 1, "_piece")
        .withColumns(local_totals)
        .select("*", join_key)
        .join(F.broadcast(prefix_totals), ["_key", "_piece"], "left")
        .withColumns({name: F.col(name) + null_to_zero(f"_{name}") for name in sums})
        .withColumns({name: F.least(name, f"_{name}") for name in minima})
        .select(output_cols)
    )


def with_rank(df: DataFrame, metric_col: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Prepend a 1-based ``rank`` column, ordering by ``metric_col`` descending and then ``tiebreakers`` ascending.

    Nothing is materialized, so the result reflects changes to its sources like any other view.
    """
    keyed_df = df.withColumn("_descending", -F.col(metric_col))
    ranked_df = with_running_totals(
        keyed_df, [], ["_descending", *tiebreakers], {"rank": F.lit(1)}
    )
    return ranked_df.select(F.col("rank").cast("int"), *df.columns).orderBy("rank")


def top_k(
    df: DataFrame, k: int, metric_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows, ranked as in :func:`with_rank`. Each task emits only its local top ``k``."""
    order_by = [F.desc(metric_col), *tiebreakers]
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )
