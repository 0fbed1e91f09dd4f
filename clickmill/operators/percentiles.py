"""Exact percentiles that avoid collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.joins import union_all
from clickmill.operators.ordering import with_running_totals
from clickmill.sources.folders import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named nearest-rank percentiles and the ``row_count`` of non-null values per key.

    Ranks are a running total of the counts of distinct values. The same pass propagates each group's size
    from a null-valued sentinel row that sorts first, which avoids a skewed join on hot keys.
    """
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked_df = with_running_totals(
        union_all([value_counts, group_sizes]),
        keys,
        [value_col],
        sums={"rank": F.col("count")},
        minima={"row_count": F.col("size")},
    )

    def build_percentile_expr(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("rank") * 100 >= F.col("row_count") * percent, F.col(value_col)
            )
        )

    percentile_exprs = (
        build_percentile_expr(percent).alias(name)
        for name, percent in percentiles.items()
    )
    return ranked_df.groupBy(*keys, "row_count").agg(*percentile_exprs)
