"""Joins, unions and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with at least HOT_KEY_FRACTION of the rows are salted across NUM_SALT_BUCKETS buckets.
HOT_KEY_FRACTION = 0.01
NUM_SALT_BUCKETS = 128

# Broadcast up to this many keys (tens of megabytes) to avoid a shuffle.
MAX_BROADCAST_KEYS = 500_000


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt in ``[0, NUM_SALT_BUCKETS)``, so retried tasks assign the same value."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALT_BUCKETS)).cast("int")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for the hot keys in ``df`` (at most ``1 / HOT_KEY_FRACTION``) using a top-k sketch."""
    # Use hashes because raw keys may contain personal data and would appear in the query plan.
    hash_expr = f"xxhash64({', '.join(keys)})"
    max_keys = round(1 / HOT_KEY_FRACTION)
    row_count, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({hash_expr}, {max_keys}, {20 * max_keys})"
    ).first()
    hot_keys = [
        str(key)
        for key, count in top_keys
        if count >= max(HOT_KEY_FRACTION * row_count, NUM_SALT_BUCKETS)
    ]
    return (
        F.expr(f"{hash_expr} IN ({', '.join(hot_keys)})") if hot_keys else F.lit(False)
    )


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one inner, left or semi join from ``fact_df`` to ``lookup_df``.

    Hot keys are detected in one pass over the join key. Their fact rows are salted and their lookup rows
    are replicated to every salt bucket. Other keys are not salted.
    """
    keys = [key] if isinstance(key, str) else list(key)
    is_hot = _is_hot_key(fact_df, keys)
    salted_df = fact_df.withColumn(
        "_salt", F.when(is_hot, salt(*fact_df.columns)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per ``key``, salting to avoid sending a whole group to one task."""
    salted_df = df.withColumn("_salt", salt(value_col))
    minima = (
        salted_df.groupBy(key, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key)))
    )
    return salted_df.join(minima, [key, "_salt"]).drop("_salt")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark also applies the limit before the shuffle, so duplicates are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _keys_to_probe(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    return (
        F.broadcast(df.select(*keys))
        if max_rows <= MAX_BROADCAST_KEYS
        else df.select(*keys).distinct()
    )


def semi_join_stored(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Return rows of ``stored_df`` whose key is in ``batch_df``. ``max_rows`` is a known upper bound on the batch size.

    The keys of a small batch are broadcast so the large table is scanned without a shuffle.
    """
    return stored_df.join(
        _keys_to_probe(batch_df, keys, max_rows), list(keys), "left_semi"
    )


def anti_join_stored(
    batch_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Return rows of ``batch_df`` whose key is not in ``stored_df``, which must have unique keys.

    ``max_rows`` is a known upper bound on the batch size. If ``first_by`` is given, the batch is
    deduplicated by keeping the first row per key in that order.
    """
    if max_rows <= MAX_BROADCAST_KEYS:
        stored_df = _keys_to_probe(
            semi_join_stored(stored_df, batch_df, keys, max_rows), keys, max_rows
        )
    candidates = first_per_key(batch_df, keys, first_by) if first_by else batch_df
    return candidates.join(stored_df, list(keys), "left_anti")


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, inserting new keys and overwriting ``update_cols`` for matched keys.

    Both DataFrames must have the same columns and one row per key. Key matching is null-safe.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("_key"), F.struct(*target_df.columns).alias(alias)
        )

    def build_merge_expr(column: str) -> str:
        preferred, fallback = (
            ("new", "old") if column in update_cols else ("old", "new")
        )
        return f"IF({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    joined_df = to_keyed_struct(target_df, "old").join(
        to_keyed_struct(source_df, "new"), "_key", "full"
    )
    return joined_df.selectExpr(*map(build_merge_expr, target_df.columns))
