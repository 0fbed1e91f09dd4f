"""Build a line-level suffix array and longest common prefix (LCP) array using only DataFrame operations.

Blank lines are ignored. A line that occurs once cannot be part of a repeated sequence, so unique lines split the
documents into runs of repeated lines (the ``stretch`` column), and each suffix extends to the end of its run.
To limit skew, rows that share a value are counted before any shuffle, joins are salted, and windows are
partitioned by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.runtime import Scratch
from clickmill.operators.joins import salted_lookup_join
from clickmill.operators.ordering import with_running_totals

# Start position of a suffix. ``pos`` is the 1-based index among the document's non-blank lines.
POSITION_COLUMNS = [*corpus.KEY_COLUMNS, "pos"]

_PAIR_COLUMNS = ["head", "tail"]


def _document_window() -> Window:
    return Window.partitionBy(*corpus.KEY_COLUMNS).orderBy("pos")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's position, original ``line_no`` and 128-bit hash as the initial ``(head, tail)``."""
    lines = docs.select(*corpus.key(), corpus.text()).select(
        *corpus.KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    hashed = lines.filter(F.btrim("line", F.lit(" \t\r")) != "").selectExpr(
        *corpus.KEY_COLUMNS,
        "line_no",
        "xxhash64(line) AS head",
        "xxhash64(1, line) AS tail",
    )
    deduplicated = hashed.repartition(*corpus.KEY_COLUMNS).dropDuplicates(
        [*corpus.KEY_COLUMNS, "line_no"]
    )
    return deduplicated.withColumn(
        "pos",
        F.row_number().over(Window.partitionBy(*corpus.KEY_COLUMNS).orderBy("line_no")),
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign each distinct pair an order-preserving rank in the ``name`` column.

    A retried task sorts the same range partition, so it assigns the same ranks.
    """
    return pairs.orderBy(*_PAIR_COLUMNS).withColumn(
        "name", F.monotonically_increasing_id()
    )


def _pair_prefix_ranks(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Pair the ranks of each suffix's first and next ``prefix_length`` lines, using -1 past the end of the suffix."""
    tail = F.when(
        F.col("remaining") > prefix_length,
        F.lead("name", prefix_length).over(_document_window()),
    ).otherwise(-1)
    ranks = F.array_append("names", F.col("name")).alias("names")
    return suffixes.select(
        *POSITION_COLUMNS,
        "line_no",
        "remaining",
        ranks,
        F.col("name").alias("head"),
        tail.alias("tail"),
    )


def _build_initial_suffixes(
    docs: DataFrame, min_lines: int, scratch: Scratch
) -> DataFrame:
    """Return the suffixes of all runs of at least ``min_lines`` repeated lines, ranked by their first line's id."""
    lines = scratch.store(_hash_lines(docs))
    line_ids = scratch.store(
        _rank_pairs(
            lines.groupBy(*_PAIR_COLUMNS).count().filter("count > 1").drop("count")
        )
    )
    repeated = salted_lookup_join(lines, line_ids, _PAIR_COLUMNS).withColumn(
        "stretch", F.col("pos") - F.row_number().over(_document_window())
    )
    run_window = Window.partitionBy(*corpus.KEY_COLUMNS, "stretch")
    with_run_lengths = repeated.withColumns(
        {
            "size": F.count("*").over(run_window),
            "remaining": F.max("pos").over(run_window) - F.col("pos") + 1,
            "names": F.array().cast("array<long>"),
        }
    )
    suffixes = scratch.store(
        _pair_prefix_ranks(with_run_lengths.filter(F.col("size") >= min_lines), 1)
    )
    scratch.drop(lines, line_ids)
    return suffixes


def _rank_by_prefix_doubling(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply prefix doubling until ``head`` orders the suffixes. ``names[k]`` is the rank of the first 2**k lines.

    Stops when no tied suffix extends past the ranked prefix, or when an iteration adds no distinct ranks.
    """
    prefix_length, previous_rank_count = 1, None
    while True:
        tied_length = F.expr("IF(count(*) > 1, max(remaining), 0) AS tied_length")
        ranks = scratch.store(
            _rank_pairs(suffixes.groupBy(*_PAIR_COLUMNS).agg(tied_length))
        )
        rank_count, max_tied_length = ranks.selectExpr(
            "count(*)", "coalesce(max(tied_length), 0)"
        ).first()
        if rank_count == previous_rank_count:
            return suffixes
        prefix_length = 2 * prefix_length
        previous_rank_count = rank_count
        previous_suffixes = suffixes
        suffixes = scratch.store(
            _pair_prefix_ranks(
                salted_lookup_join(previous_suffixes, ranks, _PAIR_COLUMNS),
                prefix_length,
            )
        )
        scratch.drop(previous_suffixes, ranks)
        if max_tied_length <= prefix_length:
            return suffixes


def _with_previous_suffix(sorted_suffixes: DataFrame) -> DataFrame:
    """Add the preceding suffix as ``other``, with lower and upper LCP bounds derived from the prefix ranks.

    A pair is ``implied`` (its LCP is reducible) if it equals the pair one line earlier in both documents with
    that first line removed.
    """
    predecessors = sorted_suffixes.select(
        F.expr("place + 1 AS place"),
        F.struct(*POSITION_COLUMNS, "remaining", "names").alias("other"),
    )
    matching_levels_sql = "coalesce(array_size(filter(zip_with(names, other.names, (a, b) -> a = b), same -> same)), 0)"
    with_bounds = (
        sorted_suffixes.join(predecessors, "place", "left")
        .withColumn("levels", F.expr(matching_levels_sql))
        .selectExpr(
            *POSITION_COLUMNS,
            "line_no",
            "place",
            "names[0] AS line_id",
            "struct(other.doc, other.tag, other.pos) AS other",
            "CASE levels WHEN 0 THEN 0 WHEN size(names) THEN remaining ELSE shiftleft(1, levels - 1) END AS at_least",
            "IF(levels = size(names), remaining, least(shiftleft(1, levels) - 1, remaining, other.remaining)) AS at_most",
        )
    )
    alignment = F.expr("struct(other.doc, other.tag, other.pos - pos AS shift)")
    previous_alignment = F.lag(F.when(F.col("at_least") > 1, alignment)).over(
        _document_window()
    )
    return with_bounds.withColumn("implied", previous_alignment.eqNullSafe(alignment))


def _with_lcp(pairs: DataFrame) -> DataFrame:
    """Add ``lcp``, comparing lines between the bounds only for irreducible pairs (O(n log n) comparisons)."""
    probes = pairs.filter("NOT implied AND at_least < at_most").selectExpr(
        *POSITION_COLUMNS, "other", "explode(sequence(at_least, at_most - 1)) AS depth"
    )
    probe_positions = probes.selectExpr(
        "struct(doc, tag, pos) AS suffix",
        "depth",
        "stack(2, doc, tag, pos + depth, other.doc, other.tag, other.pos + depth) AS (doc, tag, pos)",
    )
    mismatches = (
        probe_positions.join(
            pairs.select(*POSITION_COLUMNS, "line_id"), POSITION_COLUMNS
        )
        .repartition("suffix")
        .groupBy("suffix", "depth")
        .agg(F.expr("min(line_id) != max(line_id) AS differs"))
        .filter("differs")
        .groupBy("suffix")
        .agg(F.min("depth").alias("mismatch"))
        .select("suffix.*", "mismatch")
    )
    match_end = F.last(
        F.expr("IF(implied, NULL, pos + coalesce(mismatch, at_most))"), ignorenulls=True
    )
    lcp = match_end.over(_document_window()) - F.col("pos")
    return pairs.join(mismatches, POSITION_COLUMNS, "left").select(
        "place", *POSITION_COLUMNS, "line_no", "line_id", lcp.alias("lcp")
    )


def line_suffix_array(docs: DataFrame, min_lines: int, scratch: Scratch) -> DataFrame:
    """Build the suffix array for all runs of at least ``min_lines`` repeated lines.

    Returns ``(place, doc, tag, pos, line_no, line_id, lcp)``. ``place`` is the 1-based index of the suffix when
    sorted by line ids, with ties broken by position. ``lcp`` is the number of leading lines shared with the
    preceding suffix. The result is only valid for the lifetime of ``scratch``.
    """
    suffixes = _rank_by_prefix_doubling(
        _build_initial_suffixes(docs, min_lines, scratch), scratch
    )
    sorted_suffixes = scratch.store(
        with_running_totals(
            suffixes.drop("tail"), [], ["head", *POSITION_COLUMNS], {"place": F.lit(1)}
        )
    )
    pairs = scratch.store(_with_previous_suffix(sorted_suffixes))
    scratch.drop(suffixes, sorted_suffixes)
    return scratch.store(_with_lcp(pairs))
