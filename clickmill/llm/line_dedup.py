"""Deduplicate runs of lines, such as menus, footers and reposted articles, keeping the first occurrence.

All occurrences of a run are adjacent in the suffix array from :mod:`clickmill.llm.line_suffixes`. An interval in
which consecutive suffixes share at least ``min_lines`` lines therefore contains every occurrence of one run,
whose full length is the interval's minimum longest common prefix (LCP). No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.line_suffixes import POSITION_COLUMNS, line_suffix_array
from clickmill.llm.runtime import Scratch, store
from clickmill.operators.joins import salted_lookup_join
from clickmill.operators.ordering import with_running_totals

MIN_LINES = 1


def _with_duplicate_run_ends(
    suffixes: DataFrame, min_lines: int, scratch: Scratch
) -> DataFrame:
    """Add ``copy_end``, the end position of the run starting at each suffix if it also occurs earlier, else null."""
    # A single-line run cannot span blank lines, so intervals with LCP >= 2 determine which ones are inside a run.
    block_starts = {
        f"block_{depth}": F.col("lcp") < depth
        for depth in (min_lines, max(min_lines, 2))
    }
    start_flags = {
        block_col: is_start.cast("int") for block_col, is_start in block_starts.items()
    }
    blocks_df = scratch.store(with_running_totals(suffixes, [], ["place"], start_flags))
    copy_end = F.when(
        F.struct(*POSITION_COLUMNS) != F.col("original"), F.col("pos") + F.col("length")
    )

    marked_df = blocks_df.withColumn("copy_end", F.lit(None).cast("int"))
    for block_col, is_start in block_starts.items():
        runs = blocks_df.groupBy(block_col).agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("original"),
            F.min(F.when(~is_start, F.col("lcp"))).alias("length"),
        )
        marked_df = (
            salted_lookup_join(
                marked_df, runs.filter("length IS NOT NULL"), block_col, "left"
            )
            .withColumn("copy_end", F.greatest("copy_end", copy_end))
            .drop("original", "length")
        )
    return marked_df


def _find_duplicate_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return ``runs``, the sorted, disjoint line ranges to remove, for each document key that has duplicate lines."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with Scratch() as scratch:
        suffixes = line_suffix_array(docs, min_lines, scratch)
        doc_window = Window.partitionBy(*corpus.KEY_COLUMNS).orderBy("pos")
        previous_max_end = F.max("copy_end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return store(
            _with_duplicate_run_ends(suffixes, min_lines, scratch)
            .withColumn(
                "continues", F.coalesce(previous_max_end > F.col("pos"), F.lit(False))
            )
            .filter("continues OR copy_end IS NOT NULL")
            .withColumn("run", F.count_if(~F.col("continues")).over(doc_window))
            .groupBy(*corpus.KEY_COLUMNS, "run")
            .agg(
                F.expr(
                    "struct(min(line_no) AS start, max(line_no) + 1 AS stop) AS lines"
                )
            )
            .groupBy(*corpus.KEY_COLUMNS)
            .agg(F.sort_array(F.collect_list("lines")).alias("runs"))
        )


def _with_kept_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    runs = _find_duplicate_runs(docs, min_lines)
    candidates_df, unchanged_df = corpus.split_by_candidate_keys(
        corpus.to_keyed_rows(docs), runs
    )
    joined_df = candidates_df.join(runs, corpus.KEY_COLUMNS, "left").unionByName(
        unchanged_df, allowMissingColumns=True
    )
    kept_lines_sql = """flatten(zip_with(
        array_prepend(runs.stop, 0), array_append(runs.start, size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start)))"""
    lines = F.split(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "\n")
    return joined_df.withColumns(
        {"lines": lines, "runs": F.expr("coalesce(runs, array())")}
    ).withColumn("kept", F.expr(kept_lines_sql))


def deduplicate_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return ``(doc_id, n_lines, n_removed, runs, text)`` for every row, where ``text`` is the deduplicated text.

    A line is removed if it is in a run of at least ``min_lines`` lines that also starts earlier, either in a
    document with a smaller id or in the same document. Runs are detected on the original input. Lines are split
    on ``\\n`` and must match exactly. Blank lines neither count toward nor break a run, and are removed only
    inside one. ``runs`` lists the removed lines as zero-based ``[start, stop)`` ranges.

    Rows with the same id and text are treated as one document and get the same result. Empty text is one blank line.
    """
    return _with_kept_lines(
        docs.select(corpus.doc_id(), corpus.text()), min_lines
    ).select(
        "row.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        "runs",
        F.array_join("kept", "\n").alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Deduplicate each document's text as in :func:`deduplicate_lines`, preserving all input columns.

    Documents with no lines removed are unchanged, even if their text is empty or null. The rest are dropped
    if only whitespace remains; otherwise their ``n_chars`` column, if present, is updated.
    """
    deduped_df = _with_kept_lines(docs, min_lines).select(
        "row", "runs", F.array_join("kept", "\n").alias("text")
    )
    is_unchanged = F.size("runs") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.btrim("text", F.lit(" \t\r\n")) != "")
    )
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs of any length across all documents, keeping the first occurrence."""
    return deduplicate_lines(corpus.read_table(spark, data_dir, "documents"))
