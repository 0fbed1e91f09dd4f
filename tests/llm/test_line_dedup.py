import re
from collections import defaultdict
from os.path import commonprefix

from clickmill.llm import line_dedup, runtime
from clickmill.llm.line_suffixes import line_suffix_array
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    documents,
    sort_nulls_first,
)
from tests.support import (
    assert_matches_statement,
    get_physical_plan,
    rows_of,
    collect_sorted_tuples,
)


def reference_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(min_lines))
        ):
            run = tuple(lines[i] for i in indices)
            removed |= set(range(indices[0], indices[-1] + 1)) if run in seen else set()
            seen.add(run)
        results[doc_id, text] = len(removed), "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return sort_nulls_first((doc_id, *results[doc_id, text]) for doc_id, text in rows)


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    generator = TextGenerator()
    base = generator.choices("ab", k=14)
    variants = [
        base,
        base,
        ["a"] * 11,
        *(
            [*base[end % 3 : end], *generator.choices("ab", k=3)]
            for end in range(4, 14)
        ),
    ]
    with runtime.Scratch() as scratch:
        docs = documents(spark, enumerate(map("\n".join, variants)))
        suffix_rows = sorted(
            rows_of(line_suffix_array(docs, 1, scratch)), key=lambda row: row["place"]
        )

    line_ids = defaultdict(dict)
    for row in suffix_rows:
        line_ids[row["doc"]][row["pos"]] = row["line_id"]
    suffixes = [
        [
            line_id
            for pos, line_id in sorted(line_ids[row["doc"]].items())
            if pos >= row["pos"]
        ]
        for row in suffix_rows
    ]
    assert [row["place"] for row in suffix_rows] == list(
        range(1, sum(map(len, variants)) + 1)
    )
    assert suffixes == sorted(suffixes)
    assert [row["lcp"] for row in suffix_rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_edge_cases_and_skewed_run_match_reference_without_python_udfs(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.clickmill.minPieceRows": "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    generator = TextGenerator(2)
    plans = []
    original_stored_in = runtime.stored_in
    monkeypatch.setattr(
        runtime,
        "stored_in",
        lambda target, df: plans.append(get_physical_plan(df))
        or original_stored_in(target, df),
    )
    rows = [
        (
            doc_id,
            "\n".join(
                generator.choices(["a", "b", "é", "a ", "", " \r"], k=doc_id % 13)
            ),
        )
        for doc_id in range(60)
    ]
    rows += [(doc_id, f"{doc_id}\nmenu\nfooter") for doc_id in range(100, 400)]
    rows += [
        (None, "menu\nfooter"),
        (-1, None),
        (70, "x\ny\nx\ny\nx"),
        (70, "x\ny\nx\ny\nx"),
    ]
    rows.append((80, "\n".join(map(str, range(1000, 21_000))) + "\nmenu\n\nfooter\n"))

    result = line_dedup.deduplicate_lines(documents(spark, rows), min_lines=2)
    assert collect_sorted_tuples(
        result["doc_id", "n_removed", "text"]
    ) == reference_line_dedup(rows, 2)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian", "".join([*plans, get_physical_plan(result)])
    )


def test_removes_short_duplicate_runs_and_only_their_interior_blank_lines(spark):
    passage = TextGenerator(3).prose(60)
    cases = [
        (f"first\n{passage}", f"first\n{passage}"),
        (f"second\n{passage}\nend", "second\nend"),
        (passage, ""),
        ("menu\nfooter", "menu\nfooter"),
        ("third\nmenu\n\nfooter", "third"),
        ("menu\n\nfourth", "\nfourth"),
        ("fifth\nfooter\n\nmenu", "fifth\n"),
        ("echo\necho\n\necho", "echo"),
    ]
    texts, expected_texts = zip(*cases)
    result = line_dedup.deduplicate_lines(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result["doc_id", "text"]) == list(
        enumerate(expected_texts)
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    docs = documents(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "own\na\nb\nc"), (4, None), (5, "a\nb")],
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    deduped_df = line_dedup.drop_repeated_lines(docs)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_chars",
    ]
    assert collect_sorted_tuples(deduped_df["doc_id", "text", "n_chars"]) == [
        (1, "a\nb\nc", 5),
        (3, "own", 3),
        (4, None, None),
    ]
    assert collect_sorted_tuples(
        line_dedup.drop_repeated_lines(docs, min_lines=3)["doc_id", "text", "n_chars"]
    ) == [(1, "a\nb\nc", 5), (3, "own", 3), (4, None, None), (5, "a\nb", 3)]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        line_dedup.run_line_dedup(spark, sample_dir).drop("runs"),
        "line_dedup",
        sample_dir,
    )
