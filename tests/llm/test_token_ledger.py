from collections import Counter

import pytest

from clickmill.llm.encoders import vocabulary_path
from clickmill.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from clickmill.sources.folders import WorkFolder
from tests.builders import frame
from tests.llm.texts import TextGenerator, documents, sort_nulls_first
from tests.support import collect_sorted_tuples

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)


def test_incremental_totals_match_full_recount_after_random_changes(spark, tmp_path):
    rng, ledger, current_rows = TextGenerator(), TokenLedger(spark, str(tmp_path)), []

    def generate_rows(count):
        column_values = (
            ["a", "a", "b", None],
            ["en", "", None],
            ["v1", "v2"],
            [7],
            [0, 3, 2**40, None],
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    for batch_id in range(3):
        deleted, before, after, inserted = (
            current_rows[:10],
            current_rows[10:20],
            generate_rows(len(current_rows[10:20])),
            generate_rows(40),
        )
        current_rows = [*current_rows[20:], *after, *inserted]
        deleted, before, after, inserted = (
            frame(spark, rows, COUNTS_SCHEMA)
            for rows in (deleted, before, after, inserted)
        )
        assert ledger.commit(
            batch_id,
            delete_deltas(deleted),
            update_deltas(before, after),
            insert_deltas(inserted),
        )

    doc_counts = Counter(row[:3] for row in current_rows)
    token_counts = {
        group: sum(row[4] or 0 for row in current_rows if row[:3] == group)
        for group in doc_counts
    }
    assert collect_sorted_tuples(ledger.totals()) == sort_nulls_first(
        (*group, n, 7 * n, token_counts[group]) for group, n in doc_counts.items()
    )
    subtotals = ledger.rollup().groupBy("level").sum("n_docs")
    assert collect_sorted_tuples(subtotals) == [
        (level, len(current_rows))
        for level in ("all", "lang", "source", "source and lang")
    ]


def test_batch_is_applied_exactly_once_across_crashes_replays_and_restarts(
    spark, tmp_path, monkeypatch
):
    counts = frame(spark, [("a", "en", "v1", 10, 3)], COUNTS_SCHEMA)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WorkFolder, "keep_as", simulate_crash)
        TokenLedger(spark, str(tmp_path)).commit("first", insert_deltas(counts))
    assert TokenLedger(spark, str(tmp_path)).totals().isEmpty()

    applied = [
        TokenLedger(spark, str(tmp_path)).commit(batch_id, insert_deltas(counts))
        for batch_id in ("first", "a/b", "first")
    ]
    assert applied == [True, True, False]
    assert collect_sorted_tuples(TokenLedger(spark, str(tmp_path)).totals()) == [
        ("a", "en", "v1", 2, 20, 6)
    ]


def test_accepts_out_of_order_deletes_and_drops_empty_groups(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts = frame(spark, [("a", "en", "v1", 10, 3)], COUNTS_SCHEMA)
    ledger.commit(1, delete_deltas(counts))
    assert collect_sorted_tuples(ledger.totals()) == [("a", "en", "v1", -1, -10, -3)]
    ledger.commit(2, insert_deltas(counts))
    assert ledger.commit(3) and ledger.totals().isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_count_tokens_handles_edge_cases_with_both_vocabulary_formats(spark, name):
    rows = [
        (None, "Hello world"),
        (1, None),
        (2, ""),
        (3, " the" * 100_000),
        (3, " the" * 100_000),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'web' AS source", "NULL AS lang", "0 AS n_tokens", "0 AS tokenizer"
    )
    counts = count_tokens(docs, vocabulary_path(name))
    assert collect_sorted_tuples(counts["doc_id", "n_tokens"]) == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 100_000),
        (3, 100_000),
    ]
    assert counts.first().tokenizer.startswith(f"{name}@")
    assert count_tokens(docs.limit(0), vocabulary_path(name)).isEmpty()
