import hashlib
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.substring_dedup import (
    remove_repeated_substrings,
    run_substring_dedup,
    split_into_segments,
)
from clickmill.llm.suffix_sort import adjacent_lcp, suffix_array
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, sort_nulls_first
from tests.support import connect, collect_sorted_tuples

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
short_byte_strings = st.lists(
    st.sampled_from([0, 0, 1, 2, 255]), min_size=1, max_size=70
).map(bytes)


def brute_force_substring_dedup(rows, length):
    """Yield each row's ID, size in bytes, number of removed spans and retained bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[i : i + length])
        for _, data in encoded_rows
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                removed_mask[i : i + length] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        yield doc_id, len(data), n_spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@hypothesis_settings
@given(short_byte_strings, st.integers(1, 80))
def test_two_stage_sort_orders_all_suffixes_to_requested_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    assert adjacent_lcp(text, order, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@hypothesis_settings
@given(short_byte_strings, st.integers(1, 6))
def test_equal_windows_share_anchors_and_repeats_within_segment_are_flagged(
    data, ngram_size
):
    anchor_by_window, covered_offsets = {}, []
    for columns in split_into_segments(np.frombuffer(data, np.uint8), 6, ngram_size):
        for start, stop, anchor, may_repeat in zip(*columns):
            windows = [data[i : i + 6] for i in range(start, stop)]
            covered_offsets += range(start, stop)
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert may_repeat or len(set(windows)) == len(windows)
    assert covered_offsets == list(range(len(data) - 5))


def test_edge_cases_and_skewed_anchors_match_brute_force(spark):
    generator = TextGenerator()
    passage = generator.prose(12)
    base_text = generator.prose(60)
    long_text = generator.prose(25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 50,
        "y" * 51,
        "é" * 25 + "1",
        "é" * 24 + "1è",
        long_text,
        long_text[65_000:66_500],
    ]
    halves = ["the first half of a passage, ", "and the second half of it"]
    texts += [*halves, "".join(halves)]
    texts += [
        f"{generator.prose(10)} {passage} {generator.prose(10)}" for _ in range(200)
    ]
    texts += [generator.edited(base_text, i % 4) for i in range(100)]
    rows = [
        *enumerate(texts),
        (None, passage),
        (3, generator.prose(40)),
        *[(-1, generator.prose(30))] * 2,
    ]

    result = remove_repeated_substrings(
        documents(spark, rows), length=50, block_segments=4
    )
    actual = collect_sorted_tuples(
        result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )
    assert actual == sort_nulls_first(brute_force_substring_dedup(rows, 50))


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        connect(sample_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    assert collect_sorted_tuples(run_substring_dedup(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained in brute_force_substring_dedup(rows, 400)
    ]
