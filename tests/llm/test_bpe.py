"""Test that backtracking BPE matches tiktoken's token ids and that decoding restores the original bytes."""

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import bpe, encoders
from clickmill.llm.encoders import vocabulary_path
from tests.builders import frame
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, sort_nulls_first
from tests.support import connect, collect_sorted_tuples

RANKS_PATH = vocabulary_path(bpe.MULTILINGUAL_RANKS)


def load_reference_encoder(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def library():
    return load_reference_encoder(Path(RANKS_PATH).read_bytes())


@pytest.fixture(scope="module")
def encoder():
    return bpe.BacktrackingEncoder(Path(RANKS_PATH).read_bytes())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text("aelst'1. \n\t\x1c \u0085　àé日\U0001f600", max_size=40), max_size=4
    )
)
def test_matches_tiktoken_on_mixed_letters_whitespace_and_symbols(
    encoder, library, texts
):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library, texts)
    )


def test_matches_tiktoken_on_assigned_and_unassigned_code_points(encoder, library):
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}."
        for code_point in range(0, 0x40000, 17)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encoder.encode_each(texts).to_pylist() == list(map(library, texts))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(seed):
    generator = TextGenerator(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(generator.choices("ab", k=generator.randint(2, 6))).encode()
        for _ in range(30)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    rank_file = b"\n".join(
        b"%b %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["".join(generator.choices("ab", k=length)) for length in range(80)]
    assert bpe.BacktrackingEncoder(rank_file).encode_each(texts).to_pylist() == list(
        map(load_reference_encoder(rank_file), texts)
    )


def test_word_cache_eviction_preserves_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 2000)
    generator = TextGenerator()
    for text in (generator.prose(300) for _ in range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library(text)]
        assert encoder._words.nbytes <= 2000


def test_encoding_scales_linearly_with_pretoken_length(encoder):
    def count_compatibility_checks(length):
        calls_before = sum(encoder._compatible.cache_info()[:2])
        encoder.encode(pa.array(["=" * length + "-"]))
        return sum(encoder._compatible.cache_info()[:2]) - calls_before

    assert count_compatibility_checks(80_000) <= 8.5 * count_compatibility_checks(
        10_000
    )


def test_edge_case_rows_round_trip(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "same id"),
        (4, "same id"),
        (99, TextGenerator().prose(200_000)),
    ]
    encoded = bpe.encode_documents(documents(spark, rows), RANKS_PATH)
    assert collect_sorted_tuples(encoded) == sort_nulls_first(
        (doc_id, len(ids := library(text or "")), ids) for doc_id, text in rows
    )
    decoded = bpe.decode_documents(encoded, RANKS_PATH)
    assert collect_sorted_tuples(decoded) == sort_nulls_first(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert bpe.encode_documents(
        documents(spark, []), RANKS_PATH, decoded=True
    ).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark, library):
    id_lists = [None, [None], [-1], [1, 10**6], [], library("é")]
    decoded = bpe.decode_documents(
        frame(spark, enumerate(id_lists), "doc_id long, ids array<int>"), RANKS_PATH
    )
    assert [data for _, data in collect_sorted_tuples(decoded)] == [
        None,
        None,
        None,
        None,
        b"",
        "é".encode(),
    ]


def test_round_trip_query_hashes_every_sample_document(spark, sample_dir, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        connect(sample_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            len(ids := library(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(bpe.run_bpe_round_trip(spark, sample_dir)) == expected
