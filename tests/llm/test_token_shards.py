import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from clickmill.llm.encoders import HuggingFaceEncoder, vocabulary_path
from clickmill.llm.token_shards import (
    read_token_shards,
    run_token_shards,
    write_token_shards,
)
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import connect, collect_sorted_tuples

TOKENIZER_PATH = vocabulary_path("byte_bpe_50k.json")


def reference_token_ids(texts, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "splits_words"),
    [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)],
)
def test_encoder_splits_words_only_when_token_ids_are_unchanged(name, splits_words):
    encoder = HuggingFaceEncoder(Path(vocabulary_path(name)).read_bytes())
    assert encoder.splits_words == splits_words
    assert encoder.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == reference_token_ids(
        EDGE_CASE_TEXTS, vocabulary_path(name)
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, end_id):
    rows = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (60, TextGenerator().prose(100_000)),
    ]
    rows.append((None, "no id"))
    output_dir = str(tmp_path / "odd name 100%")
    write_token_shards(
        documents(spark, reversed(rows)), output_dir, TOKENIZER_PATH, end_id
    )

    sequences = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids(text for _, text in rows)
    ]
    expected = list(
        zip(
            accumulate(map(len, sequences), initial=0),
            (doc_id for doc_id, _ in rows),
            sequences,
        )
    )
    assert (
        collect_sorted_tuples(
            read_token_shards(spark, output_dir)["start", "doc_id", "ids"]
        )
        == expected
    )
    assert collect_sorted_tuples(
        read_token_shards(spark, output_dir, [4, 12345])["start", "doc_id", "ids"]
    ) == [expected[5]]


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2)


def test_point_lookup_skips_other_documents_and_rejects_mismatched_dictionary(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    write_token_shards(
        documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), TOKENIZER_PATH, 2
    )
    (shard_path,), (dictionary_path,) = tmp_path.glob("*.bin"), tmp_path.glob("*.zdict")
    shard_path.write_bytes(b"junk" + shard_path.read_bytes()[4:])
    assert collect_sorted_tuples(
        read_token_shards(spark, str(tmp_path), [2]).select("ids")
    ) == [([*reference_token_ids(["two"])[0], 2],)]
    dictionary_path.write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="not the one"):
        read_token_shards(spark, str(tmp_path), [2]).count()


def test_query_round_trips_sample_data_and_dictionary_improves_short_document_compression(
    spark, sample_dir
):
    doc_ids, texts = zip(
        *connect(sample_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    sequences = [[*token_ids, 2] for token_ids in reference_token_ids(texts)]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    ]
    rows = collect_sorted_tuples(run_token_shards(spark, sample_dir))
    assert [row[:4] for row in rows] == list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            checksums,
        )
    )

    short_docs = [
        (row[4], struct.pack(f"<{len(token_ids)}H", *token_ids))
        for row, token_ids in zip(rows, sequences)
        if len(token_ids) < 500
    ]
    assert sum(size for size, _ in short_docs) < 0.85 * sum(
        len(zstandard.compress(data)) for _, data in short_docs
    )
