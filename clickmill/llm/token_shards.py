"""Compressed binary shards of token ids with random access by document.

Short documents compress poorly on their own, so all share one zstandard dictionary. The output folder contains:

``<sha256>.zdict``
    The dictionary, trained on serialized token id arrays and named after its hash.
``shard-<n>.bin``
    One zstandard frame per document, in ascending ``doc_id`` order across all shards. A frame contains
    little-endian token ids of two bytes each, or four if the vocabulary requires it.
``shard-<n>.idx``
    A header with the token id width and the dictionary hash, followed by one ``INDEX_ENTRY`` per document.
``manifest``
    A Parquet table with one row per shard. It is written last and is the source of truth for readers.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import corpus
from clickmill.llm.arrays import to_column_batches, lengths_to_offsets, rows_of
from clickmill.llm.encoders import (
    HuggingFaceEncoder,
    broadcast_encoder,
    vocabulary_path,
)
from clickmill.llm.files import create_file, create_output_folder, open_file
from clickmill.llm.runtime import Scratch, map_batches, estimate_partition_count
from clickmill.operators.ordering import with_running_totals
from clickmill.sources.folders import Folder, work_folder

INDEX_MAGIC = b"TOKZIDX1"
INDEX_HEADER = "<8sB32s"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)

_SHARD_SCHEMA = (
    "shard int, first_id long, last_id long, n_docs long, n_tokens long, n_bytes long"
)
_SHORT_DOCUMENT_BYTES = 8 * 1024
_DICTIONARY_BYTES = 110 * 1024


def _serialize_token_ids(
    ids: pa.ListArray, end_id: int, id_width: int
) -> list[np.ndarray]:
    end_offsets = ids.offsets.to_numpy()[1:]
    terminated_ids = np.insert(
        ids.values.to_numpy().astype(f"<u{id_width}"), end_offsets, end_id
    )
    return np.split(terminated_ids, end_offsets + np.arange(1, len(end_offsets) + 1))[
        :-1
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return bytes(8) + b"".join(samples)[:_DICTIONARY_BYTES]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_text_bytes: int = 128 * 1024**2,
    dictionary_samples: int = 2_000,
    level: int = 3,
) -> None:
    """Tokenize each document, append ``end_id`` and write shards to a new or empty ``folder``.

    The dictionary is trained on at most ``dictionary_samples`` documents of up to 8 KiB, sampled by hash.
    Every row is written, including duplicates; empty text produces only ``end_id``. Rows with the same id are
    ordered deterministically based on their text. Each task writes one id range, which is stable across retries.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    get_encoder = broadcast_encoder(spark, HuggingFaceEncoder, tokenizer_path)
    id_width = 2 if max(get_encoder().vocabulary_size - 1, end_id) < 2**16 else 4
    texts = docs.select(
        *corpus.key(), F.col("doc_id").isNotNull().alias("has_id"), corpus.text()
    )

    is_short = F.octet_length("text") <= _SHORT_DOCUMENT_BYTES
    total_bytes, n_short_docs = texts.agg(
        F.sum(F.octet_length("text")), F.count_if(is_short)
    ).first()
    bucket = F.pmod(F.xxhash64(*corpus.KEY_COLUMNS), F.lit(max(n_short_docs, 1)))
    sample = (
        texts.filter(is_short & (bucket < dictionary_samples))
        .orderBy(bucket, *corpus.KEY_COLUMNS)
        .limit(dictionary_samples)
    )
    sampled_ids = get_encoder().encode(sample.toArrow()["text"].combine_chunks())
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in _serialize_token_ids(sampled_ids, end_id, id_width)]
    )
    digest = hashlib.sha256(dictionary).digest()
    with create_file(f"{folder}/{digest.hex()}.zdict") as stream:
        stream.write(dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = first_batch["shard"][0].as_py()
        entries = []
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )
        with create_file(f"{folder}/shard-{shard:06d}.bin") as data_file:
            for batch in chain([first_batch], batches):
                documents = _serialize_token_ids(
                    get_encoder().encode(batch["text"]), end_id, id_width
                )
                batch_entries = np.zeros(len(documents), INDEX_ENTRY)
                batch_entries["doc_id"], batch_entries["has_id"] = (
                    batch["doc"],
                    batch["has_id"],
                )
                batch_entries["n_tokens"] = [len(ids) for ids in documents]
                batch_entries["size"] = [
                    data_file.write(compressor.compress(ids)) for ids in documents
                ]
                entries.append(batch_entries)
        index = np.concatenate(entries)
        index["offset"] = lengths_to_offsets(index["size"])[:-1]
        with create_file(f"{folder}/shard-{shard:06d}.idx") as stream:
            stream.write(
                struct.pack(INDEX_HEADER, INDEX_MAGIC, id_width, digest)
                + index.tobytes()
            )
        stats = (
            shard,
            *index["doc_id"][[0, -1]],
            len(index),
            index["n_tokens"].sum(),
            index["size"].sum(),
        )
        yield [[int(value)] for value in stats]

    shards = texts.repartitionByRange(
        estimate_partition_count(spark, total_bytes or 0, shard_text_bytes),
        *corpus.KEY_COLUMNS,
    )
    ordered = shards.sortWithinPartitions(*corpus.KEY_COLUMNS).withColumn(
        "shard", F.spark_partition_id()
    )
    with Scratch() as scratch:
        shard_stats = scratch.store(map_batches(ordered, write_shard, _SHARD_SCHEMA))
        manifest = with_running_totals(
            shard_stats, [], ["shard"], {"start": F.col("n_tokens")}
        )
        manifest = manifest.withColumns(
            {"start": F.expr("start - n_tokens"), "dictionary": F.lit(digest.hex())}
        )
        manifest.write.parquet(f"{folder}/manifest")


def _read_shard(
    folder: str, shard: int, shard_start: int, doc_ids: list[int] | None
) -> Iterator[tuple]:
    with open_file(f"{folder}/shard-{shard:06d}.idx") as stream:
        magic, id_width, digest = struct.unpack(
            INDEX_HEADER, stream.read(struct.calcsize(INDEX_HEADER))
        )
        if magic != INDEX_MAGIC:
            raise ValueError(
                f"shard {shard} of {folder} has no index of a known format"
            )
        index = np.frombuffer(stream.read(), INDEX_ENTRY)
    with open_file(f"{folder}/{digest.hex()}.zdict") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(
            f"the dictionary of {folder} is not the one that shard {shard} was written with"
        )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    starts = shard_start + lengths_to_offsets(index["n_tokens"])[:-1]
    selection = (
        slice(None)
        if doc_ids is None
        else index["has_id"] & np.isin(index["doc_id"], doc_ids)
    )
    with open_file(f"{folder}/shard-{shard:06d}.bin") as data_file:
        for (doc_id, has_id, offset, size, n_tokens), start in zip(
            index[selection].tolist(), starts[selection].tolist()
        ):
            ids = np.frombuffer(
                decompressor.decompress(data_file.read_at(size, offset)),
                f"<u{id_width}",
            )
            if len(ids) != n_tokens:
                raise ValueError(
                    f"shard {shard} of {folder} does not match its index at byte {offset}"
                )
            yield doc_id if has_id else None, start, n_tokens, size, ids


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, compressed_bytes, ids)`` rows, where ``start`` is the global token offset.

    If ``doc_ids`` is given, only those documents' frames are read. If ``packed`` is true, ``ids`` is binary:
    little-endian unsigned 32-bit integers. A dictionary mismatch or corrupt frame raises an error.
    """
    folder = Folder(spark, folder).path
    shards = spark.read.parquet(f"{folder}/manifest")
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        doc_ids_col = F.lit(requested_ids).cast("array<long>")
        shards = shards.filter(
            F.exists(
                doc_ids_col,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return to_column_batches(
            (*entry, ids.astype("<u4").tobytes() if packed else ids.astype(np.int32))
            for shard, shard_start in rows_of(batches)
            for *entry, ids in _read_shard(folder, shard, shard_start, requested_ids)
        )

    partitioned_shards = shards.select("shard", "start").repartitionById(
        max(shards.count(), 1), "shard"
    )
    ids_type = "binary" if packed else "array<int>"
    schema = (
        f"doc_id long, start long, n_tokens long, compressed_bytes long, ids {ids_type}"
    )
    return map_batches(partitioned_shards, read_shards, schema)


def run_token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, read them back and return each document's token offset and checksum."""
    folder = work_folder(spark, "token-shards").path
    docs = corpus.read_table(spark, data_dir, "documents")
    write_token_shards(
        docs, folder, vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return read_token_shards(spark, folder, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "compressed_bytes"
    )
