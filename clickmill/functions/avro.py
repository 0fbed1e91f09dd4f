"""Encode and decode Avro records in binary columns, without the ``spark-avro`` package.

Encoding is a native column expression. Decoding cannot be, because each field's offset depends on the
previous field; it uses a vectorized UDF that decodes an Arrow batch one field at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AvroField(NamedTuple):
    """An Avro field of type ``string``, ``int``, ``long``, ``float``, ``boolean`` or ``map`` of strings.

    A string with ``symbols`` is an enum. A nullable field is a union with null as its first branch.
    """

    name: str
    type: str
    nullable: bool = False
    symbols: tuple[str, ...] = ()

    @property
    def sql_type(self) -> str:
        return "map<string,string>" if self.type == "map" else self.type


def _encode_varint(number: str) -> str:
    """Build SQL to encode a varint: seven bits per byte, least significant first, plus a continuation bit."""
    remainders = f"array_remove(transform(sequence(0, 63, 7), shift -> shiftrightunsigned({number}, shift)), 0)"
    hex_bytes = f"transform({remainders}, rest -> lpad(hex(rest & 127 | IF(rest & -128 = 0, 0, 128)), 2, '0'))"
    return f"unhex(IF({number} & -128 = 0, hex({number}), array_join({hex_bytes}, '')))"


def _encode_float(value: str) -> str:
    """Build SQL to encode the nearest 32-bit float as little-endian IEEE 754."""
    abs_value = f"abs(double(float({value})))"
    exponent = f"greatest(floor(log2({abs_value})), -126)"
    magnitude = f"""CASE
        WHEN isnan({abs_value}) THEN {0x7FC00000}
        WHEN {abs_value} = double('inf') THEN {0x7F800000}
        ELSE shiftleft({exponent} + 126, 23) + bigint({abs_value} * pow(2, 23 - {exponent}))
    END"""
    # The reciprocal is needed to distinguish -0.0 from 0.0.
    sign = f"IF({value} < 0 OR pow({value}, -1) < 0, {0x80000000}, 0)"
    return f"unhex(regexp_replace(lpad(hex({sign} + {magnitude}), 8, '0'), '(..)(..)(..)(..)', '$4$3$2$1'))"


def _encode_string(value: str) -> str:
    return f"concat({_encode_varint(f'2L * octet_length({value})')}, binary({value}))"


def _encode_map(value: str) -> str:
    """Build SQL to encode a map as a single block of entries, if any, followed by the empty terminator block."""
    add_entry = f"(block, entry) -> concat(block, {_encode_string('entry.key')}, {_encode_string('entry.value')})"
    block = f"aggregate(map_entries({value}), {_encode_varint(f'2L * size({value})')}, {add_entry})"
    return f"concat(IF(size({value}) > 0, {block}, X''), X'00')"


def _encode_field(field: AvroField) -> str:
    value = f"`{field.name}`"
    if field.symbols:
        encoded = _encode_varint(
            f"2 * (array_position(array{field.symbols!r}, {value}) - 1)"
        )
    elif field.type == "string":
        encoded = _encode_string(value)
    elif field.type == "map":
        encoded = _encode_map(value)
    elif field.type == "float":
        encoded = _encode_float(value)
    elif field.type == "boolean":
        encoded = f"IF({value}, X'01', X'00')"
    else:
        encoded = _encode_varint(
            f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
        )
    return (
        f"IF({value} IS NULL, X'00', concat(X'02', {encoded}))"
        if field.nullable
        else encoded
    )


def encoding_errors(fields: Sequence[AvroField]) -> Column:
    """Return a row's encoding errors as comma-separated ``field:reason`` pairs, or ``''`` if there are none."""
    checks = []
    for name, data_type, nullable, symbols in fields:
        if not nullable:
            checks.append(f"IF(`{name}` IS NULL, '{name}:missing', NULL)")
        if symbols:
            checks.append(f"IF(`{name}` NOT IN {symbols!r}, '{name}:symbol', NULL)")
        if data_type == "map":
            checks.append(
                f"IF(exists(map_values(`{name}`), value -> value IS NULL), '{name}:type', NULL)"
            )
    return F.concat_ws(",", *map(F.expr, checks))


def encode_record(fields: Sequence[AvroField]) -> Column:
    """Encode the columns named by ``fields`` as one Avro record. The row must have no :func:`encoding_errors`."""
    return F.expr(f"concat({', '.join(map(_encode_field, fields))})")


class _BatchDecoder:
    """Vectorized Avro decoder with one read offset per record. ``intact`` is false for malformed records."""

    def __init__(self, records: pa.Array):
        records = records.cast(pa.large_binary())
        _, offsets, data = records.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            records.offset : records.offset + len(records) + 1
        ]
        self.data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.intact = records.is_valid().to_numpy(zero_copy_only=False)

    def require(self, row_mask: np.ndarray, condition: np.ndarray) -> np.ndarray:
        """Mark selected rows that fail ``condition`` as malformed, and return a mask of those still valid."""
        self.intact &= condition | ~row_mask
        return row_mask & self.intact

    def byte(self, row_mask: np.ndarray) -> np.ndarray:
        row_mask = self.require(row_mask, self.at < self.end)
        values = np.where(row_mask, self.data[self.at], np.uint8(0))
        self.at += row_mask
        return values

    def integer(
        self, row_mask: np.ndarray, low: int = -(2**63), high: int = 2**63 - 1
    ) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        pending = row_mask
        for shift in range(0, 64, 7):
            if not pending.any():
                break
            byte = self.byte(pending)
            if shift == 63:
                self.require(pending, byte <= 1)
            zigzag |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            pending = byte > 127
        values = (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)
        return np.where(
            self.require(row_mask, (low <= values) & (values <= high)), values, 0
        )

    def text(self, row_mask: np.ndarray) -> pa.Array:
        lengths = self.integer(row_mask, low=0)
        lengths = np.where(
            self.require(row_mask, lengths <= self.end - self.at), lengths, 0
        )
        # View the buffer as alternating strings and gaps, then take only the strings.
        bounds = np.column_stack([self.at, self.at + lengths]).ravel()
        self.at += lengths
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return spans.take(pa.array(np.arange(0, len(bounds), 2), mask=~row_mask)).cast(
            pa.binary()
        )

    def entries(self, row_mask: np.ndarray) -> pa.Array:
        """Decode maps, each terminated by an empty block. Each iteration reads one entry per pending map."""
        row_index_chunks, keys, values = [], [], []
        remaining = np.zeros(len(row_mask), np.int64)
        pending = row_mask
        while pending.any() or not row_index_chunks:
            entry_counts = self.integer(pending & (remaining == 0))
            # A negative count is followed by the block's size in bytes.
            self.integer(entry_counts < 0)
            remaining += np.abs(entry_counts)
            pending = self.intact & (remaining > 0)
            remaining -= pending
            row_index_chunks.append(np.flatnonzero(pending))
            keys.append(self.text(pending).drop_null())
            values.append(self.text(pending).drop_null())
        row_indices = np.concatenate(row_index_chunks)
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(row_mask) + 1))
        keys, values = (
            pa.concat_arrays(chunks).take(order) for chunks in (keys, values)
        )
        return pa.MapArray.from_arrays(offsets, keys, values, mask=pa.array(~row_mask))

    def read(self, field: AvroField) -> pa.Array:
        row_mask = self.intact.copy()
        if field.nullable:
            row_mask = self.integer(row_mask, 0, 1) == 1
        if field.symbols:
            symbol_indices = self.integer(row_mask, 0, len(field.symbols) - 1)
            return pa.array(field.symbols, pa.binary()).take(
                pa.array(symbol_indices, mask=~row_mask)
            )
        if field.type == "string":
            return self.text(row_mask)
        if field.type == "map":
            return self.entries(row_mask)
        if field.type == "float":
            values = (
                np.column_stack([self.byte(row_mask) for _ in range(4)])
                .view("<f4")
                .ravel()
            )
        elif field.type == "boolean":
            values = self.byte(row_mask)
            values = self.require(row_mask, values <= 1) & (values == 1)
        elif field.type == "int":
            values = self.integer(row_mask, -(2**31), 2**31 - 1).astype(np.int32)
        else:
            values = self.integer(row_mask)
        return pa.array(values, mask=~row_mask)


def decode_record(record: Column, fields: Sequence[AvroField]) -> Column:
    """Decode Avro bytes into a struct of ``fields``; null unless they are exactly one record with UTF-8 strings."""

    def decode_batch(records: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(records)
        columns = [decoder.read(field) for field in fields]
        is_valid = decoder.intact & (decoder.at == decoder.end)
        return pa.StructArray.from_arrays(
            columns, [field.name for field in fields], mask=pa.array(~is_valid)
        )

    def build_schema(text_type: str) -> str:
        field_ddls = (
            f"`{field.name}`: {field.sql_type.replace('string', text_type)}"
            for field in fields
        )
        return f"struct<{', '.join(field_ddls)}>"

    def decode_utf8(raw: Column) -> Column:
        strings = [
            raw[field.name].cast("string") for field in fields if field.type == "string"
        ]
        for field in fields:
            if field.type == "map":
                strings += [
                    extract(raw[field.name]).cast("array<string>")
                    for extract in (F.map_keys, F.map_values)
                ]
        return F.when(
            F.is_valid_utf8(F.concat_ws(" ", *strings)),
            raw.cast(build_schema("string")),
        )

    return F.transform(
        F.array(F.arrow_udf(decode_batch, build_schema("binary"))(record)), decode_utf8
    )[0]
