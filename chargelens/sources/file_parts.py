"""Split large price files into parts so they can be parsed in parallel without any task loading a whole file.

Each part is a standalone file in the same format: CSV parts repeat the three header records and JSON parts
repeat the root metadata. Splitting only locates boundaries. Spark parses the values and validates every byte,
so a JSON file is valid if and only if all its parts are.
"""

import codecs
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, lit, substring, when
from pyspark.sql.pandas.types import to_arrow_schema

from chargelens.distributed.workspace import task_count
from chargelens.functions import ColumnOrName
from chargelens.schemas import (
    BINARY,
    FILE_IDENTITY_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from chargelens.settings import FILE_PART_BYTES, MIB
from chargelens.sources.json_documents import ITEMS_KEY, METADATA_KEYS
from chargelens.sources.raw_store import LOCATION_SCHEMA, map_file_content, open_file
from chargelens.sources.tall_csv import HEAD_RECORDS, RECORD_PATTERN

# Treat a file as JSON if it starts with an opening brace, after an optional BOM and ASCII whitespace.
_SNIFF_BYTES = 4096
_JSON_PREFIX_PATTERN = r"\A(?:\xEF\xBB\xBF)?[\t-\r ]*+\{"

# Target input size per task when parsing files from storage.
_BYTES_PER_TASK = 256 * MIB

_FILES_SCHEMA = build_schema(
    FILE_IDENTITY_SCHEMA, content=BINARY, location=LOCATION_SCHEMA
)
_BYTE_RANGE_SCHEMA = build_schema(
    location=LOCATION_SCHEMA, start=LONG, end=LONG, opening=BINARY, closing=BINARY
)
_PARTS_SCHEMA = build_schema(
    FILE_IDENTITY_SCHEMA,
    file_format=TEXT,
    part=INT,
    items_before=INT,
    content=BINARY,
    stretch=_BYTE_RANGE_SCHEMA,
)

_CSV_HEAD_PATTERN = re.compile(rf"(?:{RECORD_PATTERN}\n){{{HEAD_RECORDS}}}".encode())
_CSV_RECORDS_PATTERN = re.compile(rf"(?:{RECORD_PATTERN}\n)*+".encode())
_IS_JSON_PUNCTUATION = bytes(byte in b'"{}[]:,' for byte in range(256))


class FilePart(NamedTuple):
    """A byte range with the prefix and suffix that make it a standalone file, and the count of preceding JSON items."""

    start: int
    end: int
    opening: bytes = b""
    closing: bytes = b""
    items_before: int = 0

    def read(self, stream: BinaryIO) -> bytes:
        stream.seek(self.start)
        return self.opening + stream.read(self.end - self.start) + self.closing


def detect_format(content: ColumnOrName) -> Column:
    """Detect ``json`` or ``csv`` from the leading bytes, since file extensions are unreliable."""
    prefix = decode(substring(content, 1, _SNIFF_BYTES), "ISO-8859-1")
    return when(prefix.rlike(_JSON_PREFIX_PATTERN), "json").otherwise("csv")


def split_files(files: DataFrame) -> DataFrame:
    """Return one row per file part, with its ``file_format``, distributed evenly across partitions.

    A small file becomes a single part, and if its content is inline it never leaves the JVM. For files in
    storage, only byte ranges are shuffled. In both cases, use ``with_content`` to get the bytes.
    """
    part_bytes = FILE_PART_BYTES.of(files.sparkSession)
    n_tasks = _estimate_task_count(files)
    skip_split = col("size_bytes") <= part_bytes
    if "location" in files.columns:
        skip_split &= col("location").isNull()
        to_split = files.where(~skip_split).repartition(n_tasks, "file_path")
    else:
        to_split = files.where(~skip_split)
    single_part_columns = {
        "file_format": detect_format("content"),
        "part": lit(0),
        "items_before": lit(0),
    }
    unsplit = (
        files.where(skip_split)
        .to(_FILES_SCHEMA)
        .withColumns(single_part_columns)
        .to(_PARTS_SCHEMA)
    )
    splitter = partial(
        _split_file_batches,
        part_bytes=part_bytes,
        schema=to_arrow_schema(_PARTS_SCHEMA),
    )
    return unsplit.union(
        to_split.to(_FILES_SCHEMA).mapInArrow(splitter, _PARTS_SCHEMA)
    ).repartition(n_tasks, "file_path", "part")


def with_content(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Populate ``content`` for the rows of ``split_files(files)``, reading from storage one part at a time."""
    schema = parts.drop("stretch").schema
    arrow_schema = to_arrow_schema(schema)

    def read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            if byte_range := row["stretch"]:
                with open_file({"location": byte_range.pop("location")}) as stream:
                    row["content"] = FilePart(**byte_range).read(stream)
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return (
        parts.mapInArrow(read_byte_ranges, schema)
        if "location" in files.columns
        else parts.drop("stretch")
    )


def with_leading_bytes(files: DataFrame) -> DataFrame:
    """Add an ``opening`` column with enough leading bytes to detect the format and read a CSV header."""
    return files.withColumn(
        "opening", map_file_content(files, col("content"), _read_leading_bytes)
    )


def split_file(stream: BinaryIO, file_format: str, part_bytes: int) -> list[FilePart]:
    """Split a file into parts of roughly ``part_bytes`` each. Always returns at least one part."""
    size = stream.seek(0, io.SEEK_END)
    stream.seek(0)
    if size <= part_bytes:
        return [FilePart(0, size)]
    return list(
        (_split_json if file_format == "json" else _split_csv)(stream, size, part_bytes)
    )


def _estimate_task_count(files: DataFrame) -> int:
    if "location" not in files.columns:
        return task_count(files)
    # The size of a listing does not reflect the data volume, so sum the file sizes.
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    return max(task_count(files), total_bytes // _BYTES_PER_TASK)


def _split_file_batches(
    batches: Iterator[pa.RecordBatch], part_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with open_file(file) as stream:
            file_format = _detect_format_from_bytes(stream.read(_SNIFF_BYTES))
            for part_index, part in enumerate(
                split_file(stream, file_format, part_bytes)
            ):
                row = {
                    **file,
                    "file_format": file_format,
                    "part": part_index,
                    "items_before": part.items_before,
                }
                if file["location"]:
                    row["stretch"] = {"location": file["location"], **part._asdict()}
                else:
                    row["content"] = part.read(stream)
                yield pa.RecordBatch.from_pylist([row], schema)


def _detect_format_from_bytes(prefix: bytes) -> str:
    return (
        "json"
        if re.match(_JSON_PREFIX_PATTERN.encode(), prefix[:_SNIFF_BYTES])
        else "csv"
    )


def _read_leading_bytes(stream: BinaryIO) -> bytes:
    prefix = b""
    while block := stream.read(max(_SNIFF_BYTES, len(prefix))):
        prefix += block
        if _detect_format_from_bytes(prefix) == "json" or _CSV_HEAD_PATTERN.match(
            prefix.removeprefix(codecs.BOM_UTF8)
        ):
            break
    return prefix


def _split_csv(stream: BinaryIO, size: int, part_bytes: int) -> Iterator[FilePart]:
    header = b""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while block := stream.read(max(part_bytes, len(buffer))):
        buffer += block
        if not header and (header_match := _CSV_HEAD_PATTERN.match(buffer)):
            header = header_match.group()
            buffer = buffer[header_match.end() :]
        if header and (length := _CSV_RECORDS_PATTERN.match(buffer).end()):
            start = stream.tell() - len(buffer)
            yield FilePart(start, start + length, header)
            buffer = buffer[length:]
    yield FilePart(size - len(buffer), size, header)


@dataclass
class _RootEntry:
    """Byte offsets of a key-value pair in the root JSON object.

    For an array value, ``cuts`` holds the split points as (offset, number of preceding objects).
    """

    start: int
    colon: int = 0
    end: int = 0
    punctuation: str = ""
    cuts: list[tuple[int, int]] = field(default_factory=list)

    def key(self, stream: BinaryIO) -> object:
        try:
            return json.loads(
                FilePart(self.start, max(self.start, self.colon)).read(stream)
            )
        except (ValueError, RecursionError):
            return None


def _split_json(stream: BinaryIO, size: int, part_bytes: int) -> Iterator[FilePart]:
    """Yield chunks of the top-level arrays, followed by the document itself with those arrays emptied."""
    entries = _scan_root_entries(stream, part_bytes)
    if entries is None:
        yield FilePart(0, 0, b"{")
        return
    keyed_entries = [(entry.key(stream), entry) for entry in entries]
    metadata = [
        FilePart(entry.start, entry.end).read(stream)
        for key, entry in keyed_entries
        if key in METADATA_KEYS.values()
    ]
    item_entries = [entry for key, entry in keyed_entries if key == ITEMS_KEY]

    skeleton, copy_offset = b"", 0
    for key, entry in keyed_entries:
        if entry.punctuation != ":[]" or key in METADATA_KEYS.values():
            continue
        elements_start = entry.cuts[0][0] + 1
        prefix = b"{" + b",".join(
            [*metadata, FilePart(entry.start, elements_start).read(stream)]
        )
        # For duplicate keys only the last value is used, but earlier values must still be valid JSON.
        is_superseded = key == ITEMS_KEY and entry is not item_entries[-1]
        suffix = f'],"{ITEMS_KEY}":[]}}'.encode() if is_superseded else b"]}"
        for (prev_split, items_before), (end, _) in pairwise(entry.cuts):
            yield FilePart(prev_split + 1, end, prefix, suffix, items_before)
        skeleton = FilePart(copy_offset, elements_start, skeleton).read(stream)
        copy_offset = entry.cuts[-1][0]
    yield FilePart(copy_offset, size, skeleton)


def _scan_root_entries(stream: BinaryIO, part_bytes: int) -> list[_RootEntry] | None:
    """Return the root object's entries, or None if it is truncated. Arrays are only split between two objects."""
    entries = [_RootEntry(0)]
    recent_tokens = ""
    prev_offset = 0
    n_objects = 0
    depth = 0
    for offset, token, depth in _iter_structural_tokens(stream, part_bytes):
        entry = entries[-1]
        recent_tokens = recent_tokens[-2:] + token
        if depth == 2:
            if (
                recent_tokens == "},{"
                and entry.cuts
                and prev_offset - entry.cuts[-1][0] >= part_bytes
            ):
                entry.cuts.append((prev_offset, n_objects))
            prev_offset = offset
            n_objects = n_objects + (token == "{")
        elif depth == 1 and token != ",":
            entry.punctuation = entry.punctuation[-3:] + token
            if token == ":":
                entry.colon, n_objects = offset, 0
            else:
                entry.cuts.append((offset, n_objects))
        else:
            entry.end = offset
            entries.append(_RootEntry(offset + 1))
    return entries if depth == 0 and recent_tokens.endswith("}") else None


def _iter_structural_tokens(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[int, str, int]]:
    """Yield (offset, token, depth) for each brace, bracket, colon and comma outside strings, up to depth two."""
    start = 0
    depth = 0
    in_string = False
    pending_escape = b""
    while block := stream.read(block_bytes):
        masked = (pending_escape + block).replace(b"\\\\", b"__").replace(b'\\"', b"__")
        offsets = np.flatnonzero(
            np.frombuffer(masked.translate(_IS_JSON_PUNCTUATION), bool)
        )
        tokens = np.frombuffer(masked, np.uint8)[offsets]
        is_quote = tokens == ord('"')
        is_structural = ~is_quote & (np.logical_xor.accumulate(is_quote) == in_string)
        offsets, tokens = (
            offsets[is_structural] + start - len(pending_escape),
            tokens[is_structural],
        )
        is_open, is_close = [
            (tokens == pair[0]) | (tokens == pair[1]) for pair in (b"{[", b"}]")
        ]
        depths = depth + np.cumsum(is_open.astype(np.int8) - is_close) - is_open
        depth_mask = depths <= 2
        yield from zip(
            offsets[depth_mask].tolist(),
            tokens[depth_mask].tobytes().decode(),
            depths[depth_mask].tolist(),
        )
        start = start + len(block)
        depth = depth + int(is_open.sum()) - int(is_close.sum())
        in_string = in_string != bool(is_quote.sum() % 2)
        pending_escape = b"\\" * masked.endswith(b"\\")
