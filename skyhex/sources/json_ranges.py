"""Split files that contain one large JSON array, so that each can be parsed in parallel.

A task that starts mid-file cannot tell whether it is inside a string, so every byte range is first
summarised for each possible initial scanner state. A prefix scan over a file's summaries, a few
integers each, then resolves the actual state and nesting depth of every range. This identifies a
top-level comma near the start of the range and the number of elements before it. The bytes between
those commas are wrapped as standalone arrays, called *slices*. This shuffles no file content.

The scan does not validate the JSON. However, a file is a well-formed array if and only if all its
slices are, regardless of the split points, so parsing the slices validates the file.

Gzipped files are not splittable. A single task streams through each one in constant memory, and
its slices are repartitioned for parsing.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyhex.session import checkpoint
from skyhex.sources.json_arrays import file_metadata_columns, list_files

Batches = Iterator[pa.RecordBatch]

# Spark cannot parse a JSON value larger than this.
MAX_ELEMENT_BYTES = 128 << 20

# Scanner state at a range boundary: outside a string, inside one, or inside one after a backslash.
_SCANNER_STATES = _OUTSIDE, _IN_STRING, _ESCAPED = range(3)
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)


class _RangeSummary(NamedTuple):
    """A range's scan result for one initial state. Only the least nested commas are recorded."""

    last_state: int
    depth_change: int
    comma_depth: int = 0
    n_commas: int = 0
    first_comma: int = 0


_SUMMARY_TYPE = pa.struct(dict.fromkeys(_RangeSummary._fields, pa.int64()))
_RANGE_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "start": pa.int64(),
        "size": pa.int64(),
        "by_state": pa.list_(_SUMMARY_TYPE),
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"uri": pa.string(), "start": pa.int64(), "size": pa.int64()}
    | {"first_pos": pa.int64(), "is_last": pa.bool_()}
)
_SLICE_SCHEMA = pa.schema(
    {"uri": pa.string(), "first_pos": pa.int64(), "content": pa.binary()}
)


def read_json_slices(
    spark: SparkSession, path: str, *, range_bytes: int = 1 << 20
) -> DataFrame:
    """Read the files under ``path`` as slices of about ``range_bytes``.

    The output has the columns of :func:`~skyhex.sources.json_arrays.read_json_files`, plus
    ``first_pos``, the index in the file of each slice's first element. Slices are padded with the
    number 0 at each split point. ``body`` is null if the slice is invalid UTF-8, comes from a
    corrupt gzip file or has an element larger than ``MAX_ELEMENT_BYTES``. The executors read the
    files through PyArrow, which must support their file system.
    """
    n_tasks = spark.sparkContext.defaultParallelism
    is_gzipped = col("uri").endswith(".gz")
    files_df = list_files(spark, path).mapInArrow(
        _add_file_sizes, "uri string, size long"
    )
    max_offset = when(is_gzipped, 0).otherwise(greatest(col("size") - 1, lit(0)))
    start_offsets = explode(sequence(lit(0), max_offset, lit(range_bytes))).alias(
        "start"
    )
    splits_df = checkpoint(
        files_df.select("uri", start_offsets)
        .repartition(n_tasks, "uri", "start")
        .mapInArrow(
            partial(_summarise_ranges, range_bytes), from_arrow_schema(_RANGE_SCHEMA)
        )
        .repartition("uri")
        .sortWithinPartitions("uri", "start")
        .mapInArrow(_compute_splits, from_arrow_schema(_SPLIT_SCHEMA))
    )

    def read_splits(df: DataFrame, *partition_cols: str) -> DataFrame:
        sorted_df = df.repartition(n_tasks, *partition_cols).sortWithinPartitions(
            "uri", "start"
        )
        reader = partial(_read_slices, 2 * range_bytes + MAX_ELEMENT_BYTES)
        return sorted_df.mapInArrow(reader, from_arrow_schema(_SLICE_SCHEMA))

    decompressed_df = read_splits(splits_df.where(is_gzipped), "uri").repartition(
        n_tasks, "uri", "first_pos"
    )
    slices_df = read_splits(splits_df.where(~is_gzipped), "uri", "start").union(
        decompressed_df
    )
    body = try_validate_utf8(col("content").cast("string")).alias("body")
    return slices_df.select(*file_metadata_columns("uri"), body, "first_pos")


def _summarise_range(data: bytes, state: int) -> _RangeSummary:
    if state == _ESCAPED:
        data = b"_" + data[1:]
    data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE.take(np.frombuffer(data, np.uint8)))
    tokens = np.frombuffer(data, np.uint8)[offsets]
    in_string = np.cumsum(np.append(state != _OUTSIDE, tokens == ord('"'))) % 2 == 1
    last_state = _OUTSIDE
    if in_string[-1]:
        last_state = _ESCAPED if data.endswith(b"\\") else _IN_STRING

    offsets = offsets[~in_string[1:]]
    tokens = tokens[~in_string[1:]]
    depth_deltas = _DEPTH_DELTA.take(tokens)
    is_comma = tokens == ord(",")
    if not is_comma.any():
        return _RangeSummary(last_state, depth_deltas.sum())
    depths = np.cumsum(depth_deltas)[is_comma]
    comma_offsets = offsets[is_comma][depths == depths.min()]
    return _RangeSummary(
        last_state,
        depth_deltas.sum(),
        depths.min(),
        len(comma_offsets),
        comma_offsets[0],
    )


def _compute_file_splits(ranges: Iterable[dict]) -> Iterator[dict]:
    """Compute a file's splits by prefix scan. All but the first start at a top-level comma."""
    state = _OUTSIDE
    depth = 0
    n_commas = 0
    start = 0
    first_pos = 0
    end = 0
    for byte_range in ranges:
        if byte_range["size"] is None:
            yield {"start": start, "first_pos": first_pos}
            return
        summary = _RangeSummary(**byte_range["by_state"][state])
        end = byte_range["start"] + byte_range["size"]
        if summary.n_commas and depth + summary.comma_depth == 1:
            if byte_range["start"]:
                comma_offset = byte_range["start"] + summary.first_comma
                yield {
                    "start": start,
                    "size": comma_offset - start,
                    "first_pos": first_pos,
                }
                start, first_pos = comma_offset, n_commas
            n_commas += summary.n_commas
        state = summary.last_state
        depth = depth + summary.depth_change
    yield {"start": start, "size": end - start, "first_pos": first_pos, "is_last": True}


def _wrap_as_json_array(content: bytes, split: dict) -> bytes:
    return (
        (b"[0" if split["start"] else b"")
        + content
        + (b"" if split.get("is_last") else b",0]")
    )


def _add_file_sizes(batches: Batches) -> Batches:
    for batch in batches:
        locations = map(fs.FileSystem.from_uri, batch["uri"].to_pylist())
        sizes = [filesystem.get_file_info(path).size for filesystem, path in locations]
        yield batch.append_column("size", pa.array(sizes, pa.int64()))


def _summarise_ranges(range_bytes: int, batches: Batches) -> Batches:
    def scan_ranges(uri: str, start: int) -> Iterator[dict]:
        with _open(uri) as file:
            while (data := _read_byte_range(file, start, range_bytes)) is not None:
                by_state = [_summarise_range(data, state) for state in _SCANNER_STATES]
                yield {
                    "uri": uri,
                    "start": start,
                    "size": len(data),
                    "by_state": by_state,
                }
                if file.seekable() or len(data) < range_bytes:
                    return
                start += len(data)
            yield {"uri": uri, "start": start}

    for batch in batches:
        ranges = [
            byte_range for row in batch.to_pylist() for byte_range in scan_ranges(**row)
        ]
        yield pa.RecordBatch.from_pylist(ranges, _RANGE_SCHEMA)


def _compute_splits(batches: Batches) -> Batches:
    for uri, ranges in _group_by_file(batches):
        yield pa.RecordBatch.from_pylist(
            [{"uri": uri, **split} for split in _compute_file_splits(ranges)],
            _SPLIT_SCHEMA,
        )


def _read_slices(most_bytes: int, batches: Batches) -> Batches:
    for uri, splits in _group_by_file(batches):
        with _open(uri) as file:
            for split in splits:
                is_readable = split["size"] is not None and split["size"] <= most_bytes
                content = (
                    _read_byte_range(file, split["start"], split["size"])
                    if is_readable
                    else None
                )
                json_array = (
                    None if content is None else _wrap_as_json_array(content, split)
                )
                yield pa.RecordBatch.from_pylist(
                    [split | {"content": json_array}], _SLICE_SCHEMA
                )


def _group_by_file(batches: Batches) -> Iterator[tuple[str, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("uri")
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    if uri.endswith(".gz"):
        return filesystem.open_input_stream(path, compression="gzip")
    return filesystem.open_input_file(path)


def _read_byte_range(file: pa.NativeFile, start: int, size: int) -> bytes | None:
    """Read a byte range. For a gzip stream, return the next bytes, or ``None`` if it is corrupt."""
    if file.seekable():
        return file.read_at(size, start)
    try:
        return file.read(size)
    except OSError as error:
        if "zlib" in str(error) or "compressed stream" in str(error):
            return None
        raise
