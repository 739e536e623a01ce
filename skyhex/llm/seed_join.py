"""Join every occurrence of a seed to its first occurrence in the corpus.

Occurrences are packed into one row per batch and hash bucket for the shuffle, and their matches are
regrouped by originating batch (``home``). To limit skew, only the first occurrence of a batch's hot
seed, the leader, goes to the seed's bucket. The followers bypass matching and copy the leader's
match after regrouping. A bucket therefore receives only a few occurrences of a seed per batch,
however frequent the seed is.

Every batch emits a row per bucket. With fixed batch and bucket sizes, the row count would grow
quadratically with the corpus while each row held ever fewer occurrences, so both sizes scale with
the square root of the corpus size.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyhex.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_starts,
    split_batches,
)

# Role bit flags: ``OFFERS`` marks an occurrence that can be a match source, and ``ASKS`` one that
# needs a source. ``TAGGED`` is reserved for the caller.
OFFERS, ASKS, TAGGED = 1, 2, 4
_FOLLOWS = 8

_MIN_BATCH_BYTES = 2 << 20
# Each shuffled row holds the seeds of at least roughly this many input bytes.
_BYTES_PER_ROW = 4 << 10
_HOT_SEED_THRESHOLD = 8


class Seeds(NamedTuple):
    """Seed occurrences in columnar form.

    Attributes:
        key: The seed (join key) before matching, and the source document's id afterwards.
        crowd: The group id shared by a hot seed's leader and followers, or 0 for other seeds.
    """

    doc_id: np.ndarray
    position: np.ndarray
    role: np.ndarray
    key: np.ndarray
    source_position: np.ndarray
    crowd: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray | int) -> Self:
        """Build from the first four columns, broadcasting scalars to all rows."""
        arrays = np.broadcast_arrays(*columns, 0, 0)
        return cls(
            *(column.astype(dtype) for column, dtype in zip(arrays, _COLUMN_DTYPES))
        )

    @classmethod
    def unpack(cls, rows: pa.Table | pa.RecordBatch) -> Self:
        packed = (np.frombuffer(value.as_buffer(), np.uint8) for value in rows["seeds"])
        planes = np.hstack(
            [buffer.reshape(_COLUMN_BYTE_OFFSETS[-1], -1) for buffer in packed]
        )
        columns = (
            np.stack(planes[start:end], axis=1)
            for start, end in pairwise(_COLUMN_BYTE_OFFSETS)
        )
        return cls(
            *(
                column.view(dtype).ravel()
                for column, dtype in zip(columns, _COLUMN_DTYPES)
            )
        )

    def pack(self, offsets: np.ndarray) -> pa.Array:
        """Serialize the occurrences between each pair of consecutive offsets into a binary value.

        Uses a byte-stream-split layout, which compresses well: all first bytes of a column, then
        all second bytes, and so on.
        """
        planes = np.empty((_COLUMN_BYTE_OFFSETS[-1], len(self.key)), np.uint8)
        for column, (start, end) in zip(self, pairwise(_COLUMN_BYTE_OFFSETS)):
            planes[start:end] = column.view(np.uint8).reshape(-1, end - start).T
        offsets = np.asarray(offsets)
        packed = np.empty(planes.shape[::-1], np.uint8)
        for start, end in pairwise(offsets.tolist()):
            packed[start:end].reshape(len(planes), -1)[:] = planes[:, start:end]
        return binary_array(packed.ravel(), offsets * len(planes))

    def take(self, indexer: np.ndarray) -> Self:
        return self._make(column[indexer] for column in self)

    def plus(self, *others: Self) -> Self:
        return self._make(map(np.concatenate, zip(self, *others)))

    def has(self, role: int) -> np.ndarray:
        return self.role & role > 0


_COLUMN_DTYPES = np.int64, np.int32, np.uint8, np.int64, np.int32, np.int32
_COLUMN_BYTE_OFFSETS = lengths_to_offsets(
    [np.dtype(dtype).itemsize for dtype in _COLUMN_DTYPES]
)
_BUCKETED_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "home": pa.int64(), "seeds": pa.binary()}
)


def batch_bytes_for(size: int) -> int:
    """Return the batch and bucket size that keeps the shuffled row count linear in input size."""
    return max(_MIN_BATCH_BYTES, math.isqrt(size * _BYTES_PER_ROW))


def match_to_first(
    rows: DataFrame,
    seeds_of: Callable[[pa.RecordBatch], Seeds],
    conclude: Callable[[Seeds], pa.Table],
    *,
    schema: pa.Schema,
    n_buckets: int,
    batch_bytes: int = _MIN_BATCH_BYTES,
) -> DataFrame:
    """Match each ``ASKS`` occurrence of a seed shared by documents to its first ``OFFERS`` one.

    The first column of ``rows`` is an id, and the byte size of the second is a proxy for the seed
    count. ``conclude`` receives the matches of one input batch, sorted by document and position.
    """
    id_col, bulk = rows.columns[:2]
    # Sort so that a retried task produces the same batches.
    bucketed = rows.sortWithinPartitions(id_col).mapInArrow(
        partial(_partition_seeds, seeds_of, bulk, n_buckets, size=batch_bytes),
        from_arrow_schema(_BUCKETED_SCHEMA),
    )
    by_batch = (
        bucketed.groupBy("bucket")
        .applyInArrow(_match_bucket, from_arrow_schema(_BUCKETED_SCHEMA))
        .groupBy("home")
    )
    return by_batch.applyInArrow(
        lambda group: conclude(_gather_matches(group)), from_arrow_schema(schema)
    )


def _partition_seeds(
    seeds_of: Callable,
    bulk: str,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
    size: int = _MIN_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, bulk, size):
        seeds = seeds_of(batch)
        batch_id = batch[0][0].as_py()
        hot_idx, leaders = _find_first_occurrences(seeds, _HOT_SEED_THRESHOLD)
        # The bucket already encodes the key's remainder, so only the quotient is shuffled.
        quotients, buckets = np.divmod(seeds.key.view(np.uint64), np.uint64(n_buckets))
        seeds.key[:], buckets = quotients, buckets.astype(np.min_scalar_type(n_buckets))
        seeds.crowd[hot_idx] = leaders + 1
        seeds.role[followers := hot_idx[hot_idx != leaders]] |= _FOLLOWS
        buckets[followers], seeds.key[followers] = (
            zlib.crc32(str(batch_id).encode()) % n_buckets,
            0,
        )

        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_starts(buckets[order]))
        keys = buckets[order[starts]].astype(np.int64), np.full(len(starts), batch_id)
        packed = seeds.take(order).pack(np.append(starts, len(order)))
        yield pa.record_batch([*keys, packed], schema=_BUCKETED_SCHEMA)


def _match_bucket(bucket: pa.Table) -> pa.Table:
    seeds = Seeds.unpack(bucket)
    duplicate_idx, first_occurrences = _find_first_occurrences(seeds, 2)
    first_idx = np.arange(len(seeds.key))
    is_hot = seeds.crowd > 0
    first_idx[duplicate_idx] = first_occurrences
    is_shared = np.zeros(len(first_idx), bool)
    is_shared[first_idx[is_hot | (seeds.doc_id != seeds.doc_id[first_idx])]] = True
    is_matched = (is_shared & seeds.has(OFFERS))[first_idx] & (is_hot | seeds.has(ASKS))

    output_idx = np.flatnonzero(is_matched | seeds.has(_FOLLOWS))
    sources = {
        "key": seeds.doc_id[first_idx[output_idx]],
        "source_position": seeds.position[first_idx[output_idx]],
    }
    offsets = np.searchsorted(
        output_idx,
        lengths_to_offsets(pc.binary_length(bucket["seeds"]))
        // _COLUMN_BYTE_OFFSETS[-1],
    )
    packed = seeds.take(output_idx)._replace(**sources).pack(offsets)
    matches = pa.table(
        [bucket["bucket"], bucket["home"], packed], schema=_BUCKETED_SCHEMA
    )
    return matches.filter(np.diff(offsets) > 0)


def _gather_matches(batch_rows: pa.Table) -> Seeds:
    """Return one batch's matches, copying each leader's match to its followers."""
    seeds = Seeds.unpack(batch_rows)
    indices = np.arange(len(seeds.key))
    is_follower = seeds.has(_FOLLOWS)
    leaders = np.full(seeds.crowd.max() + 1, -1)
    leaders[seeds.crowd[~is_follower]] = indices[~is_follower]
    match_idx = np.where(is_follower, leaders[seeds.crowd], indices)
    matches = seeds._replace(
        key=seeds.key[match_idx], source_position=seeds.source_position[match_idx]
    )
    matches = matches.take((match_idx >= 0) & seeds.has(ASKS))
    doc_ids = pa.array(matches.doc_id).dictionary_encode()
    ranks = np.argsort(np.argsort(doc_ids.dictionary.to_numpy()))
    return matches.take(
        np.argsort(ranks[doc_ids.indices.to_numpy()] << 32 | matches.position)
    )


def _find_first_occurrences(
    seeds: Seeds, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first occurrence of each seed that appears at least ``min_count`` times.

    Returns the indices of all occurrences of those seeds and, for each, the index of its seed's
    first occurrence. ``OFFERS`` occurrences rank first. Followers are skipped because their keys
    have been cleared.
    """
    # Prefilter by counting the low bits of each key, so that most seeds need no sorting.
    slots = seeds.key & (1 << len(seeds.key).bit_length()) - 1
    candidates = np.flatnonzero(
        (np.bincount(slots) >= min_count)[slots] & ~seeds.has(_FOLLOWS)
    )
    order = candidates[np.argsort(seeds.key[candidates])]
    starts = np.flatnonzero(run_starts(seeds.key[order]))
    counts = np.diff(starts, append=len(order))
    idx = order[np.repeat(counts >= min_count, counts)]
    counts = counts[counts >= min_count]
    starts = np.cumsum(counts) - counts
    is_first = np.ones(len(idx), bool)
    for sort_key in (
        ~seeds.has(OFFERS)[idx],
        seeds.doc_id[idx],
        seeds.position[idx],
        idx,
    ):
        ranks = np.where(is_first, sort_key.astype(np.int64), np.iinfo(np.int64).max)
        is_first &= ranks == np.repeat(np.minimum.reduceat(ranks, starts), counts)
    return idx, np.repeat(idx[is_first], counts)
