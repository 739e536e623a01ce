"""Build training sequences using power-of-two decomposition.

A document of 2,600 tokens becomes sequences of 1024, 1024, 512, 32 and 8 tokens. No sequence mixes
documents or needs padding, and sequences of equal length form a bucket from which batches are
sampled (Pouransari et al., "Dataset Decomposition", 2024).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from skyhex.llm.arrays import split_batches
from skyhex.llm.byte_bpe import ID_BYTES, ByteBpe
from skyhex.llm.corpus import prepare_documents
from skyhex.llm.staging import WorkerModelCache, stage
from skyhex.session import create_small_df

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SHARDS_PER_PARTITION = 4
_MIN_SHARDS = 1 << 10
_MAX_SHARDS = 1 << 16


def pack_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024
) -> DataFrame:
    """Return one row per token sequence via :func:`split_into_pieces` and :func:`assign_length_buckets`."""
    return assign_length_buckets(
        split_into_pieces(documents, tokenizer_file, max_length=max_length)
    )


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Split a token count into ``max_length`` pieces and the remainder into descending powers of two."""
    n_full_pieces, remainder = divmod(n_tokens, max_length)
    powers_of_two = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full_pieces + powers_of_two


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into power-of-two pieces.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids``, which holds little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only ``end_id``. Identical texts are not
    deduplicated, and there is no limit on text length. Null ids, duplicate ids and extra columns
    follow the conventions of :mod:`skyhex.llm`.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    tokenizer = WorkerModelCache(documents.sparkSession, tokenizer_file, ByteBpe)
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=4 << 20):
            pieces = []
            encoded_docs = tokenizer.get().encode(batch["text"])
            for doc_id, encoded_doc in zip(batch["doc_id"].to_pylist(), encoded_docs):
                token_ids = encoded_doc.as_py() + end_id_bytes
                start = 0
                n_tokens = len(token_ids) // ID_BYTES
                for length in piece_lengths(n_tokens, max_length):
                    piece_token_ids = token_ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    pieces.append((doc_id, start, length, n_tokens, piece_token_ids))
                    start += length
            column_names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch(list(map(pa.array, zip(*pieces))), names=column_names)

    return prepare_documents(documents).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def assign_length_buckets(
    pieces: DataFrame,
    *,
    batch_tokens: int = 1 << 16,
    seed: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Bucket the pieces by length and number each one as a separate sequence.

    Adds ``sequence_id`` (contiguous from 0, longest bucket first), ``offset`` (always 0),
    ``bucket_position`` (a random order that depends only on ``seed``) and ``batch``, which groups
    a bucket's sequences into batches of ``batch_tokens`` tokens.

    There are only about a dozen lengths, so each bucket is split into ``shards`` that are numbered
    in parallel. Shards are equal ranges of the random sort key, so the shard count does not affect
    the result. By default it scales with the session's shuffle partitions, clamped between 1,024
    and 65,536. Only one count per bucket and shard is collected and broadcast.
    """
    if shards is None:
        n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = min(
            max(_SHARDS_PER_PARTITION * n_partitions, _MIN_SHARDS), _MAX_SHARDS
        )
    if not 0 < shards <= _MAX_SHARDS:
        raise ValueError(f"Give 1 to {_MAX_SHARDS} shards, not {shards}.")
    sort_key = shiftrightunsigned(xxhash64("doc_id", "start", lit(seed)), 1)
    sharded = stage(pieces).withColumn(
        "shard", shiftright(shiftright(sort_key, 31) * shards, 32)
    )

    offset_rows, bucket_sizes, total = [], {}, 0
    shard_counts = sharded.groupBy("length", "shard").count().collect()
    for length, shard, count in sorted(
        shard_counts, key=lambda row: (-row.length, row.shard)
    ):
        offset_rows.append((length, shard, total, bucket_sizes.setdefault(length, 0)))
        bucket_sizes[length] += count
        total += count
    schema = "length long, shard long, first_id long, first_position long"
    shard_offsets = create_small_df(pieces.sparkSession, offset_rows, schema)

    shard_window = Window.partitionBy("length", "shard").orderBy(
        sort_key, "doc_id", "start"
    )
    ranked = sharded.withColumn("rank", row_number().over(shard_window) - 1)
    position = col("first_position") + col("rank")
    sequences_per_batch = greatest(floor(lit(batch_tokens) / col("length")), lit(1))
    return ranked.join(broadcast(shard_offsets), ["length", "shard"]).select(
        *pieces.columns,
        (col("first_id") + col("rank")).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        position.alias("bucket_position"),
        floor(position / sequences_per_batch).alias("batch"),
    )
