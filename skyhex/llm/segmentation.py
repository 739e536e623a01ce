"""Sample distinct SentencePiece segmentations of a text, and decode token ids back to text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from skyhex.llm.arrays import list_array, mix64, split_batches
from skyhex.llm.corpus import prepare_documents
from skyhex.llm.gumbel_search import GumbelSearch
from skyhex.llm.piece_lattice import Lattice, Vocabulary
from skyhex.llm.staging import WorkerModelCache

_SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, "
    "round_trip boolean"
)


def sample_segmentations(
    documents: DataFrame,
    model_file: str,
    *,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, without replacement.

    Returns ``doc_id``, ``sample`` (zero-based draw order), ``ids``, ``log_probability``,
    ``log_inclusion`` and ``round_trip`` (whether the ids decode to the text). Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates of sums over all
    segmentations. An ``alpha`` of 0 samples uniformly; higher values favour the best segmentations.

    Sampling is seeded only by ``doc_id`` and ``seed``, so results are deterministic across retries
    and partitionings, while identical texts are sampled independently. A text with too few
    segmentations yields all of them; a null or empty text yields one row with empty ``ids``. See
    :mod:`skyhex.llm` for how null ids, duplicate ids and extra columns are handled.
    """
    if samples < 1:
        raise ValueError(f"samples must be positive, not {samples}.")
    vocabulary = WorkerModelCache(documents.sparkSession, model_file, Vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=2 << 20):
            yield _sample_batch(vocabulary.get(), batch, samples, alpha)

    keyed = prepare_documents(documents).withColumn(
        "key", xxhash64("doc_id", lit(seed))
    )
    return keyed.mapInArrow(encode_batches, _SAMPLE_SCHEMA)


def decode(ids: Column | str, model_file: str) -> Column:
    """Decode a column of token id arrays to text.

    Nulls are preserved, special tokens are skipped, and invalid UTF-8 is replaced with U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    vocabulary = WorkerModelCache(SparkSession.active(), model_file, Vocabulary)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        byte_strings = vocabulary.get().decode(id_lists).to_pylist()
        texts = [data.decode(errors="replace") for data in byte_strings]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return decode_ids(ids)


def _sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int, alpha: float
) -> pa.RecordBatch:
    lattice = Lattice(vocabulary, batch["text"], alpha)
    keys = batch["key"].to_numpy().view(np.uint64)
    draws = [
        lattice.draw(mix64(keys + np.uint64(sample_idx)))
        for sample_idx in range(samples)
    ]
    results = [
        (row_idx, sample_idx, *sample)
        for row_idx, key in enumerate(keys.tolist())
        for sample_idx, sample in enumerate(
            GumbelSearch(lattice, row_idx, key).best_paths(draws)
        )
    ]
    row_indices, sample_indices, paths, log_probabilities, log_inclusions = map(
        list, zip(*results)
    )
    ids = list_array([lattice.piece.take(path) for path in paths])
    texts = batch["text"].take(row_indices).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(vocabulary.decode(ids), texts),
        }
    )
