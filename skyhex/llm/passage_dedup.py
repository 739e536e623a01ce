"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Documents are joined on shared seeds; every repeated passage retains several. The matches for each
document pair are chained, and each chain is aligned using only the surrounding words. A seed is
matched only to its first occurrence, so a passage in a million documents produces a million pairs
rather than a trillion.

This optimization can miss a source whose seeds all first occur in other documents, so a second join
runs on seeds built from the first join's matches; see :mod:`skyhex.llm.passage_leads`. Every exact
repeat of ``min_words`` words is found. An edited copy of such a source is missed only if all of its
fragments, and all unedited boundaries between them, also occur in even earlier composite documents.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnull,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from skyhex.llm.arrays import split_batches
from skyhex.llm.corpus import prepare_documents, join_by_id
from skyhex.llm.passage_leads import (
    FINDINGS_SCHEMA,
    first_findings,
    further_findings,
    merge_ranges,
)
from skyhex.llm.passage_search import PASSAGE_SCHEMA, PassageSearch, excerpts
from skyhex.llm.seed_join import Seeds, batch_bytes_for, match_to_first
from skyhex.llm.staging import StagingArea, stage

_WORD = re.compile(r"\S+", re.ASCII)
_LEADS_PER_SALT = 100
_CLEANED = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_spans": pa.int64(),
        "removed_words": pa.int64(),
        "source_ids": pa.list_(pa.int64()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def find_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage that a document shares with a source (a document with a lower id).

    Columns are ``doc_id``, ``source_id``, ``start``, ``end``, ``source_start`` and ``source_end``
    (word offsets, end-exclusive), and ``edits``, a number of edits that turns one passage into the
    other. Words are split on ASCII whitespace and compared by 64-bit hashes of their bytes. Passages
    may overlap, but none is contained in another. Repeats within a document are ignored.

    Null, empty and short texts yield no passages. Null ids, duplicate ids and extra columns follow
    the conventions of :mod:`skyhex.llm`.
    """
    return _find_passages(prepare_documents(documents), search)


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping only first occurrences.

    Returns one row per document with ``doc_id``, ``n_spans``, ``removed_words``, ``source_ids``, the
    removed ``spans`` in code points, and the remaining ``text`` (empty if the input was null).
    """
    documents = prepare_documents(documents)
    passages = collect_list(struct("start", "end", "source_id")).alias("passages")
    passages_by_doc = stage(
        _find_passages(documents, search).groupBy("doc_id").agg(passages)
    )
    return _map_in_arrow(
        join_by_id(documents, passages_by_doc, "left"), _remove_passages, _CLEANED
    )


def _find_passages(documents: DataFrame, search: PassageSearch) -> DataFrame:
    with StagingArea(documents.sparkSession) as scratch:
        findings = _find_passages_and_candidates(documents, search, scratch)
        leads = scratch.stage(_leads(findings, search))
        aligned = _map_in_arrow(
            _with_excerpts(leads, documents, scratch), search.passages, PASSAGE_SCHEMA
        )
        return stage(
            _drop_contained_passages(
                scratch.stage(aligned).union(findings.select(inline("passages")))
            )
        )


def _find_passages_and_candidates(
    documents: DataFrame, search: PassageSearch, scratch: StagingArea
) -> DataFrame:
    """Return confirmed ``passages`` and candidate ``leads`` from both joins, one row per batch."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    batch_bytes = batch_bytes_for(total_bytes)
    match_seeds = partial(
        match_to_first,
        schema=FINDINGS_SCHEMA,
        n_buckets=total_bytes // batch_bytes + 1,
        batch_bytes=batch_bytes,
    )
    first_pass = scratch.stage(
        match_seeds(documents, search.seeds, partial(first_findings, search))
    )
    seeds = first_pass.select("first_id", "seeds")
    return first_pass.union(
        scratch.stage(
            match_seeds(seeds, Seeds.unpack, partial(further_findings, search))
        )
    )


def _leads(findings: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the leads, plus hints whose source shares enough nearby seeds to form a passage."""
    leads = findings.select(inline("leads"))
    cells = findings.select(inline("cells")).withColumnRenamed("names", "known")
    hints = findings.select(inline("hints")).join(
        cells.hint("merge"), ["source_id", "cell"]
    )
    n_shared = size(F.filter("names", lambda name: array_contains("known", name)))
    # The exact count compares all pairs of names; this hash-based bound rules out most hints first.
    upper_bound = size("names") - size(array_except("names", "known"))
    is_lead = when(upper_bound >= search.least_seeds, n_shared) >= search.least_seeds
    return leads.union(hints.where(is_lead).select(leads.columns)).distinct()


def _with_excerpts(
    leads: DataFrame, documents: DataFrame, scratch: StagingArea
) -> DataFrame:
    """Add the document and source excerpts to each lead, salting hot source ids to avoid skew."""
    n_salts = ceil(count("*") / _LEADS_PER_SALT).alias("salts")
    hot_sources = scratch.stage(
        leads.groupBy("source_id").agg(n_salts).where("salts > 1")
    )
    salt = zeroifnull(pmod(xxhash64("doc_id"), "salts")).alias("salt")
    salted = leads.join(hot_sources, "source_id", "left").select(*leads.columns, salt)

    source_key = ["source_id", "source_start", "source_end", "salt"]
    doc_requests = salted.selectExpr(
        "*", "doc_id AS holder", "0L AS part", "start AS low", "end AS high"
    )
    source_requests = (
        salted.select(source_key)
        .distinct()
        .selectExpr(
            "*",
            "source_id AS holder",
            "salt AS part",
            "source_start AS low",
            "source_end AS high",
        )
    )
    requests = doc_requests.unionByName(source_requests, allowMissingColumns=True)
    grouped_requests = requests.groupBy("holder", "part").agg(
        collect_list(struct("*")).alias("wishes")
    )
    texts = join_by_id(
        documents, grouped_requests.withColumnRenamed("holder", "doc_id"), "inner"
    )
    schema = StructType([*requests.schema, StructField("excerpt", BinaryType())])
    all_excerpts = scratch.stage(texts.mapInArrow(excerpts, schema))
    source_excerpts = all_excerpts.where(isnull("doc_id")).selectExpr(
        *source_key, "excerpt AS source_excerpt"
    )
    return all_excerpts.dropna(subset="doc_id").join(
        source_excerpts.hint("merge"), source_key
    )


def _drop_contained_passages(passages: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), "edits", "source_id", "source_start", "source_end"
    )
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = passages.withColumn("reached", zeroifnull(max_previous_end))
    return with_previous_end.where(col("end") > col("reached")).drop("reached")


def _remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [_cut(**row) for row in batch.to_pylist()], _CLEANED
        )


def _cut(doc_id: int, text: str, passages: list[dict] | None) -> dict:
    word_ranges = merge_ranges(
        (passage["start"], passage["end"]) for passage in passages or ()
    )
    words = list(_WORD.finditer(text)) if word_ranges else []
    spans = [(words[start].start(), words[end - 1].end()) for start, end in word_ranges]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return {
        "doc_id": doc_id,
        "n_spans": len(spans),
        "removed_words": sum(end - start for start, end in word_ranges),
        "source_ids": sorted({passage["source_id"] for passage in passages or ()}),
        "spans": spans,
        "text": "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    }


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))
