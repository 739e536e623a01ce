"""Boilerplate removal based on the number of distinct sites a line occurs on.

Raw line frequency is a poor signal: one site may repeat its own tagline a million times, whereas
cookie notices and licence lines appear across many sites. So do all the lines of a widely copied
document, so run this step after deduplication.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from skyhex.llm.corpus import prepare_documents, join_by_id
from skyhex.llm.staging import StagingArea, stage

# Trust estimates that are this many standard errors, and at least two sites, from the threshold.
_STANDARD_ERRORS, _LEAST_MARGIN = 6, 2


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    *,
    min_sites: int = 5,
    sketch_bits: int = 10
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Returns one row per document with ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines``
    (zero-based line numbers) and the remaining ``text``. Text is split on line feeds, and lines are
    trimmed before comparison. Blank lines are always kept; empty or null text counts as one blank
    line. Documents with a null site are cleaned but do not contribute to site counts. Null ids,
    duplicate ids and extra columns are handled as described in :mod:`skyhex.llm`.
    """
    documents = prepare_documents(
        documents.select("doc_id", "text", col(site).alias("site")), "site"
    )
    with StagingArea(documents.sparkSession) as staging:
        lines = staging.stage(_line_occurrences(documents))
        boilerplate_hashes = staging.stage(
            _cross_site_line_hashes(lines, min_sites, sketch_bits, staging)
        )
        line_numbers = sort_array(collect_list("line_number")).alias("removed_lines")
        removals = stage(
            lines.join(boilerplate_hashes, "line_hash")
            .groupBy("doc_id")
            .agg(line_numbers)
        )

    removed_lines = coalesce("removed_lines", array())
    cleaned_text = transform(
        array(split("text", "\n")),
        lambda doc_lines: _remove_lines(doc_lines, removed_lines),
    )[0]
    return join_by_id(documents, removals, "left").select(
        "doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
        when(size(removed_lines) > 0, cleaned_text)
        .otherwise(col("text"))
        .alias("text"),
    )


def _line_occurrences(documents: DataFrame) -> DataFrame:
    site = when(col("site").isNotNull(), xxhash64("site")).alias("site")
    lines = documents.select("doc_id", site, posexplode(split("text", "\n")))
    line = btrim("col", lit(" \t\v\f\r"))
    return lines.filter(line != "").select(
        "doc_id",
        "site",
        col("pos").alias("line_number"),
        unhex(md5(line)).alias("line_hash"),
    )


def _cross_site_line_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int, staging: StagingArea
) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites.

    Each task builds one HyperLogLog sketch per line and the aggregation merges them, so even a hot
    key costs at most one fixed-size sketch per task. Only lines whose estimate is within the error
    margin of the threshold get an exact distinct count, and each of those has few sites.
    """
    margin = max(
        _LEAST_MARGIN, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    lines_with_site = lines.filter(col("site").isNotNull())
    candidates = staging.stage(
        lines_with_site.groupBy("line_hash")
        .agg(estimate)
        .filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") > min_sites + margin
    exact_counts = (
        lines_with_site.join(
            candidates.filter(~is_above_margin), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return candidates.filter(is_above_margin).union(confirmed).select("line_hash")


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
