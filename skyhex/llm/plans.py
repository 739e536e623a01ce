"""Plans that run each operator on the tables in a data directory with production settings."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from skyhex.llm import warc
from skyhex.llm.boilerplate import remove_boilerplate
from skyhex.llm.clustering import cluster_vectors
from skyhex.llm.collocations import mine_collocations
from skyhex.llm.exact_dedup import group_copies
from skyhex.llm.jaccard_join import near_copy_components
from skyhex.llm.main_text import extract_main_text
from skyhex.llm.packing import split_into_pieces, assign_length_buckets
from skyhex.llm.passage_dedup import remove_repeated_passages
from skyhex.llm.quality_ranking import classify_quality
from skyhex.llm.quality_rules import judge_quality
from skyhex.llm.secret_scan import BASE_RULES, RULES, find_secrets
from skyhex.llm.segmentation import sample_segmentations
from skyhex.session import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(documents, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return assign_length_buckets(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = classify_quality(
        read_table(spark, data_dir, "documents"), labels, pass_mark=0.3
    )
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(archive_dir, index)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, rule votes and filter decision."""
    verdicts = judge_quality(read_table(spark, data_dir, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id", *signal_cols, "base_failed", "kept", "probability", "votes"
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    return group_copies(read_table(spark, data_dir, "documents"), keep="largest")


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct encodings per document, each with a round-trip check."""
    documents = read_table(spark, data_dir, "documents")
    return sample_segmentations(
        documents, tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates and count their links (five-word shingles, Jaccard threshold 0.8)."""
    return near_copy_components(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash for base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule.kind in base_kinds) for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 top-scoring bigrams and trigrams per language (minimum frequency 10)."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 40 clusters in five iterations, using exact integer arithmetic."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).drop("centroid")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, excluding its host's template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
