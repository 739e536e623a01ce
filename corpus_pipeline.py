"""Pipeline from raw documents to training sequences: filter, deduplicate, redact secrets and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
Use ``corpus_pipeline.py --data <folder> --output <folder>`` to start a resumable run.

Stages never truncate text, and treat null text as empty, which the first stage drops. Rows with a
null id are dropped, and duplicate ids are resolved by keeping the greatest text. Extra columns pass
through regardless of their names, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from skyhex.llm.exact_dedup import drop_exact_duplicates
from skyhex.llm.jaccard_join import drop_near_duplicates
from skyhex.llm.packing import pack_documents
from skyhex.llm.plans import BYTE_BPE_FILE, read_table, tokenizer_path
from skyhex.llm.quality_rules import drop_low_quality
from skyhex.llm.resumable import run_stages
from skyhex.llm.secret_scan import redact_secrets
from skyhex.llm.staging import StagingArea, stage
from skyhex.session import build_session, new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using accuracy-weighted rules."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the text and recompute ``n_chars`` if the column exists."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, adding a CRC32 checksum of the token ids."""
    sequences = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE))
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    with_checksum = sequences.withColumn("ids_crc32", crc32("ids"))
    return with_checksum.select(*leading_cols, "bucket_position", "batch", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to shared storage.

    Intermediate tables are cleaned up; only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, "sequences")
    with StagingArea(spark) as pipeline_staging:
        writers = [pipeline_staging.stage] * (len(STAGES) - 1) + [
            partial(stage, path=output_path)
        ]
        for (_, step), write in zip(STAGES, writers):
            with StagingArea(spark) as step_staging, step_staging.catching():
                docs = write(step(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args()
    for result in run_stages(build_session(), STAGES, args.data, args.output):
        print(f"{result.name:<15}{result.n_rows:>15,} rows in {result.table}")


if __name__ == "__main__":
    main()
