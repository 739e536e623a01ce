"""Test the query plans and the corpus pipeline on realistic tables."""

import hashlib
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from skyhex.llm import plain_sql, plans
from skyhex.llm.staging import stage
from skyhex.session import get_shared_dir, create_small_df
from tests.compare import assert_same_rows, to_records, values
from tests.llm.test_odd_input import CONFLICTING_COLUMNS
from tests.llm.texts import (
    index_by_id,
    create_corpus_df,
    generate_low_quality_text,
    generate_prose,
)

SQL_PLAN_NAMES = [name.lower() for name in vars(plain_sql) if name.isupper()]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", SQL_PLAN_NAMES)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in "documents", "pages":
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(plain_sql, name.upper()))
        actual_df = getattr(plans, name)(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(values(actual_df), expected.fetchall())


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores_df = plans.quality_scores(spark, sample_dir)
    labels_df = plans.read_table(spark, sample_dir, "labels")
    held_out = to_records(scores_df.filter("held_out").join(labels_df, "doc_id"))
    assert (
        sum(row["predicted"] == row["quality"] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    flipped_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        values(plans.quality_scores(spark, str(tmp_path))), values(scores_df)
    )


def test_rule_verdicts_match_labels(spark, sample_dir):
    verdicts_df = plans.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    rows = to_records(
        verdicts_df.join(plans.read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.99 * len(rows) > 0


def test_near_duplicate_groups_count_links_per_document(spark, tmp_path):
    text = generate_prose(Random(1), 200)
    unrelated_text = generate_prose(Random(2), 200)
    documents_df = create_corpus_df(
        spark, [text, text, text + " More.", unrelated_text, None]
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = index_by_id(plans.near_copy_groups(spark, str(tmp_path)))
    assert [rows_by_id[doc_id]["n_links"] for doc_id in range(5)] == [2, 2, 2, 0, 0]


def test_secret_findings_list_all_spans_and_hash_base_spans(spark, tmp_path):
    # The credentials are fake test data.
    documents_df = create_corpus_df(spark, [f"token={'ab' * 12} xoxb-{'x' * 10}"])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    digest = hashlib.sha256(b"assign:0:30,hex:6:30").hexdigest()
    assert values(plans.secret_findings(spark, str(tmp_path))) == [
        (0, 1, 0, 1, digest, "assign:0:30,hex:6:30,slack:31:46")
    ]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    texts = [generate_prose(rng, 200) for _ in range(30)]
    # The password is fake test data.
    texts[5] += " password = madeup123 ends."
    texts += [generate_low_quality_text(rng, 1), None, texts[0], texts[1] + " More."]
    rows = [(doc_id, text, len(text or "")) for doc_id, text in enumerate(texts)]
    rows += [rows[7], (None, "", 0)]
    documents_df = create_small_df(
        spark, rows, "doc_id long, text string, n_chars long"
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    documents_df = stage(documents_df, f"{tmp_path}/documents.parquet")

    doc_ids = set(range(len(texts)))
    dropped_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        before, documents_df = documents_df, stage(
            stage_fn(spark, documents_df, str(tmp_path))
        )
        assert documents_df.dtypes == before.dtypes
        rows_by_id = index_by_id(documents_df)
        dropped_by_stage.append(doc_ids - rows_by_id.keys())
        doc_ids = set(rows_by_id)
    assert dropped_by_stage == [{30, 31}, {0}, {33}, set()]
    assert rows_by_id[5]["text"].endswith(" password = [REDACTED] ends.")
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())
    assert all(
        row["text"] == texts[doc_id]
        for doc_id, row in rows_by_id.items()
        if doc_id != 5
    )

    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    before = set(shared_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert [path.name.split("-")[0] for path in set(shared_dir.iterdir()) - before] == [
        "sequences"
    ]
    assert values(packed_df) == values(
        corpus_pipeline.packing(spark, documents_df, str(tmp_path))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input_and_very_long_text(spark, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    long_text = generate_prose(Random(1), 60_000)
    documents_df = create_corpus_df(spark, {1: long_text, 2: None, None: "no id"})
    assert stage_fn(spark, documents_df.limit(0), "").collect() == []
    actual_df = stage_fn(spark, documents_df.union(documents_df), "")
    assert {1} <= {row["doc_id"] for row in to_records(actual_df)} <= {1, 2}
    assert name == "packing" or index_by_id(actual_df)[1]["text"] == long_text
