import pytest
from pyspark.sql.functions import lit, raise_error, upper

from skyhex.llm.resumable import run_stages
from tests.compare import values
from tests.llm.texts import create_corpus_df


def with_text(spark, docs, data_dir):
    return docs.filter("text != ''")


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn("text", raise_error(lit("stopped")).cast("string"))


def write_corpus_dir(spark, path, texts):
    create_corpus_df(spark, texts).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_resumed_run_skips_completed_stages(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path / "data", ["a", None, "b"])
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark, [("filter", with_text), ("rewrite", failing)], data_dir, output_dir
        )

    results = run_stages(
        spark, [("filter", failing), ("rewrite", in_capitals)], data_dir, output_dir
    )
    assert [(stage.name, stage.n_rows) for stage in results] == [
        ("filter", 2),
        ("rewrite", 2),
    ]
    assert values(spark.read.parquet(results[-1].table), "doc_id", "text") == [
        (0, "A"),
        (2, "B"),
    ]
    assert (
        run_stages(
            spark, [("filter", failing), ("rewrite", failing)], data_dir, output_dir
        )
        == results
    )


def test_handles_empty_stage_output(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path / "data", [None])
    output_dir = str(tmp_path / "out")
    results = run_stages(
        spark, [("filter", with_text), ("rewrite", in_capitals)], data_dir, output_dir
    )
    assert [stage.n_rows for stage in results] == [0, 0]


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    stages = [("filter", with_text)]
    output_dir = str(tmp_path / "out")
    run_stages(
        spark, stages, write_corpus_dir(spark, tmp_path / "one", ["a"]), output_dir
    )
    with pytest.raises(ValueError, match="was made from"):
        run_stages(
            spark,
            stages,
            write_corpus_dir(spark, tmp_path / "other", ["b"]),
            output_dir,
        )
