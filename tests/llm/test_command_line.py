import pytest
from pyspark.errors import AnalysisException

from skyhex.llm.__main__ import main
from tests.compare import values
from tests.llm.texts import create_corpus_df


def test_writes_plan_output_and_refuses_to_overwrite(spark, tmp_path):
    create_corpus_df(spark, ["a", "b", "a"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = [
        "exact_copy_groups",
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/groups",
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert values(groups.select("doc_id", "keep_id")) == [(0, 2), (1, 1), (2, 2)]
