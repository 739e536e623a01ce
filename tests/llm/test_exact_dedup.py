import hashlib

import pytest

from skyhex.llm.exact_dedup import fold_case_and_spaces, group_copies
from tests.compare import values
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, create_corpus_df

_COMMON_PREFIX = "the same long opening " * 20
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *["hot"] * 60,
    *(_COMMON_PREFIX + str(n % 17) for n in range(50)),
    "hot ",
    "Hot",
]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions_and_batches(spark, keep, choose):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    result = index_by_id(group_copies(create_corpus_df(session, TEXTS), keep=keep))
    for doc_id, text in enumerate(TEXTS):
        group = [
            other_id
            for other_id, other_text in enumerate(TEXTS)
            if (other_text or "") == (text or "")
        ]
        assert result[doc_id] == {
            "doc_id": doc_id,
            "keep_id": choose(group),
            "group_size": len(group),
            "kept": doc_id == choose(group),
            "text_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }


def test_groups_duplicates_by_normalized_text(spark):
    documents = create_corpus_df(spark, ["A  b", " a B\n", "ab"])
    groups = group_copies(documents, normalize=fold_case_and_spaces)
    assert values(groups, "doc_id", "keep_id") == [(0, 0), (1, 0), (2, 2)]
