"""Contract tests for all operators: nulls, duplicates, long texts, extra columns and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

from skyhex.llm import warc
from skyhex.llm.boilerplate import remove_boilerplate
from skyhex.llm.exact_dedup import group_copies
from skyhex.llm.jaccard_join import near_copy_components
from skyhex.llm.packing import pack_documents
from skyhex.llm.passage_dedup import remove_repeated_passages
from skyhex.llm.plans import BYTE_BPE_FILE, SENTENCEPIECE_FILE, tokenizer_path
from skyhex.llm.quality_ranking import classify_quality
from skyhex.llm.quality_rules import judge_quality
from skyhex.llm.secret_scan import find_secrets
from skyhex.llm.segmentation import sample_segmentations
from skyhex.session import new_scratch_path, create_small_df
from tests.compare import assert_same_rows, values
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

CONFLICTING_COLUMNS = "count row kept names outcome spans site key winner content payload refers_to".split()
SCHEMA = "doc_id long, text string, source string"
_LONG_TEXT = generate_prose(Random(1), 60_000)
CLEAN_ROWS = [
    *((n, text, None if n % 2 else "site") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), _LONG_TEXT, "a"),
    (2**63 - 1, _LONG_TEXT + " more", "b"),
]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    *CLEAN_ROWS[:5],
    (None, "no id", "a"),
    (None, None, None),
    (3, "a lesser text", "c"),
]


def classified(rows):
    labels = create_small_df(
        rows.sparkSession, [(5, 1), (10, 0)], "doc_id long, quality int"
    )
    return classify_quality(rows, labels)


def archived(rows):
    archive_dir = new_scratch_path(rows.sparkSession, "archive")
    pages = rows.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    return warc.read_records(archive_dir, warc.write_archive(pages, archive_dir))


OPERATORS = {
    "packing": lambda rows: pack_documents(rows, tokenizer_path(BYTE_BPE_FILE)),
    "ranking": classified,
    "boilerplate": remove_boilerplate,
    "archive": archived,
    "rules": judge_quality,
    "passages": remove_repeated_passages,
    "copies": group_copies,
    "segmentation": lambda rows: sample_segmentations(
        rows, tokenizer_path(SENTENCEPIECE_FILE)
    ),
    "near_copies": near_copy_components,
    "secrets": find_secrets,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", OPERATORS)
def test_ignores_duplicates_null_ids_and_extra_columns(spark, name):
    dirty_df = create_small_df(spark, DIRTY_ROWS, SCHEMA).repartition(3)
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit(1), lit(2)))
    )
    expected = values(
        OPERATORS[name](create_small_df(spark, CLEAN_ROWS, SCHEMA).coalesce(1))
    )
    assert {row[0] for row in expected} == {row[0] for row in CLEAN_ROWS}
    assert_same_rows(values(OPERATORS[name](dirty_df)), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_null_text(spark, name):
    empty_result = OPERATORS[name](create_small_df(spark, [], SCHEMA))
    null_text_result = OPERATORS[name](
        create_small_df(spark, [(1, None, None)], SCHEMA)
    )
    assert empty_result.collect() == [] and len(null_text_result.collect()) == 1
    assert empty_result.dtypes == null_text_result.dtypes
