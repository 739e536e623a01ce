from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyhex.llm import byte_bpe
from skyhex.llm.packing import (
    split_into_pieces,
    assign_length_buckets,
    pack_documents,
    piece_lengths,
)
from skyhex.llm.plans import tokenizer_path
from tests.compare import to_records, values
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_prose

TEXTS = [*EDGE_CASE_TEXTS, *(generate_prose(Random(n), n) for n in (7, 300, 300, 2500))]


def assert_encoding_matches_library(encoder, tokenizer, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).tolist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_piece_lengths_follow_binary_decomposition():
    assert piece_lengths(2600, 1024) == [1024, 1024, 512, 32, 8]
    assert piece_lengths(1024, 1024) == [1024]
    assert piece_lengths(7, 2) == [2, 2, 2, 1]


def test_cached_word_encoding_matches_full_text_encoding(bpe_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 2000)
    encoder = byte_bpe.ByteBpe(Path(bpe_file).read_bytes())
    tokenizer = Tokenizer.from_file(bpe_file)
    fragments = st.sampled_from(
        [*"  \n\t \x1c\x85aé1'.,ß×😀", "'s", "the", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=1000)
    @given(
        st.lists(st.lists(fragments, max_size=14).map("".join), min_size=1, max_size=4)
    )
    def check_encoding(texts):
        assert_encoding_matches_library(encoder, tokenizer, texts)

    check_encoding()


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    encoder = byte_bpe.ByteBpe(Path(path).read_bytes())
    assert_encoding_matches_library(encoder, Tokenizer.from_file(path), TEXTS[1:])


def test_pieces_reconstruct_document_tokens(spark, bpe_file):
    tokenizer = Tokenizer.from_file(bpe_file)
    pieces_by_doc = defaultdict(list)
    for row in to_records(
        pack_documents(create_corpus_df(spark, TEXTS), bpe_file).orderBy("start")
    ):
        pieces_by_doc[row["doc_id"]].append(row)
    for doc_id, text in enumerate(TEXTS):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row["length"] for row in pieces_by_doc[doc_id]] == piece_lengths(
            len(token_ids), 1024
        )
        for row in pieces_by_doc[doc_id]:
            assert (
                np.frombuffer(row["ids"], "<u4").tolist()
                == token_ids[row["start"] :][: row["length"]]
            )
            assert (row["doc_tokens"], row["offset"]) == (len(token_ids), 0)


def test_bucket_numbering_is_contiguous_and_independent_of_partitioning(
    spark, bpe_file
):
    def build_sequences(num_partitions, shards=7):
        pieces_df = split_into_pieces(
            create_corpus_df(spark, TEXTS, num_partitions), bpe_file, max_length=16
        )
        return assign_length_buckets(
            pieces_df.drop("ids"), batch_tokens=64, shards=shards
        )

    sequences_df = build_sequences(1)
    rows = to_records(sequences_df.orderBy("sequence_id"))
    assert [row["sequence_id"] for row in rows] == list(range(len(rows)))
    assert [row["length"] for row in rows] == sorted(
        (row["length"] for row in rows), reverse=True
    )
    bucket_counts = Counter()
    for row in rows:
        assert row["bucket_position"] == bucket_counts[row["length"]]
        assert row["batch"] == bucket_counts[row["length"]] * row["length"] // 64
        bucket_counts[row["length"]] += 1
    assert values(build_sequences(4)) == values(sequences_df)
    assert (
        values(build_sequences(2, shards=1))
        == values(build_sequences(2, shards=None))
        == values(sequences_df)
    )


def test_max_length_must_be_power_of_two(spark, bpe_file):
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(create_corpus_df(spark, []), bpe_file, max_length=1000)
