"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from pathlib import Path

import pytest
import tiktoken

from barrelcast.llm import queries
from barrelcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_documents,
    encode_documents,
)
from barrelcast.llm.vocabularies import parse_rank_file, vocabulary_path
from barrelcast.sources.datasets import read_dataset
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows


def make_tiktoken_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(byte_ranks) -> tiktoken.Encoding:
    return make_tiktoken_encoding(parse_rank_file(Path(byte_ranks).read_bytes()))


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc_id, text in (
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_edge_cases_match_tiktoken_and_round_trip(
    odd_docs, no_docs, byte_ranks, library
):
    encoded_df = encode_documents(odd_docs, byte_ranks)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, library.encode_ordinary(text or ""))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert_rows_equal(
        decode_documents(encoded_df, byte_ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()],
    )
    assert encode_documents(no_docs, byte_ranks).isEmpty()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_texts_match_tiktoken_and_round_trip(name):
    rng = random.Random(0)
    tokens = parse_rank_file(Path(vocabulary_path(name)).read_bytes())
    codec = ByteCodec(tokens)
    reference = make_tiktoken_encoding(tokens)
    edge_case_chars = sorted(set("".join(filter(None, EDGE_CASE_TEXTS))))
    alphabet = [
        *edge_case_chars,
        "'s",
        *"   eeaa''\u0558\U00011de0",
        *map(chr, range(128, 256, 5)),
    ]
    for i in range(2000):
        text = "".join(rng.choices(alphabet, k=i % 40))
        ids = codec.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    tokens = [*(bytes([byte]) for byte in range(256)), b"xyz"]
    assert ByteCodec(tokens).encode("xyz,xyzx").tolist() == make_tiktoken_encoding(
        tokens
    ).encode_ordinary("xyz,xyzx")


def test_rejects_rank_file_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        parse_rank_file(b"YQ== 0\nYg== 1\n")
