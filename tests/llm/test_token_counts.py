"""Tests for token counts, using the tokenizers library as the reference."""

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from barrelcast.llm import queries
from barrelcast.llm.memos import MemoCache, CachedWordMapper
from barrelcast.llm.token_counts import TokenCounter, count_merges, count_tokens
from barrelcast.llm.vocabularies import vocabulary_path
from barrelcast.sources.datasets import read_dataset
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows


def reference_token_counts(rows: list[tuple], path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


def test_sample_token_counts_match_reference(spark, sample_dir, word_tokenizer):
    rows = (
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row, row[-1] > 2048) for row in reference_token_counts(rows, word_tokenizer)
    ]
    assert_rows_equal(queries.token_counts(spark, sample_dir), expected)


def test_edge_case_token_counts_match_reference(odd_docs, no_docs, word_tokenizer):
    assert_rows_equal(
        count_tokens(odd_docs, word_tokenizer),
        reference_token_counts(make_edge_case_rows(), word_tokenizer),
    )
    assert count_tokens(no_docs, word_tokenizer).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_text_token_counts_match_reference(name):
    rng = random.Random(0)
    path = vocabulary_path(name)
    characters = [
        *sorted(set("".join(filter(None, EDGE_CASE_TEXTS)))),
        *"   eeaa''",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(characters, k=doc_id % 40)))
        for doc_id in range(2000)
    ]
    counter = TokenCounter(Path(path).read_bytes())
    assert counter.count([text.encode() for _, text in rows]) == [
        row[-1] for row in reference_token_counts(rows, path)
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert (
        count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    )
    assert count_merges([], {}) == 0


def test_rejects_tokenizer_with_bpe_dropout(word_tokenizer):
    tokenizer_config = json.loads(Path(word_tokenizer).read_bytes())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(json.dumps(tokenizer_config).encode())


def test_caches_stay_bounded_and_return_correct_values():
    words = [str(i % 500).encode() for i in range(2000)]
    cache = MemoCache(int, max_bytes=2000)
    assert [cache[word] for word in words] == list(map(int, words))
    assert 0 < len(cache) < 20
    mapper = CachedWordMapper(
        lambda uncached_words: (word + b"," for word in uncached_words), max_bytes=2000
    )
    for batch in (words[:9], words, words[8::-1], words[20::-1]):
        assert mapper.translate([b" ".join(batch), b"", b" \n7\t"]) == [
            b",".join(batch) + b",",
            b"",
            b"7,",
        ]
