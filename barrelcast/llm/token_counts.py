"""Count BPE tokens without materializing them: each merge reduces the symbol count by one."""

import heapq
import json
import re
from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from barrelcast.llm.documents import doc_id, encode_utf8
from barrelcast.llm.memos import MemoCache, CachedWordMapper
from barrelcast.llm.tasks import Rows, batched_by_size, map_rows
from barrelcast.llm.vocabularies import broadcast_file, drops_whitespace, load_tokenizer

# Tokenizer options that affect the token count and that `TokenCounter` does not support.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_TEXT_BATCH_BYTES = 6 * 2**20
_ROW_OVERHEAD_BYTES = 100
_MAX_POSITIONS = 2**31


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document, using a BPE tokenizer JSON file.

    BOS and EOS tokens are not added, and a special token inside a text counts as one token. Texts are
    never truncated; null is treated as empty. Rows are counted independently, so null ids and duplicate
    rows are preserved, and empty input returns no rows. No shuffle is required.
    """
    tokenizer_file = broadcast_file(docs.sparkSession, tokenizer_path)
    _get_token_counter(tokenizer_file.value)

    def count_partition_tokens(rows: Rows) -> Rows:
        counter = _get_token_counter(tokenizer_file.value)
        for batch in batched_by_size(
            rows, lambda row: len(row[1]) + _ROW_OVERHEAD_BYTES, _TEXT_BATCH_BYTES
        ):
            doc_ids, texts = zip(*batch, strict=True)
            yield from zip(doc_ids, map(len, texts), counter.count(texts), strict=True)

    return map_rows(
        docs.select(doc_id(), encode_utf8().alias("text")),
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair and the leftmost on ties.

    Symbols are kept in a doubly linked list and candidate pairs in a heap, giving O(n log n) time.
    Stale entries, whose symbols changed after they were pushed, are skipped. Each heap entry packs
    the rank and the left symbol's position into one integer to limit memory use on very long words.
    """
    heap = [
        ranks[pair] * _MAX_POSITIONS + left
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapq.heapify(heap)
    # The trailing None is a sentinel both after the last symbol and, at index -1, before the first.
    symbols = [*symbols, None]
    prev_index = array("i", range(-1, len(symbols) - 1))
    next_index = array("i", range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        rank, left = divmod(heapq.heappop(heap), _MAX_POSITIONS)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        n_merges += 1
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heapq.heappush(heap, rank * _MAX_POSITIONS + first)
    return n_merges


class TokenCounter:
    """Counts tokens by applying a tokenizer file's normalizer, pre-tokenizer and BPE merges."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _ADDED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        unsupported += ["normalized"] * bool(
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE can be counted, not {model['type']} with options {unsupported}"
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

        tokenizer = load_tokenizer(content)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            CachedWordMapper(self._count_words) if drops_whitespace(tokenizer) else None
        )
        self._by_pre_token = MemoCache(self._count_pre_token)

    def count(self, texts: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each UTF-8 text."""
        if self._by_word is None:
            return list(map(self._count_text, texts))
        return [
            int(np.frombuffer(packed_counts, "<u4").sum())
            for packed_counts in self._by_word.translate(texts)
        ]

    def _count_words(self, words: list[bytes]) -> list[bytes]:
        return [self._count_text(word).to_bytes(4, "little") for word in words]

    def _count_text(self, text: bytes) -> int:
        segments = self._special.split(text.decode(errors="replace"))
        n_tokens = len(segments) - 1
        for segment in filter(None, segments):
            segment = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            pre_tokens = (
                self._pre_tokenizer.pre_tokenize_str(segment)
                if self._pre_tokenizer
                else [(segment, None)]
            )
            n_tokens += sum(
                self._by_pre_token[pre_token]
                for pre_token, _ in pre_tokens
                if pre_token
            )
        return n_tokens

    def _count_pre_token(self, pre_token: str) -> int:
        symbols = [
            symbol
            for symbol in (*pre_token[:-1], pre_token[-1] + self._word_end)
            if symbol in self._alphabet
        ]
        return len(symbols) - count_merges(symbols, self._ranks)


@lru_cache(maxsize=1)
def _get_token_counter(content: bytes) -> TokenCounter:
    """Return a per-process counter so that its caches are reused across tasks."""
    return TokenCounter(content)
