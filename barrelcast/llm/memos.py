"""In-process caches for per-word results. A small set of frequent words makes up most of a corpus.

Both caches are size-bounded. When full, they evict the newest quarter, since frequent words tend to be cached early.
"""

from collections.abc import Callable, Iterable, Sequence, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CACHE_BYTES = 64 * 2**20
_DICTIONARY_ENTRY_BYTES = 110
_BINARY_TYPE = pa.large_binary()


class MemoCache[K: Sized, V](dict[K, V]):
    """Memoizes a per-word function: indexing computes the value on a miss and is a plain dict lookup on a hit."""

    def __init__(self, compute_fn: Callable[[K], V], max_bytes: int = _MAX_CACHE_BYTES):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, word: K) -> V:
        self[word] = result = self._compute(word)
        self._bytes += self._room_for(word, result)
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes * 3 // 4:
                self._bytes -= self._room_for(*self.popitem())
        return result

    @staticmethod
    def _room_for(word: K, result: V) -> int:
        return (
            _DICTIONARY_ENTRY_BYTES
            + len(word)
            + (len(result) if isinstance(result, bytes) else 0)
        )


class CachedWordMapper:
    """Maps each word in a batch of texts to bytes, computing all cache misses in one call.

    Cached words are never converted to Python objects. Each call scans the whole cache, so pass megabytes at a time.
    If `split` is given, word parts are cached instead; their results must concatenate to the whole word's result.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = _MAX_CACHE_BYTES,
        split: Callable[[pa.Array], Sequence[pa.Array]] | None = None,
    ):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._split = split
        # Leading or trailing whitespace produces an empty word, which maps to empty bytes.
        self._known = pa.table(
            {
                "word": pa.array([b""], _BINARY_TYPE),
                "result": pa.array([b""], _BINARY_TYPE),
            }
        )

    def translate(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the concatenated per-word results for each UTF-8 text."""
        words = pc.ascii_split_whitespace(
            pa.array(texts, _BINARY_TYPE).view(pa.large_string())
        )
        encoded = words.flatten().view(_BINARY_TYPE).dictionary_encode()
        lookup_fn = self._look_up_by_parts if self._split else self._look_up
        results_by_text = pa.ListArray.from_arrays(
            words.offsets, lookup_fn(encoded.dictionary).take(encoded.indices)
        )
        return pc.binary_join(results_by_text, pa.scalar(b"", _BINARY_TYPE)).to_pylist()

    def _look_up_by_parts(self, unique_words: pa.Array) -> pa.Array:
        parts = self._split(unique_words.view(pa.large_string()))
        encoded = pa.concat_arrays(parts).view(_BINARY_TYPE).dictionary_encode()
        results = self._look_up(encoded.dictionary).take(encoded.indices)
        results_by_part = (
            results.slice(i * len(unique_words), len(unique_words))
            for i in range(len(parts))
        )
        return pc.binary_join_element_wise(
            *results_by_part, pa.scalar(b"", _BINARY_TYPE)
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], value_set=unique_words)
        hit_indices = indices.drop_null().to_numpy()
        cached_results = self._known["result"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_words = unique_words.take(miss_indices)
        new_results = pa.array(
            self._compute(new_words.to_numpy(zero_copy_only=False).tolist()),
            _BINARY_TYPE,
        )
        self._remember(pa.table({"word": new_words, "result": new_results}))
        results = pa.concat_arrays([*cached_results.chunks, new_results])
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, new_entries: pa.Table) -> None:
        if new_entries.num_rows:
            self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > self._max_bytes:
            while (
                self._known.nbytes > self._max_bytes * 3 // 4
                and self._known.num_rows > 1
            ):
                self._known = pa.Table.from_batches(self._known.to_batches()[:-1])
