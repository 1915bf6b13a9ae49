"""MinHash signatures and exact and estimated Jaccard similarity for sets of word shingles."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import xxhash

SIGNATURE_LENGTH = 128
"""The number of MinHash values per signature."""

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(SIGNATURE_LENGTH)],
    np.uint32,
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048
_SKETCH_BATCH_SIZE = 64
_MAX_CELLS_PER_BATCH = 2**21


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of all `width`-word shingles; shorter non-empty input is one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = min(width, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * _GOLDEN_RATIO
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def compute_minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each of `SIGNATURE_LENGTH` permutations of 32-bit values."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    signature = np.full(SIGNATURE_LENGTH, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = _MULTIPLIERS[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def signature_to_sketch(signature: np.ndarray) -> bytes:
    """Reduce each MinHash value to one byte. Equal values give equal bytes, so sketches never undercount matches."""
    return (signature ^ (signature >> 8)).astype(np.uint8).tobytes()


def min_signature_matches(threshold: Fraction, miss_rate: float) -> int:
    """Return the number of matching MinHash values reached by all but `miss_rate` of pairs at the threshold."""
    n, p = SIGNATURE_LENGTH, float(threshold)
    binomial_cdf = accumulate(
        math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
    )
    return next(
        k for k, probability in enumerate(binomial_cdf) if probability > miss_rate
    )


def agreeing_sketches(sketches: Sequence[bytes], agreement: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs that match in at least `agreement` positions."""
    matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
        len(sketches), SIGNATURE_LENGTH
    )
    batches = (
        matrix[start : start + _SKETCH_BATCH_SIZE, None]
        for start in range(0, len(matrix), _SKETCH_BATCH_SIZE)
    )
    return np.concatenate(
        [
            (batch == matrix).sum(axis=2, dtype=np.uint8) >= agreement
            for batch in batches
        ]
    )


def similar_texts(
    texts: Sequence[bytes], width: int, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the text pairs whose exact Jaccard similarity is at least `threshold`.

    Compares shingles rather than their hashes. Intersection sizes are the product of the text-by-shingle
    incidence matrix with its transpose; only shingles shared by several texts need a column.
    """
    shingle_ids, counter = {}, count()
    sets = [
        np.fromiter(
            map(shingle_ids.setdefault, _extract_shingles(text, width), counter),
            np.int64,
        )
        for text in texts
    ]
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    is_shared = np.bincount(shingles) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = np.count_nonzero(is_shared)
    batch_size = _MAX_CELLS_PER_BATCH // len(sets)
    for start in range(0, n_columns, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )


def _extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )
