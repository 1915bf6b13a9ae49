"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 predictions.

The probability of an id is a weighted sum of three predictions: its frequency so far, the id that
usually follows the previous one, and the id that usually follows the previous two. The weights are
learned from which prediction was correct, separately for each combination of confidence levels.
The model is reset on every call, so each block of ids can be decoded independently.

A block is split into lanes of consecutive ids. Each lane has its own coder, but all lanes share the
model and advance in lockstep, so a step is a few vectorized operations over thousands of ids. All
arithmetic is on integers, and the decoder replays the encoder's updates exactly.
"""

import math

import numpy as np

MAX_VOCABULARY = 2**19

_IDS_PER_LANE = 1024
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_PAIR_SLOTS = 2**18
_PAIR_MULTIPLIER = 40503
_COUNT_STEP = 32
_REFRESH_STEPS = 128
_N_CONTEXT_CLASSES = 32
_SIGN_BIT = 31
_TILE_LINES = 64

_WORD_BITS = np.uint64(32)
_WORD = np.uint64(2**32)
_FULL_RANGE = 2**64 - 1


def encode_ids(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode a non-empty id array as 16-bit lane lengths followed by each lane's 32-bit words."""
    if not 0 <= ids.min() <= ids.max() < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    lanes = np.pad(
        ids.astype(np.int32, copy=False), (0, n_lanes * n_steps - len(ids))
    ).reshape(n_lanes, n_steps)
    model = _MixingModel(vocabulary_size, n_lanes)
    encoder = _Encoder(n_lanes, n_steps)
    for step_ids in _transpose_tiled(lanes):
        model.predict()
        encoder.narrow(*model.interval_of(step_ids))
        model.learn(step_ids)
    return encoder.finish()


def decode_ids(encoded: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode the output of `encode_ids` back into token ids."""
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    model = _MixingModel(vocabulary_size, n_lanes)
    decoder = _Decoder(encoded, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        step_ids[:] = model.id_at(decoder.point())
        decoder.narrow(*model.interval_of(step_ids))
        model.learn(step_ids)
    return _transpose_tiled(ids_by_step).ravel()[:n_ids]


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = math.ceil(n_ids / _IDS_PER_LANE)
    return n_lanes, math.ceil(n_ids / n_lanes)


def _transpose_tiled(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing a few rows at a time for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TILE_LINES):
        result[:, start : start + _TILE_LINES] = matrix[start : start + _TILE_LINES].T
    return result


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the entries at indices known to be valid. Bounds checking would double the cost."""
    return table.take(indices, mode="wrap")


class _SuccessorPredictor:
    """Predicts the next id for each context by majority vote, with a confidence from 0 to 3.

    Conditions are all-ones or all-zeros masks derived from the sign bit, to avoid bool-to-int conversions.
    """

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self.ids = _take_unchecked(self._table, contexts)
        self.confidence = self.ids & 3
        self.ids >>= 2

    def compare(self, ids: np.ndarray) -> None:
        """Set the lane masks `below` (prediction is less than the actual id) and `hit` (prediction equals it)."""
        self._excess = self.ids - ids
        self.below, self.hit = self._excess >> _SIGN_BIT, self._excess - 1
        self.hit >>= _SIGN_BIT
        self.hit ^= self.below

    def learn(self) -> None:
        """Raise the confidence on a hit and lower it on a miss; at 0 the actual id replaces the prediction."""
        entries, confidence = self.ids, self.confidence
        confidence -= 1
        self._excess &= confidence >> _SIGN_BIT
        entries -= self._excess
        entries <<= 2
        confidence += self.hit & 2
        # Clamp to [0, 3]: -1 becomes 0 and 4 becomes 3.
        confidence -= confidence >> 2
        entries += confidence
        # When several lanes share a context, the last write wins.
        self._table[self._contexts] = entries


class _MixingModel:
    """Partitions [0, 2 ** _TOTAL_BITS) into one interval per id, based on each lane's context."""

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._counts = np.ones(vocabulary_size, np.int64)
        self._credit = np.tile([8, 1, 1], (_N_CONTEXT_CLASSES, 1))
        self._order1 = _SuccessorPredictor(vocabulary_size)
        self._order2 = _SuccessorPredictor(_PAIR_SLOTS)
        self._last = self._last_pair = np.zeros(n_lanes, np.intp)
        self._pair_start = np.zeros(n_lanes, np.int32)
        self._n_steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up both predictions and select mixing weights based on their confidence and agreement."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(self._last_pair)
        self._situation = (order1.ids == order2.ids).view(np.int8).astype(np.int32)
        self._situation += order1.confidence << 1
        self._situation += order2.confidence << 3
        weight1 = _take_unchecked(self._weights, self._situation.astype(np.intp))
        weight2 = weight1 >> _WEIGHT_BITS
        weight1 &= 2**_WEIGHT_BITS - 1
        self._weight0 = 2**_WEIGHT_BITS - weight1
        self._weight0 -= weight2
        self._mass1, self._mass2 = (
            np.left_shift(weight, _FREQUENCY_BITS, out=weight)
            for weight in (weight1, weight2)
        )

    def interval_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and width: its weighted frequency plus the mass of each matching prediction."""
        self._last = ids.astype(np.intp)
        start = _take_unchecked(self._starts, self._last)
        width = _take_unchecked(self._starts[1:], self._last)
        width -= start
        start *= self._weight0
        width *= self._weight0
        for predictor, mass in (
            (self._order1, self._mass1),
            (self._order2, self._mass2),
        ):
            predictor.compare(ids)
            start += mass & predictor.below
            width += mass & predictor.hit
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains `point`: subtract the prediction mass below it, then look up by frequency."""
        ids1 = self._order1.ids
        ids2 = self._order2.ids
        residual = point.copy()
        second_is_lower = (ids2 - ids1) >> _SIGN_BIT
        offset1 = self._mass2 & second_is_lower
        offset2 = self._mass1 & ~second_is_lower
        for ids, mass, offset in (
            (ids1, self._mass1, offset1),
            (ids2, self._mass2, offset2),
        ):
            start = _take_unchecked(self._starts, ids.astype(np.intp))
            start *= self._weight0
            start += offset
            mass_below = np.maximum(point, start, out=offset)
            mass_below -= start
            residual -= np.minimum(mass_below, mass, out=mass_below)
        if self._owners is None:
            size = len(self._counts)
            self._owners = np.repeat(
                np.arange(size, dtype=np.min_scalar_type(size)), np.diff(self._starts)
            )
        # At these magnitudes float64 division gives the exact integer part, and is faster than integer division.
        return _take_unchecked(self._owners, (residual / self._weight0).astype(np.intp))

    def learn(self, ids: np.ndarray) -> None:
        """Update the predictors; refresh frequencies and weights after 1, 2, 4, ... steps, then at a fixed interval.

        `ids` must be the ids most recently passed to `interval_of`.
        """
        self._order1.learn()
        self._order2.learn()
        self._last_pair = ((self._pair_start + ids) & (_PAIR_SLOTS - 1)).astype(np.intp)
        np.multiply(ids, _PAIR_MULTIPLIER, out=self._pair_start)
        outcome = self._situation * 3
        outcome += np.maximum(self._order1.hit & 1, self._order2.hit & 2)
        np.add.at(self._counts, self._last, _COUNT_STEP)
        self._credit += np.bincount(outcome, minlength=self._credit.size).reshape(-1, 3)
        self._n_steps += 1
        if self._n_steps.bit_count() == 1 or self._n_steps % _REFRESH_STEPS == 0:
            self._refresh()

    def _refresh(self) -> None:
        """Recompute the integer frequencies and mixing weights, keeping every id's interval non-empty."""
        frequency_budget = 2**_FREQUENCY_BITS - len(self._counts)
        frequencies = 1 + self._counts * frequency_budget // self._counts.sum()
        self._starts, self._owners = (
            np.append(0, frequencies).cumsum(dtype=np.int32),
            None,
        )
        _, weight1, weight2 = (self._credit.T << _WEIGHT_BITS) // self._credit.sum(
            axis=1
        )
        self._weights = (weight2 << _WEIGHT_BITS | weight1).astype(np.int32)


class _Encoder:
    """One 64-bit range encoder per lane, emitting a 32-bit word whenever its range drops below 2 ** 32."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, _FULL_RANGE, np.uint64)
        self._room = n_steps + 2
        self._words = np.zeros(n_lanes * self._room, "<u4")
        self._next = np.arange(n_lanes) * self._room

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._range >>= _TOTAL_BITS
        increment = np.multiply(self._range, start, out=start)
        self._low += increment
        self._range *= width
        carry_positions = self._next[np.flatnonzero(self._low < increment)] - 1
        while carry_positions.size:
            self._words[carry_positions] += 1
            carry_positions = carry_positions[self._words[carry_positions] == 0] - 1
        self._shift_out(np.flatnonzero(self._range < _WORD))

    def finish(self) -> bytes:
        lanes = np.arange(len(self._low))
        self._shift_out(lanes)
        self._shift_out(lanes)
        lengths = self._next - lanes * self._room
        is_used = np.arange(self._room) < lengths[:, None]
        return lengths.astype("<u2").tobytes() + self._words[is_used.ravel()].tobytes()

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = _take_unchecked(self._low, lanes)
        positions = _take_unchecked(self._next, lanes)
        self._words[positions] = (low >> _WORD_BITS).astype("<u4")
        self._low[lanes], self._next[lanes] = low << _WORD_BITS, positions + 1
        self._range[lanes] = _take_unchecked(self._range, lanes) << _WORD_BITS


class _Decoder:
    """Mirrors the encoder's ranges, tracking each lane's code value as an offset from the start of its range."""

    def __init__(self, encoded: bytes, n_lanes: int):
        lengths = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
        self._words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(
            np.uint32
        )
        lane_starts = np.cumsum(lengths) - lengths
        self._above = (
            self._words[lane_starts].astype(np.uint64) << _WORD_BITS
            | self._words[lane_starts + 1]
        )
        self._range = np.full(n_lanes, _FULL_RANGE, np.uint64)
        self._next = lane_starts + 2

    def point(self) -> np.ndarray:
        return (self._above // (self._range >> _TOTAL_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._range >>= _TOTAL_BITS
        self._above -= np.multiply(self._range, start, out=start)
        self._range *= width
        lanes = np.flatnonzero(self._range < _WORD)
        positions = _take_unchecked(self._next, lanes)
        self._above[lanes] = _take_unchecked(
            self._above, lanes
        ) << _WORD_BITS | _take_unchecked(self._words, positions)
        self._next[lanes] = positions + 1
        self._range[lanes] = _take_unchecked(self._range, lanes) << _WORD_BITS
