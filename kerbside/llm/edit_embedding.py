"""CGK embedding of edit distance into Hamming distance, and exact edit distance computation.

A random walk scans a text from left to right. At each step it emits the current character, and a
random bit that depends only on the step and that character decides whether it advances. All texts
share these bits, so two walks soon realign after an edit (Chakraborty, Goldenberg and Koucký,
"Streaming algorithms for embedding and computing edit distance in the low distance regime", 2016).

A fingerprint stores one byte of the output at each of a few sampled steps. Each sample is uniformly
distributed over the whole walk, and walks of similar length sample the same steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np

NUM_WALKS = 4
SAMPLES_PER_WALK = 32

# The random bits repeat after this many steps, far beyond any offset a walk can recover from.
_PERIOD = 512
# Characters with the same low seven bits share random bits.
_NUM_CHAR_CLASSES = 128
_CHARS_PER_BATCH = 6_000_000
_JUMPS = 64
_CODE_POINT_BITS = 21
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# At up to one edit per this many characters, Ukkonen's algorithm is far cheaper than the full table.
_CHARS_PER_DIAGONAL = 200


class EditEmbedding:
    """Seeded random bits and sample steps. Fingerprints are only comparable for the same seed."""

    def __init__(self, seed: int):
        rng = np.random.RandomState(seed)
        advances = rng.randint(2, size=(NUM_WALKS, _PERIOD, _NUM_CHAR_CLASSES)).astype(
            bool
        )
        dwell_steps = np.ones(advances.shape, np.uint8)
        is_stalled = ~advances
        while is_stalled.any():
            dwell_steps += is_stalled
            is_stalled = ~advances & np.roll(is_stalled, -1, axis=1)

        # Both tables are indexed by state (which encodes walk and step) plus character class.
        walk, step, _ = np.indices(dwell_steps.shape)
        self._stays = dwell_steps.ravel()
        self._next_state = (
            (walk * _PERIOD + (step + dwell_steps) % _PERIOD) * _NUM_CHAR_CLASSES
        ).ravel()

        # As in jump consistent hashing, each sample uses its last jump that falls within the walk.
        self._jumps = np.zeros((NUM_WALKS, SAMPLES_PER_WALK, _JUMPS), np.int64)
        for jump in range(1, _JUMPS):
            next_step = (self._jumps[..., jump - 1] + 1) / rng.rand(
                NUM_WALKS, SAMPLES_PER_WALK
            )
            self._jumps[..., jump] = np.minimum(next_step, 2**40)

    def fingerprints(self, texts: Sequence[str]) -> np.ndarray:
        """Return a row of ``NUM_WALKS * SAMPLES_PER_WALK`` bytes per text; zeros for empty text."""
        samples = np.zeros((len(texts), NUM_WALKS, SAMPLES_PER_WALK), np.uint8)
        for batch_indices in _batch_by_length(texts):
            encoded_texts = [
                np.frombuffer(texts[index].encode("utf-32-le"), np.uint32)
                for index in batch_indices
            ]
            for index, code_points, dwell_steps in zip(
                batch_indices, encoded_texts, self._walk(encoded_texts)
            ):
                samples[index] = self._sample(
                    code_points, dwell_steps[: len(code_points)]
                )
        return samples.reshape(len(texts), NUM_WALKS * SAMPLES_PER_WALK)

    def _walk(self, encoded_texts: list[np.ndarray]) -> np.ndarray:
        """Count the steps spent per text, character and walk, vectorized across texts and walks."""
        char_classes = np.zeros(
            (len(encoded_texts), max(map(len, encoded_texts))), np.uint8
        )
        for row, code_points in zip(char_classes, encoded_texts):
            row[: len(code_points)] = code_points % _NUM_CHAR_CLASSES
        char_classes = char_classes.T.repeat(NUM_WALKS, axis=1)
        state = np.tile(
            np.arange(NUM_WALKS) * _PERIOD * _NUM_CHAR_CLASSES, len(encoded_texts)
        )
        for row in char_classes:
            state += row
            row[:] = self._stays.take(state)
            state = self._next_state.take(state)
        return char_classes.reshape(-1, len(encoded_texts), NUM_WALKS).swapaxes(0, 1)

    def _sample(self, code_points: np.ndarray, dwell_steps: np.ndarray) -> np.ndarray:
        """Return a one-byte hash of the step and its emitted character for each walk and sample."""
        end_steps = dwell_steps.T.cumsum(axis=1, dtype=np.int64)
        sampled_steps = (
            self._jumps * (self._jumps < end_steps[:, -1, None, None])
        ).max(axis=2)
        positions = [
            row.searchsorted(steps, "right")
            for row, steps in zip(end_steps, sampled_steps)
        ]
        hash_input = (sampled_steps << _CODE_POINT_BITS) + code_points[positions] + 1
        return hash_input.astype(np.uint64) * _HASH_MULTIPLIER >> 56


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return None
    # Strip the common prefix and suffix. Neither that nor reversing both texts changes the distance.
    for _ in range(2):
        prefix_length = _common_prefix_length(left, 0, right, 0)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    ukkonen_limit = min(limit, len(shorter) // _CHARS_PER_DIAGONAL)
    distance = _ukkonen_distance(left, right, ukkonen_limit)
    if distance is not None or ukkonen_limit == limit:
        return distance
    distance = _myers_distance(longer, shorter)
    return distance if distance <= limit else None


def _myers_distance(longer: str, shorter: str) -> int:
    """Compute the unbounded edit distance with the bit-parallel algorithm (Myers, 1999).

    Each DP column is stored as two bit vectors marking its positive and negative vertical deltas.
    """
    match_masks = dict.fromkeys(longer + shorter, 0)
    for position, char in enumerate(longer):
        match_masks[char] |= 1 << position
    row_mask = (1 << len(longer)) - 1
    vert_pos, vert_neg = row_mask, 0
    for char in shorter:
        match_or_neg = match_masks[char] | vert_neg
        diag_zero = ((vert_pos + (match_or_neg & vert_pos)) ^ vert_pos) | match_or_neg
        horiz_nonpos = ((vert_pos | diag_zero) ^ vert_neg) << 1
        overlap = horiz_nonpos & diag_zero
        vert_pos = (((vert_pos & diag_zero) << 1) | (horiz_nonpos ^ overlap)) & row_mask
        vert_neg = diag_zero ^ overlap
    return len(shorter) + vert_pos.bit_count() - (vert_neg & row_mask).bit_count()


def _ukkonen_distance(left: str, right: str, limit: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``limit``.

    Tracks the furthest-reaching point on each diagonal per edit count (Ukkonen, 1985), so it takes
    about ``limit ** 2`` steps plus one comparison of the texts, regardless of their length.
    """
    target_diag = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(limit + 1):
        remaining = limit - edits
        previous = furthest
        furthest = {}
        min_diag = max(-edits, target_diag - remaining)
        max_diag = min(edits, target_diag + remaining)
        for diag in range(max(min_diag, -len(left)), min(max_diag, len(right)) + 1):
            after_edit = max(previous.get(diag, -2), previous.get(diag + 1, -2)) + 1
            start = min(
                max(after_edit, previous.get(diag - 1, -1)),
                len(left),
                len(right) - diag,
            )
            furthest[diag] = start + _common_prefix_length(
                left, start, right, start + diag
            )
        if furthest.get(target_diag) == len(left):
            return edits
    return None


def _common_prefix_length(left: str, i: int, right: str, j: int) -> int:
    """Find the common prefix length of ``left[i:]`` and ``right[j:]`` by galloping search."""
    length = 0
    step = 1
    max_length = min(len(left) - i, len(right) - j)
    while step:
        end = length + step
        if (
            end <= max_length
            and left[i + length : i + end] == right[j + length : j + end]
        ):
            length, step = end, 2 * step
        else:
            step //= 2
    return length


def _batch_by_length(texts: Sequence[str]) -> Iterator[list[int]]:
    """Yield the indices of non-empty texts, batched by length to limit the padded batch size."""
    indices = sorted(
        (i for i, text in enumerate(texts) if text), key=lambda i: -len(texts[i])
    )
    while indices:
        batch_size = _CHARS_PER_BATCH // len(texts[indices[0]]) + 1
        yield indices[:batch_size]
        indices = indices[batch_size:]
