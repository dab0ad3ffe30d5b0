"""An FM-index over one shard's word symbols (Ferragina and Manzini, 2000), with batched queries."""

import numpy as np

from tickmart.llm import arrays

TERMINATOR = 0
SAMPLE_RATE = 8


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next wavelet tree level, following the branches given by ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """Finds all occurrences of phrases in a sequence of positive symbols.

    The Burrows-Wheeler transform is stored as a wavelet tree with one bit vector per level. Levels
    split on the least significant bit first, so the leaves are in symbol order and one traversal gives
    the number of smaller symbols plus the rank, which is a full step of backward search.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, TERMINATOR).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = np.compress(is_sampled, suffixes)
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([np.compress(~bits, bwt), np.compress(bits, bwt)])

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of each occurrence. Each phrase is a zero-padded row."""
        low, high = self._search(phrases)
        return arrays.lengths_to_row_indices(high - low), self._locate(
            arrays.ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range that matches each phrase, using backward search."""
        bounds = np.zeros((2, len(phrases)), np.int64)
        matching = np.flatnonzero(phrases.max(axis=1) >> len(self._levels) == 0)
        bounds[1, matching] = self._size
        for column in phrases.T[::-1]:
            active = matching[column[matching] != TERMINATOR]
            symbols = column[active]
            active_bounds = bounds[:, active]
            for level, bit_vector in enumerate(self._levels):
                active_bounds = bit_vector.descend(active_bounds, symbols >> level & 1)
            bounds[:, active] = active_bounds
            matching = matching[bounds[0, matching] < bounds[1, matching]]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique terminator."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    pending = suffixes = np.arange(size)
    while len(pending):
        sort_indices = np.argsort(keys)
        order[pending] = suffixes = suffixes[sort_indices]
        is_run_start = arrays.run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(pending * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        pending, suffixes = pending[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
