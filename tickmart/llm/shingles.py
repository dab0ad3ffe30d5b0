"""Task-local word shingle sets, with partition signatures and exact overlap computation."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tickmart.llm import arrays
from tickmart.llm.words import Words

# Maximum set size in each size band. The bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(64)).astype(np.int64))
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 2**22


class Signatures(NamedTuple):
    """Partition signatures with one entry per (set, size band) pair. ``offsets`` delimits each entry's keys.

    Each segment has weight 1, or 2 with its deletion keys. The similarity threshold bounds the total weight
    on which matching sets can differ. ``spare`` is the weight a set can skip without missing any match.
    """

    row: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    segments: np.ndarray
    whole: np.ndarray


class ShingleSets:
    """The distinct shingles of each text in a batch. A text with 1 to ``width`` words yields a single shingle.

    Shingles have equal ``ids`` if and only if their words match. The ids are only valid within this instance.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        self._words, self._width = Words(texts), width
        encoded = self._words.strings().dictionary_encode()
        padded_ids, starts = self._words.padded(
            encoded.indices.to_numpy().astype(np.int64) + 1, width, 0
        )
        counts = np.maximum(self._words.counts - width + 1, self._words.counts > 0)
        positions = arrays.ranges(starts, counts)
        rows = arrays.lengths_to_row_indices(counts)
        ids = padded_ids[positions]
        for shift in range(1, width):
            ids = _encode_pairs(
                ids, padded_ids[positions + shift], len(encoded.dictionary) + 1
            )
        unique_indices = np.flatnonzero(
            ~pd.Index(_encode_pairs(ids, rows, len(counts))).duplicated()
        )
        self._places = positions[unique_indices]
        self.rows = rows[unique_indices]
        self.ids = ids[unique_indices]
        self.sizes = np.bincount(self.rows, minlength=len(counts))

    def signatures(self, percent: int, deletions: bool) -> Signatures:
        """Hash-partition each set into segments for its own size band and those of larger candidate matches.

        A key hashes a segment's full subset (``whole``) or, with ``deletions``, that subset minus one shingle.
        """
        max_match_size = self.sizes * 100 // percent
        own_band = np.searchsorted(_BAND_UPPER_BOUNDS, self.sizes)
        band_counts = (
            np.searchsorted(_BAND_UPPER_BOUNDS, max_match_size) - own_band + 1
        ) * (self.sizes > 0)
        row = arrays.lengths_to_row_indices(band_counts)
        band = arrays.ranges(own_band, band_counts)
        size = self.sizes[row]
        band_max = _BAND_UPPER_BOUNDS[band]
        # Use 1/8 more segments than the pigeonhole principle requires so that sets can skip occasional hot keys.
        segment_counts = _max_symmetric_difference(2 * band_max, percent) * 9 // 8 + 1
        spare = (
            segment_counts * (1 + deletions)
            - _max_symmetric_difference(
                size + np.minimum(band_max, max_match_size[row]), percent
            )
            - 1
        )

        hashes = self.hashes()[
            arrays.ranges(arrays.lengths_to_offsets(self.sizes)[row], size)
        ]
        offsets = arrays.lengths_to_offsets(segment_counts)
        segments = arrays.ranges(0, segment_counts)
        slot = np.repeat(offsets[:-1], size) + (
            (hashes >> 33).view(np.int64) * np.repeat(segment_counts, size) >> 31
        )
        keys = arrays.mix64(
            (np.repeat(band + 1, segment_counts) << 32 | segments).view(np.uint64)
        )
        np.add.at(keys, slot, hashes)
        if not deletions:
            return Signatures(
                row,
                band,
                spare,
                offsets,
                keys.view(np.int64),
                segments,
                np.ones(len(keys), bool),
            )
        order = np.argsort(np.concatenate([np.arange(len(keys)), slot]))
        is_full_segment = order < len(keys)
        offsets = arrays.lengths_to_offsets(segment_counts + size)
        keys = np.concatenate([keys, keys[slot] - hashes])
        segments = np.concatenate([segments, segments[slot]])
        return Signatures(
            row,
            band,
            spare,
            offsets,
            keys[order].view(np.int64),
            segments[order],
            is_full_segment,
        )

    def links(self, percent: int) -> np.ndarray:
        """Return the adjacency matrix of sets with a Jaccard similarity of at least ``percent``.

        Intersection sizes are computed by a matrix product over the shared shingles.
        """
        codes = pd.factorize(self.ids)[0]
        is_shared = np.bincount(codes) > 1
        shared_indices = np.flatnonzero(is_shared[codes])
        rows = self.rows[shared_indices]
        columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
        overlaps, num_shared = (
            np.zeros((len(self.sizes), len(self.sizes)), np.int32),
            is_shared.sum(),
        )
        block_size = _MATRIX_CELLS // len(self.sizes)
        for block_start in range(0, num_shared, block_size):
            in_block = (columns >= block_start) & (columns < block_start + block_size)
            incidence = np.zeros(
                (len(self.sizes), min(block_size, num_shared - block_start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - block_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int32)
        min_overlaps = (
            np.maximum(1, -(-percent * (size + self.sizes) // (100 + percent)))
            for size in self.sizes
        )
        return np.array(
            [
                overlap >= min_overlap
                for overlap, min_overlap in zip(overlaps, min_overlaps, strict=True)
            ]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        padded_hashes, _ = self._words.padded(self._words.hashes(), self._width, 0)
        rolling_hashes = np.zeros(len(padded_hashes) - self._width + 1, np.uint64)
        for shift in range(self._width):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        return arrays.mix64(rolling_hashes[self._places])


def _max_symmetric_difference(size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Return the largest symmetric difference at which two sets still meet the similarity threshold."""
    return (100 - percent) * size_sum // (100 + percent)


def _encode_pairs(ids: np.ndarray, digits: np.ndarray, base: int) -> np.ndarray:
    """Encode each distinct pair as a unique integer, factorizing the ids first if they would overflow."""
    if (int(ids.max(initial=0)) + 1) * base >= 2**63:
        ids = pd.factorize(ids)[0]
    return ids * base + digits
