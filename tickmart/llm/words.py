"""Split a batch of texts into words without allocating a Python object per word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmart.llm import arrays

WHITESPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 2**20
SLICE_ROW_BITS = 14

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# A split rule is a byte translation table that maps every separator to a space.
VERBATIM = bytes(_SPACE if chr(byte) in WHITESPACE else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Words:
    """The words of a batch of texts, in order. Text ``i`` spans words ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, split_rule: bytes = LOWER_CASE
    ):
        data, self._text_starts = arrays.flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self._data = data.translate(split_rule)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._data, np.uint8) != _SPACE, prepend=False)
        )
        self._starts = np.ascontiguousarray(boundaries[::2])
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        return arrays.to_binary_array(
            self._data.translate(None, b" "), arrays.lengths_to_offsets(self.lengths)
        )

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.strings(), vocabulary).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = arrays.sliding_uint64(self._data)
        hashes = blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        num_tail_blocks = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, num_tail_blocks)
        byte_offsets = 8 * arrays.ranges(1, num_tail_blocks)
        tail_blocks = (
            blocks[self._starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            arrays.mix64(tail_blocks + arrays.mix64(byte_offsets.view(np.uint64))),
        )
        return arrays.mix64(hashes) + self.lengths.view(np.uint64)

    def byte_span(self, text: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``[start, end)`` within the text at index ``text``."""
        first = self.offsets[text] + start
        last = self.offsets[text] + end - 1
        text_start = self._text_starts[text]
        return (
            self._starts[first] - text_start,
            self._starts[last] + self.lengths[last] - text_start,
        )

    def padded(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word ``values`` with ``pad_width`` padding around every text, and each text's new offset."""
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        padded_values = np.full(
            len(values) + pad_width * len(self.offsets), pad_value, values.dtype
        )
        padded_values[arrays.ranges(starts, self.counts)] = values
        return padded_values, starts

    def histories(
        self, word_ids: np.ndarray, order: int, boundary_id: int
    ) -> np.ndarray:
        """Return a column of ``order`` ids for each word and end-of-text token, with that token in the last row.

        ``boundary_id`` serves as both the end-of-text token and the padding before a text's start.
        """
        padded_ids, starts = self.padded(word_ids, order, boundary_id)
        positions = arrays.ranges(starts, self.counts + 1)
        return np.stack([padded_ids[positions - lag] for lag in reversed(range(order))])


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so memory scales with ``max_bytes`` of ``text`` or the longest single text."""
    for batch in batches:
        for rows in arrays.iter_chunks(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes, 2**SLICE_ROW_BITS
        ):
            yield batch[rows]
