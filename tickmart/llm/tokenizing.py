"""Encode whole texts as token ids, serialised as little-endian unsigned 32-bit integers."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickmart.llm import arrays
from tickmart.llm.words import VERBATIM, Words

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2**20
ENCODE_BYTES = 2**14


@dataclass(frozen=True)
class Encoder:
    """Text encoder defined by a ``tokenizers`` file and an end-of-text id. All executors must have ``path``.

    Set ``by_word`` only for a tokenizer that drops whitespace and never uses context across it. Each worker
    then encodes a word once and caches the result, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, without special tokens, followed by ``end_id``."""
        end_bytes = _ids_to_bytes([self.end_id])
        if not self.by_word:
            encode = _tokenizer(self.path).encode
            return [
                _ids_to_bytes(encode(text, add_special_tokens=False).ids) + end_bytes
                for text in texts.to_pylist()
            ]
        words = Words(texts, VERBATIM)
        dict_array = words.strings().dictionary_encode()
        ids, offsets = arrays.flatten_bytes(
            _get_word_cache(self.path)
            .encode(dict_array.dictionary)
            .take(dict_array.indices)
        )
        bounds = offsets[words.offsets].tolist()
        return [
            ids[start:end] + end_bytes
            for start, end in zip(bounds, bounds[1:], strict=False)
        ]


class _WordCache:
    """Cache of token ids by word. When full, it keeps the older half, which holds the frequent words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_ids = [
            self._encode(new_words[chunk])
            for chunk in arrays.iter_chunks(
                pc.binary_length(new_words).to_numpy(), ENCODE_BYTES
            )
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return arrays.to_binary_array(
            _ids_to_bytes(encoding.ids),
            ID_TYPE.itemsize * arrays.lengths_to_offsets(counts),
        )


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def _get_word_cache(path: str) -> _WordCache:
    return _WordCache(_tokenizer(path))


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()
