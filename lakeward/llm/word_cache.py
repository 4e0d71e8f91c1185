"""Encode each distinct word once, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeward.llm.arrays import list_array
from lakeward.llm.words import as_strings

CACHE_BYTES = 48 << 20


class WordCache:
    """Cache of token ids per word, stored in Arrow arrays capped at roughly ``limit`` bytes.

    When full, it evicts the newest half, since frequent words tend to appear early. Cache state never affects results.
    Each lookup scans the whole cache, so pass words in batches of several megabytes.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        limit: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._limit = limit
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text ``t`` consists of ``words[offsets[t]:offsets[t + 1]]``."""
        while self._words.nbytes + self._ids.nbytes > self._limit and len(self._words):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids_per_word = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return list_array(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = distinct_words.take(misses)
            new_ids = self._encode_words(as_strings(new_words))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return cache_indices
