"""Hashes of the words of a text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

CACHED_WORDS = 500_000


class WordHashes(dict):
    """Remembers the 63-bit hash of each word, since texts repeat most of theirs."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxh64_intdigest(word) >> 1
        return found

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of a UTF-8 text's words; A-Z count as a-z, words are separated by
        ASCII white space."""
        return self.of_words(text.lower().split())

    def of_words(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of neighbouring words."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)
