"""Hashes of words and of stretches of words, and the parts of a corpus that tasks hash together."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes are remembered at a time.
KNOWN_WORDS = 1 << 20


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches of words from the hashes of each."""
    mixed = one * np.uint64(0x9E3779B97F4A7C15) + (two ^ (two >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x165667B19E3779F9)
    return mixed ^ (mixed >> np.uint64(32))
