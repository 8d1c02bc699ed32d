"""Hashes of words and of word sequences, worked out for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

KNOWN_WORDS = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 over the golden ratio, made odd


class WordHashes(dict):
    """64-bit hashes by word, each worked out at its first use."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all bits."""
    values = (values ^ values >> np.uint64(32)) * ODD
    return (values ^ values >> np.uint64(29)) * ODD


def shingles(text: str, known: WordHashes, size: int) -> np.ndarray:
    """The different hashes of `size` words in a row, in lower case; a shorter text is one shingle."""
    words = known.of(text.lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * ODD + words[i:len(words) - size + 1 + i]
    return np.unique(mixed(total))
