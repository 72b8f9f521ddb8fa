"""Character n-grams of words as numbers, and sums of per-word values over texts.

Corpora repeat their words, so a text's sum over character n-grams is found
by looking up one precomputed row per word. Rows of new words are computed
together with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_START, _END = "\x02", "\x03"


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; none for a null text."""
    return WORD.findall(text.lower()) if text else []


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def grams(words: Sequence[str], order: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every n-gram of ``order`` characters of the words, which are padded at both ends.

    Returns for each n-gram the index of its word, and numbers below
    ``2**bits`` for the n-gram, for its first ``order - 1`` characters (the
    context) and for its last ``order - 1`` characters.
    """
    pad = _START * (order - 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + order
    codes = np.frombuffer("".join([f"{pad}{w}{_END}" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    n = max(0, len(codes) - order + 1)
    context = np.zeros(n, np.uint64)
    ending = np.zeros(n, np.uint64)
    for j in range(order - 1):
        context = context * _MIX + codes[j:j + n]
        ending = ending * _MIX + codes[j + 1:j + 1 + n]
    gram = context * _MIX + codes[order - 1:order - 1 + n]
    inside = owner[:n] == owner[order - 1:order - 1 + n]
    down = np.uint64(64 - bits)
    return (owner[:n][inside], *((_scramble(h[inside]) >> down).astype(np.int64) for h in (gram, context, ending)))


class WordSums:
    """Sums over texts of a row of numbers that ``compute`` gives for each word.

    ``compute`` takes a list of words and returns one row per word. Rows are
    kept for up to ``keep`` words and then forgotten, which bounds memory and
    changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], keep: int = 1 << 16):
        self.compute, self.keep = compute, keep
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.rows: np.ndarray | None = None

    def __call__(self, words: Sequence[str], step: int = 1 << 16) -> np.ndarray:
        """The sum over ``words``, taken ``step`` words at a time."""
        return sum(self._part(words[i:i + step]) for i in range(0, max(len(words), 1), step))

    def _part(self, words: Sequence[str]) -> np.ndarray:
        index = self.index
        new = [w for w in dict.fromkeys(words) if w not in index]
        if new or self.rows is None:
            if len(index) + len(new) > self.keep and index:
                self.forget()
                return self._part(words)
            rows = self.compute(new)
            used = len(index)
            if self.rows is None or used + len(new) > len(self.rows):
                grown = np.zeros((max(1024, 2 * (used + len(new))), rows.shape[1]))
                grown[:used] = 0 if self.rows is None else self.rows[:used]
                self.rows = grown
            self.rows[used:used + len(new)] = rows
            index.update(zip(new, range(used, used + len(new))))
        ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        return self.rows[ids].sum(axis=0)
