"""The hashes of :mod:`reelflow.functions.holdout` for whole numpy arrays of row numbers, under one seed after another.

A row that belongs to thousands of sets is hashed once for each. Here the part
of the work that depends on the row alone is done once.
"""

from __future__ import annotations

import numpy as np

from reelflow.functions.holdout import HOLDOUT_PERCENT_FROM

_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_WORDS = (lambda i: i, lambda i: (5 * i + 1) % 16, lambda i: (3 * i + 5) % 16, lambda i: 7 * i % 16)
# Per step, the message word it takes, its constant, and how far it turns to the left and right. The last three steps don't change the first word.
_STEPS = [(_WORDS[i // 16](i), int(abs(np.sin(i + 1)) * 2**32), np.uint32(_TURNS[i // 16][i % 4]), np.uint32(32 - _TURNS[i // 16][i % 4])) for i in range(61)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _first_word(words: dict[int, np.ndarray | int], n: int) -> np.ndarray:
    """The first 32 bits of the MD5 digests of ``n`` one-block messages, given by those of their 16 words that aren't 0."""
    xor, both, either, shift_left, shift_right, add = np.bitwise_xor, np.bitwise_and, np.bitwise_or, np.left_shift, np.right_shift, np.add
    a, b, c, d = (np.full(n, x, np.uint32) for x in _START)
    f, g, pair = (np.empty(n, np.uint32) for _ in range(3))
    for i, (at, constant, left, right) in enumerate(_STEPS):
        if i < 16:
            xor(c, d, f), both(f, b, f), xor(f, d, f)
        elif i < 32:
            xor(b, c, f), both(f, d, f), xor(f, c, f)
        elif i >= 48:
            np.invert(d, f), either(f, b, f), xor(f, c, f)
        elif i % 2:  # b and c of the step before are c and d now
            xor(pair, b, f)
        else:
            xor(b, c, pair), xor(pair, d, f)
        add(f, a, f)
        word = words.get(at, 0)
        if isinstance(word, np.ndarray):
            add(f, word, f)
            word = 0
        add(f, np.uint32((constant + word) & 0xFFFFFFFF), f)
        shift_left(f, left, g), shift_right(f, right, f), either(f, g, f)
        add(f, b, f)
        a, b, c, d, f = d, f, b, c, a
    return b + np.uint32(_START[0])


class HeldOut:
    """Which of the rows numbered ``seq`` are held out under any seed; :func:`reelflow.functions.holdout.held_out` for arrays."""

    def __init__(self, seq: np.ndarray):
        texts = seq.astype("S20")
        self.lengths = np.char.str_len(texts).astype(np.uint32)
        self.digits = texts.view(np.uint8).reshape(len(seq), 20)
        self.words: dict[int, dict[int, np.ndarray | int]] = {}

    def _row_words(self, before: int) -> dict[int, np.ndarray | int]:
        """The message words that depend on the row, when ``before`` other characters precede its number."""
        if before not in self.words:
            rows, longest, shortest = len(self.lengths), int(self.lengths.max(initial=0)), int(self.lengths.min(initial=20))
            text = np.zeros((rows, 64), np.uint8)
            text[:, before:before + 20] = self.digits
            text[np.arange(rows), before + self.lengths] = 0x80
            own = {i: text.view("<u4")[:, i].copy() for i in range(before // 4, (before + longest) // 4 + 1)}
            self.words[before] = own | {14: 8 * (before + (longest if longest == shortest else self.lengths))}
        return self.words[before]

    def under(self, seed: int, n: int) -> np.ndarray:
        """For the first ``n`` rows, whether each is held out."""
        prefix = f"{seed}:".encode()
        fixed = np.frombuffer(prefix.ljust(64, b"\0"), "<u4")
        words: dict[int, np.ndarray | int] = {i: int(w) for i, w in enumerate(fixed) if w}
        for i, own in self._row_words(len(prefix)).items():
            words[i] = own if isinstance(own, int) else own[:n] | fixed[i] if fixed[i] else own[:n]
        return _first_word(words, n).byteswap() % np.uint32(100) >= HOLDOUT_PERCENT_FROM


def _turned(h: np.ndarray, by: int) -> np.ndarray:
    return (h << np.uint64(by)) | (h >> np.uint64(64 - by))


def uniform_of(salted: int, keys: np.ndarray) -> np.ndarray:
    """:func:`reelflow.functions.holdout.uniform` of 64-bit ``keys``; ``salted`` is the XXH64 hash of the seed and the salt."""
    h = _turned(keys.view(np.uint64) * _P2, 31) * _P1
    h ^= np.uint64((salted + int(_P5) + 8) % 2**64)
    h = _turned(h, 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    return ((h & np.uint64(2**52 - 1)).astype(np.float64) + 1.0) / 2.0**52
