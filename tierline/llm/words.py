"""Vectorised hashing of the words of one text.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Each word gets a 64-bit polynomial hash, taken from running sums over
the whole text, so the cost is a few array passes per text and no Python
object per word. Texts are hashed in segments cut between words; beyond the
text, memory is eight bytes per word and the arrays of one segment.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at a time; a single longer word extends its segment.
SEGMENT = 1 << 16

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(SPACES)] = False
_RANDOM = np.random.default_rng(20_250_701)
BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
RADIX = 0x9E3779B97F4A7C15
_INVERSE = pow(RADIX, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(RADIX, SEGMENT + 1)
_DOWN = _powers(_INVERSE, SEGMENT + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _segments(text: bytes):
    at, n = 0, len(text)
    while at < n:
        end = min(n, at + SEGMENT)
        while end < n and IN_WORD[text[end]]:  # to the end of the word
            end += 1
        yield text[at:end]
        at = end


def _hash_segment(segment: bytes) -> np.ndarray:
    b = np.frombuffer(segment, dtype=np.uint8)
    edge = np.zeros(len(b) + 2, dtype=np.int8)
    edge[1:-1] = IN_WORD[b]
    step = np.diff(edge)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    up, down = (_UP, _DOWN) if len(b) <= SEGMENT else (_powers(RADIX, len(b) + 1), _powers(_INVERSE, len(b) + 1))
    total = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[b] * up[: len(b)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order; equal words have equal hashes."""
    if len(text) <= SEGMENT:
        return _hash_segment(text) if text else np.empty(0, np.uint64)
    return np.concatenate([_hash_segment(s) for s in _segments(text)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` neighbouring words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total *= np.uint64(RADIX)
        total += words[k : k + n]
    return mix(total)
