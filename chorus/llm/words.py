"""Words of many texts at once, as arrays of 64-bit hashes.

Texts are joined into blocks of bounded size and handled as byte arrays, so
the work per word is a few array steps and no Python object. A word is a run
of bytes that are not space, tab, line feed, vertical tab, form feed or
carriage return, or, with ``LETTERS_ONLY``, of ASCII letters and digits and
bytes of other characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text per block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
WHITE_SPACE = b" \t\n\v\f\r"

_ODD = 0x9E3779B97F4A7C15
_SEPARATOR = np.isin(np.arange(256), list(WHITE_SPACE))
LETTERS_ONLY = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


class _Powers:
    """Powers of an odd number modulo 2^64, and of its inverse."""

    def __init__(self, base: int):
        self.pair = (base, pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
            factors = np.full((2, size), np.array(self.pair, np.uint64)[:, None])
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1)
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(0xD6E8FEB86659FD93), _Powers(0xA0761D6478BD642F)


def _sums(values: np.ndarray, powers: _Powers) -> np.ndarray:
    up, _ = powers.upto(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


class Block:
    """The words of some texts: ``text`` is each word's index of its text.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start``
    and ``end`` are byte offsets into ``data``.
    """

    def __init__(self, texts: list[bytes], lower: bool, separator: np.ndarray = _SEPARATOR):
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.data = _LOWER[raw] if lower else raw
        edge = np.diff(separator[raw].astype(np.int8), prepend=1)
        self.start, self.end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.start, begins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self._bytes = _sums(_BYTE[self.data], _BYTE_POWERS)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        _, down = _BYTE_POWERS.upto(len(self.data) + 1)
        return mix((self._bytes[end] - self._bytes[self.start]) * down[self.start])

    def slice(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def blocks(texts: list[str | None], lower: bool = False,
           separator: np.ndarray = _SEPARATOR) -> Iterator[tuple[int, Block]]:
    """Blocks of consecutive texts, each with the index of its first one."""
    held, size, begin = [], 0, 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BLOCK_BYTES:
            yield begin, Block(held, lower, separator)
            held, size, begin = [], 0, i
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield begin, Block(held, lower, separator)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    sums = _sums(words, _WORD_POWERS)
    _, down = _WORD_POWERS.upto(len(words) + 1)
    return mix((sums[n:] - sums[:-n]) * down[: len(words) - n + 1])


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles.

    A text of fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    return np.unique(grams(words, min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)
