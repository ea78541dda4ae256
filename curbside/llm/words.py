"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return.  Texts are laid end to end in one byte array, so a slice
of many short documents costs as few numpy calls as one long one.  A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20
_RNG = np.random.default_rng(20240229)
_PLACE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Masks that keep the first n of eight bytes.
KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def encode(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if text else b""


def _one_by_one(texts: list[str | None] | pa.Array) -> Iterator[str | None]:
    """The texts; those of an Arrow array are turned into strings a few at a time."""
    if isinstance(texts, list):
        yield from texts
    else:
        for at in range(0, len(texts), 128):
            yield from texts.slice(at, 128).to_pylist()


def slices(texts: list[str | None] | pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts), about ``most`` bytes at a time."""
    first, held, size = 0, [], 0
    for i, text in enumerate(_one_by_one(texts)):
        data = encode(text)
        held.append(data)
        size += len(data)
        if size >= most:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


class Words:
    """The words of a slice of texts.

    ``hashes``, ``starts`` and ``ends`` have one entry per word; the words of text i
    are those from ``first[i]`` to ``first[i + 1]``.  ``data`` is all text bytes and
    ``bounds`` where each text begins in them.  ``gaps`` tells for each byte whether it
    stands between words.
    """

    def __init__(self, encoded: list[bytes], lower: bool = False, gaps: np.ndarray = _IS_SPACE):
        self.data = np.frombuffer(b"".join(encoded), np.uint8)
        self.bounds = np.zeros(len(encoded) + 1, np.int64)
        np.cumsum([len(e) for e in encoded], out=self.bounds[1:])
        inside = ~gaps[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.hashes = self._hash(LOWER[self.data] if lower else self.data)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        """Eight bytes of every word at a time; the few very long words one by one."""
        eight = eight_bytes(data)
        lengths = self.ends - self.starts
        out = mix((eight[self.starts] & KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64))
        left = np.flatnonzero(lengths > 8)
        for at in range(8, _LONG_WORD, 8):
            if not len(left):
                return out
            part = eight[self.starts[left] + at] & KEEP[np.minimum(lengths[left] - at, 8)]
            out[left] = mix(out[left] * np.uint64(31) + part)
            left = left[lengths[left] > at + 8]
        for i in left:
            out[i] = xxhash.xxh3_64_intdigest(data[self.starts[i]:self.ends[i]].tobytes())
        return out

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; fewer words give none."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total += hashes[k:k + len(total)] * _PLACE[k]
    return mix(total)
