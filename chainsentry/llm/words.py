"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

An alphabet says which bytes end a word.  In the usual one these are the space and
the control characters tab to carriage return, and the letters A to Z are
lower-cased first.  Texts are read
straight from the UTF-8 buffers of an Arrow column, so no Python string is made
for a word.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are scanned in slices of about this many bytes; the scan needs some 40
#: bytes of memory for each.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_POWER_BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser of an array: a bijection that spreads every bit."""
    x = np.atleast_1d(x) + _GAMMA
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """A code for every byte, and which bytes stand between words."""

    codes: np.ndarray
    breaks: np.ndarray

    @classmethod
    def of(cls, breaks: bytes, fold: bool = True) -> Alphabet:
        """The alphabet where ``breaks`` end a word; with ``fold``, A to Z count as a to z."""
        letters, between = np.arange(256, dtype=np.uint64), np.zeros(256, dtype=bool)
        if fold:
            letters[65:91] += np.uint64(32)
        between[list(breaks)] = True
        return cls(mix(letters) | np.uint64(1), between)


WHITE_SPACE = b" \t\n\v\f\r"
FOLDED = Alphabet.of(WHITE_SPACE)
_powers = np.ones((2, 1), dtype=np.uint64)


def power_table(n: int) -> np.ndarray:
    """Powers 0 to n-1, at least, of the hash's base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 1024)), dtype=np.uint64)
        steps[:, 1:] = [[_POWER_BASE], [pow(_POWER_BASE, -1, 1 << 64)]]
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes`` holds one value per word; text ``i`` (row ``first + i`` of the
    batch) owns the words ``bounds[i]`` to ``bounds[i + 1]``.  ``sizes`` has the
    words' lengths in bytes.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text and the bytes they point into, without a copy unless there are nulls."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return bounds.astype(np.int64), np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def scan(column: pa.Array, slice_bytes: int = SLICE_BYTES, alphabet: Alphabet = FOLDED) -> Iterator[Words]:
    """Hash the words of every text, slice by slice."""
    if not len(column):
        return
    offsets, data = text_buffers(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield _hash_slice(start, offsets[start:end + 1], data, alphabet)
        start = end


def _hash_slice(first: int, offsets: np.ndarray, data: np.ndarray, alphabet: Alphabet) -> Words:
    base = offsets[0]
    part, edges = data[base:offsets[-1]], offsets - base
    inside = ~alphabet.breaks[part]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = edges[:-1][edges[:-1] < len(part)]
    opens[cuts] = inside[cuts]  # a text's first byte never continues the text before
    starts = np.flatnonzero(opens)
    if not len(starts):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(edges), np.int64), np.zeros(0, np.int64))
    codes = np.where(inside, alphabet.codes[part], np.uint64(0))
    return Words(first, run_digests(codes, starts), np.searchsorted(starts, edges),
                 np.add.reduceat(inside, starts, dtype=np.int64))


def run_digests(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the codes from each start to the next; codes of 0 at a run's end don't count."""
    head = int(starts[0])
    place = np.arange(head, len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
    return mix(np.add.reduceat(codes[head:] * power_table(int(place.max()) + 1)[0][place], starts - head))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with each one's text number.

    A text with fewer words, but at least one, has its whole sequence as one
    shingle.
    """
    n = len(words.hashes)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    room = words.bounds[1:][owner] - np.arange(n)  # words from here to the text's end
    short = np.minimum(words.counts[owner], width)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        nxt = np.zeros(n, dtype=np.uint64)
        nxt[:n - k if k else n] = words.hashes[k:]
        total = np.where(k < short, mix(total ^ nxt), total)
    keep = room >= short
    return total[keep], owner[keep]
