"""Words, lines and shingles of many texts at once, as numpy arrays over Arrow's UTF-8 buffer.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every word, line and run of words is identified
by a 64-bit hash that depends only on its bytes, so hashes computed in
different tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000

U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random but fixed value per byte, an odd base, and the base's inverse modulo 2^64.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256).astype(U64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base or of its inverse, kept between calls."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, GROUP_BYTES + 1), _BASE if kind == "up" else _INVERSE, U64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> U64(33))
    h = h * U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> U64(33))
    h = h * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


class Texts:
    """A group of texts: their bytes, and where each text begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _text_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def _first_bytes(self) -> np.ndarray:
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True
        return first

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Hash of each byte range; ``fold_case`` takes A-Z as a-z."""
        if fold_case not in self._sums:
            values = _BYTE_VALUES[_FOLDED] if fold_case else _BYTE_VALUES
            sums = np.zeros(len(self.data) + 1, U64)
            np.cumsum(values[self.data] * _power("up", len(self.data)), out=sums[1:])
            self._sums[fold_case] = sums
        sums = self._sums[fold_case]
        at_zero = (sums[ends] - sums[starts]) * _power("down", len(self.data) + 1)[starts]
        return mix(at_zero + (ends - starts).astype(U64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        inside, first = ~SPACE[self.data], self._first_bytes()
        before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~first[1:]
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, self._text_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line that has a byte; ends exclude the line feed."""
        breaks, first = self.data == 10, self._first_bytes()
        new = first[:-1] | np.concatenate([[False], breaks[:-1]])
        starts = np.flatnonzero(new)
        stops = np.flatnonzero(breaks | first[1:])
        ends = np.where(breaks[stops], stops, stops + 1)
        return starts, ends, self._text_of(starts)

    def count_per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_groups(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """The column in groups of whole texts, each with the row it begins at. Null texts are empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = np.searchsorted(offsets, offsets[at] + GROUP_BYTES, side="right") - 1
            to = min(max(int(to), at + 1), len(chunk))
            yield row + at, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to
        row += len(chunk)


def windows(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within one text, and the run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    at = np.flatnonzero(texts[:n] == texts[size - 1:])
    return sequence_hash([hashes[at + k] for k in range(size)]), at


def sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per row for an ordered sequence of hashes."""
    total = np.full(len(parts[0]), len(parts), U64)
    for part in parts:
        total = mix(total * U64(0x9E3779B97F4A7C15) + part)
    return total


def shingle_sets(texts: Texts, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after another, with the texts' offsets.

    A shingle is ``size`` words in a row, A-Z taken as a-z. A text with fewer
    words has its whole sequence as one shingle, and one without words has none.
    """
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    shingles, at = windows(words, owner, size)
    n_words = np.bincount(owner, minlength=len(texts))
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    first = np.concatenate([[0], np.cumsum(np.maximum(n_words - size + 1, 0))])
    sets = []
    for i in range(len(texts)):
        if n_words[i] >= size:
            sets.append(np.unique(shingles[first[i]:first[i + 1]]))
        elif n_words[i]:
            run = words[first_word[i]:first_word[i + 1]]
            sets.append(sequence_hash([run[k:k + 1] for k in range(len(run))]))
        else:
            sets.append(np.zeros(0, U64))
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, U64), offsets
