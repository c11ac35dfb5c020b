"""Token ids of texts from a table of distinct chunks, so a chunk is rarely encoded twice.

Tokenizers cut a text at spaces before anything else, so the chunks between
spaces can be encoded alone. Natural text repeats most of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

# Memory that the distinct chunks of a table may take before it begins anew, and that of one
# chunk besides its characters.
MAX_BYTES = 200_000_000
CHUNK_BYTES = 200
# Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000

_SPACE_IN_RUN = re.compile(r"\s ")
_FIRST_SPACE = re.compile(r"(?<=\S) ")

Encode = Callable[[list[str]], Iterable[np.ndarray | list[int]]]


def split_at_spaces(text: str) -> list[str]:
    """Parts of ``text`` between spaces that follow a character other than white space.

    Each part but the first lacks its leading space. A run of white space stays whole.
    """
    return _FIRST_SPACE.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")


class _Numbers(dict):
    """Numbers new chunks in the order in which they are asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the ranges that begin at ``starts``, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class ChunkTable:
    """Ids of every chunk met so far, encoded by ``encode`` in batches."""

    limit = MAX_BYTES

    def __init__(self, encode: Encode):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.starts = np.zeros(1024, np.int64)
        self.lengths = np.zeros(1024, np.int64)
        self.ids = np.zeros(8192, np.uint32)
        self.used = self.filled = self.held = 0

    def _room(self, name: str, needed: int) -> np.ndarray:
        array = getattr(self, name)
        if len(array) < needed:
            grown = np.zeros(max(needed, 2 * len(array)), array.dtype)
            grown[:len(array)] = array
            setattr(self, name, grown)
        return getattr(self, name)

    def encode_new(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks, one after another, and how many each has."""
        encoded = [np.asarray(x, np.uint32) for x in self.encode(chunks)]
        return np.concatenate(encoded), np.array([len(x) for x in encoded])

    def look_up(self, chunks: list[str]) -> np.ndarray:
        """The number of each chunk; new ones are encoded first."""
        found = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        new = self.numbers.new
        if new:
            flat, lengths = self.encode_new(new)
            at, n = self.filled, self.used
            self._room("ids", at + len(flat))[at:at + len(flat)] = flat
            self._room("lengths", n + len(new))[n:n + len(new)] = lengths
            self._room("starts", n + len(new))[n:n + len(new)] = at + np.cumsum(lengths) - lengths
            self.filled, self.used = at + len(flat), n + len(new)
            self.held += sum(map(len, new)) + CHUNK_BYTES * len(new)
            self.numbers.new = []
        return found

    def ids_of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as chunks, one after another, and how many each text has."""
        found = self.look_up([c for chunks in texts for c in chunks])
        lengths = self.lengths[found]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum([len(chunks) for chunks in texts], dtype=np.int64)
        ids = self.ids[expand(self.starts[found], lengths)]
        self.trim()
        return ids, np.diff(sums[ends], prepend=0)

    def trim(self) -> None:
        """Forget all chunks once they take too much memory."""
        if self.held > self.limit:
            self._clear()


def string_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in groups of bounded size, each with its first row; null is empty."""
    column = column.fill_null("")
    sizes = np.cumsum(column.cast(pa.large_binary()).to_pandas().map(len).to_numpy())
    group = sizes // GROUP_BYTES if len(sizes) else sizes
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for at, to in zip(edges[:-1], edges[1:]):
        yield int(at), column.slice(at, to - at).to_pylist()


class SpacedEncoder:
    """Ids of whole texts for tokenizers that join a space to what follows it."""

    def __init__(self, encode: Encode):
        self.first = ChunkTable(encode)
        self.later = ChunkTable(lambda chunks: encode([" " + c for c in chunks]))

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        parts = [split_at_spaces(t) for t in texts]
        first = self.first.look_up([p[0] for p in parts])
        later = self.later.look_up([c for p in parts for c in p[1:]])
        sums = np.concatenate([[0], np.cumsum(self.later.lengths[later])])
        ends = np.cumsum([len(p) - 1 for p in parts])
        total = np.diff(sums[ends], prepend=0) + self.first.lengths[first]
        self.first.trim()
        self.later.trim()
        return total

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after another, and each text's offset among them."""
        parts = [split_at_spaces(t) for t in texts]
        first, first_sizes = self.first.ids_of([p[:1] for p in parts])
        later, later_sizes = self.later.ids_of([p[1:] for p in parts])
        offsets = np.concatenate([[0], np.cumsum(first_sizes + later_sizes)]).astype(np.int64)
        ids = np.empty(offsets[-1], np.uint32)
        ids[expand(offsets[:-1], first_sizes)] = first
        ids[expand(offsets[:-1] + first_sizes, later_sizes)] = later
        return ids, offsets


def file_digest(path: str) -> str:
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def library_encoder(definition: str) -> Encode:
    """Encode chunks with the tokenizers library, from the text of a .json file."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda chunks: [x.ids for x in tokenizer.encode_batch_fast(
        chunks, add_special_tokens=False)]
