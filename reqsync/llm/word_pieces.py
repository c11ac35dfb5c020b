"""Token ids for tokenizers that fold case, drop white space and split words from punctuation.

``Word``, ``word`` and ``word.`` share a piece for such a tokenizer, so chunks
of text are cut into its own pieces first, and only new pieces are encoded. The
table of chunks and pieces stays with the Python worker for its later tasks.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex

from reqsync.llm.chunk_table import ChunkTable, Encode, library_encoder

# Pieces that are encoded in one string, with spaces between them.
JOINED = 1000
# Memory of each of a worker's two tables, which it holds between its tasks.
KEPT_BYTES = 60_000_000
# Characters whose lower case is one character in every library and that never combine.
_PLAIN = re.compile("[\t\n\r!-~À-ÖØ-öø-ÿ]*")


class PieceTable(ChunkTable):
    """Ids of chunks, put together from those of their pieces."""

    limit = KEPT_BYTES

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        super().__init__(library_encoder(definition))
        self.special = [token["content"] for token in parsed["added_tokens"]]
        steps = parsed["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        mark = parsed["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(parsed["model"]["vocab"].values()) + 1, bool)
        self.ends[[i for word, i in parsed["model"]["vocab"].items() if word.endswith(mark)]] = True
        self.pieces = _JoinedTable(self.encode, self.ends)

    def encode_new(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [_PLAIN.fullmatch(c) is not None and not any(s in c for s in self.special)
                 for c in chunks]
        if not all(plain):  # what case and marks do to other characters is left to the library
            other = ChunkTable.encode_new(self, [c for c, p in zip(chunks, plain) if not p])
        ids, lengths = self.pieces.ids_of([self.split(c.lower()) if p else []
                                           for c, p in zip(chunks, plain)])
        if all(plain):
            return ids, lengths
        at = np.repeat(np.cumsum(lengths)[~np.array(plain)], other[1])
        lengths[~np.array(plain)] = other[1]
        return np.insert(ids, at, other[0]), lengths


class _JoinedTable(ChunkTable):
    """Ids of single pieces, encoded many at a time; ``ends`` marks ids that end a piece."""

    limit = KEPT_BYTES

    def __init__(self, encode: Encode, ends: np.ndarray):
        super().__init__(encode)
        self.piece_ends = ends

    def encode_new(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [" ".join(chunks[i:i + JOINED]) for i in range(0, len(chunks), JOINED)]
        ids = ChunkTable.encode_new(self, joined)[0]
        lengths = np.diff(np.flatnonzero(self.piece_ends[ids]), prepend=-1)
        if len(lengths) != len(chunks):
            raise ValueError("the tokenizer does not end every piece with its end-of-word mark")
        return ids, lengths


@lru_cache(maxsize=1)
def piece_table(definition: str) -> PieceTable:
    """The worker's table for a .json definition of the tokenizers library."""
    return PieceTable(definition)
