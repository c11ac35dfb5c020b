"""Byte-level byte-pair encoding and decoding with numpy, many pieces at a time.

Distinct pieces of similar length form the rows of a padded matrix. In each
round every row merges its leftmost pair of lowest rank, found through a hash
table of all mergeable pairs, and closes the gap. Decoding gathers the bytes of
the ids' entries in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reqsync.llm.chunk_table import SpacedEncoder, expand, string_groups
from reqsync.llm.storage import read_corpus

# Contractions, then letters, digits or other signs with a space before them, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Cells of one padded matrix.
MATRIX_CELLS = 1_000_000
# A piece of more bytes is merged by itself.
LONG_PIECE = 1000
NO_RANK = np.int32(2 ** 31 - 1)


class PairTable:
    """Open hash table from a pair of ids to the id that they merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(left) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, merged = left.astype(np.int64) << 32 | right, merged.astype(np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of several keys for one slot the last one stays
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slot = (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or ``NO_RANK``; negative ids are padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        found = np.full(len(keys), NO_RANK, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        slot = self._slot(keys[open_])
        while len(open_):
            at = self.keys[slot]
            hit = at == keys[open_]
            found[open_[hit]] = self.values[slot[hit]]
            more = ~hit & (at != -1)
            open_, slot = open_[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return found


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs = PairTable(*np.array(pairs or np.zeros((0, 3)), np.int64).T)
        words = [b""] * (max(ranks.values()) + 1)
        for word, rank in ranks.items():
            words[rank] = word
        self.word_lengths = np.array([len(w) for w in words])
        self.word_starts = np.cumsum(self.word_lengths) - self.word_lengths
        self.word_bytes = np.frombuffer(b"".join(words), np.uint8)

    def _merge(self, rows: np.ndarray) -> list[np.ndarray]:
        """Merge every row of a matrix of ids, padded with -1, until no pair has a rank."""
        n, width = rows.shape
        done: list[np.ndarray] = [None] * n
        number = np.arange(n)
        ranks = self.pairs.ranks(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(n, width - 1)
        while len(number):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(number), np.int64)
            line = np.arange(len(number))
            rank = ranks[line, best] if ranks.shape[1] else np.full(len(number), NO_RANK)
            ended = rank == NO_RANK
            for k in np.flatnonzero(ended):
                done[number[k]] = rows[k][rows[k] >= 0]
            rows, ranks, number = rows[~ended], ranks[~ended], number[~ended]
            best, rank, line = best[~ended], rank[~ended], np.arange(len(number))
            if not len(number):
                break
            rows[line, best] = rank
            columns = np.arange(rows.shape[1] - 1)
            rows = np.take_along_axis(rows, columns + (columns > best[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= best[:, None]), axis=1)
            last = rows.shape[1] - 1
            for side in (best - 1, best):  # only the pairs around the merged one are new
                inside = (side >= 0) & (side < last)
                at, row = side[inside], line[inside]
                ranks[row, at] = self.pairs.ranks(rows[row, at], rows[row, at + 1])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, with the pairs in a heap by rank and place.

        Merging a matrix costs a round over the whole row for each merge, which
        is too much for a row of many thousand bytes. The merges are the same.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.ranks(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_RANK)]
        heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict[tuple[int, int], int] = {}

        def rank(i: int) -> int:
            pair = ids[i], ids[after[i]]
            if pair not in known:
                known[pair] = int(self.pairs.ranks(*(np.array([x], np.int32) for x in pair))[0])
            return known[pair]

        while heap:
            best, i = heappop(heap)
            if ids[i] < 0 or after[i] == n or rank(i) != best:
                continue  # one side was merged since
            ids[i], gone = best, after[i]
            ids[gone], after[i] = -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and after[j] < n and rank(j) != NO_RANK:
                    heappush(heap, (rank(j), j))
        ids = np.array(ids, np.int32)
        return ids[ids >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of every piece by itself."""
        out: list[np.ndarray] = [None] * len(pieces)
        rest = []
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                out[k] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > LONG_PIECE:
                out[k] = self._merge_long(piece)
            elif piece:
                rest.append(k)
            else:
                out[k] = np.zeros(0, np.int32)
        lengths = np.array([len(pieces[k]) for k in rest], np.int64)
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            # A matrix takes pieces up to a quarter longer than its shortest one.
            widest = lengths[order[at]] * 5 // 4 + 1
            to = min(int(np.searchsorted(lengths[order], widest, side="right")),
                     at + max(1, MATRIX_CELLS // int(widest)))
            chosen = order[at:to]
            width = int(lengths[chosen].max())
            rows = np.full((len(chosen), width), -1, np.int32)
            data = np.frombuffer(b"".join(pieces[rest[k]] for k in chosen), np.uint8)
            rows[np.arange(width) < lengths[chosen][:, None]] = self.byte_ids[data]
            for k, ids in zip(chosen, self._merge(rows)):
                out[rest[k]] = ids
            at = to
        return out

    def encode_chunks(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of every chunk of text, each match of the split pattern separately."""
        split = [self.split.findall(c) for c in chunks]
        number = {p: k for k, p in enumerate(dict.fromkeys(p for parts in split for p in parts))}
        ids = self.encode_pieces([p.encode() for p in number])
        none = np.zeros(0, np.int32)
        return [ids[number[parts[0]]] if len(parts) == 1
                else np.concatenate([none, *(ids[number[p]] for p in parts)]) for parts in split]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a run of ids stands for."""
        return self.word_bytes[expand(self.word_starts[ids], self.word_lengths[ids])]


def read_ranks(text: str) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 byte string and its rank."""
    return {base64.b64decode(word): int(rank) for word, rank in
            (line.split() for line in text.splitlines() if line)}


@lru_cache(maxsize=1)
def _codec(ranks: str) -> ByteBpe:
    return ByteBpe(read_ranks(ranks))


def _encode(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(_codec(ranks).encode_chunks)
        for batch in batches:
            for row, texts in string_groups(batch.column("text")):
                ids, offsets = encoder.ids(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                              pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "ids"])
    return run


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text; a null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(
        _encode(Path(ranks_file).read_text()), "doc_id long, ids array<int>")


def _decode(ranks: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids).tobytes().decode(errors="replace")
                     for ids in batch.column("ids").to_pandas()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])
    return run


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the ``ids`` of each row stand for; null ids give null."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(Path(ranks_file).read_text()), "doc_id long, text string")


def _digests(ranks: str):
    """Encode, decode and hash in one go, so no ids leave the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        encoder = SpacedEncoder(codec.encode_chunks)
        # Every id in decimal digits and a space, as one run of bytes.
        names = [b"%d " % k for k in range(len(codec.word_lengths))]
        name_lengths = np.array([len(x) for x in names])
        name_starts = np.cumsum(name_lengths) - name_lengths
        name_bytes = np.frombuffer(b"".join(names), np.uint8)
        for batch in batches:
            for row, texts in string_groups(batch.column("text")):
                ids, offsets = encoder.ids(texts)
                out = {"n_tokens": np.diff(offsets), "ids_sha256": [], "decoded_sha256": []}
                for a, b in zip(offsets[:-1], offsets[1:]):
                    own = ids[a:b]
                    listed = name_bytes[expand(name_starts[own], name_lengths[own])]
                    out["ids_sha256"].append(hashlib.sha256(listed[:-1]).hexdigest())
                    out["decoded_sha256"].append(hashlib.sha256(codec.decode(own)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, out.values())],
                    names=["doc_id", *out])
    return run


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes."""
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return docs.mapInArrow(_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, "
                           "decoded_sha256 string")
