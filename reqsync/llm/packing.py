"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost, the sum
of the squared lengths of its pieces. Pieces are placed from the longest down.
Each goes to the open sequence that has room in every respect and that it
leaves fullest, by the norm of what remains or by the weighted dot product of
the piece's needs and the room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqsync.llm.chunk_table import string_groups
from reqsync.llm.storage import read_corpus, saved
from reqsync.llm.word_pieces import piece_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces that are packed together; each group can leave one sequence partly empty.
GROUP_PIECES = 15_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each of the three counts in the choice."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    by_norm: bool = True

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("a sequence must have room for one token of one document")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    A piece that no empty sequence could hold gets one of its own.
    """
    order = np.argsort(-lengths, kind="stable")
    size = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    room = np.zeros((3, len(lengths)))
    number = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = np.zeros(len(lengths), np.int64)
    n_open = made = 0
    smallest = lengths.min() if len(lengths) else 0
    for step, i in enumerate(order):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        if step % 512 == 511:  # sequences that nothing fits into any more are closed
            fits = np.flatnonzero((room[0, :n_open] >= smallest) & (room[1, :n_open] >= 1))
            room[:, :len(fits)], number[:len(fits)] = room[:, fits], number[fits]
            n_open = len(fits)
        free = np.flatnonzero((room[:, :n_open] >= need[:, None]).all(axis=0))
        if len(free):
            left = room[:, free] / size[:, None]
            if capacity.by_norm:
                score = (weights * (left - (need / size)[:, None]) ** 2).sum(axis=0)
            else:
                score = (weights * left * (need / size)[:, None]).sum(axis=0)
            at = free[score.argmin()]
        else:
            at, number[n_open], room[:, n_open] = n_open, made, size
            n_open, made = n_open + 1, made + 1
        room[:, at] -= need
        sequence[i], offset[i] = number[at], used[number[at]]
        used[number[at]] += lengths[i]
    return sequence, offset


def _pieces(definition: str, tokens: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, texts in string_groups(batch.column("text")):
                rows: dict[str, list] = {k: [] for k in (
                    "doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] * with_ids))}
                # White space only separates for this kind of tokenizer, so no space is kept.
                found, sizes = table.ids_of([text.split(" ") for text in texts])
                for k, own in enumerate(np.split(found, np.cumsum(sizes)[:-1])):
                    flat = np.append(own, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(flat), tokens)):
                        part = flat[start:start + tokens]
                        rows["doc_id"].append(ids[row + k])
                        rows["piece"].append(piece)
                        rows["start"].append(start)
                        rows["length"].append(len(part))
                        rows["ids_crc32"].append(zlib.crc32(part.tobytes()))
                        if with_ids:
                            rows["ids"].append(part.astype(np.int32))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                         *([pa.list_(pa.int32())] * with_ids)]
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(list(zip(rows, kinds))))
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """The ids of every text and an end mark, cut into pieces of at most ``tokens``.

    ``tokenizer_file`` is a .json definition of the tokenizers library for a
    tokenizer that drops white space. A null text counts as empty and is one
    piece with only the end mark.
    """
    schema = PIECES + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(Path(tokenizer_file).read_text(), tokens, with_ids), schema)


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    ``pieces`` needs ``length``; its other columns are kept. Pieces are dealt by
    hash into groups of bounded size, whatever they have in common.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    keys = [c for c in pieces.columns if c in ("doc_id", "piece", "start", "length")]
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        return (table.drop_columns(["group_"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("group_", F.pmod(F.xxhash64(*keys), F.lit(groups)))
            .groupBy("group_").applyInArrow(run, schema))


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, from packed pieces that carry their ``ids``."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(inside.alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts")["ids"]).alias("ids")))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Pieces of all ``docs`` with their places in sequences of ``SEQUENCE_TOKENS`` tokens.

    The pieces carry their token ``ids``, from which ``sequences`` builds the
    training sequences, unless only the places are asked for.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), with_ids=with_ids)
    return pack(saved(pieces, "token-pieces"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_corpus(spark, root, "documents"), with_ids=False)
