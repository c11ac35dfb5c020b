"""Quality classifier: a linear support vector machine on n-grams scaled by naive Bayes.

An n-gram counts once per text, however often it occurs. N-grams are taken over
two streams: the words themselves, and the words' shapes, in which runs of
small letters, capitals and digits become one sign each and a word that repeats
the one before it has a sign of its own. Each n-gram is weighted with the log
ratio of its frequency in good and in bad documents; the machine is then fitted
to the hinge loss by dual coordinate descent, and its margin is turned into a
probability on rows that it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqsync.llm.labels import free_name, held_out, labelled_sample
from reqsync.llm.storage import read_corpus
from reqsync.llm.text_arrays import SPACE, Texts, mix, text_groups, windows

# N-grams are hashed into this many columns.
COLUMNS = 1 << 18
# Labelled rows that the model is fitted to at most.
MAX_LABELLED = 12_000
GOOD_FROM = 0.7

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def _shapes(texts: Texts, words: np.ndarray, owner: np.ndarray, starts: np.ndarray,
            ends: np.ndarray) -> np.ndarray:
    """Hash of each word's shape; one fixed value for a word that repeats the one before."""
    signs = _SHAPE[texts.data]
    kept = np.concatenate([[True], signs[1:] != signs[:-1]]) if len(signs) else np.zeros(0, bool)
    kept[starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    short = Texts(signs[kept], np.array([0, int(kept.sum())]))
    shapes = short.hashes(place[starts], place[ends])
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])])
    shapes[again[:len(shapes)]] = 1
    return shapes


def ngram_columns(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram columns of each text, one text after another, and the texts' offsets."""
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    shapes = _shapes(texts, words, owner, starts, ends)
    grams, owners = [words, mix(shapes)], [owner, owner]
    for size in (2, 3):
        found, at = windows(shapes, owner, size)
        grams.append(found)
        owners.append(owner[at])
    columns = np.concatenate(grams) >> np.uint64(64 - 18)
    keyed = np.unique(np.concatenate(owners).astype(np.int64) * COLUMNS + columns.astype(np.int64))
    return (keyed % COLUMNS).astype(np.int32), np.searchsorted(
        keyed, np.arange(len(texts) + 1) * COLUMNS)


@dataclass(frozen=True)
class QualityModel:
    """Weight per column, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[columns], dtype=float)])
        n = np.maximum(np.diff(offsets), 1)
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(n) + self.bias

    def scores(self, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        odds = self.slope * self.margins(columns, offsets) + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _log_ratios(columns: np.ndarray, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio of each column's smoothed share of good and of bad documents."""
    inside = good[rows]
    p = 1.0 + np.bincount(columns[inside], minlength=COLUMNS)
    q = 1.0 + np.bincount(columns[~inside], minlength=COLUMNS)
    return np.log(p / (good.sum() + 2)) - np.log(q / ((~good).sum() + 2))


def fit_model(rows: list[np.ndarray], quality: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 7) -> QualityModel:
    """Fit the model to each row's columns and its 0/1 quality.

    Every fifth row is kept for the conversion to probabilities. Without rows of
    both kinds the model gives every text the same score: that of the only kind,
    or one half if there are no rows.
    """
    good = quality == 1
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(COLUMNS, np.float32), float(np.log(share / (1 - share))))
    test = np.arange(len(rows)) % 5 == 4
    if len({*good[test]}) < 2 or len({*good[~test]}) < 2:
        test[:] = False
    train = np.flatnonzero(~test)
    lengths = np.array([len(rows[i]) for i in train])
    ratio = _log_ratios(np.concatenate([rows[i] for i in train]),
                        np.repeat(np.arange(len(train)), lengths), good[train])

    # One multiplier per row, held between 0 and its class's cost; both classes weigh the same.
    values = [ratio[rows[i]] / np.sqrt(max(len(rows[i]), 1)) for i in train]
    norms = np.array([v @ v + 1.0 for v in values])
    sign = np.where(good[train], 1.0, -1.0)
    limit = cost * len(train) / (2 * np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum()))
    multiplier, weights, bias = np.zeros(len(train)), np.zeros(COLUMNS), 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for k in order.permutation(len(train)):
            columns, value = rows[train[k]], values[k]
            gradient = sign[k] * (weights[columns] @ value + bias) - 1.0
            new = min(max(multiplier[k] - gradient / norms[k], 0.0), limit[k])
            step = (new - multiplier[k]) * sign[k]
            if step:
                weights[columns] += step * value
                bias += step
                multiplier[k] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    model = QualityModel((weights * ratio).astype(np.float32), float(bias))
    return _with_probabilities(model, [rows[i] for i in np.flatnonzero(test)], good[test])


def _with_probabilities(model: QualityModel, rows: list[np.ndarray],
                        good: np.ndarray) -> QualityModel:
    """Fit a logistic curve to the margins of rows that the model has not seen."""
    if not rows:
        return model
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    x = np.stack([model.margins(np.concatenate(rows), offsets), np.ones(len(rows))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * (line - [1.0, 0.0]))
        line += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return QualityModel(model.weights, model.bias, max(float(line[0]), 1e-3), float(line[1]))


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_groups(batch.column("text")):
            columns, offsets = ngram_columns(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(columns))],
                names=["doc_id", "columns"])


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit to at most ``max_labelled`` labelled rows of ``docs`` that are not held out."""
    sample = labelled_sample(labels.where(~held_out(F.col("doc_id"))), max_labelled)
    texts = docs.select("doc_id", "text").join(sample.select("doc_id"), "doc_id", "left_semi")
    rows = (texts.mapInArrow(_columns, "doc_id long, columns array<int>")
            .dropDuplicates(["doc_id"]).join(sample, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("columns", "quality").toArrow())
    columns = rows.column("columns").combine_chunks()
    flat = columns.flatten().to_numpy() if len(rows) else np.zeros(0, np.int32)
    ends = np.cumsum(columns.value_lengths().to_numpy()) if len(rows) else np.zeros(0, int)
    return fit_model(np.split(flat, ends[:-1]) if len(rows) else [],
                     rows.column("quality").to_numpy())


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                rows = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(model.scores(*ngram_columns(texts)))],
                    names=[*rows.schema.names, "score"])
    return run


def with_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good. A null text counts as empty."""
    names = [f"c{i}" if c != "text" else "text" for i, c in enumerate(docs.columns)]
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, docs.schema)]
                          + [T.StructField("score", T.DoubleType())])
    return docs.toDF(*names).mapInArrow(_score(model), schema).toDF(*docs.columns, column)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus(spark, root, "labels"))
    scored = with_score(docs, model).drop("text")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def keep_likely_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` whose score is at least ``GOOD_FROM``."""
    name = free_name(docs, "score")
    return (with_score(docs, model, name).where(F.col(f"`{name}`") >= GOOD_FROM)
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
