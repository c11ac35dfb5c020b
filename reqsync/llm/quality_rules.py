"""Quality rules: a fixed base rule and a decision list learned from labelled documents.

Statistics are counted over each whole text. Sequential covering then learns
rules such as ``symbols_per_word >= 0.4 and words_repeated >= 0.1``: each one is
grown condition by condition on two thirds of the labelled rows, pruned on the
rest, and kept only if it is precise there. The rules become one ordered
conditional expression that Spark evaluates on the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqsync.llm.labels import free_name, labelled_sample
from reqsync.llm.storage import read_corpus, saved
from reqsync.llm.text_arrays import SPACE, Texts, mix, text_groups, windows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Labelled rows that the rules are learned from at most.
MAX_LABELLED = 20_000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = UPPER | np.isin(np.arange(256), np.arange(97, 123))
MARKS = np.isin(np.arange(256), list(b"!?"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_letters", "n_upper", "n_marks")

# What the learned rules may test, as SQL over the counts.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "letters_upper": "n_upper / greatest(n_letters, 1)",
    "lines_repeated": "n_dup_lines / greatest(n_lines, 1)",
    "words_repeated": "n_repeat_words / greatest(n_words, 1)",
    "words_distinct": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _distinct_per_text(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    _, first = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True)
    return np.bincount(owner[first], minlength=n)


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of each text."""
    n = len(texts)
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends)
    text_chars = ~SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)

    line_starts, line_ends, line_owner = texts.lines()
    filled = np.concatenate([[0], np.cumsum(~SPACE[texts.data])])
    wordy = filled[line_ends] > filled[line_starts]
    line_owner = line_owner[wordy]
    lines = texts.hashes(line_starts[wordy], line_ends[wordy])
    n_lines = np.bincount(line_owner, minlength=n)

    triples, at = windows(words, owner, 3)
    keyed = mix(triples + mix(owner[at].astype(np.uint64)))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    again = np.zeros(len(keyed), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[at[again] + k] = True

    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.count_per_text(text_chars),
        "n_symbols": texts.count_per_text(SYMBOLS[texts.data]),
        "n_dup_lines": n_lines - _distinct_per_text(lines, line_owner, n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_lines": n_lines,
        "n_distinct_words": _distinct_per_text(words, owner, n),
        "n_letters": texts.count_per_text(LETTER[texts.data]),
        "n_upper": texts.count_per_text(UPPER[texts.data]),
        "n_marks": texts.count_per_text(MARKS[texts.data]),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' columns, with a last one that holds the counts of ``text``."""
    for batch in batches:
        for row, texts in text_groups(batch.column("text")):
            counts = [pa.array(v.astype(np.int64)) for v in count_statistics(texts).values()]
            rows = batch.slice(row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.StructArray.from_arrays(counts, names=list(COUNTS))],
                names=[*rows.schema.names, "counts"])


def with_counts(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with the struct ``column`` of counts over the whole ``text``."""
    counts = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    names = [f"c{i}" if c != "text" else "text" for i, c in enumerate(docs.columns)]
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, docs.schema)]
                          + [T.StructField("counts", counts)])
    return docs.toDF(*names).mapInArrow(_count, schema).toDF(*docs.columns, column)


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``<`` when ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold!r}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(rows), bool)
    for condition in rule:
        covered &= condition.holds(rows)
    return covered


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    covered = np.ones(len(rows), bool)
    while len(rule) < max_conditions and (covered & ~bad).any():
        now = np.log2(bad[covered].mean())
        best, gain = None, 0.0
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for threshold in np.unique(np.quantile(values[covered], np.linspace(0.01, 0.99, 99))):
                for above in (True, False):
                    inside = covered & ((values >= threshold) == above)
                    hits = (inside & bad).sum()
                    if hits:
                        found = hits * (np.log2(hits / inside.sum()) - now)
                        if found > gain:
                            best, gain = Condition(feature, above, float(threshold)), found
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(rows)
    return rule


def _precision(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    covered = _covers(rule, rows)
    return (bad[covered].sum() + 1) / (covered.sum() + 2)


def learn_rules(rows: pd.DataFrame, min_precision: float = 0.95, max_rules: int = 12,
                max_conditions: int = 3) -> list[Rule]:
    """Decision list of rules that reject documents like those with quality 0.

    ``rows`` has the features and ``quality``. Without rows of both kinds the
    list is empty. A rule that is less precise than ``min_precision`` on all rows
    that are left ends the search.
    """
    rules: list[Rule] = []
    part = np.arange(len(rows)) % 3 == 0
    grow, prune = rows[~part], rows[part]
    for _ in range(max_rules):
        bad, bad_prune = (x["quality"].to_numpy() == 0 for x in (grow, prune))
        if not bad.any() or bad.all():
            break
        rule = _grow(grow, bad, max_conditions)
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)),
                   key=lambda r: (_precision(r, prune, bad_prune), -len(r)))
        left = pd.concat([grow, prune])
        if _precision(rule, left, left["quality"].to_numpy() == 0) < min_precision:
            break
        rules.append(rule)
        grow, prune = grow[~_covers(rule, grow)], prune[~_covers(rule, prune)]
    return rules


def verdict(rules: list[Rule], features: Column) -> Column:
    """The rules as one ordered condition: false for the first that holds, else true."""
    result = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            value = features[c.feature]
            holds = holds & ((value >= c.threshold) if c.above else (value < c.threshold))
        result = result.when(holds, F.lit(False))
    return result.otherwise(F.lit(True))


def feature_struct(counts: str) -> Column:
    """The features from a struct column of counts."""
    def over_counts(text: str) -> str:
        return re.sub(r"\b(n_\w+|word_chars)\b", rf"`{counts}`.\1", text)

    return F.struct(*(F.expr(over_counts(text)).cast("double").alias(name)
                      for name, text in FEATURES.items()))


def base_failed(counts: str) -> Column:
    c = F.col(f"`{counts}`")
    return ((c["n_words"] < MIN_WORDS)
            | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"]))


def fit_rules(counted: DataFrame, labels: DataFrame, counts: str = "counts",
              max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from the labelled rows of ``counted`` that pass the base rule."""
    sample = labelled_sample(labels, max_labelled)
    rows = (counted.where(~base_failed(counts)).select("doc_id", feature_struct(counts).alias("f"))
            .join(sample, "doc_id").select("doc_id", "quality", "f.*").toPandas())
    return learn_rules(rows.sort_values("doc_id", key=lambda s: s * 2654435761 % 2 ** 32))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether the base rule and the learned rules keep it.

    A null text counts as empty, and every empty text fails the base rule.
    """
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    counted = saved(with_counts(docs, "counts").select("doc_id", "counts"), "text-counts")
    rules = fit_rules(counted, read_corpus(spark, root, "labels"))
    failed = base_failed("counts")
    return counted.select(
        "doc_id", *(F.col("counts")[c].alias(c) for c in COUNTS[:5]), failed.alias("base_failed"),
        (~failed & verdict(rules, feature_struct("counts"))).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the base rule or the learned rules reject.

    The rules are learned from the labelled rows among ``docs``.
    """
    name = free_name(docs, "counts")
    sample = labelled_sample(labels, MAX_LABELLED)
    labelled = docs.select("doc_id", "text").join(sample.select("doc_id"), "doc_id", "left_semi")
    rules = fit_rules(with_counts(labelled, "counts"), sample)
    kept = ~base_failed(name) & verdict(rules, feature_struct(name))
    return with_counts(docs, name).where(kept).select(*(F.col(f"`{c}`") for c in docs.columns))
