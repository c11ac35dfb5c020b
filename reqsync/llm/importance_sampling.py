"""Draw the documents that look most like a target, by importance resampling.

Runs of one to three words are hashed into buckets, and each bucket's gain says
how much more frequent it is in the target texts than in the corpus. The sum of
a document's gains is its weight. Gumbel noise that depends only on the id makes
the highest scores a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.radix_sort import with_ranks
from reqsync.llm.storage import read_corpus, saved

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT_DRAWN = 5
SEED = 42

# Words are digits, letters a-z and everything beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))
# A long text is split into words in parts of about this many bytes.
_PART_BYTES = 1_000_000


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts of bounded size."""
    text = text.translate(_FOLDED)
    at = 0
    while at < len(text):
        to = text.find(b" ", at + _PART_BYTES)
        to = len(text) if to < 0 else to
        yield text[at:to].split()
        at = to


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words, repeats included."""
    n_words, before, found = 0, [], [np.zeros(0, np.int64)]
    for words in _parts(text):
        n_words += len(words)
        carried = len(before)
        words = before + words
        before = words[-2:]
        # A checksum goes on where that of the shorter run ended.
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        # Runs that end in the part before this one were counted there.
        new = one[carried:] + two[max(carried - 1, 0):] + three
        found.append(np.array(new, np.int64) % BUCKETS)
    return n_words, np.concatenate(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts += np.bincount(feature_buckets(text.as_py() or b"")[1], minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""
    counts = (texts.select(F.col("text").cast("binary")).mapInArrow(_count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # a row per bucket at most
    result = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts:
        result[bucket] = n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's smoothed share in the target over that in the corpus, in thousandths."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, buckets = feature_buckets(text.as_py() or b"")
                rows.append((n_words, len(buckets), int(gains[buckets].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0 ** 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN,
             min_words: int = MIN_WORDS) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` with respect to the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``. Of
    the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, highest scores first and ties by smaller id; the others have no
    rank. Null texts are empty. A row without an id has no score and is never
    drawn. Rows that repeat an id are documents of their own. Without target
    texts only the corpus decides.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))), "importance")
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    ranked = with_ranks(scored.where(eligible), [F.bitwise_not("score"), F.col("doc_id")])
    n_drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = F.when(F.col("rank") <= n_drawn, F.col("rank"))
    return (ranked.select(*columns, drawn.alias("rank"))
            .union(scored.where(~eligible).select(*columns, F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents, favouring those that resemble the benchmark texts."""
    return resample(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
