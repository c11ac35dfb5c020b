"""Find stretches of text that repeat with a fixed period, and cut the repeats.

Two equal stretches of words whose neighbours differ on both sides are a maximal
pair. If they begin no further apart than they are long, they overlap or touch,
so together they form one run with their distance as its period, and every run
arises so. Maximal pairs come from the tree of a text's suffixes with a common
beginning, taken from the longest beginnings to the shortest. Each node keeps
its places by the word on their left, so places with the same left word, whose
pair could be extended, are never compared.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.storage import read_corpus

# The shortest run that counts, in words.
MIN_RUN = 12

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before it (0 for the first)."""
    n = len(ids)
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:
        step = 2 ** (len(ranks) - 1)
        later = np.zeros(n, np.int64)
        later[:n - step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        # A place past the end has a rank of its own.
        rank = np.append(ranks[level], -1)
        equal = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]) & (np.maximum(a, b) < n)
        step = equal * 2 ** level
        a, b, shared[1:] = a + step, b + step, shared[1:] + step
    return order, shared


class _Node:
    """Places whose suffixes begin alike: all of them, and by the word on their left."""

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.by_left = {left: [place]}


def _merge(a: _Node, b: _Node, shared: int, left: list[int], runs: dict, shortest: int) -> _Node:
    """Join two nodes whose suffixes share ``shared`` words, and note the runs between them."""
    if len(a.places) < len(b.places):
        a, b = b, a
    for place in b.places:
        low, high = place - shared, place + shared
        begin, end = bisect_left(a.places, low), bisect_right(a.places, high)
        if end - begin <= len(a.by_left):
            near = [p for p in a.places[begin:end] if left[p] != left[place]]
        else:
            near = [p for word, places in a.by_left.items() if word != left[place]
                    for p in places[bisect_left(places, low):bisect_right(places, high)]]
        for other in near:
            period = abs(place - other)
            if period + shared >= shortest:
                run = min(place, other), period + shared
                # Multiples of a period span the same words; the smallest counts.
                runs[run] = min(period, runs.get(run, period))
    for place in b.places:
        insort(a.places, place)
        insort(a.by_left.setdefault(left[place], []), place)
    return a


def find_runs(ids: np.ndarray, shortest: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers, as (start, length, period) in order.

    A run is a stretch of at least ``shortest`` words and two periods that no
    neighbour extends.
    """
    least = (shortest + 1) // 2  # the two copies in a run share half its words or more
    if len(ids) < shortest or not _repeats(ids, least):
        return []
    order, shared = _suffixes(ids)
    # Suffixes that share enough words stand together; others form no run.
    group = np.cumsum(shared < least) - 1
    by_place = np.lexsort((order, group))
    gaps = np.diff(order[by_place], append=0)
    gaps[np.diff(group, append=-1) != 0] = len(ids) + 1
    firsts = np.flatnonzero(shared < least)
    nearest = np.minimum.reduceat(gaps, firsts)
    deepest = np.maximum.reduceat(np.where(shared < least, 0, shared), firsts)
    left = [-1, *ids[:-1].tolist()]
    runs: dict[tuple[int, int], int] = {}
    ends = np.append(firsts[1:], len(ids))
    for k in np.flatnonzero(nearest <= deepest):
        places = order[firsts[k]:ends[k]].tolist()
        depths = shared[firsts[k]:ends[k]].tolist()
        nodes, open_depths = [_Node(places[0], left[places[0]])], []
        for place, depth in zip(places[1:], depths[1:]):
            while open_depths and open_depths[-1] >= depth:
                last = nodes.pop()
                nodes[-1] = _merge(nodes[-1], last, open_depths.pop(), left, runs, shortest)
            nodes.append(_Node(place, left[place]))
            open_depths.append(depth)
        while open_depths:
            last = nodes.pop()
            nodes[-1] = _merge(nodes[-1], last, open_depths.pop(), left, runs, shortest)
    return sorted((start, length, period) for (start, length), period in runs.items())


def _repeats(ids: np.ndarray, size: int) -> bool:
    """Whether any ``size`` words in a row may occur twice; never false if they do."""
    n = len(ids) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size):
        total = (total * np.uint64(0x9E3779B97F4A7C15)) + ids[k:k + n].astype(np.uint64) + np.uint64(1)
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _search(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                runs = find_runs(ids, shortest)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                collapsed.append(_collapse(words, runs).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(_RUN)), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, shortest: int = MIN_RUN) -> DataFrame:
    """The runs of every text, and the text without their repeats.

    Words are separated by white space. Returns ``doc_id``, ``runs`` (start and
    length in words, and smallest period, by start and then period) and
    ``collapsed``, the kept words joined by single spaces: a word goes if any
    run holds it after that run's first period. Null texts have no words. Rows
    without an id, or that repeat one, are documents of their own.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(_search(shortest), f"doc_id long, runs {RUNS}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per text: the number of runs, the longest one, and digests of all runs and of the kept words."""
    found = periodic_runs(docs)
    runs = F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))))
    longest = F.col("longest")
    return (found.withColumn("longest", F.array_min(runs))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    longest["start"].alias("start"), (-longest["less"]).alias("length"),
                    longest["period"].alias("period"),
                    F.floor(-1000 * longest["less"] / longest["period"]).alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n")
                                    .otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic repeats in every document."""
    return run_report(read_corpus(spark, root, "documents"))
