"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents and shingles form a sparse incidence matrix, and its product with its
own transpose holds every overlap. The product is never formed whole:

1. The shingles are cut into blocks of columns by hash. Within a block a task
   sees which shingles more than one document has. A document can only reach
   the similarity if enough of its shingles are shared with anybody, so most
   documents are discarded by this bound before any pair exists.
2. Of the rest, each document keeps the few rarest shingles of which any
   partner must have one. Documents that are joined by such shingles form
   clusters, and only within a cluster are overlaps accumulated, block of rows
   by block of rows, and held against the bound that the two sizes give.

Exact copies take part once. No candidate is capped: a large cluster is split
into pairs of row blocks, each of which is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reqsync.llm.components import connected_components
from reqsync.llm.storage import read_corpus, saved
from reqsync.llm.text_arrays import mix, shingle_sets, text_groups

# Shingles of one column block; a task holds one block at a time.
BLOCK_SHINGLES = 2_000_000
# Documents of one row block within a cluster.
BLOCK_DOCUMENTS = 4096
# Overlaps accumulated at once while one row block is multiplied.
PRODUCT_CELLS = 8_000_000
# The half of the hash range in which shared shingles are counted. A document can
# lack at most its allowed number of unshared shingles wherever one looks.
COUNTED_BELOW = np.uint64(2 ** 63)

SETS = "doc_id long, n_shingles long, n_counted long, digest long, digest_2 long"




def _summaries(size: int):
    """Per document: sizes of its shingle set and of the counted part, and a 128-bit digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                values, offsets = shingle_sets(texts, size)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
                        for x in (values < COUNTED_BELOW, values, mix(values))]
                counted, one, two = (x[offsets[1:]] - x[offsets[:-1]] for x in sums)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(np.diff(offsets)),
                     pa.array(counted.astype(np.int64)), pa.array(one.view(np.int64)),
                     pa.array(two.view(np.int64))],
                    names=["doc_id", "n_shingles", "n_counted", "digest", "digest_2"])
    return run


def _column_blocks(size: int, blocks: int):
    """Counted shingles of the documents by column block.

    A shingle that several documents of one batch have is known to be shared: it
    is sent once without an owner, and its owners' counts are sent as ``tallies``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("doc_hash").to_numpy().view(np.uint32)
            values, owners = [], []
            for row, texts in text_groups(batch.column("text")):
                found, offsets = shingle_sets(texts, size)
                own = np.repeat(names[row:row + len(texts)], np.diff(offsets))
                kept = found < COUNTED_BELOW
                values.append(found[kept])
                owners.append(own[kept])
            if not values or not sum(map(len, values)):
                continue
            values, owners = np.concatenate(values), np.concatenate(owners)
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            new = np.concatenate([[True], values[1:] != values[:-1]])
            alone = new & np.concatenate([new[1:], [True]])
            docs, counts = np.unique(owners[~alone], return_counts=True)
            values, owners, alone = values[new], owners[new], alone[new]
            scaled = (values >> np.uint64(31)) * np.uint64(blocks)
            block = (scaled >> np.uint64(32)).astype(np.int64)
            keys = values.astype(np.uint32)
            edges = np.flatnonzero(np.diff(block, prepend=-1, append=blocks))
            rows = {"block": [], "keys": [], "owners": [], "common": [], "docs": [], "tallies": []}
            for at, to in zip(edges[:-1], edges[1:]):
                one = alone[at:to]
                rows["block"].append(int(block[at]))
                rows["keys"].append(keys[at:to][one].tobytes())
                rows["owners"].append(owners[at:to][one].tobytes())
                rows["common"].append(keys[at:to][~one].tobytes())
                rows["docs"].append(docs.tobytes() if at == 0 else b"")
                rows["tallies"].append(counts.astype(np.int32).tobytes() if at == 0 else b"")
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("block", pa.int64()), *((k, pa.binary()) for k in list(rows)[1:])]))
    return run


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared_in_block(ranges: int):
    """How many shingles of one column block each document shares with another one.

    The counts leave as arrays, one for each of ``ranges`` ranges of document hashes.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, owners, common = (_joined(table, k, np.uint32) for k in ("keys", "owners", "common"))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        shared = np.zeros(len(keys), bool)
        same = keys[1:] == keys[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        if len(common) and len(keys):
            common = np.unique(common)
            at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
            shared |= common[at] == keys
        docs, counts = _tallied(np.concatenate([owners[shared], _joined(table, "docs", np.uint32)]),
                                np.concatenate([np.ones(shared.sum(), np.int32),
                                                _joined(table, "tallies", np.int32)]))
        edges = np.searchsorted(docs, np.arange(ranges + 1) * 2 ** 32 // ranges)
        parts = [k for k in range(ranges) if edges[k] < edges[k + 1]]
        return pa.table({
            "range": pa.array(parts, pa.int64()),
            "docs": pa.array([docs[edges[k]:edges[k + 1]].tobytes() for k in parts], pa.binary()),
            "tallies": pa.array([counts[edges[k]:edges[k + 1]].tobytes() for k in parts], pa.binary())})
    return run


def _tallied(docs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct documents in order, each with the sum of its counts."""
    docs, place = np.unique(docs, return_inverse=True)
    return docs, np.bincount(place, weights=counts, minlength=len(docs)).astype(np.int32)


def _shared_in_range(table: pa.Table) -> pa.Table:
    """Sum the counts of all column blocks for the documents of one range."""
    docs, counts = _tallied(_joined(table, "docs", np.uint32), _joined(table, "tallies", np.int32))
    return pa.table({"doc_hash": docs.view(np.int32), "shared": counts.astype(np.int64)})


def _sets(size: int):
    """Whole shingle sets of the documents that are left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                values, offsets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                              pa.array(values.view(np.int64)))],
                    names=["doc_id", "shingles"])
    return run


def linked_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two sets which are joined by similar ones.

    First all sets are held against the first of those not yet linked. Then the
    rows outside the largest group are multiplied with all rows, so pairs inside
    that group, however large, are not formed.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    columns, flat = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.repeat(np.arange(n), sizes)
    by_column = np.argsort(flat, kind="stable")
    postings = rows[by_column]
    starts = np.searchsorted(flat[by_column], np.arange(len(columns) + 1))
    group, links = np.arange(n), []

    def overlaps(lo: int, hi: int, chosen: np.ndarray) -> None:
        """Multiply the chosen rows lo..hi with all rows and keep the links."""
        some = chosen[lo:hi]
        columns_of = np.concatenate([flat[offsets[r]:offsets[r + 1]] for r in some])
        mine = np.repeat(np.arange(len(some)), sizes[some])
        lengths = starts[columns_of + 1] - starts[columns_of]
        total = int(lengths.sum())
        shift = np.repeat(starts[columns_of] - (np.cumsum(lengths) - lengths), lengths)
        other = postings[shift + np.arange(total)]
        counts = np.bincount(np.repeat(mine, lengths) * n + other, minlength=len(some) * n)
        a, b = np.nonzero(counts.reshape(len(some), n))
        both = counts[a * n + b]
        linked = 100 * both >= percent * (sizes[some[a]] + sizes[b] - both)
        for x, y in zip(some[a[linked]].tolist(), b[linked].tolist()):
            if group[x] != group[y]:
                old, new = max(group[x], group[y]), min(group[x], group[y])
                group[group == old] = new
                links.append((x, y))

    overlaps(0, 1, np.array([0]))
    largest = np.bincount(group, minlength=n).argmax()
    rest = np.flatnonzero(group != largest)
    weight = (starts[1:] - starts[:-1])[flat]
    cost = np.add.reduceat(np.append(weight, 0), offsets[:-1])[rest] + n
    step = np.cumsum(cost) // PRODUCT_CELLS
    for part in np.unique(step):
        lo, hi = np.searchsorted(step, [part, part + 1])
        overlaps(lo, hi, rest)
    return links


def _cluster_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        shingles = table.column("shingles").combine_chunks()
        flat = shingles.flatten().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
        links = linked_rows([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()),
                         "b": pa.array([ids[y] for _, y in links], pa.int64())})
    return run


def _candidates(docs: DataFrame, summaries: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents that the column blocks do not rule out."""
    total = summaries.agg(F.sum("n_counted")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_SHINGLES))
    name = F.hash("doc_id")
    shared = (docs.select(name.alias("doc_hash"), "text")
              .mapInArrow(_column_blocks(size, blocks), "block long, keys binary, owners binary, "
                          "common binary, docs binary, tallies binary")
              .groupBy("block").applyInArrow(_shared_in_block(blocks),
                                            "range long, docs binary, tallies binary")
              .groupBy("range").applyInArrow(_shared_in_range, "doc_hash int, shared long"))
    first = (summaries.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
             .groupBy("digest", "digest_2", "n_shingles", "n_counted")
             .agg(F.min("doc_id").alias("doc_id")))
    n = F.col("n_shingles")
    left = (first.withColumn("doc_hash", F.hash("doc_id")).join(shared, "doc_hash", "left")
            .where(F.coalesce("shared", F.lit(0)) >= F.col("n_counted") - _spare(n, percent))
            .select("doc_id"))
    kept = saved(left, "candidates")
    return saved(docs.select("doc_id", "text").join(kept, "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).mapInArrow(_sets(size), "doc_id long, shingles array<long>"),
                 "shingle-sets")


def _spare(n, percent: int):
    """How many of its ``n`` shingles a document can lack in a partner it links with."""
    return F.floor(n * (100 - percent) / 100)


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Cluster number of every document that shares one of its rarest shingles with another."""
    n = F.size("shingles")
    postings = sets.select("doc_id", n.alias("n"), F.explode("shingles").alias("shingle"))
    often = postings.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    in_doc = Window.partitionBy("doc_id")
    # Shingles that no other candidate has come first in the order, though they are not listed.
    place = (F.row_number().over(in_doc.orderBy("often", "shingle"))
             + F.col("n") - F.count("*").over(in_doc))
    rarest = (postings.join(often, "shingle").withColumn("place", place)
              .where(F.col("place") <= _spare(F.col("n"), percent) + 1)
              .select("doc_id", "shingle"))
    rarest = saved(rarest, "rarest-shingles")
    hubs = rarest.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    return connected_components(rarest.join(hubs, "shingle").select("doc_id", "hub"))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that is reachable by links. A null or
    empty text has no shingles and stays alone. A row without an id is returned
    with a null component and links with nothing. Rows that repeat an id should
    repeat its text.
    """
    docs = docs.select("doc_id", "text")
    summaries = saved(docs.mapInArrow(_summaries(size), SETS), "shingle-summaries")
    sets = _candidates(docs, summaries, size, percent)
    clusters = saved(_clusters(sets, percent), "clusters")

    blocks = (clusters.groupBy("component_id").agg(F.count("*").alias("n"))
              .select("component_id", F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int").alias("parts")))
    mine = F.pmod(F.hash("doc_id"), F.col("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    tasks = (clusters.withColumnRenamed("node", "doc_id").join(blocks, "component_id")
             .withColumn("mine", mine).withColumn("other", F.explode(every))
             .select("doc_id", "component_id", F.least("mine", "other").alias("i"),
                     F.greatest("mine", "other").alias("j")))
    links = (tasks.join(sets, "doc_id").groupBy("component_id", "i", "j")
             .applyInArrow(_cluster_links(percent), "a long, b long"))
    groups = saved(connected_components(links), "near-duplicates")

    copy = ["digest", "digest_2", "n_shingles"]
    firsts = (summaries.where("n_shingles > 0").groupBy(*copy)
              .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return (summaries.join(firsts, copy, "left").withColumn("node", own)
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "node").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return near_duplicates(read_corpus(spark, root, "documents"))


def one_per_group(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    Rows without an id or without words stay. Of rows that repeat an id, one stays.
    """
    groups = near_duplicates(docs, percent, size)
    dropped = (groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct())
    kept = docs.join(dropped, "doc_id", "left_anti")
    unnamed = kept.where(F.col("doc_id").isNull())
    return kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).unionByName(unnamed)
