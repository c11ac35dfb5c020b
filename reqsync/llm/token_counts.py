"""Token counts from a cache that is keyed by the digest of a text and of the tokenizer.

Contents that were counted before, in this table or in an earlier run, are only
looked up. Each distinct new content is encoded once and its count is appended
to the cache. A changed tokenizer file has another digest and so a cache of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsync.llm.chunk_table import SpacedEncoder, file_digest, library_encoder, string_groups
from reqsync.llm.storage import new_folder, read_corpus, saved

CACHE = "digest binary, n_tokens long"
TOKEN_LIMIT = 512


def _count(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(library_encoder(definition))
        for batch in batches:
            for row, texts in string_groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest").slice(row, len(texts)),
                     pa.array(encoder.counts(texts), pa.int64())], names=["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a byte-level .json definition of the tokenizers
    library, and ``cache`` a folder in shared storage that this function appends
    to. Texts are normalised by taking null as empty; nothing else about them
    can change without changing the count. Rows without an id are counted too.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id"), text.alias("text"),
                        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    digests = saved(keyed.select("doc_id", "digest", F.octet_length("text").cast("long")
                                 .alias("n_bytes")), "text-digests")

    own_cache = f"{cache.rstrip('/')}/tokenizer={file_digest(tokenizer_file)}"
    spark.createDataFrame([], CACHE).write.mode("append").parquet(own_cache)
    known = spark.read.schema(CACHE).parquet(own_cache)
    # One row stands for each new content; its text is fetched by both keys.
    row = F.coalesce("doc_id", F.lit(-1))
    misses = saved(digests.join(known.select("digest"), "digest", "left_anti")
                   .groupBy("digest").agg(F.min(row).alias("row")), "new-contents")
    new = (keyed.withColumn("row", row).join(misses, ["row", "digest"], "left_semi")
           .select("digest", "text").mapInArrow(_count(Path(tokenizer_file).read_text()), CACHE))
    new.write.mode("append").parquet(own_cache)

    counts = (spark.read.schema(CACHE).parquet(own_cache)
              .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Token count of every document, and whether it is above the limit of a short context.

    Without ``cache`` the run begins with an empty one in the shared folder.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_corpus(spark, root, "documents"), tokenizer,
                          cache or new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
