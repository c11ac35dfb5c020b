"""Prepare a document corpus for training: filter, deduplicate, mask and pack.

``run`` applies the stages in order to the ``documents`` table. Each stage's
result is written to the shared folder before the next one begins, so a lost
executor or a failed stage never costs the work of the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqsync.llm.ngram_join import one_per_group
from reqsync.llm.packing import pack_documents
from reqsync.llm.personal_data import mask_personal_data
from reqsync.llm.quality_classifier import fit_quality_model, keep_likely_good
from reqsync.llm.quality_rules import keep_good_documents
from reqsync.llm.storage import read_corpus, saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or the learned rules reject."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low quality score.

    The model is fitted to labelled rows of the whole ``documents`` table,
    since ``docs`` has few bad ones left to learn from.
    """
    model = fit_quality_model(read_corpus(spark, sf_dir, "documents"),
                              read_corpus(spark, sf_dir, "labels"))
    return keep_likely_good(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences, which ``sequences`` puts together."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
