"""Intermediate tables in the shared folder, so later steps never recompute earlier ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reqsync.session import shared_dir
from reqsync.sources.tables import table_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    true size of the table, so joins with it are broadcast only when it is small.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, embeddings, ...) under ``root``."""
    return spark.read.parquet(table_path(root, name))
