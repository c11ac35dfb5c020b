"""Feed files in and batches out: discovery, CSV reports, dated partitions and appends."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqsync.functions.dates import stamp_date
from reqsync.session import shared_dir


def find_files(spark: SparkSession, root: str, roles: dict[str, str],
               pattern: str = "*") -> DataFrame:
    """The files under ``root`` whose name contains a role's text: ``role``, ``path``, ``modified``.

    ``roles`` maps a role to a case-sensitive part of the name. Only file
    metadata is read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", "true").load(root)
               .select("path", F.col("modificationTime").alias("modified")))
    name = F.element_at(F.split("path", "/"), -1)
    role = F.explode(F.array_compact(F.array(*[
        F.when(name.contains(part), F.lit(role)) for role, part in roles.items()])))
    return listing.select(role.alias("role"), "path", "modified")


def discover(spark: SparkSession, root: str, roles: dict[str, str],
             pattern: str = "*") -> DataFrame:
    """The newest file of each role, ties to the greater path.

    One row per role found: ``role``, ``path``, ``modified`` and ``n_candidates``.
    """
    return (find_files(spark, root, roles, pattern).groupBy("role")
            .agg(F.max(F.struct("modified", "path")).alias("_w"), F.count("*").alias("n_candidates"))
            .select("role", "_w.path", "_w.modified", "n_candidates"))


def select_batch(batches: DataFrame, feed: str, as_of, name_col: str = "source_file") -> DataFrame:
    """Rows of ``feed`` whose file name carries a yyyyMMdd stamp equal to ``as_of``.

    Stamps are compared as dates, never as substrings.
    """
    return batches.where((F.col("feed") == feed)
                         & (stamp_date(F.col(name_col)) == F.lit(as_of).cast("date")))


def read_report(spark: SparkSession, paths, columns: list[str], header_cell: str,
                encoding: str = "UTF-8") -> DataFrame:
    """A CSV report whose header row follows preamble lines, as text by position.

    The header is the first record whose first cell is ``header_cell``; it and
    all before it are dropped. Empty cells are null. Rows carry ``source_path``.
    A file without its header, and a record after it with more or fewer cells
    than ``columns``, raise an error that names the file. Cells can hold line
    breaks, so each file is read by one task, in file order.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_misfit"]])
    raw = (spark.read.schema(schema).option("header", False).option("encoding", encoding)
           .option("escape", '"').option("multiLine", True)
           # Records of another width arrive here as they stand in the file.
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_misfit")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(paths)
           .select("*", F.col("_metadata.file_path").alias("source_path"),
                   F.monotonically_increasing_id().alias("_row")))
    headers = (raw.where((F.col(columns[0]) == header_cell) & F.col("_misfit").isNull())
               .groupBy("source_path").agg(F.min("_row").alias("_header_row")))

    def fail(*why) -> Column:
        return F.raise_error(F.concat(F.col("source_path"), *why)).cast("boolean")

    keep = (F.when(F.col("_header_row").isNull(), fail(F.lit(
                f": no header row of {len(columns)} columns begins with {header_cell}")))
            .when(F.col("_row") <= F.col("_header_row"), F.lit(False))
            .when(F.col("_misfit").isNotNull(), fail(
                F.lit(f": a record has not {len(columns)} columns: "), F.coalesce("_misfit", columns[0])))
            .otherwise(F.lit(True)))
    # One row per file.
    return (raw.join(F.broadcast(headers), "source_path", "left").where(keep)
            .select(*columns, "source_path"))


def read_csv(spark: SparkSession, paths, columns: list[str], encoding: str = "UTF-8") -> DataFrame:
    """A CSV export whose header row names ``columns``, every cell as text."""
    return read_report(spark, paths, columns, columns[0], encoding).drop("source_path")


def read_any(spark: SparkSession, paths: list[str], columns: list[str], header_cell: str,
             sheet: str | None = None, skip_rows: int = 0) -> DataFrame:
    """Workbooks (detected by their ZIP signature) and CSV reports in one frame."""
    from reqsync.sources.workbooks import read_workbooks
    heads = (spark.read.format("binaryFile").load(paths)
             .select("path", F.substring("content", 1, 2).alias("_magic")))
    kinds = heads.select("path", (F.hex("_magic") == "504B").alias("is_zip")).collect()
    books = [r.path for r in kinds if r.is_zip]
    texts = [r.path for r in kinds if not r.is_zip]
    frames = []
    if texts:
        frames.append(read_report(spark, texts, columns, header_cell))
    if books:
        frames.append(read_workbooks(spark, books, columns, sheet, skip_rows + 1)
                      .drop("row_number"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    What is written several times, or counted before it is published, is
    computed once this way.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_path(table: str, **parts) -> str:
    return table.rstrip("/") + "".join(f"/{k}={v}" for k, v in parts.items())


def write_batch(df: DataFrame, table: str, feed: str, run_date, fmt: str = "parquet") -> str:
    """Write one feed's batch for one day to ``table/feed=…/run_date=…``.

    The partition's own folder is overwritten, so an empty batch leaves it empty
    and the other partitions are untouched. Returns the partition path.
    """
    path = partition_path(table, feed=feed, run_date=run_date)
    body = df.drop("feed", "run_date")
    writer = body.write.mode("overwrite")
    if fmt == "csv":
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""')
         .option("nullValue", None).csv(path))
    else:
        writer.parquet(path)
    return path


def replace_days(rows: DataFrame, table: str, feed: str, days: set) -> None:
    """Write rows with ``run_date`` to ``table/feed=…/run_date=…`` in place of those of ``days``.

    Only ``days`` change, and those without rows are left without a file, so a
    rerun never keeps rows that it no longer yields. ``rows`` is read twice.
    """
    spark, path = rows.sparkSession, partition_path(table, feed=feed)
    now = {r.run_date for r in rows.select("run_date").distinct().collect()}
    if now - days:
        raise ValueError(f"rows of {min(now - days)}, which this run does not cover")
    held = _read_or_none(spark, path, rows.schema)
    before = set() if held is None else {
        r.run_date for r in held.select("run_date").distinct().collect()}
    (rows.hint("rebalance", "run_date").write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("run_date").parquet(path))
    other = next(c for c in rows.columns if c != "run_date")
    for day in sorted((before & days) - now):
        # Written by a column, a table without rows has no files.
        (rows.limit(0).drop("run_date").write.mode("overwrite").partitionBy(other)
         .parquet(partition_path(path, run_date=day)))


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_batch`` with its declared schema."""
    return (spark.read.schema(schema).option("basePath", table)
            .parquet(table))


def append_new(spark: SparkSession, candidates: DataFrame, table: str, key: list[str],
               staging: str) -> DataFrame:
    """Append the candidates whose key the table lacks; a rerun appends nothing.

    The new rows are written to ``staging`` first, so the anti join against the
    table is complete before the table itself changes. Returns the staged rows.
    """
    existing = _read_or_none(spark, table, candidates.schema)
    new = candidates if existing is None else candidates.join(
        existing.select(*key).distinct(), key, "left_anti")
    new.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(candidates.schema).parquet(staging)
    staged.write.mode("append").parquet(table)
    return staged


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType):
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
