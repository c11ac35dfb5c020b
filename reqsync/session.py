"""Spark session defaults for reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so dates in file stamps never shift, AQE so
# joins and aggregations re-plan on measured sizes and split skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reqsync",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the defaults the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, setting: str = "reqsync.output.dir") -> str:
    """Folder for tables the jobs write: the given setting, else spark.checkpoint.dir.

    Both name shared storage on a cluster; nothing here falls back to a
    machine-local folder.
    """
    out = spark.conf.get(setting, None)
    if out:
        return out.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(f"set {setting} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/reqsync"
