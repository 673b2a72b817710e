"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "logtally",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no web UI.

    ``checkpoint_dir`` should name a folder every executor can reach (HDFS,
    object store).  It is only set when the session has none yet.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_base(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the session's shared checkpoint folder.

    Jobs that write intermediate or output tables put them here, so the files
    are reachable from every executor and survive the loss of any one machine.
    """
    base = checkpoint_base(spark)
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{base.rstrip('/')}/logtally/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written as Parquet to a fresh work folder and read back.

    For loops this goes further than ``checkpoint()``, which hands the estimated size and the
    constraints of the old plan to the new one: estimates multiply at every join, so after a
    dozen rounds the numbers alone fill the driver's memory.
    """
    path = work_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
