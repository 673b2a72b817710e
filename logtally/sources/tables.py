"""Explicit schemas and readers for the input tables.

Reading with a declared schema avoids inference and keeps the column types
stable whatever the files hold; Parquet pushes filters and column pruning down
to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

KV_LINES = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

COUNT_LINES = KV_LINES

COUNT_RECORDS = T.StructType([
    T.StructField("cnt", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
])

SCHEMAS = {
    "access_lines": ACCESS_LINES,
    "text_lines": TEXT_LINES,
    "kv_lines": KV_LINES,
    "count_lines": COUNT_LINES,
    "count_records": COUNT_RECORDS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema.

    Parquet splits only at row groups, so a table stored as a few large row
    groups scans in a few tasks.  With ``spread`` such a scan is redistributed
    round-robin over the cluster's default parallelism, so the CPU-heavy line
    parsing that follows uses every core.  A large table already has more
    splits than cores and is left as it is.  By default only tables of raw
    lines, which are parsed after the scan, are spread.
    """
    if spread is None:
        spread = "line" in SCHEMAS[name].fieldNames()
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
