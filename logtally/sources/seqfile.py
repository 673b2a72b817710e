"""SequenceFiles of typed (count, user) pairs: ``IntWritable`` key, ``Text`` value.

Spark has no DataFrame reader or writer for SequenceFiles, so these two edges
use the RDD API and pass rows through Python.  Everything before and after
them stays in DataFrames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtally.operators.counts import check_int32
from logtally.sources.paths import exists, move
from logtally.sources.textfiles import guard_output

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"
SEQ_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

PAIR_SCHEMA = T.StructType([
    T.StructField("cnt", T.IntegerType(), False),
    T.StructField("user_name", T.StringType(), False),
])


def sink_sequence_file(df: DataFrame, path: str, key: str = "cnt", value: str = "user_name",
                       inputs: Iterable[str] = ()) -> None:
    """Write ``(key, value)`` rows as a SequenceFile of (IntWritable, Text) pairs.

    A key outside the 32-bit range fails the job with a clear message before
    any pair is written.  Pairs go to a new folder beside ``path`` first; an
    earlier complete output at ``path`` is then moved aside, to ``_replaced-...``
    next to it, so a failed run leaves it in place and nothing is deleted.  A
    folder that holds anything else is refused.  Empty input writes a readable,
    empty file set.
    """
    spark = df.sparkSession
    guard_output(spark, path, inputs, df)
    checked = check_int32(df.select(key, value), key)
    pairs = checked.rdd.map(lambda r: (int(r[0]), r[1]))
    if exists(spark, path) and not exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        raise ValueError(f"refusing to replace {path!r}: it holds no complete output")
    parent, slash, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex
    staging = f"{parent}{slash}_staging-{name}-{run}"
    pairs.saveAsNewAPIHadoopFile(staging, SEQ_OUTPUT, keyClass=INT_WRITABLE, valueClass=TEXT)
    if exists(spark, path):
        move(spark, path, f"{parent}{slash}_replaced-{name}-{run}")
    move(spark, staging, path)


def scan_sequence_file(spark: SparkSession, path: str,
                       schema: T.StructType = PAIR_SCHEMA) -> DataFrame:
    """Read (IntWritable, Text) pairs back as a DataFrame with ``schema``."""
    rdd = spark.sparkContext.sequenceFile(path, INT_WRITABLE, TEXT)
    return spark.createDataFrame(rdd, schema=schema, verifySchema=False)
