"""Repeated lines removed across documents, with levelled sorted runs of line keys.

A run holds, for each line key of some batches, the number of documents that have the line
and the largest ``doc_id`` among them, sorted by key.  A batch adds one run at level 0; when
a level has ``FANOUT`` runs they are merged into one run of the next, so n batches leave
about ``FANOUT * log(n)`` runs and every key is rewritten ``log(n)`` times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 4
MIN_KEY_CHARS = 40
MIN_DOCUMENTS = 5
SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``(key, doc_id)`` of every line whose key has at least ``min_chars`` code points; the key is its MD5."""
    found = docs.select("doc_id", F.explode(_lines(F.col("text"))).alias("_line"))
    keyed = found.select("doc_id", line_key(F.col("_line")).alias("_key"))
    return keyed.where(F.col("doc_id").isNotNull() & (F.char_length("_key") >= min_chars)).select(
        F.md5(F.col("_key").cast("binary")).alias("key"), "doc_id"
    )


class LineRuns:
    """The runs under one shared folder.  Each merge writes a new folder; older ones are left in place."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        rows.sort("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    @staticmethod
    def _merge(runs: DataFrame) -> DataFrame:
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``(key, doc_id)``; all rows of a document belong in one batch."""
        held = keys.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._write(held, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merge(self.spark.read.parquet(*runs)), level + 1)
            level += 1

    def repeated(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Keys that at least ``min_documents`` documents have, over all runs."""
        paths = [path for level in self.levels for path in level]
        return self._merge(self.spark.read.parquet(*paths)).where(F.col("n_docs") >= min_documents)


def drop_repeated_lines(
    docs: DataFrame,
    folder: str,
    batches: int = 4,
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines that many documents have, but for the copy in the largest ``doc_id``.

    All copies of the line within that document stay.  ``text`` becomes the other lines
    joined by line feeds; ``n_lines`` counts the lines before and ``n_dropped`` those removed,
    in place of any columns of these names.  All other columns stay.
    A null or empty text is one empty line.  Documents without a ``doc_id`` neither count
    nor lose lines; rows that share a ``doc_id`` are one document.  Working tables go to
    ``folder``, a new one that all executors reach.
    """
    spark = docs.sparkSession
    keys_path = f"{folder.rstrip('/')}/keys"
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    line_keys(docs, min_chars).select("key", "doc_id", batch).write.partitionBy("batch").parquet(keys_path)
    schema = f"key string, doc_id {docs.schema['doc_id'].dataType.simpleString()}, batch int"
    keys = spark.read.schema(schema).parquet(keys_path)
    runs = LineRuns(spark, f"{folder.rstrip('/')}/runs")
    for number in range(batches):
        runs.add(keys.where(F.col("batch") == number).select("key", "doc_id"))
    surplus = (
        keys.join(runs.repeated(min_documents), "key")
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("key").alias("_surplus"))
    )
    lines = _lines(F.col("text"))
    stays = lambda line: ~F.array_contains("_surplus", F.md5(line_key(line).cast("binary")))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", "text")
    kept = F.when(F.col("_surplus").isNull(), lines).otherwise(F.filter(lines, stays))
    return (
        rows.join(surplus, F.col("doc_id") == F.col("_doc"), "left")
        .select("row", F.size(lines).cast("long").alias("n_lines"), kept.alias("_kept"))
        .select(
            "row.*",
            F.array_join("_kept", "\n").alias("text"),
            "n_lines",
            (F.col("n_lines") - F.size("_kept")).alias("n_dropped"),
        )
    )
