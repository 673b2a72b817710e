"""Documents as token ids in Parquet files that can be read selectively.

Rows stand in ascending ``doc_id`` order over numbered parts.  The metadata columns are
separate from the ids, row groups are small enough for min/max pruning on ``doc_id``, and
the writer adds page indexes, so a reader fetches only the pages of the documents it wants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.tokenizing import word_encoder

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}

TOKEN_FILE_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
    ]
)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Token ids of whole texts in ``doc_id`` order, with each row's place in its part.

    A null or empty text has the end id alone.  Rows that share a ``doc_id`` follow each
    other by text; a null ``doc_id`` comes first.  Other columns are left out.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in ta.text_slices(batch.column(1)):
                encoded = encoder.encode(texts, end_id)
                lengths = np.diff(encoded.offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(texts), part, np.int32)),
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(start + encoded.offsets[:-1]),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(pa.array(encoded.offsets.astype(np.int32)), pa.array(encoded.ids)),
                    ],
                    TOKEN_FILE_SCHEMA.names,
                )
                start += len(encoded.ids)

    return ordered.mapInArrow(run, TOKEN_FILE_SCHEMA)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, encoding: str = "dictionary"
) -> None:
    """Encode ``docs`` and write them to the new folder ``path``."""
    options = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES, "compression": "zstd"}
    encode_documents(docs, tokenizer_file, end_id).write.options(**options, **ENCODINGS[encoding]).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``, where ``start`` counts the ids of all rows before.

    The parts' totals, one row for each part written, give the parts' own starts.
    """
    rows = spark.read.schema(TOKEN_FILE_SCHEMA).parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_part_base"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("_part_base") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )
