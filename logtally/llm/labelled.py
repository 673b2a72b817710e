"""A bounded sample of labelled documents with their form features, for fitting small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import statistics as st

MAX_LABELLED = 20_000


def fold(doc_id: str, folds: int):
    """Remainder of the CRC-32 of an id's decimal text: a fixed split of the documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents.

    The rows are those whose ids come first in a fixed hash order, so the same tables
    give the same sample.  Rows without an id or a label don't count; an id labelled
    more than once takes its lowest label.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("_label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("_label").alias("_label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [T.StructField(name, T.LongType()) for name in st.COUNTS]
    counted = st.with_text_columns(texts, fields, st.count_column).drop("text").distinct()
    rows = counted.toPandas().sort_values(["doc_id", *st.COUNTS])
    counts = {name: rows[name].to_numpy(np.int64) for name in st.COUNTS}
    return st.features(counts), rows["_label"].to_numpy(np.int64)
