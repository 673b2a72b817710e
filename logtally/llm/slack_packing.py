"""Documents packed into as few training sequences as possible, by minimum bin slack.

Only documents longer than a sequence are cut.  What matters for packing is how many pieces
there are of each length, at most one number for each length up to the sequence size.  From
these numbers alone the sequences are planned: the longest piece left is joined by the
combination of lengths that fills the sequence best, found by subset sums in a bitset, and
that combination is used as long as the numbers last.  Each piece then finds its place from
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.tokenizing import word_encoder

RANK_BITS = 44

CUT = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("place", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
    ]
)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length together come closest to ``room`` without passing it.

    ``counts`` has the pieces at hand, longest first.  Bit ``s`` of a bitset says that some of
    the lengths looked at so far add up to ``s``.
    """
    sums, within = 1, (1 << room + 1) - 1
    steps = []
    for length, count in counts.items():
        left, group = min(count, room // length), 1
        while left:
            group = min(group, left)
            steps.append((sums, length, group))
            sums |= (sums << length * group) & within
            left -= group
            group *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + group
            total -= length * group
    return chosen


class Plan(NamedTuple):
    """Where pieces go: row ``i`` is for the pieces of one length from a certain rank on.

    ``keys`` ascend and hold the length above ``RANK_BITS`` bits of rank.  The pieces fill
    ``each`` places in a sequence, the first at ``offsets``, before going to the next one.
    """

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    each: np.ndarray

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces with these lengths and ranks."""
        keys = (lengths << RANK_BITS) + ranks
        row = np.searchsorted(self.keys, keys, "right") - 1
        past, each = keys - self.keys[row], self.each[row]
        return self.sequences[row] + past // each, self.offsets[row] + past % each * lengths

    def steps(self) -> pa.Table:
        """The rows as a table; each is for ranks from ``_first`` to before ``_stop``."""
        lengths, first = self.keys >> RANK_BITS, self.keys & (1 << RANK_BITS) - 1
        stop = np.full(len(first), 1 << RANK_BITS)
        same = lengths[1:] == lengths[:-1]
        stop[:-1][same] = first[1:][same]
        columns = [lengths, first, stop, self.sequences, self.offsets, self.each]
        names = ["_length", "_first", "_stop", "_sequence", "_offset", "_each"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def plan_sequences(counts: dict[int, int], size: int) -> Plan:
    """Sequences of at most ``size`` for ``counts[length]`` pieces of each length."""
    left = dict(sorted(((n, c) for n, c in counts.items() if c), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        others = left | {longest: left[longest] - 1}
        chosen = fullest(others, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for length, each in chosen.items():
            rows.append(((length << RANK_BITS) + used[length], sequence, offset, each))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Ids of whole texts in pieces of ``size``; ``place`` counts a partition's earlier pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for texts in ta.text_slices(batch.column(1)):
                encoded = encoder.encode(texts, end_id)
                totals = np.diff(encoded.offsets)
                pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(totals[doc] - piece * size, size)
                order = np.argsort(lengths, kind="stable")
                first = np.searchsorted(lengths[order], lengths[order])
                places = np.empty(len(doc), np.int64)
                places[order] = seen[lengths[order]] + np.arange(len(doc)) - first
                seen += np.bincount(lengths, minlength=size + 1)
                offsets = np.append(encoded.offsets[doc] + piece * size, len(encoded.ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(doc), part, np.int32)),
                        batch.column(0).slice(texts.first, len(texts)).take(pa.array(doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * size),
                        pa.array(lengths),
                        pa.array(places),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(encoded.ids)),
                    ],
                    CUT.names,
                )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, CUT)


def pack_tightly(docs: DataFrame, tokenizer_file: str, folder: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of documents with their ids and their places in as few sequences as possible.

    Returns ``doc_id, piece, start, length, sequence_id, offset, tokens``.  A null or empty text
    has the end id alone; rows that share a ``doc_id``, or have none, are documents of their own.
    Columns other than ``doc_id`` and ``text`` are left out, and an empty table gives no rows.
    Working tables go to ``folder``, a new one that all executors reach.
    """
    spark, folder = docs.sparkSession, folder.rstrip("/")
    cut_documents(docs, tokenizer_file, size, end_id).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.schema(CUT).parquet(f"{folder}/pieces")

    held = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.select("part", "length", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    ranks.write.parquet(f"{folder}/ranks")
    ranks = spark.read.schema(ranks.schema).parquet(f"{folder}/ranks")
    plan = plan_sequences({r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("held").alias("n")).collect()}, size)

    held = pieces.join(ranks.drop("held"), ["part", "length"]).withColumn("rank", F.col("place") + F.col("before"))
    steps = F.broadcast(spark.createDataFrame(plan.steps()))
    here = (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("_first")) & (F.col("rank") < F.col("_stop"))
    return held.join(steps, here).withColumn("past", F.col("rank") - F.col("_first")).select(
        "doc_id", "piece", "start", "length",
        F.expr("_sequence + past div _each").alias("sequence_id"),
        F.expr("_offset + past % _each * length").alias("offset"),
        "tokens",
    )
