"""Documents packed into training sequences of at most a fixed length, in their given order.

The ids of all documents form one stream.  Cuts are chosen by dynamic programming over
document ends, sentence ends and, in long stretches without either, evenly spaced places.
The cost of a sequence is its padding, a little for the sequence itself, and a penalty when
its end cuts a document.  The best predecessor of a cut is the minimum over a sliding
window, kept in a monotone queue, so the work grows with the number of cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.tokenizing import word_encoder

SEQUENCE_COST = 8.0
SENTENCE_CUT = 2.0
OTHER_CUT = 12.0
LONG_STRETCH = 128
HORIZON = 256

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
    ]
)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> np.ndarray:
    """Cheapest cuts of a stream from ``places[0]`` to ``places[-1]`` into sequences of at most ``size``.

    ``places`` ascend with gaps of at most ``size``; ``penalties`` are the costs of cutting
    there.  A sequence is padded to ``size`` unless its length is a power of two.
    """
    exact: dict[int, list[int]] = {}
    power = 1
    while power < size:
        at = np.searchsorted(places, places - power)
        for i in np.flatnonzero((places[at] == places - power) & (at < np.arange(len(places)))).tolist():
            exact.setdefault(i, []).append(int(at[i]))
        power *= 2
    place, penalty = places.tolist(), penalties.tolist()
    best, came = [0.0] * len(place), [0] * len(place)
    window: deque[tuple[float, int]] = deque([(float(place[0]), 0)])
    for i in range(1, len(place)):
        here = place[i]
        while place[window[0][1]] < here - size:
            window.popleft()
        cost, origin = window[0][0] + size - here, window[0][1]
        for j in exact.get(i, ()):
            if best[j] < cost:
                cost, origin = best[j], j
        best[i], came[i] = cost + penalty[i] + SEQUENCE_COST, origin
        key = best[i] + here
        while window and window[-1][0] >= key:
            window.pop()
        window.append((key, i))
    cuts, i = [len(place) - 1], len(place) - 1
    while i:
        i = came[i]
        cuts.append(i)
    return places[np.array(cuts[::-1])]


class _Stream:
    """Ids of a partition's documents that aren't packed yet."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.ids = np.zeros(0, np.int32)
        self.sentences = np.zeros(0, np.int64)
        self.docs = np.zeros((0, 4), np.int64)  # end in the stream, row, ids before the stream's start, all ids
        self.doc_ids: list[int | None] = []

    def add(self, doc_ids: list[int | None], encoded) -> None:
        base, lengths = len(self.ids), np.diff(encoded.offsets)
        rows = len(self.doc_ids) + np.arange(len(doc_ids))
        self.docs = np.vstack((self.docs, np.column_stack((base + encoded.offsets[1:], rows, 0 * rows, lengths))))
        self.sentences = np.append(self.sentences, base + encoded.sentence_ends)
        self.ids = np.append(self.ids, encoded.ids)
        self.doc_ids += doc_ids

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pack what is here; unless it is the last, keep the tail so that later documents can join it."""
        ends = self.docs[:, 0]
        kinds = {OTHER_CUT: np.zeros(0, np.int64), SENTENCE_CUT: self.sentences, 0.0: ends}
        marks = np.unique(np.concatenate(([0], self.sentences, ends)))
        gaps = np.diff(marks)
        extra = np.maximum(gaps - 1, 0) // LONG_STRETCH * (gaps > LONG_STRETCH)
        step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        places = np.unique(np.concatenate((marks, np.repeat(marks[:-1], extra) + step * LONG_STRETCH)))
        penalties = np.full(len(places), OTHER_CUT)
        for penalty, at in kinds.items():
            penalties[np.searchsorted(places, at)] = penalty
        cuts = choose_cuts(places, penalties, self.size)
        if not last:
            cuts = cuts[: max(2, len(cuts) - 4)]
        return self._take(cuts)

    def _take(self, cuts: np.ndarray) -> pa.RecordBatch:
        stop, ends = int(cuts[-1]), self.docs[:, 0]
        bounds = np.unique(np.concatenate((cuts, ends[ends < stop])))
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        _, row, before, total = self.docs[doc].T
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([self.doc_ids[i] for i in row.tolist()], pa.int64()),
                pa.array(before + starts - np.maximum(ends[doc] - (total - before), 0)),
                pa.array(lengths),
                pa.array(total),
                pa.array(self.sequence + sequence),
                pa.array(starts - cuts[sequence]),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(self.ids[:stop])),
            ],
            PIECES.names,
        )
        self.sequence += len(cuts) - 1
        kept = self.docs[ends > stop]
        if len(kept):
            begun = kept[0, 0] - (kept[0, 3] - kept[0, 2])
            kept[0, 2] += max(stop - begun, 0)
            self.doc_ids = self.doc_ids[kept[0, 1] :]
            kept[:, 1] -= kept[0, 1]
            kept[:, 0] -= stop
        else:
            self.doc_ids = []
        self.docs, self.ids = kept, self.ids[stop:]
        self.sentences = self.sentences[self.sentences > stop] - stop
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents with their ids and their places in sequences of at most ``size`` ids.

    Each partition is packed by itself in ``doc_id`` order.  A null or empty text has the end
    id alone; rows that share a ``doc_id`` are packed as documents of their own.  Columns
    other than ``doc_id`` and ``text`` are left out.
    """
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        stream = _Stream(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for texts in ta.text_slices(batch.column(1)):
                ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                stream.add(ids, encoder.encode(texts, end_id))
                if len(stream.ids) >= HORIZON * size:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return rows.mapInArrow(run, PIECES)


def ids_crc32(column: pa.ListArray) -> np.ndarray:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    offsets = (column.offsets.to_numpy() * 4).tolist()
    raw = memoryview(column.values.to_numpy().astype("<u4", copy=False)).cast("B")
    return np.fromiter((zlib.crc32(raw[a:b]) for a, b in zip(offsets, offsets[1:])), np.int64, len(column))
