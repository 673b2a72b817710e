"""Benchmark passages found in documents, also where a few characters were changed.

By the q-gram lemma a passage of ``n`` characters with ``e`` edits still shares at least
``n - q + 1 - q * e`` q-grams with its source, all near one diagonal.  Shared q-grams are
counted in overlapping diagonal bands; regions that reach the bound are aligned with the
passage within the band, and count if the edit distance keeps to the budget.

Text is compared in lower case with white-space runs as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import textarrays as ta

Q = 10
EDIT_RATE = 0.08
PASS_CHARS = 4_000_000
FILTER_BITS = 22

_LOWER = np.arange(0x530, dtype=np.uint32)
for _code in range(len(_LOWER)):
    _small = chr(_code).lower()
    if len(_small) == 1:
        _LOWER[_code] = ord(_small)
_SPACE_CODES = np.array([9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000], np.uint32)

LEAKS = (
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("edits", T.IntegerType()),
)


class Characters(NamedTuple):
    """Compared characters of consecutive texts and each one's place in its own text."""

    codes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


def characters(texts: ta.Texts) -> Characters:
    raw = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
    codes = np.where(raw < len(_LOWER), _LOWER[np.minimum(raw, len(_LOWER) - 1)], raw)
    space = (codes <= 32) & np.isin(codes, _SPACE_CODES) | (codes > 127) & np.isin(codes, _SPACE_CODES)
    codes = np.where(space, np.uint32(32), codes)
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[begins[:-1][np.diff(begins) > 0]] = True
    places = np.flatnonzero(keep)
    offsets = np.searchsorted(places, begins)
    return Characters(codes[keep], offsets, places - np.repeat(begins[:-1], np.diff(offsets)))


def _grams(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every q-gram inside one text, and where it starts."""
    count = len(codes) - Q + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = ta.mix(codes.astype(np.uint64) + ta.BASE)
    total = np.zeros(count, np.uint64)
    for k in range(Q):
        total = total * ta.BASE + values[k : k + count]
    whole = np.ones(len(codes) + 1, bool)
    for end in range(1, Q):
        whole[np.maximum(offsets[1:] - end, 0)] = False
    whole = np.flatnonzero(whole[:count])
    return ta.mix(total[whole]), whole


class Passages:
    """Benchmark items with their q-grams, budgets and bounds."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in items]
        column = pa.array([text.strip() if text else "" for _, text in items], pa.string())
        parts = [characters(texts) for texts in ta.text_slices(column)]
        self.codes = [p.codes[a:b] for p in parts for a, b in zip(p.offsets, p.offsets[1:])]
        self.lengths = np.array([len(c) for c in self.codes], np.int64)
        room = np.maximum((self.lengths - Q) // Q, 0)
        self.budgets = np.minimum((EDIT_RATE * self.lengths).astype(np.int64), room)
        self.bounds = np.maximum(self.lengths - Q + 1 - Q * self.budgets, 1)
        offsets = np.concatenate(([0], np.cumsum(self.lengths)))
        keys, at = _grams(np.concatenate([*self.codes, np.zeros(0, np.uint32)]), offsets)
        order = np.argsort(keys, kind="stable")
        self.keys, at = keys[order], at[order]
        self.item = np.searchsorted(offsets, at, "right") - 1
        self.place = at - offsets[self.item]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True


def _align(pattern: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some stretch of ``region``, and that stretch's end."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for code in pattern:
        change = np.minimum(row[1:] + 1, row[:-1] + (region != code))
        row = np.concatenate(([row[0] + 1], change))
        row = np.minimum.accumulate(row - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


def find_in_texts(texts: ta.Texts, passages: Passages) -> list[tuple[int, int, int, int, int]]:
    """``(text, item, start, end, edits)`` for each passage found; places count the text's own code points."""
    chars = characters(texts)
    keys, at = _grams(chars.codes, chars.offsets)
    maybe = np.flatnonzero(passages.filter[keys >> np.uint64(64 - FILTER_BITS)])
    keys, at = keys[maybe], at[maybe]
    low, high = np.searchsorted(passages.keys, keys, "left"), np.searchsorted(passages.keys, keys, "right")
    counts = high - low
    entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    at = np.repeat(at, counts)
    if not len(at):
        return []
    item, text = passages.item[entry], np.searchsorted(chars.offsets, at, "right") - 1
    diagonal = at - passages.place[entry] + passages.lengths[item]
    width = 2 * (passages.budgets[item] + 1)
    out = set()
    for shift in (0, 1):
        band = (diagonal + shift * width // 2) // width
        order = np.lexsort((passages.place[entry], band, item, text))
        t, i, b, p = text[order], item[order], band[order], passages.place[entry][order]
        new = np.ones(len(t), bool)
        new[1:] = (t[1:] != t[:-1]) | (i[1:] != i[:-1]) | (b[1:] != b[:-1])
        first_of_place = new.copy()
        first_of_place[1:] |= p[1:] != p[:-1]
        starts = np.flatnonzero(new)
        shared = np.add.reduceat(first_of_place.astype(np.int64), starts)
        for k in starts[shared >= passages.bounds[i[starts]]].tolist():
            owner, which, budget = int(t[k]), int(i[k]), int(passages.budgets[i[k]])
            length, wide = int(passages.lengths[which]), 2 * (budget + 1)
            origin = int(b[k]) * wide - shift * wide // 2 - length
            begin = max(origin - budget, int(chars.offsets[owner]))
            region = chars.codes[begin : min(origin + wide + length + budget, int(chars.offsets[owner + 1]))]
            edits, end = _align(passages.codes[which], region)
            if edits <= budget:
                _, back = _align(passages.codes[which][::-1], region[:end][::-1])
                places = chars.places[[begin + end - back, begin + end - 1]]
                out.add((owner, which, int(places[0]), int(places[1]) + 1, edits))
    return sorted(out)


def _find(docs: DataFrame, items: DataFrame) -> DataFrame:
    passages = Passages([(row[0], row[1]) for row in items.orderBy("item_id", "text").collect()])
    item_type = items.schema["item_id"]
    schema = T.StructType([docs.schema["doc_id"], item_type, *LEAKS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column(1)):
                rows = find_in_texts(texts, passages)
                owner, which, *columns = zip(*rows) if rows else ((),) * 5
                ids = batch.column(0).take(pa.array([texts.first + i for i in owner], pa.int64()))
                names = pa.array([passages.ids[i] for i in which], pa.int64())
                kinds = (pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([ids, names, *map(pa.array, columns, kinds)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: one row for each benchmark passage in a document.

    ``start`` and ``end`` count code points of the text.  Up to 8% of a passage may be edited.
    Items under ``Q`` characters match nothing, nor do null or empty texts.  The benchmark is
    searched for in passes of about ``PASS_CHARS`` characters, each held by every worker.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    passes = total // PASS_CHARS + 1
    found = None
    for number in range(passes):
        part = _find(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number))
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, all columns kept; a null ``doc_id`` is one id."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(leaking, F.col("id").eqNullSafe(F.col("leaking")), "left_anti").select("row.*")
