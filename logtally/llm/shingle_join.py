"""Documents linked by the Jaccard similarity of their word shingles, without missing a link.

1. Equal sets become one class, so copies cost nothing further on.
2. A set that links with another shares at least ``threshold`` of its shingles.  The shingles
   of one quarter of the hash space are counted over all sets; a set with too many that
   nobody else has is out.  Most sets end here.
3. Linked sets share one of their least frequent shingles (the prefix principle).  Sets that
   meet in such a shingle and are close enough in size, directly or through others, are
   searched together.
4. Within a group each set asks for earlier sets that occur in at least T of its shingles'
   inverted lists.  Following DivideSkip, the short lists are merged by counting and the long
   ones probed by binary search, then the similarity is checked exactly.  Sets that are
   already connected aren't compared again.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm import textarrays as ta
from logtally.llm.sums import summed
from logtally.operators.graph import linked_components, lowest_reached
from logtally.session import written

GROUP_SHINGLES = 3 << 19
FREQUENCY_SLOTS = 1 << 20
COUNTED_SHARE = 4
SKIP_WEIGHT = 0.02
LOOKED_UP_ROWS = 1 << 20


def shingle_sets(texts: ta.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and ascending distinct shingle hashes of each text; A-Z count as lower case.

    A text with fewer than ``size`` words has the whole sequence as its one shingle.
    """
    found = ta.words(texts)
    hashes = ta.span_hashes(ta.prefix_hashes(texts.data, ta.LOWER_CODES), found.starts, found.ends)
    keys, at = ta.shingles(hashes, found.text, size)
    owner = found.text[at]
    n_words = np.bincount(found.text, minlength=len(texts))
    for length in range(1, size):
        short, where = ta.shingles(hashes, found.text, length)
        whole = n_words[found.text[where]] == length
        keys = np.concatenate((keys, ta.mix(short[whole] + np.uint64(length))))
        owner = np.concatenate((owner, found.text[where][whole]))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    return np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts))))), keys


def _set_ids(offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(keys + ta.BASE), dtype=np.uint64)))
    return ta.mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _lists(offsets: np.ndarray, keys: np.ndarray, keep: np.ndarray | None = None) -> pa.ListArray:
    if keep is not None:
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        keys = keys[keep]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.view(np.int64)))


def _sets_of(docs: DataFrame, size: int, counted_only: bool) -> DataFrame:
    """``n_shingles, set_id, shingles`` in place of ``text``, the last for the counted share or for all."""
    names = [c for c in docs.columns if c != "text"]
    schema = T.StructType(
        [
            *(docs.schema[c] for c in names),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_id", T.LongType()),
            T.StructField("shingles", T.ArrayType(T.LongType(), False)),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_slices(batch.column(len(names))):
                offsets, keys = shingle_sets(texts, size)
                keep = keys % np.uint64(COUNTED_SHARE) == 0 if counted_only else None
                columns = [
                    *(column.slice(texts.first, len(texts)) for column in batch.columns[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.array(_set_ids(offsets, keys)),
                    _lists(offsets, keys, keep),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(*names, "text").mapInArrow(run, schema)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(20)) % np.uint64(FREQUENCY_SLOTS)


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How many postings fall into each of ``FREQUENCY_SLOTS`` slots of the hash space, over all sets."""

    def fill(out: np.ndarray, lists: pa.ListArray) -> None:
        out += np.bincount(_slots(lists.flatten().to_numpy().view(np.uint64)), minlength=FREQUENCY_SLOTS)

    return summed(sets.select("shingles"), (FREQUENCY_SLOTS,), fill, 16)


def _prefixes(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``set_id, shingle, n_shingles`` for the least frequent shingles, one of which any linked set shares."""
    frequency = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value
        for batch in batches:
            lists = batch.column(1)
            offsets, keys = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            keys, offsets = keys[offsets[0] : offsets[-1]], offsets - offsets[0]
            sizes = np.diff(offsets).astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((keys, counts[_slots(keys)], owner))
            rank = np.arange(len(keys)) - np.repeat(offsets[:-1], sizes)
            length = sizes - -(-percent * sizes // 100) + 1
            first = rank < length[owner]
            ids = batch.column(0).to_numpy()[owner[first]]
            columns = [ids, keys[order][first].view(np.int64), sizes[owner[first]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["set_id", "shingle", "n_shingles"])

    return sets.select("set_id", "shingles").mapInArrow(run, "set_id long, shingle long, n_shingles long")


def _alike(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A number for each row, the same for rows with one value and sizes without a gap between them.

    A set can't link with one that is too small to reach the similarity, nor can the sets on
    either side of such a gap.
    """
    order = np.lexsort((sizes, values))
    values, sizes = values[order], sizes[order]
    new = np.ones(len(order), bool)
    new[1:] = (values[1:] != values[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
    runs = np.empty(len(order), np.int64)
    runs[order] = np.cumsum(new) - 1
    return runs


def _met(prefixes: DataFrame, percent: int) -> DataFrame:
    """``set_id, other``: links that connect the sets which meet in a shingle and whose sizes allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not columns:
            return
        own, values, sizes = (np.concatenate(c) for c in zip(*columns))
        ids, sets = np.unique(own, return_inverse=True)
        shingles = _alike(values, sizes, percent)
        first = np.empty(len(own), np.int64)
        first[shingles[::-1]] = sets[::-1]
        lowest = lowest_reached(sets, first[shingles], len(ids))
        several = np.bincount(lowest, minlength=len(ids))[lowest] > 1
        yield pa.RecordBatch.from_arrays([pa.array(ids[several]), pa.array(ids[lowest[several]])], ["set_id", "other"])

    partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prefixes.repartition(partitions, "shingle").mapInArrow(run, "set_id long, other long")


class _Forest:
    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = int(self.up[i])
        return i

    def roots(self, items: np.ndarray) -> np.ndarray:
        while True:
            above = self.up[self.up[items]]
            if (above == self.up[items]).all():
                return above
            self.up[items] = above


def connect(sizes: np.ndarray, keys: np.ndarray, percent: int) -> np.ndarray:
    """Connected parts of sets given in ascending size order, as one label for each set.

    ``keys`` holds the sets' shingles one set after another.
    """
    n = len(sizes)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    owner = np.repeat(np.arange(n), sizes)
    codes = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    postings = np.sort(codes * n + owner)
    list_starts = np.searchsorted(postings, np.arange(codes.max(initial=-1) + 2) * n)
    earlier = np.searchsorted(postings, codes * n + owner) - list_starts[codes]
    forest = _Forest(n)
    for q in range(n):
        mine = slice(offsets[q], offsets[q + 1])
        size, lengths = int(sizes[q]), earlier[mine]
        least = -(-percent * size // 100)
        if not size or np.count_nonzero(lengths) < least:
            continue
        order = np.argsort(lengths)
        own, lengths = codes[mine][order], lengths[order]
        n_long = min(least - 1, int(least / (SKIP_WEIGHT * math.log2(lengths[-1] + 1) * 10 + 1)))
        short, long = slice(0, size - n_long), own[size - n_long :]
        total = np.cumsum(lengths[short])
        at = np.repeat(list_starts[own[short]] - total + lengths[short], lengths[short]) + np.arange(total[-1])
        merged = np.bincount(postings[at] % n, minlength=1)
        found = np.flatnonzero(merged >= least - n_long)
        found = found[sizes[found] >= least]
        found = found[np.argsort(-merged[found], kind="stable")]
        best_of_part = np.zeros(len(found), bool)
        best_of_part[np.unique(forest.roots(found), return_index=True)[1]] = True
        for round_of in (found[best_of_part], found[~best_of_part]):
            open_ = round_of[forest.roots(round_of) != forest.root(q)]
            if not len(open_):
                continue
            probes = long[:, None] * n + open_[None, :]
            hits = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            overlap = merged[open_] + (postings[hits] == probes).sum(0)
            linked = open_[100 * overlap >= percent * (size + sizes[open_] - overlap)]
            for other in linked.tolist():
                forest.up[forest.root(other)] = forest.root(q)
    return forest.roots(np.arange(n))


def _search(groups: DataFrame, percent: int) -> DataFrame:
    """``set_id, other``: links that connect the sets which are connected inside their group."""

    def run(table: pa.Table) -> pa.Table:
        _, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        table = table.take(first)
        sizes = table["n_shingles"].to_numpy()
        table = table.take(np.argsort(sizes, kind="stable"))
        lists = table["shingles"].combine_chunks()
        ids = table["set_id"].to_numpy()
        labels = connect(table["n_shingles"].to_numpy(), lists.flatten().to_numpy(), percent)
        several = np.bincount(labels, minlength=len(ids))[labels] > 1
        return pa.table({"set_id": ids[several], "other": ids[labels[several]]})

    return groups.groupBy("_group", "_row", "_column").applyInArrow(run, "set_id long, other long")


def _looked_up(rows: DataFrame) -> DataFrame:
    """``rows``, worked out and ready to join.

    Every task gets up to ``LOOKED_UP_ROWS`` of them, so that the texts and shingles they are
    joined with stay where they are.
    """
    rows = written(rows, "looked-up")
    return F.broadcast(rows) if rows.count() <= LOOKED_UP_ROWS else rows


def _with_groups(sets: DataFrame, components: DataFrame, room: int) -> DataFrame:
    """Deal the sets to groups with about ``room`` shingles at most, however long the texts are.

    Small components share a group; a large one is cut into blocks, and each two of its
    blocks meet in a group of their own.
    """
    held = components.join(sets.select("set_id", "n_shingles"), "set_id")
    sizes = held.groupBy("component").agg(F.sum("n_shingles").alias("_n"), F.count("*").alias("_sets"))
    sizes = written(sizes.where(F.col("_sets") > 1).select("component", "_n"), "component-sizes")
    small = sizes.where(F.col("_n") <= room).agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    large, blocks = F.col("_n") > room, F.ceil(2 * F.col("_n") / room).cast("int")
    block = F.when(large, F.pmod(F.xxhash64("set_id"), blocks)).otherwise(0).cast("int")
    group = F.when(large, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(2 * small // room + 1)))
    dealt = components.join(sizes, "component").select(
        "set_id", group.alias("_group"), block.alias("_block"), F.when(large, blocks).otherwise(0).alias("_blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: other != F.col("_block"))
    return sets.join(_looked_up(dealt), "set_id").select(
        "set_id", "n_shingles", "shingles", "_group", "_block",
        F.explode(F.when(F.col("_blocks") > 0, others).otherwise(F.array(F.lit(-1)))).alias("_other"),
    ).select(
        "set_id", "n_shingles", "shingles", "_group",
        F.least("_block", "_other").alias("_row"), F.greatest("_block", "_other").alias("_column"),
    )


def link_documents(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, component, row_key`` for each document.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``size``-word shingles; ``component_id`` is the smallest ``doc_id`` reachable by links.
    A null, empty or blank text has no shingles and links with nothing.  A document without
    a ``doc_id`` takes part like any other, and its component is null if all of its members
    lack one.  ``component`` names the component also where several share a ``doc_id``, and is
    null without shingles; ``row_key`` is the hash of ``doc_id`` and ``text``.  Working tables
    go to ``folder``, a new one that all executors reach.
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    _sets_of(keyed, size, counted_only=True).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    classes = rows.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_doc"))
    classes = written(classes, "shingle-classes")

    held = rows.select("set_id", F.explode("shingles").alias("shingle"))
    held = held.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("_last"))
    alone = held.where(F.col("set_id") == F.col("_last")).groupBy("set_id").agg(F.count("*").alias("_alone"))
    open_sets = (
        classes.join(alone, "set_id", "left")
        .where(100 * F.coalesce("_alone", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
        .select(F.col("set_id").alias("_wanted"), F.col("first_doc").alias("doc_id"))
    )
    open_sets = _looked_up(open_sets)
    texts = keyed.join(open_sets, keyed["doc_id"].eqNullSafe(open_sets["doc_id"])).select("_wanted", "text")
    found = _sets_of(texts, size, counted_only=False).where("_wanted = set_id")
    found.select("set_id", "n_shingles", "shingles").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    met = linked_components(_met(_prefixes(sets, _slot_counts(sets), percent), percent), "set_id", "other")
    links = _search(_with_groups(sets, met, GROUP_SHINGLES), percent)
    linked = written(linked_components(links, "set_id", "other").join(classes, "set_id"), "linked-sets")
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("_smallest"))
    linked = _looked_up(linked.join(smallest, "component").select("set_id", "component", "_smallest"))
    ids = classes.join(linked, "set_id", "left").select(
        "set_id",
        F.coalesce("component", "set_id").alias("component"),
        F.coalesce("_smallest", "first_doc").alias("component_id"),
    )
    return rows.drop("shingles").join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component", "row_key"
    )


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def keep_one_of_each(docs: DataFrame, folder: str, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked component, that with the smallest ``doc_id``, all columns kept.

    Repeated rows are one document.  Texts without words link with nothing and all stay.
    """
    linked = link_documents(docs, folder, size, percent).groupBy("row_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("component").alias("component"), (F.count("*") > 1).alias("_repeated"))
    linked = written(linked, "linked-documents")
    first = F.min(F.struct("doc_id", "row_key"))["row_key"].alias("_first")
    several = linked.where("component is not null").groupBy("component").agg(first, F.count("*").alias("_n")).where("_n > 1")
    marked = linked.join(several, "component", "left").select(
        F.col("row_key").alias("_marked"), F.coalesce(F.col("row_key") != F.col("_first"), F.lit(False)).alias("_gone"), "_repeated")
    marked = _looked_up(marked.where("_gone or _repeated"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("_row_key"))
    rows = rows.join(marked, F.col("_row_key") == F.col("_marked"), "left")
    repeated = rows.where("_repeated and not _gone").dropDuplicates(["_row_key"])
    return rows.where("_marked is null").unionByName(repeated).select("row.*")
