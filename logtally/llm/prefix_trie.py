"""The trie of conversation prefixes, with what sharing each prefix saves.

A conversation becomes its path: one code of fixed length for each turn, one after the other.
In the order of their paths, conversations follow each other as in a walk through the trie,
so a range of paths is a shard of it.  A task writes its shard as balanced parentheses, one
pair for each node.  Blocks that know their smallest excess find the parenthesis that closes a
node's subtree, the leaves inside are counted by rank, and running sums give its savings.
Nodes on a path that crosses from one shard to the next get their parts from both and are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
CODE_BYTES = DIGEST_BYTES + 4

NODES = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("depth", T.LongType()),
        T.StructField("parent_conv_id", T.LongType()),
        T.StructField("n_convs", T.LongType()),
        T.StructField("n_children", T.LongType()),
        T.StructField("n_leaves", T.LongType()),
        T.StructField("saved_tokens", T.LongType()),
        T.StructField("end_key", T.BinaryType()),
    ]
)
SHARD_NODES = T.StructType(
    [*NODES, T.StructField("shared_key", T.BinaryType()), T.StructField("shared_parent_key", T.BinaryType())]
)


def turn_code(role: Column, text: Column) -> Column:
    """Digest of a turn's role and text and its number of words, in hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 2 * (CODE_BYTES - DIGEST_BYTES), "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and the codes of its turns in one binary ``path``.

    Turns are ordered by ``turn`` (null first), then role, then content.  ``conversations``
    may list further ``conv_id`` values, which get an empty path if they have no turn.
    """
    codes = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_code(F.col("role"), F.col("text")).alias("code")).alias("step"),
    )
    if conversations is not None:
        codes = codes.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    held = codes.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return held.select("conv_id", F.unhex(F.array_join(F.col("steps.code"), "")).alias("path"))


class Parentheses:
    """A forest as balanced parentheses, with the smallest excess of blocks of doubling length."""

    def __init__(self, opening: np.ndarray):
        excess = np.cumsum(np.where(opening, 1, -1))
        self.blocks = [excess]
        while len(self.blocks[-1]) > 1:
            lower = self.blocks[-1]
            if len(lower) % 2:
                lower = np.append(lower, lower[-1])
            self.blocks.append(np.minimum(lower[::2], lower[1::2]))

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """The parenthesis that closes each opening one: the first later place with a lower excess.

        All searches climb to larger blocks while theirs has no such place, then descend into
        the first block that has one.
        """
        below = self.blocks[0][places]
        block, level = places + 1, np.zeros(len(places), np.int64)
        for height in range(len(self.blocks)):
            sizes = self.blocks[height]
            climbing = np.flatnonzero(level == height)
            at = block[climbing]
            lower = sizes[np.minimum(at, len(sizes) - 1)] < below[climbing]
            beside = ~lower & (at % 2 == 0)
            beside_at = np.minimum(at + 1, len(sizes) - 1)
            lower_beside = beside & (sizes[beside_at] < below[climbing])
            block[climbing] = np.where(lower, at, np.where(lower_beside, beside_at, at // 2 + 1))
            level[climbing[~lower & ~lower_beside]] += 1
        for height in range(len(self.blocks) - 1, 0, -1):
            descending = np.flatnonzero(level == height)
            left = block[descending] * 2
            lower = self.blocks[height - 1][left] < below[descending]
            block[descending] = np.where(lower, left, left + 1)
            level[descending] -= 1
        return block


def _common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    size = min(len(one), len(other)) // CODE_BYTES * CODE_BYTES
    a, b = np.frombuffer(one[:size], np.uint8), np.frombuffer(other[:size], np.uint8)
    different = np.flatnonzero(a != b)
    return int(different[0] if len(different) else size) // CODE_BYTES


def shard_nodes(shard: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The trie nodes of one range of distinct paths, as ``SHARD_NODES``.

    ``before`` and ``after`` are the paths next to the range.  Nodes on both sides of a border
    have a ``shared_key``; each fact about them counts on one side only, so that sums over the
    sides are right.
    """
    shard = shard.take(pc.sort_indices(shard["path"])).combine_chunks()
    path, ends, first_conv = (shard[c].combine_chunks() for c in ("path", "n_convs", "conv_id"))
    path = pa.concat_arrays(path.chunks) if isinstance(path, pa.ChunkedArray) else path
    paths = path.to_pylist()
    codes = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, CODE_BYTES)
    sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // CODE_BYTES
    starts = np.cumsum(sizes) - sizes

    turn_path = np.repeat(np.arange(len(paths)), sizes)
    turn_depth = np.arange(len(codes)) - starts[turn_path]
    above = np.minimum(starts[turn_path - 1] + turn_depth, len(codes) - 1)
    new = (codes != codes[above]).any(axis=1) | (turn_depth >= sizes[turn_path - 1]) | (turn_path == 0)
    at = np.append(np.flatnonzero(new), len(codes))
    common = np.minimum(at[np.searchsorted(at, starts)] - starts, sizes)

    opened = sizes - common
    opened[0] += 1
    closed = np.append(sizes[:-1] - common[1:], sizes[-1] + 1)
    opening = np.repeat(np.arange(2 * len(paths)) % 2 == 0, np.column_stack((opened, closed)).ravel())
    places = np.flatnonzero(opening)
    count = len(places)
    stop = np.arange(count) + (Parentheses(opening).find_close(places) - places + 1) // 2
    depth = 2 * np.arange(1, count + 1) - places - 2
    end_node = np.cumsum(opened) - 1

    node_path = np.repeat(np.arange(len(paths)), opened)
    turn = starts[node_path] + depth - 1
    words = np.zeros(count, np.int64)
    words[1:] = codes[turn[1:], DIGEST_BYTES:].astype(np.int64) @ (1 << np.arange(24, -1, -8))

    by_depth = np.sort(depth * count + np.arange(count))
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + np.arange(count)) - 1] % count

    index, on_last = np.arange(count), stop == count
    counted = np.ones(count, bool)
    shared = np.zeros(count, bool)
    keys: dict[int, bytes] = {}
    for neighbour, mine, nodes in ((before, paths[0], index[: sizes[0] + 1]), (after, paths[-1], index[on_last])):
        if neighbour is not None:
            digest = hashlib.md5()
            for level, node in enumerate(nodes[: _common_turns(mine, neighbour) + 1].tolist()):
                digest.update(mine[max(level - 1, 0) * CODE_BYTES : level * CODE_BYTES])
                keys[node] = digest.digest()
                shared[node] = True
                counted[node] &= neighbour is after
    leaf = ~opening[np.minimum(places + 1, len(opening) - 1)]
    if after is not None and after.startswith(paths[-1]):
        leaf[-1] = False

    within = lambda values: (lambda sums: sums[stop] - sums[:-1])(np.concatenate(([0], np.cumsum(values))))
    ending = np.zeros(count, np.int64)
    ending[end_node] = ends.to_numpy(zero_copy_only=False)
    n_convs = within(ending)
    ranges = np.column_stack((np.searchsorted(end_node, index), np.searchsorted(end_node, stop))).ravel()
    first = np.minimum.reduceat(np.append(first_conv.to_numpy(zero_copy_only=False), np.iinfo(np.int64).max), ranges)[::2]
    end_of = np.full(count, -1)
    end_of[end_node] = np.arange(len(paths))

    key_of = lambda nodes, wanted: pa.array([keys[n] if w else None for n, w in zip(nodes.tolist(), wanted.tolist())], pa.binary())
    has_parent = depth > 0
    columns = [
        first,
        depth,
        pa.array(first[parent], mask=~has_parent),
        n_convs,
        np.bincount(parent[counted & has_parent], minlength=count),
        within(leaf),
        within(n_convs * words - counted * words),
        shard["end_key"].combine_chunks().take(pa.array(end_of, mask=end_of < 0)),
        key_of(index, shared),
        key_of(parent, shared[parent] & has_parent),
    ]
    return pa.table([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns], SHARD_NODES.names)


def build_trie(turns: DataFrame, folder: str, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of conversation prefixes, and where each conversation ends.

    A node is a distinct sequence of first turns, told apart by role and text; the root has none.
    It is named by ``depth`` and ``conv_id``, the smallest conversation that starts with it, and
    has ``parent_conv_id``, ``n_convs`` (conversations below it), ``n_children``, ``n_leaves`` and
    ``saved_tokens``: the words that need no second processing when each node below is processed
    once.  ``end_key`` stands for the conversations that end at the node; the second result has
    each conversation's ``conv_id`` and ``end_key``.

    Turns are ordered as ``conversation_paths`` says; null roles and texts count as empty, rows
    without a ``conv_id`` are left out and repeated rows are turns of their own.  Further columns
    play no part.  Without conversations there are no nodes.  The codes of one conversation,
    20 bytes a turn, are held in one row.  Working tables go to ``folder``, a new one that all
    executors reach.
    """
    spark, folder = turns.sparkSession, folder.rstrip("/")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    paths = stored(conversation_paths(turns, conversations).withColumn("end_key", F.unhex(F.md5("path"))), "paths")
    distinct = paths.groupBy("path", "end_key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    ranges = distinct.repartitionByRange("path").withColumn("part", F.spark_partition_id())
    shards = stored(ranges, "shards")

    by_part = Window.orderBy("part")
    borders = shards.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after")
    )

    def run(shard: pa.Table, border: pa.Table) -> pa.Table:
        return shard_nodes(shard, border["before"][0].as_py(), border["after"][0].as_py())

    nodes = stored(shards.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(run, SHARD_NODES), "nodes")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (
        nodes.where(F.col("shared_key").isNotNull())
        .groupBy("shared_key")
        .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *total,
             F.max("end_key").alias("end_key"), F.max("shared_parent_key").alias("shared_parent_key"))
    )
    merged = stored(merged.select(*SHARD_NODES.names), "merged")
    parents = merged.select(F.col("shared_key").alias("shared_parent_key"), F.col("conv_id").alias("merged_parent"))
    whole = nodes.where(F.col("shared_key").isNull()).unionByName(merged).join(parents, "shared_parent_key", "left")
    parent = F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id")
    return whole.select(*(parent if c == "parent_conv_id" else c for c in NODES.names)), paths.select("conv_id", "end_key")


def ids_sha256(members: DataFrame, key: str, number: str) -> DataFrame:
    """For each ``key``, the SHA-256 of its numbers in ascending order, in decimal and joined by commas.

    Numbers pass through the digest one after the other, so a key may have any number of them.
    """
    schema = T.StructType([members.schema[key], T.StructField("sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or name != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256(b"%d" % value)
                else:
                    digest.update(b",%d" % value)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)
                done = []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((current, digest.hexdigest()), types)], schema.names)

    types = [pa.binary() if isinstance(members.schema[key].dataType, T.BinaryType) else pa.int64(), pa.string()]
    return members.select(key, number).repartition(key).sortWithinPartitions(key, number).mapInArrow(run, schema)
