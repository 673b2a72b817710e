"""Connected components of users linked through shared attribute values (such as an ip).

Clusters start as single nodes.  In each round every task connects the clusters in the links
that it reads, up to ``LINKS_AT_ONCE`` of them at a time, and each cluster joins the one that
comes first among those it was connected with, in an order drawn anew for the round.  Links
inside a cluster are dropped and the others dealt to as few tasks as can hold them, so that
long chains and dense groups both go within a few rounds.  The loop runs until no link is left.
Each round is written to the shared work folder: plans stay short and a lost executor only
replays one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.session import written

LINKS_AT_ONCE = 1 << 20


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``LINKS_AT_ONCE`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= LINKS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def lowest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the numbers below ``n`` the lowest that links between ``a`` and ``b`` lead to."""
    low = np.arange(n)
    while True:
        ends = low[a], low[b]
        if (ends[0] == ends[1]).all():
            return low
        lower = np.minimum(*ends)
        for end in ends:
            np.minimum.at(low, end, lower)
        while (low[low] != low).any():
            low = low[low]


def _first_connected(links: DataFrame, order: int) -> DataFrame:
    """``c, to, place``: each node and the first one that the links read with it lead to."""
    node = links.schema["c"].dataType
    schema = T.StructType([T.StructField("c", node), T.StructField("to", node), T.StructField("place", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches):
            nodes = pa.chunked_array([*table["c"].chunks, *table["to"].chunks]).combine_chunks().dictionary_encode()
            codes, names = nodes.indices.to_numpy(), nodes.dictionary
            places = np.empty(len(names), np.int64)
            places[codes] = np.concatenate((table["c_place"].to_numpy(), table["to_place"].to_numpy()))
            by_place = np.argsort(places)
            rank = np.argsort(by_place)[codes]
            first = by_place[lowest_reached(rank[: len(table)], rank[len(table) :], len(names))]
            columns = [names.take(pa.array(by_place)), names.take(pa.array(first)), pa.array(places[first])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    places = (F.xxhash64(c, F.lit(order)).alias(f"{c}_place") for c in ("c", "to"))
    return links.select("c", "to", *places).mapInArrow(run, schema)


def linked_components(links: DataFrame, node: str, other: str) -> DataFrame:
    """``node, component`` for every node of the links between ``node`` and ``other``.

    The component label is the smallest node of its component.
    """
    links = written(links.select(F.col(node).alias("c"), F.col(other).alias("to")), "components")
    moves, left = [], None
    while left != 0:
        reached = written(_first_connected(links, len(moves)), "components")
        if left is not None and left <= LINKS_AT_ONCE:
            moves.append(reached.select("c", "to"))
            break
        move = written(reached.groupBy("c").agg(F.min(F.struct("place", "to"))["to"].alias("to")), "components")
        moves.append(move)
        known = F.broadcast(move) if move.count() <= LINKS_AT_ONCE else move
        starts = known.select("c", F.col("to").alias("_start"))
        ends = known.select(F.col("c").alias("to"), F.col("to").alias("_end"))
        links = reached.join(starts, "c").join(ends, "to").where("_start <> _end")
        links = written(links.select(F.col("_start").alias("c"), F.col("_end").alias("to")), "components")
        left = links.count()
        links = links.coalesce(max(1, -(-left // LINKS_AT_ONCE)))
    ends = moves.pop()
    while moves:
        later = ends.select(F.col("c").alias("to"), F.col("to").alias("_end"))
        ends = written(
            moves.pop().join(later, "to", "left").select("c", F.coalesce("_end", "to").alias("to")), "components"
        )
    smallest = ends.groupBy("to").agg(F.min("c").alias("component"))
    return written(ends.join(smallest, "to").select(F.col("c").alias(node), "component"), "components")


def connected_components(pairs: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """``node, component``: the component label is the smallest node of its component.

    ``pairs`` holds (node, attr) rows; two nodes are linked when they share an
    attr value.  Node order is Spark's string order (UTF-8 bytes).
    """
    pairs = written(pairs.select(F.col(node).alias("c"), F.col(attr).alias("a")).distinct(), "components")
    first = pairs.groupBy("a").agg(F.min("c").alias("first"), F.max("c").alias("_last")).where("first <> _last")
    links = pairs.join(first, "a").where("c <> first").select("c", "first").distinct()
    labels = linked_components(links, "c", "first")
    return pairs.select("c").distinct().join(labels, "c", "left").select(
        F.col("c").alias(node), F.coalesce("component", "c").alias("component")
    )


def component_sizes(components: DataFrame, node: str = "node") -> DataFrame:
    """Adds ``group_size``: nodes per component, via an aggregate joined back (no window)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component")
