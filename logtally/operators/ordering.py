"""Sorting operators: total orders, range-sharded files, hash shards and grouped reports.

Global order always comes from Spark's range exchange followed by a sort
within each partition, so no step funnels rows through a single task.
``attach_positions`` numbers rows in the order they actually sit in the
partitions, which proves the order of the operator rather than re-sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAILER = "----------\t---------"  # ten dashes, a tab, nine dashes: closes each report group


def attach_positions(sorted_df: DataFrame, name: str = "pos",
                     shard_col: str | None = None) -> DataFrame:
    """Number the rows of ``sorted_df`` 1, 2, 3, ... in partition order.

    ``sorted_df`` must be the direct result of a range-partitioned sort
    (``orderBy``, or ``repartitionByRange`` + ``sortWithinPartitions``), so
    partition i holds rows before those of partition i+1.  The frame is
    checkpointed to the shared checkpoint folder first: this pins the sampled
    range boundaries, so the per-partition row counts (one small row per
    partition, the only data that reaches the driver) describe exactly the rows
    that are numbered.  Positions are then a per-row expression, with no shuffle
    and no single-partition window.
    """
    frozen = sorted_df.checkpoint(eager=True)
    tagged = frozen.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    width = (max(counts) + 1) if counts else 1
    offsets, running = [], 0
    for pid in range(width):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = tagged.withColumn(name, offset + local + 1)
    if shard_col:
        out = out.withColumn(shard_col, F.col("_pid"))
    return out.drop("_pid", "_mid")


def _orders(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def total_order(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` globally sorted: a range exchange on the full key, then parallel sorts."""
    return df.orderBy(*_orders(order))


def sort_counts_asc(df: DataFrame) -> DataFrame:
    """Count rows ordered by ``cnt`` ascending, ties by ``user_name`` (UTF-8 byte order)."""
    return total_order(df, [F.col("cnt").asc(), F.col("user_name").asc()])


def sort_counts_desc(df: DataFrame) -> DataFrame:
    """Count rows ordered by ``cnt`` descending, ties by ``user_name`` ascending."""
    return total_order(df, [F.col("cnt").desc(), F.col("user_name").asc()])


def range_sorted_shards(df: DataFrame, key: str, num_shards: int, descending: bool = True,
                        tie_break: Sequence[str | Column] = ()) -> DataFrame:
    """Lay ``df`` out in ``num_shards`` range partitions on ``key`` alone, each sorted.

    Boundaries come from Spark's sampled range partitioner.  Only ``key`` goes
    into the partitioner, so rows with equal keys never straddle two shards;
    the tie-break applies inside each shard.  Reading shard 0, 1, ... in turn
    gives the total order.
    """
    k = F.col(key).desc() if descending else F.col(key).asc()
    return df.repartitionByRange(num_shards, k).sortWithinPartitions(k, *_orders(tie_break))


def key_sorted_shards(df: DataFrame, key: str, value: str, num_shards: int) -> DataFrame:
    """Hash shards on ``key``; inside a shard each key's rows are contiguous, by ``value``.

    Adds ``shard`` (the hash partition, the same expression the exchange uses)
    and ``rank_in_key``.  The window reuses the hash partitioning and the sort,
    so the plan has exactly one exchange.
    """
    from pyspark.sql.window import Window

    sharded = df.repartition(num_shards, key).sortWithinPartitions(key, value)
    w = Window.partitionBy(key).orderBy(value)
    return sharded.select(
        "*",
        F.expr(f"pmod(hash({key}), {int(num_shards)})").cast("int").alias("shard"),
        F.row_number().over(w).cast("bigint").alias("rank_in_key"),
    )


def secondary_sort(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Rows ordered by ``key`` (UTF-8 bytes), then ``value`` numerically; duplicates kept."""
    return total_order(df, [F.col(key).asc(), F.col(value).asc()])


def grouped_report(df: DataFrame, key: str = "k", value: str = "v",
                   num_files: int | None = None) -> DataFrame:
    """Report lines: each key's ``key TAB value`` rows in value order, then a trailer.

    The range exchange splits on the key alone, so every key's lines stay contiguous in one
    output file.  A key's last row brings the trailer with it: the window that finds it uses
    the same exchange and sort, and the rows are read and moved once.  No group is ever
    collected into a list.
    """
    from pyspark.sql.window import Window

    rows = df.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    ranged = rows.repartitionByRange(num_files, "_k") if num_files else rows.repartitionByRange("_k")
    is_last = F.lead(F.lit(1)).over(Window.partitionBy("_k").orderBy("_v")).isNull()
    line = F.concat("_k", F.lit("\t"), F.col("_v").cast("string"))
    lines = ranged.select("_k", "_v", line.alias("_line"), is_last.alias("_last"))
    ending = F.when(F.col("_last"), F.array("_line", F.lit(TRAILER))).otherwise(F.array("_line"))
    return lines.select(F.explode(ending).alias("line"))


def top_k(df: DataFrame, k: int, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """The first ``k`` rows of ``order``, numbered 1..k.

    Planned as a take-ordered: each partition keeps its own best ``k`` and only
    those are merged, so memory is bounded by ``k`` whatever the input size.
    """
    from pyspark.sql.window import Window

    best = df.orderBy(*_orders(order)).limit(k)
    w = Window.orderBy(*_orders(order))
    return best.withColumn(name, F.row_number().over(w))


def dense_rank_desc(df: DataFrame, col: str, name: str = "rnk",
                    broadcast_limit: int = 2_000_000) -> DataFrame:
    """Dense rank of ``col`` in descending order, without a global window.

    The distinct values are ranked on their own (their positions in a
    distributed sort) and joined back.  For per-user counts the number of
    distinct values is at most sqrt(2 * total), and the join broadcasts the
    ranked values only when their counted size is under ``broadcast_limit``.
    ``df`` is checkpointed, as both sides of the join read it.
    """
    df = df.checkpoint()
    values = df.select(col).distinct()
    ranked = attach_positions(values.orderBy(F.col(col).desc()), name=name)
    n_values = ranked.count()
    side = F.broadcast(ranked) if n_values <= broadcast_limit else ranked
    return df.join(side, on=col, how="inner")


def top_values_per_key(df: DataFrame, key: str = "k", value: str = "v", k: int = 3,
                       name: str = "rank_in_key") -> DataFrame:
    """The ``k`` largest values of each key, numbered 1..k (ties in any order).

    Written as ``row_number() <= k`` over a per-key window, which Spark plans
    with a partial window group limit before the shuffle: every input
    partition forwards at most ``k`` rows per key, so a key holding a third of
    all rows still moves only ``k`` rows per partition.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).filter(F.col(name) <= k)


def top_per_group(df: DataFrame, group: str, k: int, order: Sequence[str | Column],
                  name: str = "pos") -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered 1..k.

    Like ``top_values_per_key``, ``row_number() <= k`` lets Spark keep only
    ``k`` rows per group in each partition before the shuffle.
    """
    from pyspark.sql.window import Window

    w = Window.partitionBy(group).orderBy(*_orders(order))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
