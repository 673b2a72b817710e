"""Checks of the collected data: missing bytes, unusual hours, stored counts that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_BYTES = 1 << 20


def byte_blocks(lines: DataFrame, *keys: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What the lines of each block of a file cover: ``lo``, ``hi`` and the ``gaps`` in between.

    A line fills the bytes from ``byte_offset`` on, its UTF-8 length and one for the line
    feed.  It belongs to the block it starts in, so even a file with most of all lines is
    spread over many windows; ``gaps`` has at most one entry for each line of a block.
    ``keys`` name the file.  Lines without a file or a valid offset are left out.
    """
    end = F.col("byte_offset") + F.octet_length("line") + 1
    placed = lines.where(F.col("src_file").isNotNull() & (F.col("byte_offset") >= 0)).select(
        *keys, F.floor(F.col("byte_offset") / block_bytes).alias("block"), F.col("byte_offset").alias("start"), end.alias("end")
    )
    earlier = Window.partitionBy(*keys, "block").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = placed.withColumn("reached", F.max("end").over(earlier))
    gap = F.when(F.col("start") > F.col("reached"), F.struct(F.col("reached").alias("first"), (F.col("start") - 1).alias("last")))
    return reached.groupBy(*keys, "block").agg(
        F.min("start").alias("lo"), F.max("end").alias("hi"), F.collect_list(gap).alias("gaps")
    )


def missing_ranges(blocks: DataFrame, *keys: str) -> DataFrame:
    """``first`` and ``last`` missing byte of every gap in a file, from its ``byte_blocks``.

    The window over a file has one row for each of its blocks.  A long line can reach over
    later blocks, so their gaps are cut to what no earlier block covers.
    """
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reached = blocks.withColumn("reached", F.coalesce(F.max("hi").over(earlier), F.lit(0)))
    before = F.array(F.struct(F.col("reached").alias("first"), (F.col("lo") - 1).alias("last")))
    gaps = reached.select(*keys, "reached", F.explode(F.concat(before, "gaps")).alias("gap"))
    cut = gaps.select(*keys, F.greatest("gap.first", "reached").alias("first"), F.col("gap.last").alias("last"))
    return cut.where(F.col("first") <= F.col("last"))


def gaps_by_file(blocks: DataFrame, ranges: DataFrame, *keys: str) -> DataFrame:
    """Per file: ``file_bytes, missing_bytes, missing_ranges, first_missing``; complete files are listed too."""
    sizes = blocks.groupBy(*keys).agg(F.max("hi").alias("file_bytes"))
    missing = ranges.groupBy(*keys).agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("bytes"), F.count(F.lit(1)).alias("ranges"), F.min("first").alias("first_missing")
    )
    none = F.lit(0).cast("long")
    return sizes.join(missing, list(keys), "left").select(
        *keys, "file_bytes", F.coalesce("bytes", none).alias("missing_bytes"),
        F.coalesce("ranges", none).alias("missing_ranges"), "first_missing",
    )


def hourly_traffic_check(records: DataFrame, days: int = 7) -> DataFrame:
    """Each hour's number of records and the median of the same hour on the ``days`` days before.

    Hours without records count as 0.  The first hour checked is ``days`` days after the
    first with records; an hour that is empty and usually empty has no row.  ``days`` is odd,
    so the median is one of the counts.  Everything after the first count has one row an hour.
    """
    hour, day = 3600, 86400
    counts = records.where(F.col("event_time").isNotNull()).groupBy(
        F.floor(F.unix_seconds("event_time") / hour).alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    hours = span.select("first", F.explode(F.sequence("first", "last")).alias("hour"))
    before = Window.partitionBy(F.col("hour") % (day // hour)).orderBy("hour").rowsBetween(-days, -1)
    filled = hours.join(counts, "hour", "left").select("first", "hour", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    usual = F.get(F.sort_array(F.collect_list("records").over(before)), F.lit(days // 2))
    return filled.withColumn("usual", usual).where(
        (F.col("hour") >= F.col("first") + days * day // hour) & ((F.col("records") > 0) | (F.col("usual") > 0))
    ).select(
        F.timestamp_seconds(F.col("hour") * hour).alias("hour_start"), "records", "usual",
        (F.col("records") - F.col("usual")).alias("difference"),
    )


def reconcile_counts(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """``user_name, logged, stored, difference`` for every user on either side.

    ``logged`` has one fresh count for each user; ``stored`` may have several, which are added up.
    """
    zero = F.lit(0).cast("long")
    sums = stored.groupBy("user_name").agg(F.sum(F.col("cnt").cast("long")).alias("stored"))
    both = logged.select("user_name", F.col("cnt").alias("logged")).join(sums, "user_name", "full")
    return both.select("user_name", "logged", "stored", (F.coalesce("stored", zero) - F.coalesce("logged", zero)).alias("difference"))


def medians_by_key(values: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """``n`` values of each key and their exact ``median``, half the sum of the middle two if ``n`` is even.

    Distinct values are counted, then sorted by key and value into ranges, so a key with most
    of all rows is spread over many tasks.  A value's place in its key is its place in the
    range and what earlier ranges hold of the key.  The ranges are written once, as their
    sampled borders may differ when computed again.
    """
    counted = values.groupBy(F.col(key).alias("k"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranges = counted.repartitionByRange("k", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranges.groupBy("k", "part").agg(F.sum("c").alias("held"))
    of_key = Window.partitionBy("k")
    parts = parts.select(
        "k", "part", F.sum("held").over(of_key).alias("n"),
        F.coalesce(F.sum("held").over(of_key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        "held",
    )
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = parts.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low)).drop("held")
    upto = F.sum("c").over(Window.partitionBy("k", "part").orderBy("v"))
    placed = ranges.join(middle, ["k", "part"]).withColumn("upto", F.col("before") + upto)
    kept = placed.where((F.col("upto") >= low) & (F.col("upto") - F.col("c") < high))
    whole = "decimal(20,0)"
    total = F.min("v").cast(whole) + F.max("v").cast(whole)
    return kept.groupBy(F.col("k").alias(key)).agg(F.max("n").alias("n"), (total * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(20,1)").alias("median"))
