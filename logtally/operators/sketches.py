"""One-pass, small-memory estimates: distinct counts, heavy hitters, quantiles, range boundaries.

Distinct counts use Spark's HyperLogLog aggregates and heavy hitters its sketch of
frequent items; the partial states of both merge across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct values of ``col`` (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def approx_distinct_by(df: DataFrame, key: Column | str, col: str, name: str,
                       lg_config_k: int = 14) -> DataFrame:
    """Per key, estimated distinct ``col`` values from mergeable HLL sketches."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double").alias(name)
    )


def heavy_hitters(items: DataFrame, col: str, report_share: float = 0.0075,
                  capacity: int = 10_000) -> DataFrame:
    """Items whose estimated frequency is at least ``report_share`` of all items.

    Every task keeps a frequent-items sketch of about ``capacity`` counters, and the sketches
    are merged, so memory stays bounded however many items there are.  An estimate is off by
    at most 3.5 / ``capacity`` of all items: with the defaults an item at 1% is always
    reported and none under 0.5% ever is.  Returns ``item, cnt_est``.
    """
    most = min(capacity, int(2 / report_share) + 1)
    found = items.select(F.col(col).alias("item")).agg(
        F.expr(f"approx_top_k(item, {most}, {capacity})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.explode("top").alias("t")).where(
        F.col("t.count") >= report_share * F.col("total")).select("t.item", F.col("t.count").alias("cnt_est"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """``p, <col>``: approximate quantiles (rank error at most 1/accuracy of n)."""
    qs = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    return qs.select(F.explode(F.arrays_zip(p_arr.alias("p"), F.col("q").alias(col))).alias("z")) \
             .select(F.col("z.p").alias("p"), F.col(f"z.{col}").alias(col))


def sampled_boundaries(df: DataFrame, col: str, num_shards: int, descending: bool = True,
                       sample_rows: int = 100_000, seed: int = 17) -> DataFrame:
    """Range boundaries for ``num_shards`` shards chosen from a random sample.

    The sample holds about ``sample_rows`` rows whatever the input size; each
    boundary is an approximate quantile of the sample and therefore a value
    present in the input.  Returns ``idx`` (1-based) and ``boundary``.
    """
    n = df.count()
    fraction = 1.0 if n <= sample_rows else sample_rows / n
    sample = df.select(col).sample(withReplacement=False, fraction=fraction, seed=seed)
    qs = [(1 - i / num_shards) if descending else (i / num_shards) for i in range(1, num_shards)]
    out = approx_quantiles(sample, col, qs, accuracy=10000)
    idx = F.round((1 - F.col("p")) * num_shards) if descending else F.round(F.col("p") * num_shards)
    return out.select(idx.cast("int").alias("idx"), F.col(col).cast("bigint").alias("boundary"))
