"""Cluster users by how they behave: volume, action mix, hours of activity and addresses.

Per-user features come from one grouped aggregation over the records; the
clustering itself is Spark ML's distributed k-means on standardized features.
Bots and probes stand out by volume, a narrow action mix and round-the-clock
hours; people are bursty and diurnal.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_BUCKETS = 6  # four-hour blocks of the UTC day


def user_features(records: DataFrame) -> DataFrame:
    """Per user: records, login share, distinct actions and ips, share per 4-hour block."""
    hour = F.pmod(F.floor(F.unix_seconds("event_time") / 3600), 24)
    n = F.count(F.lit(1))
    aggs = [
        n.alias("records"),
        (F.count(F.when(F.col("action") == "login", 1)) / n).alias("login_share"),
        F.countDistinct("action").alias("actions"),
        F.approx_count_distinct("ip").alias("ips"),
        F.count("event_time").alias("_timed"),
    ]
    for b in range(HOUR_BUCKETS):
        lo, hi = b * 24 // HOUR_BUCKETS, (b + 1) * 24 // HOUR_BUCKETS
        aggs.append(F.count(F.when((hour >= lo) & (hour < hi), 1)).alias(f"_h{b}"))
    feats = records.groupBy("user_name").agg(*aggs)
    timed = F.greatest(F.col("_timed"), F.lit(1))
    cols = [F.col(f"_h{b}") / timed for b in range(HOUR_BUCKETS)]
    return feats.select(
        "user_name", "records", "login_share", "actions", "ips",
        F.log1p("records").alias("log_records"),
        *[c.alias(f"hours_{b}") for b, c in enumerate(cols)],
    )


def activity_clusters(records: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """``user_name, cluster`` plus the features the clusters were built from.

    The features are checkpointed: scaling and every step of k-means read them.
    """
    feats = user_features(records).checkpoint()
    inputs = ["log_records", "login_share", "actions", "ips"] + [f"hours_{b}" for b in range(HOUR_BUCKETS)]
    vec = VectorAssembler(inputCols=inputs, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "user_name", F.col("cluster").cast("int").alias("cluster"),
        "records", "login_share", "actions", "ips",
    )
