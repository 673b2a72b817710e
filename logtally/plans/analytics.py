"""Estimates, graph groups and clusters over the access log and corpus tables.

Functions of ``(spark, tables_dir)`` like those in ``reports``; their results
are estimates or open-ended groupings, so they are checked against exact
brute-force versions within stated error bounds rather than by equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.timeparse import utc_day
from logtally.operators import access_log as al
from logtally.operators import clustering as cl
from logtally.operators import corpus as cp
from logtally.operators import counts as ct
from logtally.operators import graph as gr
from logtally.operators import sketches as sk
from logtally.sources.tables import read_table


def _valid_lines(spark: SparkSession, d: str) -> DataFrame:
    """Usable access lines, typed; copies are kept (harmless for distinct counts)."""
    parsed = al.parse_access_lines(read_table(spark, d, "access_lines"))
    return parsed.filter(F.col("reason").isNull())


def _login_lines(spark: SparkSession, d: str) -> DataFrame:
    projected = al.project_fields(read_table(spark, d, "access_lines"), on_malformed="skip", keep=())
    return al.filter_action(projected, "login")


def approx_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    """Estimated number of distinct user names among usable access lines."""
    return sk.approx_distinct(_valid_lines(spark, d), "user_name", "users_est")


def approx_daily_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct users per UTC event day, from per-day HLL sketches."""
    timed = _valid_lines(spark, d).filter(F.col("event_time").isNotNull())
    return sk.approx_distinct_by(timed, utc_day("event_time").alias("event_day"), "user_name", "users_est")


def approx_distinct_words(spark: SparkSession, d: str) -> DataFrame:
    """Estimated corpus vocabulary size (exact tokens, the empty token included)."""
    lines = cp.corpus_lines(read_table(spark, d, "text_lines"))
    return sk.approx_distinct(cp.words(lines), "word", "words_est")


def approx_top_login_users(spark: SparkSession, d: str) -> DataFrame:
    """Heavy login users found with bounded-memory summaries, with estimated counts."""
    hh = sk.heavy_hitters(_login_lines(spark, d), "user_name")
    return hh.select(F.col("item").alias("user_name"), F.col("cnt_est").cast("bigint").alias("cnt_est"))


def approx_login_count_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of the per-user login counts."""
    counts = ct.action_counts(
        al.project_fields(read_table(spark, d, "access_lines"), on_malformed="skip", keep=()), "login"
    )
    q = sk.approx_quantiles(counts, "cnt", [0.5, 0.9, 0.99, 0.999])
    return q.select(F.col("p").cast("double"), F.col("cnt").cast("bigint"))


def sampled_range_boundaries(spark: SparkSession, d: str, num_shards: int = 2) -> DataFrame:
    """Boundaries for a descending range sort of stored counts, chosen from a sample."""
    rows = read_table(spark, d, "count_records").select(F.col("cnt").cast("bigint").alias("cnt"))
    return sk.sampled_boundaries(rows, "cnt", num_shards, descending=True)


def shared_ip_user_groups(spark: SparkSession, d: str) -> DataFrame:
    """Users grouped by shared client addresses (connected components)."""
    # Only the set of (user, ip) pairs matters, which copies do not change, so the
    # copy-removing shuffle is skipped; the components step takes distinct pairs.
    pairs = _valid_lines(spark, d).filter(F.col("ip").isNotNull()).select("user_name", "ip")
    comps = gr.connected_components(pairs, node="user_name", attr="ip")
    return gr.component_sizes(comps, node="user_name").select(
        "user_name", F.col("component").alias("group_id"), "group_size"
    )


def user_activity_clusters(spark: SparkSession, d: str, k: int = 4) -> DataFrame:
    """Users clustered by volume, action mix, hours and addresses (k-means)."""
    recs = al.access_records(read_table(spark, d, "access_lines"))
    return cl.activity_clusters(recs, k=k)
