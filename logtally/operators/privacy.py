"""Who is behind a record: password-guessing addresses, names that look alike, logs without names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def login_bursts_by_ip(records: DataFrame, action: str = "login", span_s: int = 600) -> DataFrame:
    """Per address: its ``logins``, and the most users that logged in within ``span_s`` seconds.

    ``peak_start`` is the earliest login whose span (both ends included) has ``peak_users``
    distinct users.  A busy address is cut into stretches as long as the span: a login counts
    for starts in its own stretch and in the one before, so each (address, stretch) is
    counted by itself.  There, a user counts for the starts after the login before and up to
    ``span_s`` seconds earlier; adding up where such stretches begin and end gives the users of
    every span.
    """
    span = span_s * 1_000_000
    rows = records.where((F.col("action") == action) & F.col("event_time").isNotNull() & F.col("ip").isNotNull())
    times = rows.groupBy("ip", "user_name", F.unix_micros("event_time").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    stretch = F.floor(F.col("t") / span)
    dealt = times.select("ip", "user_name", "t", "n", stretch.alias("own"), F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
    before = F.lag("t").over(Window.partitionBy("ip", "stretch", "user_name").orderBy("t"))
    dealt = dealt.withColumn("begins", F.greatest(F.col("t") - span, before + 1))
    starts_here = (F.col("own") == F.col("stretch")).cast("int")
    point = lambda at, users, start, n: F.struct(at.alias("at"), F.lit(users).alias("users"), start.alias("start"), n.alias("n"))
    no = F.lit(0)
    points = dealt.select("ip", "stretch", F.explode(F.array(
        point(F.col("begins"), 1, no, no.cast("long")),
        point(F.col("t") + 1, -1, no, no.cast("long")),
        point(F.col("t"), 0, starts_here, F.col("n") * starts_here),
    )).alias("p"))
    steps = points.groupBy("ip", "stretch", F.col("p.at").alias("at")).agg(
        F.sum("p.users").alias("change"), F.max("p.start").alias("start"), F.sum("p.n").alias("n"))
    users = F.sum("change").over(Window.partitionBy("ip", "stretch").orderBy("at"))
    counted = steps.withColumn("users", users).where("start = 1")
    best = F.max(F.struct("users", (-F.col("at")).alias("early")))
    return counted.groupBy("ip").agg(F.sum("n").alias("logins"), best.alias("best")).select(
        "ip", "logins", F.col("best.users").alias("peak_users"), F.timestamp_micros(-F.col("best.early")).alias("peak_start")
    )


def pseudonymize(records: DataFrame, secret: str) -> DataFrame:
    """``line_id, user_key, action, ip_key, event_time``: records without names and addresses.

    A key is the SHA-256 of the secret followed by the value, so equal values have equal keys
    and nobody without the secret can try out names.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = lambda column: F.sha2(F.concat(F.lit(secret), F.col(column)), 256)
    return records.select("line_id", key("user_name").alias("user_key"), "action", key("ip").alias("ip_key"), "event_time")


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names in one Unicode form and in lower case."""
    nfc = lambda name: unicodedata.normalize("NFC", name)
    return names.map(lambda name: nfc(nfc(name).lower()))


def lookalike_names(records: DataFrame) -> DataFrame:
    """``folded, user_name, records`` of names that equal another one but for case or Unicode form.

    Records are counted first, so only distinct names are folded in Python.
    """
    names = records.groupBy("user_name").agg(F.count(F.lit(1)).alias("records"))
    keyed = names.select(folded("user_name").alias("folded"), "user_name", "records")
    alike = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return keyed.withColumn("alike", alike).where("alike > 1").drop("alike")
