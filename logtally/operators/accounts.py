"""Signs of stolen accounts, and the removal of users who asked to be forgotten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.functions.fields import split_ws

DAY_S = 86400


def stolen_account_signs(records: DataFrame, reset: str = "password_reset", login: str = "login", within_s: int = DAY_S) -> DataFrame:
    """Password resets followed within ``within_s`` seconds by a login from an address new to the user.

    ``user_name, reset_line_id, reset_time, login_line_id, login_time, login_ip``, with the
    first such login.  An address is new if the user had no record from it before the reset;
    resets of users without any earlier address are left out.

    An address that is new at a reset appears only from the reset on, so its first login is
    the only one that matters: each user's addresses come down to one row each.  A row counts
    for resets in its own stretch of time and in the one before, so a user with most of all
    records is spread over many windows.
    """
    timed = records.where(F.col("event_time").isNotNull())
    place = F.struct(F.col("event_time").alias("time"), "line_id")
    addresses = timed.where(F.col("ip").isNotNull()).groupBy("user_name", "ip").agg(
        F.min(place).alias("at"), F.min(F.when(F.col("action") == login, place)).alias("login")).checkpoint()
    known = addresses.groupBy("user_name").agg(F.min("at").alias("known_from"))
    stretch = F.floor(F.unix_micros("at.time") / (within_s * 1_000_000))
    seen = addresses.where(F.col("login").isNotNull()).select(
        "user_name", "at", F.struct("login", "ip").alias("new"), F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
    resets = timed.where(F.col("action") == reset).select("user_name", place.alias("at"))
    resets = resets.select("user_name", "at", F.lit(None).cast(seen.schema["new"].dataType).alias("new"), stretch.alias("stretch"))
    later = Window.partitionBy("user_name", "stretch").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first = seen.unionByName(resets).withColumn("first", F.min("new").over(later)).where(F.col("new").isNull())
    soon = F.unix_micros("first.login.time") - F.unix_micros("at.time") <= within_s * 1_000_000
    return first.where(soon).join(known, "user_name").where(F.col("known_from") < F.col("at")).select(
        "user_name", F.col("at.line_id").alias("reset_line_id"), F.col("at.time").alias("reset_time"),
        F.col("first.login.line_id").alias("login_line_id"), F.col("first.login.time").alias("login_time"), F.col("first.ip").alias("login_ip"),
    )


def about_users(table: DataFrame, names: Sequence[str]) -> Column:
    """Whether a row is about one of ``names``: as ``user_name``, or as any field of its ``line``."""
    listed = F.array(*(F.lit(name) for name in names)).cast("array<string>")
    found = F.arrays_overlap(split_ws("line"), listed) if "line" in table.columns else F.array_contains(listed, F.col("user_name"))
    return F.coalesce(found, F.lit(False))


def erasure_receipt(table: DataFrame, name: str, about: Column) -> DataFrame:
    """``table_name, src_file, removed, kept`` for each file of ``table`` that loses rows; names no user."""
    file = F.col("src_file") if "src_file" in table.columns else F.lit(None).cast("string")
    counts = table.select(file.alias("src_file"), about.alias("about")).groupBy("src_file").agg(
        F.count_if("about").alias("removed"), F.count_if(~F.col("about")).alias("kept"))
    return counts.where("removed > 0").select(F.lit(name).alias("table_name"), "src_file", "removed", "kept")
