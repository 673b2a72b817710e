"""Counting operators.

All of them are ``groupBy`` aggregations, which Spark plans as a partial
aggregate before the shuffle and a final one after it: a hot key (a user with a
tenth of all lines, a very common word) is collapsed on the map side and never
ships its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.access_log import filter_action

INT32_MAX = 2147483647


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Number of rows per distinct key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str = "k", value: str = "v") -> DataFrame:
    """Per key: ``n`` rows and ``total``, the exact sum as decimal(38,0) (never wraps)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
    )


def action_counts(projected: DataFrame, action: str = "login") -> DataFrame:
    """``(user_name, cnt)``: lines per user whose action equals ``action`` exactly.

    A user with no such line is absent rather than zero.
    """
    return count_by(filter_action(projected, action), "user_name")


def distinct_users(projected: DataFrame) -> DataFrame:
    """Each ``user_name`` once, whatever the action."""
    return projected.select("user_name").distinct()


def check_int32(df: DataFrame, col: str = "cnt") -> DataFrame:
    """``col`` narrowed to a 32-bit int, failing clearly when a value does not fit."""
    ok = F.col(col).between(-INT32_MAX - 1, INT32_MAX)
    checked = df.filter(
        F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"{col} beyond 32 bits: "), F.col(col).cast("string")))
        )
    )
    return checked.withColumn(col, F.col(col).cast("int"))


def count_histogram(counts: DataFrame, col: str = "cnt", name: str = "users") -> DataFrame:
    """How many rows carry each value of ``col``."""
    return count_by(counts, col, name=name)
