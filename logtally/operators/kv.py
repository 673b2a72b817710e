"""Operators over ``key TAB integer`` lines and ``user SEP count`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import (
    fail_unless, field, has_tab, parse_long, split_first_tab, split_ws,
)
from logtally.operators.access_log import _check_mode


def scan_key_value(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line at its first tab into string columns ``k`` and ``v``, unparsed."""
    k, v = split_first_tab(col)
    return df.select(*keep, k.alias("k"), v.alias("v"))


def _with_place(df: DataFrame) -> DataFrame:
    """``df`` with null ``src_file`` and ``byte_offset`` where a plain text scan has none."""
    kinds = {"src_file": "string", "byte_offset": "bigint"}
    return df.withColumns({c: F.lit(None).cast(t) for c, t in kinds.items() if c not in df.columns})


def parse_kv_lines(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``k``, ``v`` (64-bit integer or null) and ``reason`` (null when the row is valid)."""
    k, v_text = split_first_tab("line")
    v = parse_long(v_text)
    reason = F.when(~has_tab("line"), F.lit("no_tab")).when(v.isNull(), F.lit("bad_value"))
    return df.select(*keep, "line", k.alias("k"), v.alias("v"), reason.alias("reason"))


def kv_values(df: DataFrame, on_malformed: str = "skip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ``(k, v)`` rows of key/value lines; bad rows fail or are skipped."""
    _check_mode(on_malformed)
    parsed = parse_kv_lines(df, keep=keep)
    ok = F.col("reason").isNull()
    if on_malformed == "fail":
        parsed = parsed.filter(fail_unless(ok, "malformed key/value line"))
    else:
        parsed = parsed.filter(ok)
    return parsed.select(*keep, "k", "v")


def kv_quarantine(df: DataFrame) -> DataFrame:
    """Key/value lines the sort jobs reject, with ``reason`` 'no_tab' or 'bad_value'."""
    return (
        parse_kv_lines(_with_place(df), keep=("src_file", "byte_offset"))
        .filter(F.col("reason").isNotNull())
        .select("src_file", "byte_offset", "line", "reason")
    )


def parse_count_lines(df: DataFrame, keep: tuple[str, ...] = ("src_file", "byte_offset")) -> DataFrame:
    """``user SEP count`` lines typed: ``user_name``, ``cnt`` (64-bit) and ``reason``."""
    fielded = df.select(*keep, "line", split_ws("line").alias("_f"))
    cnt = parse_long(field("_f", 1))
    reason = (
        F.when(F.size("_f") < 2, F.lit("too_few_fields"))
        .when(cnt.isNull(), F.lit("bad_count"))
    )
    return fielded.select(
        *keep, "line", field("_f", 0).alias("user_name"), cnt.alias("cnt"), reason.alias("reason")
    )


def parse_counts(df: DataFrame, on_malformed: str = "fail",
                 keep: tuple[str, ...] = ("src_file", "byte_offset")) -> DataFrame:
    """Valid count lines as ``(user_name, cnt)``; invalid lines fail or are skipped."""
    _check_mode(on_malformed)
    parsed = parse_count_lines(df, keep=keep)
    ok = F.col("reason").isNull()
    if on_malformed == "fail":
        parsed = parsed.filter(fail_unless(ok, "malformed user count line"))
    else:
        parsed = parsed.filter(ok)
    return parsed.select(*keep, "user_name", "cnt")


def count_lines_quarantine(df: DataFrame) -> DataFrame:
    """Count lines that cannot be typed, with ``reason`` 'too_few_fields' or 'bad_count'."""
    return (
        parse_count_lines(_with_place(df))
        .filter(F.col("reason").isNotNull())
        .select("src_file", "byte_offset", "line", "reason")
    )
