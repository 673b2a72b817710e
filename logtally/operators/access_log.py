"""Operators over raw access-log lines: ``user SEP action SEP ip SEP time [SEP extra]``.

Two views of the same log exist side by side:

* the *job view* (``project_fields``/``filter_action``), which reads every
  collected line, redelivered copies included, and only needs fields 0 and 1;
* the *record view* (``parse_access_lines``/``access_records``), which drops
  redelivered copies by ``line_id`` and types user, action, ip and event time,
  quarantining lines it cannot use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import (
    AT_MOST_ONE_FIELD, EMPTY_SECOND_FIELD, NO_FIELDS, STARTS_WITH_WS,
    fail_unless, field, has_fields, leading_fields, split_ws,
)
from logtally.functions.timeparse import event_time

MALFORMED_MODES = ("fail", "skip")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")


def split_fields(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``fields`` (the whitespace-split array of ``col``) and ``n_fields``."""
    return df.withColumn("fields", split_ws(col)).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def project_fields(df: DataFrame, on_malformed: str = "fail",
                   keep: tuple[str, ...] = ("line_id",), col: str = "line") -> DataFrame:
    """Project ``user_name`` (field 0) and ``action`` (field 1) from each line.

    A line with fewer than two fields fails the job (``'fail'``) or is left
    out (``'skip'``); ``too_few_fields`` lists those lines for quarantine.
    """
    _check_mode(on_malformed)
    ok = has_fields(col, 2)
    if on_malformed == "fail":
        kept = df.filter(fail_unless(ok, "access line with fewer than two fields"))
    else:
        kept = df.filter(ok)
    fielded = kept.select(*keep, leading_fields(col, 2).alias("fields"))
    return fielded.select(
        *keep, field("fields", 0).alias("user_name"), field("fields", 1).alias("action")
    )


def too_few_fields(df: DataFrame, col: str = "line") -> DataFrame:
    """Lines with fewer than two fields: the lines the log jobs skip in skip mode."""
    return df.filter(~has_fields(col, 2))


def filter_action(df: DataFrame, action: str = "login") -> DataFrame:
    """Rows whose ``action`` equals ``action`` exactly (case-sensitive, untrimmed)."""
    return df.filter(F.col("action") == F.lit(action))


def user_names(df: DataFrame, on_malformed: str = "fail", col: str = "line",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Field 0 of every line as ``user_name``.

    An empty line gives the empty name; a whitespace-only line has no field 0
    and fails the job unless ``on_malformed='skip'``.
    """
    _check_mode(on_malformed)
    ok = has_fields(col, 1)
    if on_malformed == "fail":
        kept = df.filter(fail_unless(ok, "whitespace-only access line has no user"))
    else:
        kept = df.filter(ok)
    return kept.select(*keep, field(leading_fields(col, 1), 0).alias("user_name"))


def quarantine_reason(line: Column) -> Column:
    """Why an access line is unusable, or null when it is a valid record.

    Decided from the raw line with anchored regular expressions, so filtering
    on it does not repeat the field split.
    """
    return (
        F.when(line.rlike(NO_FIELDS), F.lit("no_fields"))
        .when(line.rlike(AT_MOST_ONE_FIELD), F.lit("one_field"))
        .when(line.rlike(STARTS_WITH_WS), F.lit("empty_user"))
        .when(line.rlike(EMPTY_SECOND_FIELD), F.lit("empty_action"))
    )


def parse_access_lines(df: DataFrame) -> DataFrame:
    """Type every access line: user_name, action, ip, event_time and ``reason``.

    ``reason`` is null for a usable line.  Copies are not removed here; see
    ``access_records`` and ``access_quarantine``.
    """
    fielded = df.select(
        "line_id", "src_file", "byte_offset", "line", "arrived_at",
        quarantine_reason(F.col("line")).alias("reason"), leading_fields("line", 5).alias("_f"),
    )
    ip = field("_f", 2)
    return fielded.select(
        "line_id", "src_file", "byte_offset", "line", "arrived_at",
        field("_f", 0).alias("user_name"),
        field("_f", 1).alias("action"),
        F.when(ip != "", ip).alias("ip"),
        event_time(field("_f", 3), field("_f", 4)).alias("event_time"),
        "reason",
    )


RECORD_COLUMNS = ("line_id", "user_name", "action", "ip", "event_time", "arrived_at")


def access_records(lines: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Valid access records, one per distinct ``line_id``.

    The lines are parsed and filtered before the copies are dropped, so the
    shuffle moves only the typed, needed columns, not raw lines.  Copies are
    exact, so a ``distinct`` over those columns drops them; it plans as a hash
    aggregate with a map-side partial step.
    """
    usable = lines.filter(quarantine_reason(F.col("line")).isNull())
    parsed = parse_access_lines(usable)
    cols = list(dict.fromkeys(("line_id",) + tuple(columns)))
    return parsed.select(*cols).distinct()


def access_quarantine(lines: DataFrame) -> DataFrame:
    """Unusable access lines, one per ``line_id``, with the first reason that applies."""
    reason = quarantine_reason(F.col("line"))
    bad = lines.select("line_id", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return bad.distinct()


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; redelivered copies are exact, so ``distinct`` drops them."""
    return lines.distinct()
