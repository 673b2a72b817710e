"""Event-time parsing and UTC calendar helpers.

All helpers work on instants (seconds since the epoch), so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.fields import _col

# Time layouts found in access lines.
ISO_UTC = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_ONLY = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_SECONDS = r"\A[0-9]+\z"
LAST_SECOND = 253_402_300_799  # 9999-12-31T23:59:59Z


def event_time(f3: Column | str, f4: Column | str) -> Column:
    """Event time from fields 3 and 4 of an access line, or null.

    Accepted: ``YYYY-MM-DDTHH:MM:SSZ`` in field 3, epoch seconds (digits) in
    field 3, or ``YYYY-MM-DD`` in field 3 followed by ``HH:MM:SS`` in field 4.
    The shape is checked with a regular expression; the value then goes
    through Spark's string-to-timestamp cast, which reads the explicit ``Z``
    as UTC (so the session time zone does not matter) and yields null for an
    impossible date or time.  Epoch seconds may have leading zeros; beyond the
    year 9999 they are null.
    """
    f3, f4 = _col(f3), _col(f4)
    seconds = f3.try_cast("bigint")
    return (
        F.when(f3.rlike(ISO_UTC), f3.try_cast("timestamp"))
        .when(f3.rlike(EPOCH_SECONDS), F.timestamp_seconds(F.when(seconds <= LAST_SECOND, seconds)))
        .when(
            f3.rlike(DATE_ONLY) & f4.rlike(TIME_ONLY),
            F.concat(f3, F.lit("T"), f4, F.lit("Z")).try_cast("timestamp"),
        )
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
