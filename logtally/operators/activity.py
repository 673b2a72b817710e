"""Reports over typed access records (``access_records`` output).

Each report is a grouped aggregation; distinct counts use Spark's two-level
distinct aggregation, which first groups on (key, value) and then on key, so a
hot user or a busy day never funnels raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.functions.timeparse import seconds_between, utc_day, utc_floor


def action_counts_by_user(records: DataFrame) -> DataFrame:
    """Records per (user_name, action)."""
    return records.groupBy("user_name", "action").agg(F.count(F.lit(1)).alias("cnt"))


def action_totals(records: DataFrame) -> DataFrame:
    """Per action: records and distinct users."""
    return records.groupBy("action").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("user_name").alias("users")
    )


def timed(records: DataFrame) -> DataFrame:
    """Records with a known event time, with their UTC ``event_day``."""
    return records.filter(F.col("event_time").isNotNull()).withColumn(
        "event_day", utc_day("event_time")
    )


def daily_action_counts(records: DataFrame, action: str = "login") -> DataFrame:
    """Records of ``action`` per (UTC event day, user); untimed records are left out."""
    rows = timed(records).filter(F.col("action") == F.lit(action))
    return rows.groupBy("event_day", "user_name").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_action_counts(records: DataFrame) -> DataFrame:
    """Records per (UTC hour start, action); untimed records are left out."""
    rows = records.filter(F.col("event_time").isNotNull())
    return rows.groupBy(utc_floor("event_time", 3600).alias("hour_start"), "action").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def user_first_last_seen(records: DataFrame) -> DataFrame:
    """Per user: records, first and last event time, distinct UTC days."""
    return records.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(utc_day("event_time")).alias("active_days"),
    )


def distinct_users_per_day(records: DataFrame) -> DataFrame:
    """Per UTC event day: distinct users and records."""
    return timed(records).groupBy("event_day").agg(
        F.countDistinct("user_name").alias("users"), F.count(F.lit(1)).alias("records")
    )


def users_per_ip(records: DataFrame) -> DataFrame:
    """Per ip (exact string, nulls left out): records and distinct users."""
    return records.filter(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("user_name").alias("users")
    )


def late_arrival_summary(records: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC event day: records, late records and the largest lateness in seconds."""
    rows = timed(records).withColumn("_late", seconds_between("arrived_at", "event_time"))
    return rows.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_late") > late_after_s, F.lit(1))).alias("late_records"),
        F.max("_late").alias("max_lateness_s"),
    )


def line_quality_by_file(parsed_unique: DataFrame) -> DataFrame:
    """Per ``src_file`` (null for network lines): lines, usable, quarantined, no_time.

    ``parsed_unique`` is ``parse_access_lines`` output with one row per line_id.
    """
    usable = F.col("reason").isNull()
    return parsed_unique.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(usable, F.lit(1))).alias("usable"),
        F.count(F.when(~usable, F.lit(1))).alias("quarantined"),
        F.count(F.when(usable & F.col("event_time").isNull(), F.lit(1))).alias("no_time"),
    )


def user_sessions(records: DataFrame, gap_s: int = 1800, chunk_s: int = 3600,
                  copies_of: str | None = None) -> DataFrame:
    """Sessions: runs of a user's records with no gap over ``gap_s`` seconds.

    A plain window per user would put a hot user's whole history in one task.
    Instead records are cut into segments inside (user, time chunk) windows,
    which hold one row per distinct time and action, and summarized once per
    (segment, action); that summary is checkpointed, so the records are read
    and shuffled a single time.  Segments are then chained per user: a user has
    at most span/gap + span/chunk segments, a bound set by time, not by data
    volume.

    With ``copies_of`` naming an id column, ``records`` may still hold exact
    copies, which are dropped first.  Records of a user with the same time and
    action are counted before the window, so an hour of whole-second times has
    at most 3,600 rows per action however many records it holds.
    """
    gap_us = gap_s * 1_000_000
    ids = [copies_of] if copies_of else []
    rows = records.filter(F.col("event_time").isNotNull()).select(
        *ids, "user_name", "action", F.unix_micros("event_time").alias("t"),
    ).withColumn("chunk", F.floor(F.col("t") / (chunk_s * 1_000_000)))
    if copies_of:
        rows = rows.distinct().drop(copies_of)
    rows = rows.groupBy("user_name", "chunk", "t", "action").agg(F.count(F.lit(1)).alias("n"))

    w_chunk = Window.partitionBy("user_name", "chunk").orderBy("t")
    prev = F.lag("t").over(w_chunk)
    rows = rows.withColumn("_brk", (prev.isNull() | ((F.col("t") - prev) > gap_us)).cast("int")) \
               .withColumn("seg", F.sum("_brk").over(w_chunk.rowsBetween(Window.unboundedPreceding, 0)))

    seg_actions = rows.groupBy("user_name", "chunk", "seg", "action").agg(
        F.min("t").alias("s_start"), F.max("t").alias("s_end"), F.sum("n").alias("n")
    ).checkpoint(eager=True)

    segs = seg_actions.groupBy("user_name", "chunk", "seg").agg(
        F.min("s_start").alias("s_start"), F.max("s_end").alias("s_end")
    )
    w_user = Window.partitionBy("user_name").orderBy("s_start")
    prev_end = F.lag("s_end").over(w_user)
    segs = segs.withColumn(
        "_new", (prev_end.isNull() | ((F.col("s_start") - prev_end) > gap_us)).cast("int")
    ).withColumn(
        "session", F.sum("_new").over(w_user.rowsBetween(Window.unboundedPreceding, 0))
    ).select("user_name", "chunk", "seg", "session")

    tagged = seg_actions.join(segs, on=["user_name", "chunk", "seg"])
    return tagged.groupBy("user_name", "session").agg(
        F.timestamp_micros(F.min("s_start")).alias("session_start"),
        F.timestamp_micros(F.max("s_end")).alias("session_end"),
        F.sum("n").cast("long").alias("records"),
        F.countDistinct("action").alias("actions"),
    ).drop("session")


def login_day_streaks(records: DataFrame, action: str = "login") -> DataFrame:
    """Per user: the longest run of consecutive UTC days with an ``action`` record.

    Gaps and islands: over a user's distinct days in order, ``day - row_number``
    is constant within a run.  The window sees one row per (user, day), so its
    size is bounded by the days in the data, not by a user's record count.
    Ties between equally long runs go to the earliest.  Returns ``user_name,
    longest_streak, streak_start, streak_end, login_days``.
    """
    days = timed(records).filter(F.col("action") == F.lit(action)) \
        .select("user_name", "event_day").distinct()
    w = Window.partitionBy("user_name").orderBy("event_day")
    islands = days.withColumn("_grp", F.date_sub("event_day", F.row_number().over(w)))
    runs = islands.groupBy("user_name", "_grp").agg(
        F.min("event_day").alias("s0"), F.max("event_day").alias("s1"), F.count(F.lit(1)).alias("n")
    )
    rank = F.struct(F.col("n"), (-F.unix_date("s0")).alias("early"))
    best = runs.groupBy("user_name").agg(
        F.max_by(F.struct("n", "s0", "s1"), rank).alias("b"), F.sum("n").alias("days")
    )
    return best.select(
        "user_name", F.col("b.n").alias("longest_streak"), F.col("b.s0").alias("streak_start"),
        F.col("b.s1").alias("streak_end"), F.col("days").cast("bigint").alias("login_days"),
    )


def daily_new_user_cohorts(records: DataFrame) -> DataFrame:
    """Users by the UTC day of their first timed record, and how many are active each day after.

    Works on distinct (user, day) pairs, so a user contributes one row per
    active day however many records it has; the first day is a grouped
    minimum joined back on the user.  Returns ``cohort_day, active_day, users``.
    """
    active = timed(records).select("user_name", "event_day").distinct()
    first = active.groupBy("user_name").agg(F.min("event_day").alias("cohort_day"))
    return (
        active.join(first, "user_name")
        .groupBy("cohort_day", F.col("event_day").alias("active_day"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def session_action_transitions(records: DataFrame, gap_s: int = 1800, chunk_s: int = 3600) -> DataFrame:
    """Per session, how often each action is followed by the next: ``user_name, session_start,
    action, next_action, transitions``.

    Records of a session are ordered by event time, then ``line_id``.  Those of the same user
    and time are ordered by themselves and summed up as a first and a last action with the
    transitions between.  The windows over an hour then hold one row per distinct time, and
    those over a user one row per hour, however many records there are.
    """
    gap_us = gap_s * 1_000_000
    same_time = Window.partitionBy("user_name", "t").orderBy("line_id")
    steps = records.filter(F.col("event_time").isNotNull()).select(
        "line_id", "user_name", "action", F.unix_micros("event_time").alias("t"),
    ).withColumn("first", F.lag(F.lit(1)).over(same_time).isNull()) \
     .withColumn("next_action", F.lead("action").over(same_time))
    steps = steps.groupBy("user_name", "t", "action", "next_action").agg(
        F.count(F.lit(1)).alias("n"), F.max("first").alias("first")
    ).checkpoint(eager=True)

    times = steps.groupBy("user_name", "t").agg(
        F.max(F.when(F.col("first"), F.col("action"))).alias("first_action"),
        F.max(F.when(F.col("next_action").isNull(), F.col("action"))).alias("last_action"),
    ).withColumn("chunk", F.floor(F.col("t") / (chunk_s * 1_000_000)))
    hour = Window.partitionBy("user_name", "chunk").orderBy("t")
    times = times.withColumn("prev_t", F.lag("t").over(hour)) \
                 .withColumn("prev_action", F.lag("last_action").over(hour)) \
                 .withColumn("start", F.when(F.col("t") - F.col("prev_t") > gap_us, F.col("t"))) \
                 .withColumn("start", F.last("start", ignorenulls=True).over(hour)) \
                 .checkpoint(eager=True)

    user = Window.partitionBy("user_name").orderBy("chunk")
    chunks = times.groupBy("user_name", "chunk").agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"), F.max("start").alias("last_start"),
        F.max_by("last_action", "t").alias("end_action"),
    ).withColumn("before", F.lag("t1").over(user)).withColumn("before_action", F.lag("end_action").over(user))
    opens = F.col("before").isNull() | (F.col("t0") - F.col("before") > gap_us)
    chunks = chunks.withColumn("own_start", F.when(opens, F.col("t0"))) \
                   .withColumn("carried", F.last(F.coalesce("last_start", "own_start"), ignorenulls=True)
                               .over(user.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = chunks.select("user_name", "chunk", F.coalesce("own_start", "carried").alias("chunk_start"),
                           F.when(~opens, F.col("before_action")).alias("before_action"))

    times = times.join(chunks, ["user_name", "chunk"]).select(
        "user_name", "t", F.coalesce("start", "chunk_start").alias("s"), "first_action",
        F.when(F.col("prev_t").isNull(), F.col("before_action")).otherwise(F.col("prev_action")).alias("came_from"),
    )
    between = times.filter(F.col("came_from").isNotNull() & (F.col("s") != F.col("t"))).select(
        "user_name", "s", F.col("came_from").alias("action"), F.col("first_action").alias("next_action"),
        F.lit(1).cast("long").alias("n"))
    within = steps.filter(F.col("next_action").isNotNull()).join(times.select("user_name", "t", "s"), ["user_name", "t"])
    both = between.unionByName(within.select(*between.columns))
    return both.groupBy("user_name", F.timestamp_micros("s").alias("session_start"), "action", "next_action").agg(
        F.sum("n").alias("transitions"))
