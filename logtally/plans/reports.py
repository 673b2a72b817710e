"""Reports over the input tables, one function of ``(spark, tables_dir)`` each.

``tables_dir`` holds one Parquet file per table (``access_lines``,
``text_lines``, ``kv_lines``, ``count_lines``, ``count_records``).  Reports that
write files put them in a fresh folder under the session's shared checkpoint
folder.  Next to a report, an upper-case constant holds DuckDB SQL that states
the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.fields import non_empty_tokens
from logtally.operators import access_log as al
from logtally.operators import activity as act
from logtally.operators import corpus as cp
from logtally.operators import counts as ct
from logtally.operators import kv
from logtally.operators import ordering as od
from logtally.plans import jobs
from logtally.plans.sql_fragments import (
    CORPUS_ALL, CORPUS_DISTINCT, COUNT_PARSED, KV_PARSED, LOGIN_COUNTS, PARSED_ACCESS,
    split_sql, tokens_sql,
)
from logtally.session import work_path
from logtally.sources.tables import read_table


def _access(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "access_lines")


def _records(spark: SparkSession, d: str, *cols: str) -> DataFrame:
    lines = _access(spark, d)
    return al.access_records(lines, cols or al.RECORD_COLUMNS)


def _login_counts(spark: SparkSession, d: str) -> DataFrame:
    """Login lines per user over every access line, copies included (skip mode)."""
    projected = al.project_fields(_access(spark, d), on_malformed="skip", keep=())
    return ct.action_counts(projected, "login")


def _write_read(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# --- access log: parsing and quarantine -------------------------------------------------

def parse_access_log(spark: SparkSession, d: str) -> DataFrame:
    """Typed access records, one per distinct line_id; unusable lines are quarantined."""
    lines = _access(spark, d)
    _write_read(al.access_quarantine(lines), spark, "access_quarantine")
    return al.access_records(lines)


PARSE_ACCESS_LOG_SQL = f"""WITH {PARSED_ACCESS}
SELECT line_id, user_name, action, ip, event_time, arrived_at FROM records"""


def access_log_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Access lines the log jobs cannot use, once per line_id, with the reason."""
    return _write_read(al.access_quarantine(_access(spark, d)), spark, "access_quarantine")


ACCESS_LOG_QUARANTINE_SQL = f"""WITH {PARSED_ACCESS}
SELECT line_id, line, reason FROM parsed WHERE reason IS NOT NULL"""


def dedup_redelivered_lines(spark: SparkSession, d: str) -> DataFrame:
    """Collected access lines with redelivered copies removed (one row per line_id)."""
    return al.dedup_lines(_access(spark, d))


DEDUP_REDELIVERED_LINES_SQL = "SELECT DISTINCT * FROM access_lines"


def line_quality_by_file(spark: SparkSession, d: str) -> DataFrame:
    """Per log source file: lines, usable, quarantined and usable-without-time counts."""
    parsed = al.parse_access_lines(_access(spark, d)).select(
        "line_id", "src_file", "reason", "event_time"
    ).distinct()
    return act.line_quality_by_file(parsed)


LINE_QUALITY_BY_FILE_SQL = f"""WITH {PARSED_ACCESS}
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE reason IS NULL AND event_time IS NULL) AS no_time
FROM parsed GROUP BY src_file"""


# --- access log: job-view operators --------------------------------------------------------

def split_fields(spark: SparkSession, d: str) -> DataFrame:
    """Each access line as its array of whitespace-separated fields."""
    return al.split_fields(_access(spark, d)).select("line_id", "fields", "n_fields")


SPLIT_FIELDS_SQL = f"""SELECT line_id, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT line_id, {split_sql('line')} AS f FROM access_lines)"""


def project_fields(spark: SparkSession, d: str) -> DataFrame:
    """(line_id, user_name, action) by field position; short lines skipped."""
    return al.project_fields(_access(spark, d), on_malformed="skip")


PROJECT_FIELDS_SQL = f"""SELECT line_id, f[1] AS user_name, f[2] AS action
FROM (SELECT line_id, {split_sql('line')} AS f FROM access_lines) WHERE len(f) >= 2"""


def filter_action(spark: SparkSession, d: str, action: str = "login") -> DataFrame:
    """Projected access rows whose action is exactly ``action``."""
    return al.filter_action(al.project_fields(_access(spark, d), on_malformed="skip"), action)


FILTER_ACTION_SQL = f"""SELECT line_id, f[1] AS user_name, f[2] AS action
FROM (SELECT line_id, {split_sql('line')} AS f FROM access_lines)
WHERE len(f) >= 2 AND f[2] = 'login'"""


# --- access log: login counts and rankings -------------------------------------------------

def login_rank(spark: SparkSession, d: str) -> DataFrame:
    """Users with logins and the dense rank of their login count (largest first)."""
    return od.dense_rank_desc(_login_counts(spark, d), "cnt", "rnk").select("user_name", "cnt", "rnk")


LOGIN_RANK_SQL = f"""WITH {LOGIN_COUNTS}
SELECT user_name, cnt, dense_rank() OVER (ORDER BY cnt DESC) AS rnk FROM login_counts"""


def top_login_users(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most login lines, ties by name."""
    order = [F.col("cnt").desc(), F.col("user_name").asc()]
    return od.top_k(_login_counts(spark, d), k, order).select("user_name", "cnt", "pos")


TOP_LOGIN_USERS_SQL = f"""WITH {LOGIN_COUNTS}
SELECT user_name, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, user_name) AS INTEGER) AS pos
FROM login_counts ORDER BY cnt DESC, user_name LIMIT 10"""


def login_count_histogram(spark: SparkSession, d: str) -> DataFrame:
    """How many users logged in exactly n times, for each n."""
    return ct.count_histogram(_login_counts(spark, d))


LOGIN_COUNT_HISTOGRAM_SQL = f"""WITH {LOGIN_COUNTS}
SELECT cnt, count(*) AS users FROM login_counts GROUP BY cnt"""


# --- access log: record reports -------------------------------------------------------------

def action_counts_by_user(spark: SparkSession, d: str) -> DataFrame:
    """Records per (user, action) over the typed, deduplicated access records."""
    return act.action_counts_by_user(_records(spark, d, "user_name", "action"))


ACTION_COUNTS_BY_USER_SQL = f"""WITH {PARSED_ACCESS}
SELECT user_name, action, count(*) AS cnt FROM records GROUP BY user_name, action"""


def action_totals(spark: SparkSession, d: str) -> DataFrame:
    """Per action: records and distinct users."""
    return act.action_totals(_records(spark, d, "user_name", "action"))


ACTION_TOTALS_SQL = f"""WITH {PARSED_ACCESS}
SELECT action, count(*) AS records, count(DISTINCT user_name) AS users FROM records GROUP BY action"""


def top_users_per_action(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """For each action, the ``k`` users with the most records (ties by name)."""
    counts = act.action_counts_by_user(_records(spark, d, "user_name", "action"))
    order = [F.col("cnt").desc(), F.col("user_name").asc()]
    return od.top_per_group(counts, "action", k, order).select("action", "user_name", "cnt", "pos")


TOP_USERS_PER_ACTION_SQL = f"""WITH {PARSED_ACCESS},
c AS (SELECT action, user_name, count(*) AS cnt FROM records GROUP BY action, user_name)
SELECT action, user_name, cnt, pos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY action ORDER BY cnt DESC, user_name) AS INTEGER) AS pos FROM c)
WHERE pos <= 10"""


def daily_login_counts(spark: SparkSession, d: str) -> DataFrame:
    """Login records per user per UTC event day (records with an event time)."""
    return act.daily_action_counts(_records(spark, d, "user_name", "action", "event_time"))


DAILY_LOGIN_COUNTS_SQL = f"""WITH {PARSED_ACCESS}
SELECT CAST(event_time AS DATE) AS event_day, user_name, count(*) AS cnt FROM records
WHERE action = 'login' AND event_time IS NOT NULL GROUP BY 1, 2"""


def login_day_streaks(spark: SparkSession, d: str) -> DataFrame:
    """Per user with logins: the longest run of consecutive UTC login days."""
    return act.login_day_streaks(_records(spark, d, "user_name", "action", "event_time"))


LOGIN_DAY_STREAKS_SQL = f"""WITH {PARSED_ACCESS},
days AS (SELECT DISTINCT user_name, CAST(event_time AS DATE) AS day FROM records
         WHERE action = 'login' AND event_time IS NOT NULL),
g AS (SELECT user_name, day,
             day - CAST(row_number() OVER (PARTITION BY user_name ORDER BY day) AS INTEGER) AS grp FROM days),
runs AS (SELECT user_name, min(day) AS s0, max(day) AS s1, count(*) AS n FROM g GROUP BY user_name, grp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY n DESC, s0) AS rk,
                  sum(n) OVER (PARTITION BY user_name) AS total FROM runs)
SELECT user_name, n AS longest_streak, s0 AS streak_start, s1 AS streak_end,
       CAST(total AS BIGINT) AS login_days FROM ranked WHERE rk = 1"""


def daily_new_user_cohorts(spark: SparkSession, d: str) -> DataFrame:
    """Users by their first UTC event day, and how many of each cohort are active each later day."""
    return act.daily_new_user_cohorts(_records(spark, d, "user_name", "event_time"))


DAILY_NEW_USER_COHORTS_SQL = f"""WITH {PARSED_ACCESS},
active AS (SELECT DISTINCT user_name, CAST(event_time AS DATE) AS day FROM records WHERE event_time IS NOT NULL),
first AS (SELECT user_name, min(day) AS cohort_day FROM active GROUP BY user_name)
SELECT cohort_day, day AS active_day, count(*) AS users
FROM active JOIN first USING (user_name) GROUP BY cohort_day, day"""


def hourly_action_counts(spark: SparkSession, d: str) -> DataFrame:
    """Records per UTC event hour and action."""
    return act.hourly_action_counts(_records(spark, d, "action", "event_time"))


HOURLY_ACTION_COUNTS_SQL = f"""WITH {PARSED_ACCESS}
SELECT date_trunc('hour', event_time) AS hour_start, action, count(*) AS cnt FROM records
WHERE event_time IS NOT NULL GROUP BY 1, 2"""


def user_first_last_seen(spark: SparkSession, d: str) -> DataFrame:
    """Per user: records, first and last event time and distinct active days."""
    return act.user_first_last_seen(_records(spark, d, "user_name", "event_time"))


USER_FIRST_LAST_SEEN_SQL = f"""WITH {PARSED_ACCESS}
SELECT user_name, count(*) AS records, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM records GROUP BY user_name"""


def distinct_users_per_day(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC event day: distinct active users and records."""
    return act.distinct_users_per_day(_records(spark, d, "user_name", "event_time"))


DISTINCT_USERS_PER_DAY_SQL = f"""WITH {PARSED_ACCESS}
SELECT CAST(event_time AS DATE) AS event_day, count(DISTINCT user_name) AS users, count(*) AS records
FROM records WHERE event_time IS NOT NULL GROUP BY 1"""


def users_per_ip(spark: SparkSession, d: str) -> DataFrame:
    """Per client address: records and distinct users."""
    return act.users_per_ip(_records(spark, d, "user_name", "ip"))


USERS_PER_IP_SQL = f"""WITH {PARSED_ACCESS}
SELECT ip, count(*) AS records, count(DISTINCT user_name) AS users FROM records
WHERE ip IS NOT NULL GROUP BY ip"""


def late_arrival_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC event day: records, records over an hour late and the worst lateness."""
    return act.late_arrival_summary(_records(spark, d, "event_time", "arrived_at"))


LATE_ARRIVAL_SUMMARY_SQL = f"""WITH {PARSED_ACCESS},
lat AS (SELECT CAST(event_time AS DATE) AS event_day,
               (epoch_us(arrived_at) - epoch_us(event_time)) / 1000000.0 AS late
        FROM records WHERE event_time IS NOT NULL)
SELECT event_day, count(*) AS records, count(*) FILTER (WHERE late > 3600) AS late_records,
       max(late) AS max_lateness_s FROM lat GROUP BY event_day"""


def user_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Per-user sessions split at more than 30 minutes of inactivity."""
    lines = _access(spark, d)
    usable = al.parse_access_lines(lines.filter(al.quarantine_reason(F.col("line")).isNull()))
    return act.user_sessions(usable.select("line_id", "user_name", "action", "event_time"),
                             copies_of="line_id")


USER_SESSIONS_SQL = f"""WITH {PARSED_ACCESS},
t AS (SELECT user_name, action, event_time,
             lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS prev
      FROM records WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM t)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS records, count(DISTINCT action) AS actions
FROM s GROUP BY user_name, sid"""


def action_transition_counts(spark: SparkSession, d: str) -> DataFrame:
    """How often each action is followed by which next one within a session, and in how many sessions.

    The counts of each session are written to a table of their own first.
    """
    records = _records(spark, d, "line_id", "user_name", "action", "event_time")
    by_session = _write_read(act.session_action_transitions(records), spark, "session_transitions")
    return by_session.groupBy("action", "next_action").agg(
        F.sum("transitions").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


ACTION_TRANSITION_COUNTS_SQL = f"""WITH {PARSED_ACCESS},
t AS (SELECT user_name, action, event_time, line_id,
             lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, line_id) AS prev
      FROM records WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_time, line_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM t),
n AS (SELECT user_name, sid, action,
             lead(action) OVER (PARTITION BY user_name, sid ORDER BY event_time, line_id) AS next_action
      FROM s)
SELECT action, next_action, count(*) AS transitions, count(DISTINCT (user_name, sid)) AS sessions
FROM n WHERE next_action IS NOT NULL GROUP BY action, next_action"""


def session_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Sessions and their records per session length in whole minutes."""
    sessions = user_sessions(spark, d)
    minutes = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 60_000_000)
    return sessions.groupBy(minutes.cast("bigint").alias("minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("records").cast("bigint").alias("records")
    )


SESSION_LENGTH_HISTOGRAM_SQL = f"""WITH {PARSED_ACCESS},
t AS (SELECT user_name, action, event_time,
             lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS prev
      FROM records WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM t),
sess AS (SELECT min(event_time) AS s0, max(event_time) AS s1, count(*) AS n FROM s GROUP BY user_name, sid)
SELECT CAST(floor((epoch_us(s1) - epoch_us(s0)) / 60000000) AS BIGINT) AS minutes,
       count(*) AS sessions, CAST(sum(n) AS BIGINT) AS records
FROM sess GROUP BY 1"""


def hourly_user_concurrency(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC hour: distinct users with a session open at some point in that hour."""
    sessions = user_sessions(spark, d)
    first = F.floor(F.unix_seconds("session_start") / 3600)
    last = F.floor(F.unix_seconds("session_end") / 3600)
    hours = sessions.select("user_name", F.explode(F.sequence(first, last)).alias("_h"))
    return hours.groupBy(F.timestamp_seconds(F.col("_h") * 3600).alias("hour_start")).agg(
        F.countDistinct("user_name").alias("users")
    )


HOURLY_USER_CONCURRENCY_SQL = f"""WITH {PARSED_ACCESS},
t AS (SELECT user_name, event_time,
             lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS prev
      FROM records WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM t),
sess AS (SELECT user_name, min(event_time) AS s0, max(event_time) AS s1 FROM s GROUP BY user_name, sid),
h AS (SELECT user_name, unnest(generate_series(date_trunc('hour', s0), date_trunc('hour', s1), INTERVAL 1 HOUR)) AS hour_start
      FROM sess)
SELECT hour_start, count(DISTINCT user_name) AS users FROM h GROUP BY hour_start"""


# --- key/value and count lines -----------------------------------------------------------

def scan_key_value_text(spark: SparkSession, d: str) -> DataFrame:
    """Each key/value line split at its first tab, unparsed."""
    return kv.scan_key_value(read_table(spark, d, "kv_lines"))


SCAN_KEY_VALUE_TEXT_SQL = f"""WITH {KV_PARSED} SELECT k, v_text AS v FROM kv"""


def kv_lines_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Key/value lines the sort jobs reject, with the reason, written to their own table."""
    return _write_read(kv.kv_quarantine(read_table(spark, d, "kv_lines")), spark, "kv_quarantine")


KV_LINES_QUARANTINE_SQL = f"""WITH {KV_PARSED}
SELECT src_file, byte_offset, line, reason FROM kv_typed WHERE reason IS NOT NULL"""


def kv_batch_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per key/value input file: lines, valid and rejected lines, and the valid value range."""
    parsed = kv.parse_kv_lines(read_table(spark, d, "kv_lines"), keep=("src_file",))
    ok = F.col("reason").isNull()
    return parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("valid"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.min("v").alias("min_v"), F.max("v").alias("max_v"),
    )


KV_BATCH_SUMMARY_SQL = f"""WITH {KV_PARSED}
SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, min(v) AS min_v, max(v) AS max_v
FROM kv_typed GROUP BY src_file"""


def sum_by_key(spark: SparkSession, d: str) -> DataFrame:
    """Per key of the valid key/value lines: rows and the exact decimal sum."""
    return ct.sum_by_key(kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip"))


SUM_BY_KEY_SQL = f"""WITH {KV_PARSED}
SELECT k, count(*) AS n, CAST(sum(CAST(v AS HUGEINT)) AS DECIMAL(38,0)) AS total
FROM kv_typed WHERE reason IS NULL GROUP BY k"""


def key_value_extremes(spark: SparkSession, d: str) -> DataFrame:
    """Per key of the valid key/value lines: rows, smallest and largest value."""
    vals = kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip")
    return vals.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min_v"), F.max("v").alias("max_v")
    )


KEY_VALUE_EXTREMES_SQL = f"""WITH {KV_PARSED}
SELECT k, count(*) AS n, min(v) AS min_v, max(v) AS max_v FROM kv_typed WHERE reason IS NULL GROUP BY k"""


def secondary_sort(spark: SparkSession, d: str) -> DataFrame:
    """Valid key/value rows ordered by key, then value, numbered by their sorted position."""
    vals = kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip")
    return od.attach_positions(od.secondary_sort(vals)).select("k", "v", "pos")


SECONDARY_SORT_SQL = f"""WITH {KV_PARSED}
SELECT k, v, row_number() OVER (ORDER BY k, v) AS pos FROM kv_typed WHERE reason IS NULL"""


def key_sorted_shards(spark: SparkSession, d: str, num_shards: int = 4) -> DataFrame:
    """Hash shards of key/value rows, each key contiguous and value-ordered in one file."""
    vals = kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip")
    sharded = od.key_sorted_shards(vals, "k", "v", num_shards)
    path = work_path(spark, "key_sorted_shards")
    jobs.sink_delimited_text(sharded, path, ["k", "v"])
    return sharded.select("k", "v", "shard", "rank_in_key")


def top_values_per_key(spark: SparkSession, d: str, k: int = 3) -> DataFrame:
    """The three largest values of each key of the key/value lines."""
    vals = kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip")
    return od.top_values_per_key(vals, "k", "v", k).select("k", "v", "rank_in_key")


TOP_VALUES_PER_KEY_SQL = f"""WITH {KV_PARSED}
SELECT k, v, rank_in_key FROM (
  SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v DESC) AS rank_in_key
  FROM kv_typed WHERE reason IS NULL) WHERE rank_in_key <= 3"""


def parse_counts(spark: SparkSession, d: str) -> DataFrame:
    """Valid user count lines typed as (user_name, cnt); rejected lines are quarantined."""
    lines = read_table(spark, d, "count_lines")
    _write_read(kv.count_lines_quarantine(lines), spark, "count_quarantine")
    return kv.parse_counts(lines, on_malformed="skip")


PARSE_COUNTS_SQL = f"""WITH {COUNT_PARSED}
SELECT src_file, byte_offset, user_name, cnt FROM cl WHERE reason IS NULL"""


def count_lines_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """User count lines that cannot be typed, with the reason, in their own table."""
    return _write_read(kv.count_lines_quarantine(read_table(spark, d, "count_lines")),
                       spark, "count_quarantine")


COUNT_LINES_QUARANTINE_SQL = f"""WITH {COUNT_PARSED}
SELECT src_file, byte_offset, line, reason FROM cl WHERE reason IS NOT NULL"""


def merged_user_totals(spark: SparkSession, d: str) -> DataFrame:
    """One total per user over valid count lines and stored (count, user) pairs."""
    lines = read_table(spark, d, "count_lines")
    _write_read(kv.count_lines_quarantine(lines), spark, "count_quarantine")
    text = kv.parse_counts(lines, on_malformed="skip", keep=())
    stored = read_table(spark, d, "count_records").select("user_name", F.col("cnt").cast("bigint"))
    both = text.unionByName(stored)
    return both.groupBy("user_name").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).alias("sources")
    )


MERGED_USER_TOTALS_SQL = f"""WITH {COUNT_PARSED},
allc AS (SELECT user_name, cnt FROM cl WHERE reason IS NULL
         UNION ALL SELECT user_name, CAST(cnt AS BIGINT) FROM count_records)
SELECT user_name, CAST(sum(cnt) AS BIGINT) AS total, count(*) AS sources FROM allc GROUP BY user_name"""


def range_sorted_shards(spark: SparkSession, d: str, num_shards: int = 2) -> DataFrame:
    """count_records laid out in range shards by count descending, sorted in each file."""
    rows = read_table(spark, d, "count_records").select(
        "user_name", F.col("cnt").cast("bigint").alias("cnt")
    )
    sharded = od.range_sorted_shards(rows, "cnt", num_shards, True, [F.col("user_name").asc()])
    ranked = od.attach_positions(sharded, shard_col="shard")
    jobs.sink_delimited_text(ranked, work_path(spark, "range_sorted_shards"), ["user_name", "cnt"])
    return ranked.select("user_name", "cnt", "shard", "pos")


# --- corpus -------------------------------------------------------------------------------

def _corpus(spark: SparkSession, d: str, distinct: bool) -> DataFrame:
    return cp.corpus_lines(read_table(spark, d, "text_lines"), distinct=distinct)


def explode_tokens(spark: SparkSession, d: str) -> DataFrame:
    """One row per token of every corpus line, with file, line number and position."""
    return cp.explode_tokens(_corpus(spark, d, False)).withColumn("idx", F.col("idx").cast("int"))


EXPLODE_TOKENS_SQL = f"""WITH {CORPUS_ALL}
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS idx, f[i] AS word
FROM (SELECT *, {split_sql('line')} AS f FROM corpus), range(1, len(f) + 1) AS r(i)"""


def word_count_top_k(spark: SparkSession, d: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of the corpus, ties by token."""
    counts = cp.word_count(_corpus(spark, d, False), keep_empty=False)
    return od.top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()]).select("word", "cnt", "pos")


WORD_COUNT_TOP_K_SQL = f"""WITH {CORPUS_ALL},
wc AS (SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY w)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos
FROM wc ORDER BY cnt DESC, word LIMIT 100"""


def word_count_per_file(spark: SparkSession, d: str) -> DataFrame:
    """Token counts per corpus file over distinct lines."""
    return cp.word_count_per_file(_corpus(spark, d, True))


WORD_COUNT_PER_FILE_SQL = f"""WITH {CORPUS_DISTINCT}
SELECT file_name, w AS word, count(*) AS cnt
FROM (SELECT file_name, unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY 1, 2"""


def word_count_by_topic(spark: SparkSession, d: str) -> DataFrame:
    """Token counts per corpus topic (the ``corpus/<topic>/`` part of the file name)."""
    lines = _corpus(spark, d, True)
    topic = F.regexp_extract("file_name", r"\Acorpus/([^/]+)/", 1)
    toks = lines.select(topic.alias("topic"), F.explode(non_empty_tokens("line")).alias("word"))
    return toks.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("cnt"))


WORD_COUNT_BY_TOPIC_SQL = f"""WITH {CORPUS_DISTINCT}
SELECT regexp_extract(file_name, '^corpus/([^/]+)/', 1) AS topic, w AS word, count(*) AS cnt
FROM (SELECT file_name, unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY 1, 2"""


def document_frequency(spark: SparkSession, d: str) -> DataFrame:
    """For each token, the number of corpus files it occurs in."""
    return cp.document_frequency(_corpus(spark, d, True))


DOCUMENT_FREQUENCY_SQL = f"""WITH {CORPUS_DISTINCT}
SELECT w AS word, count(DISTINCT file_name) AS files
FROM (SELECT file_name, unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY 1"""


def inverted_index(spark: SparkSession, d: str) -> DataFrame:
    """For each token and file: occurrences and the ascending line numbers."""
    return cp.inverted_index(_corpus(spark, d, True))


INVERTED_INDEX_SQL = f"""WITH {CORPUS_DISTINCT}
SELECT w AS word, file_name, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS line_nos
FROM (SELECT file_name, line_no, unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY 1, 2"""


def bigram_count(spark: SparkSession, d: str) -> DataFrame:
    """Counts of adjacent non-empty token pairs within lines."""
    return cp.bigram_count(_corpus(spark, d, True))


BIGRAM_COUNT_SQL = f"""WITH {CORPUS_DISTINCT},
t AS (SELECT {tokens_sql('line')} AS t FROM corpus)
SELECT t[i] AS word1, t[i + 1] AS word2, count(*) AS cnt
FROM t, range(1, len(t)) AS r(i) GROUP BY 1, 2"""


def repeated_lines(spark: SparkSession, d: str) -> DataFrame:
    """Non-blank line texts that occur in at least two corpus files."""
    lines = cp.corpus_lines(read_table(spark, d, "text_lines"), distinct=True, strip_bom=False)
    return cp.repeated_lines(lines)


REPEATED_LINES_SQL = r"""WITH corpus AS (SELECT DISTINCT ON (file_name, line_no) * FROM text_lines)
SELECT line, count(DISTINCT file_name) AS files, count(*) AS occurrences FROM corpus
WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]*') GROUP BY line HAVING count(DISTINCT file_name) >= 2"""


def text_file_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per corpus file: lines, blank lines, tokens, characters and longest line."""
    lines = cp.corpus_lines(read_table(spark, d, "text_lines"), distinct=True, strip_bom=False)
    return cp.text_file_stats(lines)


TEXT_FILE_STATS_SQL = f"""WITH corpus AS (SELECT DISTINCT ON (file_name, line_no) * FROM text_lines)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\v\\f\\r]*')) AS blank_lines,
       CAST(sum(len({tokens_sql('line')})) AS BIGINT) AS tokens,
       CAST(sum(length(line)) AS BIGINT) AS chars, CAST(max(length(line)) AS BIGINT) AS max_line_chars
FROM corpus GROUP BY file_name"""


def normalized_word_count(spark: SparkSession, d: str) -> DataFrame:
    """Word counts after NFC, lower-casing and punctuation stripping."""
    return cp.normalized_word_count(_corpus(spark, d, True))


def word_frequency_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Every token with its count, totally ordered by count, written as ordered text files."""
    counts = cp.word_count(_corpus(spark, d, False))
    ranked = od.attach_positions(od.total_order(counts, [F.col("cnt").desc(), F.col("word").asc()]))
    jobs.sink_delimited_text(ranked, work_path(spark, "word_frequency_ranking"), ["word", "cnt"])
    return ranked.select("word", "cnt", "pos")


WORD_FREQUENCY_RANKING_SQL = f"""WITH {CORPUS_ALL},
wc AS (SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({split_sql('line')}) AS w FROM corpus) GROUP BY w)
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM wc"""


# --- the batch jobs over the tables --------------------------------------------------------

def word_count_job(spark: SparkSession, d: str) -> DataFrame:
    """Word count of the corpus table written as ``word TAB count`` lines."""
    return jobs.word_count_job(_corpus(spark, d, False), work_path(spark, "word_count"),
                               inputs=[d])


WORD_COUNT_JOB_SQL = f"""WITH {CORPUS_ALL}
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({split_sql('line')}) AS w FROM corpus) GROUP BY w"""


def distinct_users_job(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct user name of the access log, written one per line."""
    out = work_path(spark, "distinct_users")
    return jobs.distinct_users_job(_access(spark, d), out, on_malformed="skip",
                                   quarantine=out + "_quarantine", inputs=[d])


DISTINCT_USERS_JOB_SQL = f"""SELECT DISTINCT f[1] AS user_name
FROM (SELECT {split_sql('line')} AS f FROM access_lines) WHERE len(f) >= 1"""


def login_counts_job(spark: SparkSession, d: str) -> DataFrame:
    """Login lines per user stored as (32-bit count, user) SequenceFile pairs."""
    out = work_path(spark, "login_counts")
    return jobs.login_counts_job(_access(spark, d), out, on_malformed="skip",
                                 quarantine=out + "_quarantine", inputs=[d])


LOGIN_COUNTS_JOB_SQL = f"""WITH {LOGIN_COUNTS}
SELECT CAST(cnt AS INTEGER) AS cnt, user_name FROM login_counts"""


def login_leaderboard_job(spark: SparkSession, d: str, action: str = "login") -> DataFrame:
    """Flagship: raw access lines to users ranked by login count, highest first."""
    return jobs.login_leaderboard_job(_access(spark, d), work_path(spark, "login_leaderboard"),
                                      action=action, on_malformed="skip", inputs=[d])


LOGIN_LEADERBOARD_JOB_SQL = f"""WITH {LOGIN_COUNTS}
SELECT user_name, cnt, row_number() OVER (ORDER BY cnt DESC, user_name) AS pos FROM login_counts"""


def login_leaderboard_asc_job(spark: SparkSession, d: str) -> DataFrame:
    """Users ordered by login count ascending, written as ordered text."""
    return jobs.login_leaderboard_job(_access(spark, d), work_path(spark, "login_leaderboard_asc"),
                                      ascending=True, on_malformed="skip", inputs=[d])


LOGIN_LEADERBOARD_ASC_JOB_SQL = f"""WITH {LOGIN_COUNTS}
SELECT user_name, cnt, row_number() OVER (ORDER BY cnt, user_name) AS pos FROM login_counts"""


def sort_login_counts_asc_job(spark: SparkSession, d: str) -> DataFrame:
    """User count lines sorted by count ascending, written as ordered text."""
    out = work_path(spark, "sort_counts_asc")
    return jobs.sort_login_counts_asc_job(read_table(spark, d, "count_lines"), out,
                                          on_malformed="skip", quarantine=out + "_quarantine",
                                          inputs=[d])


SORT_LOGIN_COUNTS_ASC_JOB_SQL = f"""WITH {COUNT_PARSED}
SELECT user_name, cnt, row_number() OVER (ORDER BY cnt, user_name) AS pos FROM cl WHERE reason IS NULL"""


def total_sort_desc_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored (count, user) pairs in two range-partitioned files, count descending."""
    return jobs.total_sort_desc_job(read_table(spark, d, "count_records"),
                                    work_path(spark, "total_sort_desc"), inputs=[d])


def secondary_sort_report_job(spark: SparkSession, d: str) -> DataFrame:
    """Key/value lines grouped by key, values ascending, a trailer after each key."""
    out = work_path(spark, "secondary_sort_report")
    return jobs.secondary_sort_report_job(read_table(spark, d, "kv_lines"), out,
                                          on_malformed="skip", quarantine=out + "_quarantine",
                                          inputs=[d])


SECONDARY_SORT_REPORT_JOB_SQL = f"""WITH {KV_PARSED},
report AS (
  SELECT k, 0 AS flag, v, k || chr(9) || CAST(v AS VARCHAR) AS line FROM kv_typed WHERE reason IS NULL
  UNION ALL
  SELECT DISTINCT k, 1, NULL, repeat('-', 10) || chr(9) || repeat('-', 9) FROM kv_typed WHERE reason IS NULL
)
SELECT line, row_number() OVER (ORDER BY k, flag, v) AS pos FROM report"""


# --- incremental tables ------------------------------------------------------------------------

def upsert_login_totals(spark: SparkSession, d: str) -> DataFrame:
    """Per-user login totals maintained by merging one event day at a time."""
    from logtally.plans.merges import upsert_login_totals as run

    return run(spark, d, work_path(spark, "login_totals"))


UPSERT_LOGIN_TOTALS_SQL = f"""WITH {PARSED_ACCESS}
SELECT user_name, count(*) AS total_logins, min(CAST(event_time AS DATE)) AS first_login_day,
       max(CAST(event_time AS DATE)) AS last_login_day, count(DISTINCT CAST(event_time AS DATE)) AS days_active
FROM records WHERE action = 'login' AND event_time IS NOT NULL GROUP BY user_name"""

INGEST_ACCESS_LOG_TABLE_SQL = f"""WITH {PARSED_ACCESS}
SELECT line_id, user_name, action, ip, event_time, arrived_at, CAST(event_time AS DATE) AS event_day
FROM records"""

INCREMENTAL_WORD_COUNT_SQL = f"""WITH {CORPUS_DISTINCT}
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest({tokens_sql('line')}) AS w FROM corpus) GROUP BY w"""


# --- results of the streaming jobs, stated over the whole table ------------------------------

STREAMING_LOGIN_COUNTS_SQL = f"""SELECT f[1] AS user_name, count(*) AS cnt
FROM (SELECT {split_sql('line')} AS f FROM (SELECT DISTINCT * FROM access_lines))
WHERE len(f) >= 2 AND f[2] = 'login' GROUP BY f[1]"""

STREAMING_NEW_USERS_SQL = f"""WITH {PARSED_ACCESS}
SELECT user_name, min(arrived_at) AS first_arrived_at,
       min(line_id) FILTER (WHERE arrived_at = first_at) AS first_line_id
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY user_name) AS first_at FROM records)
GROUP BY user_name"""
