"""Reports that check the collected data and who is behind it, one function of ``(spark, tables_dir)`` each.

As in ``reports``, an upper-case constant next to a report holds DuckDB SQL for the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import access_log as al
from logtally.operators import accounts as ac
from logtally.operators import audits as au
from logtally.operators import corpus as cp
from logtally.operators import counts as ct
from logtally.operators import kv
from logtally.operators import networks as nt
from logtally.operators import privacy as pr
from logtally.operators import spelling as sp
from logtally.plans.sql_fragments import KV_PARSED, LOGIN_COUNTS, PARSED_ACCESS
from logtally.session import work_path, written
from logtally.sources.tables import read_table
from logtally.sources.textfiles import sink_overwrite


def _records(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    return al.access_records(read_table(spark, d, "access_lines"), columns)


def login_bursts_by_ip(spark: SparkSession, d: str) -> DataFrame:
    """Addresses by the most users that logged in from them within ten minutes, to find stolen passwords being tried."""
    return pr.login_bursts_by_ip(_records(spark, d, "user_name", "action", "ip", "event_time"))


LOGIN_BURSTS_BY_IP_SQL = f"""
WITH {PARSED_ACCESS},
logins AS (SELECT ip, user_name, event_time AS t FROM records
           WHERE action = 'login' AND ip IS NOT NULL AND event_time IS NOT NULL),
spans AS (SELECT a.ip, a.t, count(DISTINCT b.user_name) AS users
          FROM (SELECT DISTINCT ip, t FROM logins) a
          JOIN logins b ON b.ip = a.ip AND b.t BETWEEN a.t AND a.t + INTERVAL 10 MINUTE GROUP BY a.ip, a.t)
SELECT ip, (SELECT count(*) FROM logins l WHERE l.ip = s.ip) AS logins, max(users) AS peak_users,
       arg_min(t, (-users, t)) AS peak_start
FROM spans s GROUP BY ip"""


def input_gap_audit_job(spark: SparkSession, d: str) -> DataFrame:
    """Bytes of the source files that never arrived; each missing range goes to a table of its own."""
    tables = ("access_lines", "kv_lines", "count_lines")
    keys = ("table_name", "src_file")
    lines = [read_table(spark, d, t).select(F.lit(t).alias("table_name"), "src_file", "byte_offset", "line") for t in tables]
    blocks = written(au.byte_blocks(reduce(DataFrame.unionByName, lines), *keys), "input-blocks")
    ranges = written(au.missing_ranges(blocks, *keys), "missing-ranges")
    return au.gaps_by_file(blocks, ranges, *keys)


INPUT_GAP_AUDIT_JOB_SQL = """
WITH placed AS (
  SELECT table_name, src_file, byte_offset AS s, byte_offset + strlen(line) + 1 AS e
  FROM (SELECT 'access_lines' AS table_name, src_file, byte_offset, line FROM access_lines
        UNION ALL SELECT 'kv_lines', src_file, byte_offset, line FROM kv_lines
        UNION ALL SELECT 'count_lines', src_file, byte_offset, line FROM count_lines)
  WHERE src_file IS NOT NULL AND byte_offset >= 0
), reached AS (
  SELECT *, coalesce(max(e) OVER (PARTITION BY table_name, src_file ORDER BY s
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r FROM placed
)
SELECT table_name, src_file, max(e) AS file_bytes, CAST(sum(greatest(s - r, 0)) AS BIGINT) AS missing_bytes,
       count(*) FILTER (s > r) AS missing_ranges, min(r) FILTER (s > r) AS first_missing
FROM reached GROUP BY table_name, src_file"""


def hourly_traffic_check(spark: SparkSession, d: str) -> DataFrame:
    """Each hour's records against the median of that hour on the seven days before."""
    return au.hourly_traffic_check(_records(spark, d, "event_time"))


HOURLY_TRAFFIC_CHECK_SQL = f"""
WITH {PARSED_ACCESS},
counts AS (SELECT date_trunc('hour', event_time) AS h, count(*) AS n FROM records WHERE event_time IS NOT NULL GROUP BY 1),
span AS (SELECT min(h) AS h0, max(h) AS h1 FROM counts),
hours AS (SELECT h0, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS h FROM span),
filled AS (SELECT h0, hours.h, coalesce(n, 0) AS n FROM hours LEFT JOIN counts ON counts.h = hours.h),
checked AS (SELECT a.h0, a.h, a.n, (SELECT CAST(median(b.n) AS BIGINT) FROM filled b
            WHERE b.h < a.h AND b.h >= a.h - INTERVAL 7 DAY AND hour(b.h) = hour(a.h)) AS usual FROM filled a)
SELECT h AS hour_start, n AS records, usual, n - usual AS difference
FROM checked WHERE h >= h0 + INTERVAL 7 DAY AND (n > 0 OR usual > 0)"""


def stored_count_reconciliation_job(spark: SparkSession, d: str) -> DataFrame:
    """Stored login counts against a fresh count of the log, user by user."""
    logged = ct.action_counts(al.project_fields(read_table(spark, d, "access_lines"), on_malformed="skip", keep=()))
    return written(au.reconcile_counts(logged, read_table(spark, d, "count_records")), "reconciliation")


STORED_COUNT_RECONCILIATION_JOB_SQL = f"""
WITH {LOGIN_COUNTS},
stored AS (SELECT user_name, CAST(sum(cnt) AS BIGINT) AS stored FROM count_records GROUP BY user_name)
SELECT user_name, cnt AS logged, stored, coalesce(stored, 0) - coalesce(cnt, 0) AS difference
FROM login_counts FULL JOIN stored USING (user_name)"""


def corpus_keywords_job(spark: SparkSession, d: str) -> DataFrame:
    """The ten words of each file that are frequent in it and rare in the others."""
    lines = cp.corpus_lines(read_table(spark, d, "text_lines"), distinct=True)
    return written(cp.file_keywords(lines), "keywords")


def pseudonymized_access_log_job(spark: SparkSession, d: str, secret: str) -> DataFrame:
    """The access log as a table that can be shared: keys instead of names and addresses."""
    return written(pr.pseudonymize(_records(spark, d, "user_name", "action", "ip", "event_time"), secret), "shared-log")


def lookalike_user_names(spark: SparkSession, d: str) -> DataFrame:
    """User names that differ only in case or Unicode form and so are counted apart."""
    return pr.lookalike_names(_records(spark, d, "user_name"))


LOOKALIKE_USER_NAMES_SQL = f"""
WITH {PARSED_ACCESS},
names AS (SELECT nfc_normalize(lower(nfc_normalize(user_name))) AS folded, user_name, count(*) AS records
          FROM records GROUP BY user_name)
SELECT * FROM names QUALIFY count(*) OVER (PARTITION BY folded) > 1"""


def key_value_medians(spark: SparkSession, d: str) -> DataFrame:
    """The exact median value of each key of the key/value lines."""
    return au.medians_by_key(kv.kv_values(read_table(spark, d, "kv_lines"), on_malformed="skip"))


KEY_VALUE_MEDIANS_SQL = f"""
WITH {KV_PARSED},
placed AS (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v) AS i, count(*) OVER (PARTITION BY k) AS n
           FROM kv_typed WHERE v IS NOT NULL AND reason IS NULL)
SELECT k, n, CAST((min(v)::DECIMAL(38,1) + max(v)::DECIMAL(38,1)) * 0.5 AS DECIMAL(20,1)) AS median
FROM placed WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY k, n"""


def stolen_account_signs_job(spark: SparkSession, d: str) -> DataFrame:
    """Password resets soon followed by a login from an address new to the user."""
    return written(ac.stolen_account_signs(_records(spark, d, "user_name", "action", "ip", "event_time")), "stolen-accounts")


STOLEN_ACCOUNT_SIGNS_JOB_SQL = f"""
WITH {PARSED_ACCESS},
timed AS (SELECT * FROM records WHERE event_time IS NOT NULL),
pairs AS (
  SELECT r.user_name, r.line_id AS reset_line_id, r.event_time AS reset_time,
         l.line_id AS login_line_id, l.event_time AS login_time, l.ip AS login_ip
  FROM timed r JOIN timed l ON l.user_name = r.user_name AND (l.event_time, l.line_id) > (r.event_time, r.line_id)
    AND l.event_time <= r.event_time + INTERVAL 24 HOUR
  WHERE r.action = 'password_reset' AND l.action = 'login' AND l.ip IS NOT NULL
    AND EXISTS (SELECT 1 FROM timed b WHERE b.user_name = r.user_name AND b.ip IS NOT NULL
                AND (b.event_time, b.line_id) < (r.event_time, r.line_id))
    AND NOT EXISTS (SELECT 1 FROM timed b WHERE b.user_name = r.user_name AND b.ip = l.ip
                    AND (b.event_time, b.line_id) < (r.event_time, r.line_id))
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY reset_line_id ORDER BY login_time, login_line_id) = 1"""


def busy_networks_job(spark: SparkSession, d: str) -> DataFrame:
    """Addresses and networks with at least a thousandth of the traffic, to set rate limits."""
    return written(nt.busy_networks(_records(spark, d, "ip")), "busy-networks")


def misspelled_words_job(spark: SparkSession, d: str) -> DataFrame:
    """Rare words of the corpus one typing slip away from a much more frequent word."""
    lines = cp.corpus_lines(read_table(spark, d, "text_lines"), distinct=True)
    return written(sp.misspelled_words(cp.normalized_word_count(lines)), "misspelled-words")


def user_erasure_job(spark: SparkSession, d: str, names: Sequence[str], output: str | None = None) -> DataFrame:
    """Write the log and the stored counts to ``output`` without the rows about ``names``; returns the receipt.

    The tables in ``d`` stay as they are until the caller replaces them, so a run that stops
    loses nothing and the next one writes its tables anew.  Run over ``output`` with the same
    names, the receipt is empty.
    """
    output = output or work_path(spark, "erased")
    receipts = []
    for name in ("access_lines", "count_lines", "count_records"):
        table = read_table(spark, d, name, spread=False)
        about = ac.about_users(table, names)
        sink_overwrite(table.where(~about), f"{output}/{name}.parquet", lambda w, path: w.parquet(path), inputs=[d])
        receipts.append(ac.erasure_receipt(table, name, about))
    return written(reduce(DataFrame.unionByName, receipts), "erasure-receipt")
