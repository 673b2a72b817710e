"""Tables that keep what was known when: address histories and revisions of daily reports.

Records come late, so stored results change.  Each load writes folders of its own and marks
them complete; one that a stop left half written is written anew, a complete one is skipped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.functions.timeparse import utc_day
from logtally.operators import access_log as al
from logtally.plans.sql_fragments import PARSED_ACCESS
from logtally.session import work_path
from logtally.sources.paths import exists
from logtally.sources.tables import read_table

POINTS = "user_name string, event_time timestamp, line_id long, ip string, batch_id long, event_day date"
RUNS = "user_name string, valid_from timestamp, ip string, batch_id long, event_day date"


def _store(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "event_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("event_day").parquet(path)


def load_addresses(lines: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch of access lines to the address history in ``store``; batches load in the order of their ids.

    The records of every batch are kept, as a late one can split what looked like one period.
    Only the days of the users in the batch are worked out anew.
    """
    spark, store = lines.sparkSession, store.rstrip("/")
    runs = f"{store}/runs/batch_id={batch_id}"
    if exists(spark, f"{runs}/_SUCCESS"):
        return
    records = al.access_records(lines, ("user_name", "ip", "event_time")).where("event_time is not null and ip is not null")
    last = F.max(F.struct("line_id", "ip")).alias("last")
    points = records.groupBy("user_name", "event_time").agg(last).select("user_name", "event_time", "last.*")
    _store(points.withColumn("event_day", utc_day("event_time")), f"{store}/points/batch_id={batch_id}")
    stored = spark.read.schema(POINTS).parquet(f"{store}/points").where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).select("user_name", "event_day").distinct()
    days = [r.event_day for r in touched.select("event_day").distinct().collect()]
    known = stored.where(F.col("event_day").isin(days)).join(touched, ["user_name", "event_day"], "left_semi")
    known = known.groupBy("user_name", "event_day", "event_time").agg(last)
    before = F.lag("last.ip").over(Window.partitionBy("user_name", "event_day").orderBy("event_time"))
    changes = known.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("last.ip")))
    _store(changes.select("user_name", F.col("event_time").alias("valid_from"), "last.ip", "event_day"), runs)


def address_history(spark: SparkSession, store: str) -> DataFrame:
    """``user_name, ip, valid_from, valid_to``: the address of each user at every moment since the first record.

    A user's days are put in order by one row each, so no window holds more than a day of a
    user's records.
    """
    runs = spark.read.schema(RUNS).parquet(f"{store.rstrip('/')}/runs")
    day, of_user = ("user_name", "event_day"), Window.partitionBy("user_name").orderBy("event_day")
    newest = runs.groupBy(*day).agg(F.max(F.struct("batch_id", "valid_from", "ip")).alias("end"), F.max("batch_id").alias("batch_id"))
    days = newest.select(*day, "batch_id", F.lag("end.ip").over(of_user).alias("ip_before"))
    first = F.row_number().over(Window.partitionBy(*day).orderBy("valid_from")) == 1
    current = runs.join(days, [*day, "batch_id"]).withColumn("first", first)
    starts = current.where(~F.col("first") | ~F.col("ip").eqNullSafe(F.col("ip_before")))
    next_days = starts.groupBy(*day).agg(F.min("valid_from").alias("start"))
    next_days = next_days.select(*day, F.lead("start").over(of_user).alias("next_start"))
    following = F.lead("valid_from").over(Window.partitionBy(*day).orderBy("valid_from"))
    return starts.join(next_days, [*day]).select(
        "user_name", "ip", "valid_from", F.coalesce(following, "next_start").alias("valid_to"))


USER_ADDRESS_HISTORY_JOB_SQL = f"""
WITH {PARSED_ACCESS},
points AS (SELECT user_name, event_time, arg_max(ip, line_id) AS ip FROM records
           WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY user_name, event_time),
starts AS (SELECT * FROM points
           QUALIFY lag(ip) OVER (PARTITION BY user_name ORDER BY event_time) IS DISTINCT FROM ip)
SELECT user_name, ip, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS valid_to FROM starts"""


def revise_daily_report(arrivals: DataFrame, table: str, day: datetime.date) -> None:
    """Add to ``table`` how the records that arrived on ``day`` change the days they are about.

    ``arrivals`` has, for each ``report_day, event_day``, the ``new_records`` and the ``new_users``,
    those without an earlier record of that ``event_day``.  Earlier revisions stay as they are,
    and so does ``day`` if it is there already.
    """
    path = f"{table.rstrip('/')}/report_day={day.isoformat()}"
    if exists(arrivals.sparkSession, f"{path}/_SUCCESS"):
        return
    today = F.col("report_day") == F.lit(day)
    changed = arrivals.where(today).select("event_day").distinct()
    arrivals.where(F.col("report_day") <= F.lit(day)).join(changed, "event_day", "left_semi").groupBy("event_day").agg(
        F.sum(F.when(today, F.col("new_records")).otherwise(0)).alias("new_records"),
        F.sum("new_records").alias("records"), F.sum("new_users").alias("users"),
    ).coalesce(1).write.mode("overwrite").parquet(path)


def daily_report_revisions_job(spark: SparkSession, d: str, table: str | None = None) -> DataFrame:
    """How each day's records and users grew from one report day to the next, to see when a day is final.

    Records without an arrival time belong to no report and are left out.
    """
    table = table or work_path(spark, "report-revisions")
    records = al.access_records(read_table(spark, d, "access_lines"), ("user_name", "event_time", "arrived_at"))
    dated = records.where("event_time is not null and arrived_at is not null").select(
        utc_day("arrived_at").alias("report_day"), utc_day("event_time").alias("event_day"), "user_name")
    users = dated.groupBy("event_day", "user_name", "report_day").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.lag("report_day").over(Window.partitionBy("event_day", "user_name").orderBy("report_day"))
    arrivals = users.withColumn("is_new", earlier.isNull()).groupBy("report_day", "event_day").agg(
        F.sum("n").alias("new_records"), F.count_if("is_new").alias("new_users")).checkpoint()
    for row in arrivals.select("report_day").distinct().orderBy("report_day").collect():
        revise_daily_report(arrivals, table, row.report_day)
    columns = "event_day date, new_records long, records long, users long, report_day date"
    return spark.read.schema(columns).parquet(table).select("event_day", "report_day", "new_records", "records", "users")


DAILY_REPORT_REVISIONS_JOB_SQL = f"""
WITH {PARSED_ACCESS},
dated AS (SELECT user_name, CAST(event_time AS DATE) AS event_day, CAST(arrived_at AS DATE) AS report_day
          FROM records WHERE event_time IS NOT NULL AND arrived_at IS NOT NULL),
days AS (SELECT event_day, report_day, count(*) AS new_records FROM dated GROUP BY 1, 2)
SELECT event_day, report_day, new_records, count(*) AS records, count(DISTINCT user_name) AS users
FROM days JOIN (SELECT event_day, report_day AS came, user_name FROM dated) USING (event_day)
WHERE came <= report_day GROUP BY 1, 2, 3"""
