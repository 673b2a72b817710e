"""Incremental tables: idempotent loads and upserts that can be re-run and resumed.

Without a transactional table format, merges are written copy-on-write:

* ``ingest_access_records`` appends only rows whose ``line_id`` is not in the
  day-partitioned table yet (a left-anti join on (event_day, line_id), which lets
  Spark prune partitions), so reloading overlapping batches adds nothing, and a
  rerun after a stop inserts exactly the rows that are still missing.
* ``VersionedTable`` keeps each state of a small keyed table (per-user totals,
  per-word totals) in its own folder and a ledger of what has been merged.  A
  state becomes current only when its ledger row is written, after its data,
  so a stop at any point leaves the previous state current and the merge can be
  run again.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.timeparse import utc_day
from logtally.operators import access_log as al
from logtally.operators import corpus as cp
from logtally.session import written
from logtally.sources.paths import exists

TABLE_COLUMNS = ("line_id", "user_name", "action", "ip", "event_time", "arrived_at", "event_day")
TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("event_day", T.DateType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def read_records_table(spark: SparkSession, table: str) -> DataFrame:
    """The day-partitioned records table, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table)


def _parsed_once(lines: DataFrame) -> DataFrame:
    """Records and unusable lines in one table, one row per ``line_id``: ``reason`` is null for a record.

    A record has no ``line`` and an unusable line no fields, so both are as narrow as on their own.
    """
    parsed = al.parse_access_lines(lines).withColumn("event_day", utc_day("event_time"))
    usable = F.col("reason").isNull()
    fields = [F.when(usable, F.col(c)).alias(c) for c in TABLE_COLUMNS if c != "line_id"]
    return parsed.select("line_id", *fields, F.when(~usable, F.col("line")).alias("line"), "reason").distinct()


def ingest_access_records(lines: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Merge one batch of raw access lines into the day-partitioned records table.

    Valid records (one per line_id) whose line_id is absent from the table are
    appended under ``event_day=...``; invalid lines go, once per line_id, to
    ``quarantine`` in the same way.  The batch is read and parsed once and stored;
    only the table partitions of the event days the batch touches (a short
    list, bounded by the days in the batch) are read to find ids already
    loaded, so a load costs in proportion to the batch, not to the table.
    """
    spark = lines.sparkSession
    parsed = written(_parsed_once(lines), "ingest")
    recs = parsed.filter(F.col("reason").isNull()).select(*TABLE_COLUMNS)
    if exists(spark, table):
        days = [r.event_day for r in recs.select("event_day").distinct().collect()]
        known = [d for d in days if d is not None]
        touched = F.col("event_day").isin(known) if known else F.lit(False)
        if len(known) < len(days):
            touched = touched | F.col("event_day").isNull()
        have = read_records_table(spark, table).filter(touched).select("event_day", "line_id")
        cond = (recs["line_id"] == have["line_id"]) & recs["event_day"].eqNullSafe(have["event_day"])
        recs = recs.join(have, cond, "left_anti")
    recs.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(table)
    if quarantine:
        bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
        if exists(spark, quarantine):
            known_bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select("line_id")
            bad = bad.join(known_bad, "line_id", "left_anti")
        bad.write.mode("append").parquet(quarantine)


class VersionedTable:
    """A keyed table kept as immutable states plus a ledger of merged items.

    ``path/state-<n>-<id>/`` holds state n; ``path/ledger/`` holds one row per
    merged item with the state that includes it.
    """

    LEDGER = T.StructType([
        T.StructField("item", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("state", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._head: tuple[int, str | None] | None = None

    def ledger(self) -> DataFrame:
        p = f"{self.path}/ledger"
        if exists(self.spark, p):
            return self.spark.read.schema(self.LEDGER).parquet(p)
        return self.spark.createDataFrame([], self.LEDGER)

    def head(self) -> tuple[int, str | None]:
        """(version, state folder) of the current state; (0, None) when empty.

        Read from the ledger once, then kept up to date by ``commit``.
        """
        if self._head is None:
            row = self.ledger().orderBy(F.col("version").desc()).select("version", "state").first()
            self._head = (row.version, row.state) if row else (0, None)
        return self._head

    def current(self, schema: T.StructType) -> DataFrame:
        _, state = self.head()
        if state is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{state}")

    def merged_items(self) -> DataFrame:
        return self.ledger().select("item").distinct()

    def commit(self, new_state: DataFrame, items: DataFrame) -> None:
        """Write ``new_state`` as the next version, then record ``items`` as merged.

        The items, one short row for each file or day of the batch, go into a single
        ledger file, so that a stop leaves either all of them recorded or none.
        """
        version, _ = self.head()
        state = f"state-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        new_state.write.parquet(f"{self.path}/{state}")
        rows = items.select(
            F.col("item").cast("string"), F.lit(version + 1).cast("bigint").alias("version"),
            F.lit(state).alias("state"),
        )
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        self._head = (version + 1, state)


TOTALS = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("total_logins", T.LongType()),
    T.StructField("first_login_day", T.DateType()),
    T.StructField("last_login_day", T.DateType()),
    T.StructField("days_active", T.LongType()),
])


def daily_login_table(records: DataFrame, path: str) -> DataFrame:
    """Per (event_day, user) login counts written partitioned by day, then read back."""
    daily = (
        records.filter((F.col("action") == "login") & F.col("event_time").isNotNull())
        .withColumn("event_day", utc_day("event_time"))
        .groupBy("event_day", "user_name").agg(F.count(F.lit(1)).alias("cnt"))
    )
    daily.hint("rebalance", "event_day").write.partitionBy("event_day").parquet(path)
    return records.sparkSession.read.parquet(path)


def upsert_login_day(totals: VersionedTable, daily: DataFrame, day, check: bool = True) -> bool:
    """Upsert one day's per-user login counts into the totals; False if already merged."""
    spark = totals.spark
    key = day.isoformat()
    if check and totals.merged_items().filter(F.col("item") == key).limit(1).count():
        return False
    today = daily.filter(F.col("event_day") == F.lit(day)).select("user_name", "cnt")
    cur = totals.current(TOTALS)
    d = F.lit(day)
    joined = cur.join(today, "user_name", "full_outer")
    has = F.col("cnt").isNotNull()
    new_state = joined.select(
        "user_name",
        (F.coalesce("total_logins", F.lit(0)) + F.coalesce("cnt", F.lit(0))).cast("bigint").alias("total_logins"),
        F.when(has, F.least(F.coalesce("first_login_day", d), d)).otherwise(F.col("first_login_day")).alias("first_login_day"),
        F.when(has, F.greatest(F.coalesce("last_login_day", d), d)).otherwise(F.col("last_login_day")).alias("last_login_day"),
        (F.coalesce("days_active", F.lit(0)) + has.cast("bigint")).alias("days_active"),
    )
    totals.commit(new_state, spark.createDataFrame([(key,)], "item string"))
    return True


WORD_TOTALS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def merge_word_batch(totals: VersionedTable, lines: DataFrame) -> int:
    """Merge the word counts of the batch's files not merged before; returns files merged.

    ``lines`` are corpus rows (file_name, line_no, line).  Lines count once per
    (file_name, line_no); empty tokens are left out.
    """
    files = lines.select(F.col("file_name").alias("item")).distinct()
    new_files = files.join(totals.merged_items(), "item", "left_anti").checkpoint(eager=True)
    n_new = new_files.count()
    if n_new == 0:
        return 0
    fresh = lines.join(new_files.withColumnRenamed("item", "file_name"), "file_name", "left_semi")
    batch_counts = cp.word_count(cp.corpus_lines(fresh, distinct=True), keep_empty=False)
    merged = (
        totals.current(WORD_TOTALS).unionByName(batch_counts)
        .groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    totals.commit(merged, new_files)
    return n_new


def upsert_login_totals(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Merge the access log's login days, in date order, into per-user totals at ``path``.

    Days already in the ledger are skipped, so the run can be repeated or
    resumed after a stop; returns the final totals.
    """
    from logtally.sources.tables import read_table

    records = al.access_records(read_table(spark, tables_dir, "access_lines"),
                                ("user_name", "action", "event_time"))
    daily = daily_login_table(records, f"{path.rstrip('/')}/daily-{uuid.uuid4().hex[:8]}")
    totals = VersionedTable(spark, f"{path.rstrip('/')}/totals")
    done = {r.item for r in totals.merged_items().collect()}  # one row per merged day
    days = [r.event_day for r in daily.select("event_day").distinct().orderBy("event_day").collect()]
    for day in days:
        if day.isoformat() not in done:
            upsert_login_day(totals, daily, day, check=False)
    return totals.current(TOTALS)
