"""Incremental tables: replays add nothing and a stopped run resumes without loss or double counting."""

from pyspark.sql import functions as F

from logtally.operators import access_log as al
from logtally.operators import corpus as cp
from logtally.plans import merges as mg
from logtally.plans import reports as r
from logtally.sources.tables import ACCESS_LINES, read_table


def rows(df):
    return sorted(tuple(x) for x in df.collect())


def test_ingest_resumes_after_a_partial_load(spark, sf001, scratch):
    lines = read_table(spark, sf001, "access_lines")
    table = scratch + "/access"
    # A stop in the middle of a load leaves only part of the batch in the table.
    mg.ingest_access_records(lines.filter(F.col("line_id") % 3 == 0), table)
    mg.ingest_access_records(lines, table)
    mg.ingest_access_records(lines, table)
    got = spark.read.parquet(table).select("line_id", "user_name", "action", "ip", "event_time", "arrived_at")
    want = r.parse_access_log(spark, sf001)
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert rows(got) == rows(want)


def test_word_totals_resume_after_state_written_but_not_recorded(spark, sf001, scratch):
    lines = read_table(spark, sf001, "text_lines")
    totals = mg.VersionedTable(spark, scratch + "/words")
    batch = F.pmod(F.xxhash64("file_name"), F.lit(2))
    mg.merge_word_batch(totals, lines.filter(batch == 0))
    # Simulate a stop after the next state was written but before the ledger recorded it.
    orphan = totals.current(mg.WORD_TOTALS).withColumn("cnt", F.col("cnt") * 100)
    orphan.write.parquet(scratch + "/words/state-000002-orphan")
    resumed = mg.VersionedTable(spark, scratch + "/words")
    mg.merge_word_batch(resumed, lines.filter(batch == 1))
    mg.merge_word_batch(resumed, lines)
    want = cp.word_count(cp.corpus_lines(lines, distinct=True), keep_empty=False)
    assert rows(resumed.current(mg.WORD_TOTALS)) == rows(want)


def test_login_totals_resume_from_last_merged_day(spark, sf001, scratch):
    path = scratch + "/totals"
    records = al.access_records(read_table(spark, sf001, "access_lines"),
                                  ("user_name", "action", "event_time"))
    daily = mg.daily_login_table(records, scratch + "/daily")
    totals = mg.VersionedTable(spark, path + "/totals")
    days = [x.event_day for x in daily.select("event_day").distinct().orderBy("event_day").collect()]
    for day in days[:5]:
        mg.upsert_login_day(totals, daily, day)
    # A new run picks up after the fifth day; the first five are skipped as merged.
    final = mg.upsert_login_totals(spark, sf001, path)
    want = r.upsert_login_totals(spark, sf001)
    assert rows(final) == rows(want)
    assert mg.VersionedTable(spark, path + "/totals").head()[0] == len(days)


def test_ingest_starts_from_an_empty_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "access_lines")
    table, bad = scratch + "/access", scratch + "/bad"
    mg.ingest_access_records(lines.limit(0), table, bad)
    mg.ingest_access_records(lines, table, bad)
    got = mg.read_records_table(spark, table).select(
        "line_id", "user_name", "action", "ip", "event_time", "arrived_at")
    assert rows(got) == rows(r.parse_access_log(spark, sf001))
    assert spark.read.parquet(bad).count() == r.access_log_quarantine(spark, sf001).count()


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up log: three records, one of them twice, and a line without an action.
    rows = [(n, "f", 0, line, None) for n, line in ((1, "al login 1.1.1.1"), (2, "bo login"), (3, "cy logout"), (3, "cy logout"), (4, "al"))]
    lines = spark.createDataFrame(rows, ACCESS_LINES).mapInArrow(counted, ACCESS_LINES)
    mg.ingest_access_records(lines, scratch + "/once", scratch + "/once_bad")
    assert read.value == 5
    assert sorted(r.line_id for r in mg.read_records_table(spark, scratch + "/once").collect()) == [1, 2, 3]
    assert [tuple(r) for r in spark.read.parquet(scratch + "/once_bad").collect()] == [(4, "al", "one_field")]
