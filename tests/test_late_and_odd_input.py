"""Late files, odd characters, reruns and plain text folders, on input made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtally.functions.timeparse import event_time
from logtally.operators.activity import user_sessions
from logtally.plans import jobs
from logtally.plans.merges import VersionedTable
from logtally.sources.seqfile import scan_sequence_file
from logtally.sources.textfiles import scan_text_lines, sink_delimited_text


def test_epoch_seconds_of_any_length(spark):
    rows = spark.createDataFrame([("0001790000000",), ("1790000000",), ("9" * 15,), ("9" * 25,)], "t string")
    found = [r[0] for r in rows.select(F.unix_seconds(event_time("t", F.lit(None).cast("string")))).collect()]
    assert found == [1790000000, 1790000000, None, None]


@pytest.mark.parametrize("name", ["with space", "100%", "café"])
def test_a_job_does_not_overwrite_its_own_input(spark, scratch, name):
    path = f"{scratch}/{name}"
    spark.createDataFrame([("a b",)], "line string").write.text(path)
    with pytest.raises(ValueError):
        sink_delimited_text(scan_text_lines(spark, path), path, ["line"])
    assert scan_text_lines(spark, path).count() == 1


def test_odd_characters_come_back_from_the_text_jobs(spark, scratch):
    odd = ["a b", "c ", "d\u0085e", "﻿bo"]
    lines = spark.createDataFrame([(f"{w} login",) for w in odd], "line string")
    counts = {r.word: r.cnt for r in jobs.word_count_job(lines, f"{scratch}/words").collect()}
    assert counts == {**dict.fromkeys(odd, 1), "login": 4}
    assert sorted(r.user_name for r in jobs.distinct_users_job(lines, f"{scratch}/users").collect()) == sorted(odd)


def test_stored_counts_are_replaced_and_sorted(spark, scratch):
    path = f"{scratch}/pairs"
    for users in (["ann", "bo"], ["cy", "cy", "di"]):
        lines = spark.createDataFrame([(f"{u}\tlogin",) for u in users], "line string")
        jobs.login_counts_job(lines, path).collect()
    found = jobs.sort_login_counts_asc_job(scan_sequence_file(spark, path), f"{scratch}/sorted").orderBy("pos")
    assert [(r.user_name, r.cnt) for r in found.collect()] == [("di", 1), ("cy", 2)]
    bad = spark.createDataFrame([("ed\tlogin",), ("one_field",)], "line string")
    with pytest.raises(Exception, match="field"):
        jobs.login_counts_job(bad, path)
    assert scan_sequence_file(spark, path).count() == 2


def test_text_folders_work_in_skip_mode(spark, scratch):
    spark.createDataFrame([("k\t2",), ("no tab",), ("k\t1",)], "line string").write.text(f"{scratch}/kv")
    report = jobs.secondary_sort_report_job(scan_text_lines(spark, f"{scratch}/kv"), f"{scratch}/report", "skip", f"{scratch}/bad")
    assert [r.line for r in report.orderBy("pos").collect()][:2] == ["k\t1", "k\t2"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["no tab"]
    counts = jobs.sort_login_counts_asc_job(scan_text_lines(spark, f"{scratch}/kv"), f"{scratch}/asc", "skip", f"{scratch}/bad2")
    assert counts.count() == 2


def test_one_merge_adds_one_ledger_file(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/totals")
    items = spark.range(50).select(F.col("id").cast("string").alias("item")).repartition(8)
    table.commit(spark.createDataFrame([("w", 1)], "word string, cnt long"), items)
    assert len([f for f in os.listdir(f"{scratch}/totals/ledger") if f.endswith(".parquet")]) == 1
    assert table.merged_items().count() == 50


def test_many_records_in_one_second_are_one_session(spark):
    rows = spark.range(5000).select(
        F.lit("ann").alias("user_name"), F.when(F.col("id") % 2 == 0, "login").otherwise("search").alias("action"),
        F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id") % 2).alias("event_time"))
    assert [(r.records, r.actions) for r in user_sessions(rows).collect()] == [(5000, 2)]
