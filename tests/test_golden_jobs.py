"""Small hand-built inputs for the six batch jobs, in both malformed-row modes.

The lines below are made up for the tests.
"""

import pytest

from logtally.operators import access_log as al
from logtally.operators import counts as ct
from logtally.operators import kv
from logtally.operators import ordering as od
from logtally.operators.corpus import word_count
from logtally.plans import jobs


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def test_word_count(spark):
    df = lines_df(spark, ["to be  or", " to\tBe, ", "", "   ", "to be"])
    got = {(r.word, r.cnt) for r in word_count(df).collect()}
    assert got == {("", 3), ("Be,", 1), ("be", 1), ("or", 1), ("to", 2), ("to be", 1)}


def test_distinct_users(spark):
    df = lines_df(spark, ["bo login x", "al\tview", "bo logout", "Al login", "cy", "", " login"])
    got = {r.user_name for r in ct.distinct_users(al.user_names(df)).collect()}
    assert got == {"", "Al", "al", "bo", "cy"}


@pytest.mark.parametrize("bad", [" ", "\t"])
def test_distinct_users_malformed(spark, bad):
    df = lines_df(spark, ["bo login", bad])
    with pytest.raises(Exception, match="no user"):
        al.user_names(df, on_malformed="fail").collect()
    assert {r.user_name for r in al.user_names(df, on_malformed="skip").collect()} == {"bo"}


def test_action_counts(spark):
    df = lines_df(spark, ["bo login x", "al\tlogin", "bo login", "cy view", "cy Login", "di  login", " login"])
    got = {(r.cnt, r.user_name) for r in ct.action_counts(al.project_fields(df)).collect()}
    assert got == {(1, ""), (1, "al"), (2, "bo")}


@pytest.mark.parametrize("bad", ["", "al", "al "])
def test_action_counts_malformed(spark, bad):
    df = lines_df(spark, ["bo login", bad])
    with pytest.raises(Exception, match="fewer than two fields"):
        ct.action_counts(al.project_fields(df, on_malformed="fail")).collect()
    got = ct.action_counts(al.project_fields(df, on_malformed="skip")).collect()
    assert [(r.user_name, r.cnt) for r in got] == [("bo", 1)]


def count_lines_df(spark, lines):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)],
                                 "src_file string, byte_offset long, line string")


def ordered(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("pos").collect()]


def test_sort_counts_asc(spark):
    df = count_lines_df(spark, ["bo 10", "cy\t9", "al 9", "di -1", "bo +2", "ed 007 extra"])
    ranked = od.attach_positions(od.sort_counts_asc(kv.parse_counts(df)))
    assert ordered(ranked, ["user_name", "cnt"]) == [
        ("di", -1), ("bo", 2), ("ed", 7), ("al", 9), ("cy", 9), ("bo", 10)]


@pytest.mark.parametrize("bad", ["al", "al x", "al 1.0", "al  1"])
def test_parse_counts_malformed(spark, bad):
    df = count_lines_df(spark, ["bo 1", bad])
    with pytest.raises(Exception, match="malformed"):
        kv.parse_counts(df, on_malformed="fail").collect()
    assert kv.parse_counts(df, on_malformed="skip").count() == 1
    assert kv.count_lines_quarantine(df).count() == 1


def test_sort_counts_desc(spark):
    df = spark.createDataFrame([(9, "cy"), (10, "bo"), (1, "di"), (9, "al"), (1, "di")],
                               "cnt int, user_name string")
    ranked = od.attach_positions(od.sort_counts_desc(df))
    assert ordered(ranked, ["user_name", "cnt"]) == [
        ("bo", 10), ("al", 9), ("cy", 9), ("di", 1), ("di", 1)]


def kv_df(spark, lines):
    return spark.createDataFrame([("kv", i, s) for i, s in enumerate(lines)],
                                 "src_file string, byte_offset long, line string")


def test_grouped_report(spark):
    df = kv_df(spark, ["b\t10", "a\t3", "b\t2", "a\t-1", "a\t3", "B\t7", "c d\t0"])
    report = od.attach_positions(od.grouped_report(kv.kv_values(df, "fail")))
    t = od.TRAILER
    assert ordered(report, ["line"]) == [(x,) for x in [
        "B\t7", t, "a\t-1", "a\t3", "a\t3", t, "b\t2", "b\t10", t, "c d\t0", t]]


@pytest.mark.parametrize("bad", ["", "a 1", "a\t", "a\t 1", "a\t1\t2"])
def test_kv_malformed(spark, bad):
    df = kv_df(spark, ["a\t1", bad])
    with pytest.raises(Exception, match="malformed"):
        kv.kv_values(df, on_malformed="fail").collect()
    assert kv.kv_values(df, on_malformed="skip").count() == 1
    assert kv.kv_quarantine(df).count() == 1


def test_secondary_sort_full_range(spark):
    df = kv_df(spark, ["a\t2147483647", "a\t-2147483648", "a\t0", "a\t2147483648"])
    out = od.attach_positions(od.secondary_sort(kv.kv_values(df, "fail")))
    assert [r.v for r in out.orderBy("pos").collect()] == [-2147483648, 0, 2147483647, 2147483648]


def test_leaderboard_job_writes_rank_order(spark, scratch):
    df = lines_df(spark, ["b login", "a login", "b login", "c view", "c login", "a login", "b login"])
    out = scratch + "/board"
    res = jobs.login_leaderboard_job(df, out, on_malformed="skip")
    assert ordered(res, ["user_name", "cnt"]) == [("b", 3), ("a", 2), ("c", 1)]
    files = sorted(p for p in __import__("os").listdir(out) if p.startswith("part-"))
    text = "".join(open(f"{out}/{f}").read() for f in files)
    assert text == "b\t3\na\t2\nc\t1\n"
