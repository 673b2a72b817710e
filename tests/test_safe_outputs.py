"""Jobs never overwrite what they read, stream batches are stored once, reports read their rows once."""

import os

import pytest

from logtally.operators import ordering as od
from logtally.plans import jobs

JOBS = {
    "word_count": (jobs.word_count_job, "a b\na"),
    "distinct_users": (jobs.distinct_users_job, "ann login\nbob view"),
    "login_counts": (jobs.login_counts_job, "ann login\nbob view"),
    "login_leaderboard": (jobs.login_leaderboard_job, "ann login\nbob view"),
    "sort_login_counts_asc": (jobs.sort_login_counts_asc_job, "ann 3\nbob 1"),
    "secondary_sort_report": (jobs.secondary_sort_report_job, "k\t3\nk\t1"),
}


def _text(folder):
    return {n: open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n.endswith(".txt")}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_refuses_its_own_input(spark, scratch, name):
    job, text = JOBS[name]
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/part.txt", "w") as f:
        f.write(text + "\n")
    lines = spark.read.text(f"{scratch}/in").withColumnRenamed("value", "line")
    for output in (f"{scratch}/in", scratch, f"{scratch}/in/below"):
        with pytest.raises(ValueError, match="refusing"):
            job(lines, output)
    assert _text(f"{scratch}/in") == {"part.txt": text + "\n"}


def test_total_sort_refuses_its_own_input(spark, scratch):
    spark.createDataFrame([(1, "ann")], "cnt int, user_name string").write.parquet(f"{scratch}/pairs")
    with pytest.raises(ValueError, match="refusing"):
        jobs.total_sort_desc_job(spark.read.parquet(f"{scratch}/pairs"), f"{scratch}/pairs")
    assert spark.read.parquet(f"{scratch}/pairs").count() == 1


def test_grouped_report_reads_and_moves_its_rows_once(spark, scratch):
    spark.createDataFrame([("b", 2), ("a", 10), ("a", 9), ("b", 2), ("", -1)], "k string, v long").write.parquet(f"{scratch}/kv")
    report = od.grouped_report(spark.read.parquet(f"{scratch}/kv"), num_files=2)
    plan = report._jdf.queryExecution().optimizedPlan().toString() + report._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    lines = [r["line"] for r in report.collect()]
    assert lines == ["\t-1", od.TRAILER, "a\t9", "a\t10", od.TRAILER, "b\t2", "b\t2", od.TRAILER]
