"""Physical plans of the core reports: JVM-only expressions, no single-partition exchange."""

import pytest

from logtally.operators import access_log as al
from logtally.operators import activity as act
from logtally.operators import corpus as cp
from logtally.operators import counts as ct
from logtally.operators import ordering as od
from logtally.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def builders(spark, d):
    lines = read_table(spark, d, "access_lines", spread=False)
    corpus = cp.corpus_lines(read_table(spark, d, "text_lines", spread=False))
    recs = al.access_records(lines)
    return {
        "leaderboard": od.sort_counts_desc(ct.action_counts(al.project_fields(lines, "skip", keep=()))),
        "records": recs,
        "sessions": act.user_sessions(recs),
        "word_count": cp.word_count(corpus),
        "bigrams": cp.bigram_count(corpus),
        "inverted_index": cp.inverted_index(corpus),
        "per_day": act.distinct_users_per_day(recs),
    }


@pytest.mark.parametrize("name", ["leaderboard", "records", "sessions", "word_count", "bigrams",
                                  "inverted_index", "per_day"])
def test_plan_is_jvm_only_and_parallel(spark, sf001, name):
    p = plan(builders(spark, sf001)[name])
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "SinglePartition" not in p


def test_counts_aggregate_partially_before_shuffle(spark, sf001):
    p = plan(builders(spark, sf001)["word_count"])
    assert "partial_count" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    lines = read_table(spark, sf001, "access_lines", spread=False)
    df = ct.action_counts(al.project_fields(lines, "skip", keep=()))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in p


def test_top_values_limit_each_key_before_the_shuffle(spark, sf001):
    from logtally.operators import kv

    vals = kv.kv_values(read_table(spark, sf001, "kv_lines", spread=False), on_malformed="skip")
    p = plan(od.top_values_per_key(vals, "k", "v", 3))
    partial = p.index("WindowGroupLimit") if "Partial" in p else -1
    assert "WindowGroupLimit" in p and "Partial" in p
    assert partial >= 0
