"""Address histories and report revisions, loaded in batches, against SQL over the whole log."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from logtally.plans import histories as h
from logtally.sources.tables import read_table
from test_reports_sql import rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return folder


def test_address_history_is_right_however_late_records_come(spark, tables, scratch):
    lines = read_table(spark, tables, "access_lines")
    batch_of = F.pmod(F.xxhash64("line_id"), F.lit(3))
    for batch_id in (0, 1, 2, 1):
        h.load_addresses(lines.where(batch_of == batch_id), scratch, batch_id)
    got = h.address_history(spark, scratch)
    want = duck(tables).execute(h.USER_ADDRESS_HISTORY_JOB_SQL)
    assert got.columns == [c[0] for c in want.description]
    assert rows_of(got.collect()) == rows_of(want.fetchall())


def test_a_half_written_load_is_written_anew(spark, tables, scratch):
    lines = read_table(spark, tables, "access_lines")
    h.load_addresses(lines, scratch, 0)
    first = rows_of(h.address_history(spark, scratch).collect())
    os.remove(f"{scratch}/runs/batch_id=0/_SUCCESS")
    h.load_addresses(lines, scratch, 0)
    assert rows_of(h.address_history(spark, scratch).collect()) == first


def test_report_revisions_match_sql_and_stay(spark, tables, scratch):
    got = h.daily_report_revisions_job(spark, tables, scratch)
    want = duck(tables).execute(h.DAILY_REPORT_REVISIONS_JOB_SQL)
    assert got.columns == [c[0] for c in want.description]
    rows = rows_of(got.collect())
    assert rows == rows_of(want.fetchall())
    files = sorted(got.inputFiles())
    again = h.daily_report_revisions_job(spark, tables, scratch)
    assert sorted(again.inputFiles()) == files and rows_of(again.collect()) == rows


def test_a_revision_reads_one_row_for_each_day_of_arrival(spark, tables, scratch, monkeypatch):
    read = []
    revise = h.revise_daily_report
    monkeypatch.setattr(h, "revise_daily_report", lambda arrivals, *rest: (read.append(arrivals), revise(arrivals, *rest)))
    h.daily_report_revisions_job(spark, tables, scratch)
    assert read[0].count() == read[0].select("report_day", "event_day").distinct().count()
