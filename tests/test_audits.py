"""Checks of the collected data, against SQL over the tables and plain Python over rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import duck
from logtally.operators import audits as au
from logtally.operators import corpus as cp
from logtally.operators import privacy as pr
from logtally.plans import audits as a
from test_reports_sql import rows_of

CASES = {
    "login_bursts_by_ip": (a.login_bursts_by_ip, a.LOGIN_BURSTS_BY_IP_SQL),
    "input_gap_audit_job": (a.input_gap_audit_job, a.INPUT_GAP_AUDIT_JOB_SQL),
    "hourly_traffic_check": (a.hourly_traffic_check, a.HOURLY_TRAFFIC_CHECK_SQL),
    "stored_count_reconciliation_job": (a.stored_count_reconciliation_job, a.STORED_COUNT_RECONCILIATION_JOB_SQL),
    "lookalike_user_names": (a.lookalike_user_names, a.LOOKALIKE_USER_NAMES_SQL),
    "stolen_account_signs_job": (a.stolen_account_signs_job, a.STOLEN_ACCOUNT_SIGNS_JOB_SQL),
    "key_value_medians": (a.key_value_medians, a.KEY_VALUE_MEDIANS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    report, sql = CASES[name]
    rows, want = report(spark, folder), duck(folder).execute(sql)
    assert rows.columns == [c[0] for c in want.description]
    text = lambda rows: [tuple(str(v) if name == "key_value_medians" else v for v in row) for row in rows]
    assert rows_of(text(rows.collect())) == rows_of(text(want.fetchall()))


def test_missing_bytes_match_a_byte_by_byte_count(spark):
    rng, rows = random.Random(2), []
    for name in "abcdef":
        at = rng.choice([0, 7])
        for _ in range(60):
            line = "é" * rng.choice([0, 1, 3, 90])
            rows.append((name, at, line))
            at += rng.choice([2 * len(line) + 1, 2 * len(line) + 1, 2 * len(line) + 9, 3])
    rows += rows[:20] + [(None, 3, "x"), ("a", None, "x"), ("a", -4, "x")]
    lines = spark.createDataFrame(rows, "src_file string, byte_offset long, line string")
    blocks = au.byte_blocks(lines, "src_file", block_bytes=64).checkpoint()
    found = au.gaps_by_file(blocks, au.missing_ranges(blocks, "src_file"), "src_file").collect()
    assert len(found) == 6
    for r in found:
        filled = {b for f, at, line in rows if f == r["src_file"] and at is not None and at >= 0
                  for b in range(at, at + len(line.encode()) + 1)}
        missing = [b for b in range(max(filled) + 1) if b not in filled]
        ranges = sum(b - 1 not in missing for b in missing)
        assert tuple(r)[1:] == (max(filled) + 1, len(missing), ranges, min(missing, default=None))


def test_bursts_match_a_direct_count(spark):
    rng = random.Random(9)
    rows = [(i, f"u{rng.randrange(9)}", "login", rng.choice(["x", "y"]), rng.randrange(4000)) for i in range(300)]
    rows += [(i, f"v{i % 3}", "login", "z", t) for i, t in enumerate([0, 600, 1201, 599, 1200])]
    records = spark.createDataFrame(rows, "line_id long, user_name string, action string, ip string, t long")
    records = records.withColumn("event_time", F.timestamp_seconds("t")).drop("t")
    got = {r["ip"]: (r["logins"], r["peak_users"], r["at"]) for r in
           pr.login_bursts_by_ip(records).withColumn("at", F.unix_seconds("peak_start")).collect()}
    for ip in "xyz":
        mine = [(t, user) for _, user, _, i, t in rows if i == ip]
        users = {t: len({u for s, u in mine if t <= s <= t + 600}) for t, _ in mine}
        peak = max(users.values())
        assert got[ip] == (len(mine), peak, min(t for t in users if users[t] == peak))


def test_medians_are_exact_for_large_values_and_a_hot_key(spark):
    rng = random.Random(1)
    values = {"big": [2**63 - 1, 2**63 - 2], "low": [-(2**63)], "": [1, 2, 4], "hot": [rng.randrange(-50, 900) for _ in range(3001)] + [5] * 999}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    got = {r["k"]: (r["n"], str(r["median"])) for r in au.medians_by_key(rows).collect()}
    for k, vs in values.items():
        doubled = sorted(vs)[(len(vs) - 1) // 2] + sorted(vs)[len(vs) // 2]
        whole, half = divmod(abs(doubled), 2)
        assert got[k] == (len(vs), f"{'-' if doubled < 0 else ''}{whole}.{5 * half}")


def test_keywords_match_a_direct_count(spark):
    lines = [("a", 1, "﻿Rare, common common"), ("a", 2, "rare Café"), ("b", 1, "common café ¿why? why"), ("c", 1, ""), ("d", 1, "Common")]
    got = cp.file_keywords(spark.createDataFrame(lines, "file_name string, line_no int, line string"), k=2).collect()
    words = collections.defaultdict(collections.Counter)
    for name, _, line in lines:
        for token in line.replace("﻿", "").split():
            words[name][re.sub(r"^[^\w]+|[^\w]+$", "", unicodedata.normalize("NFC", token).lower())] += 1
    want = []
    for name, counts in words.items():
        files = {w: sum(w in other for other in words.values()) for w in counts}
        scored = sorted((-round(n * math.log(4 / files[w]), 6), w, n, files[w]) for w, n in counts.items())
        want += [(name, i + 1, w, n, f, -s) for i, (s, w, n, f) in enumerate(scored[:2])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_pseudonyms_hide_names_and_need_a_secret(spark):
    records = spark.createDataFrame([(1, "ann", "login", None, None), (2, "ann", "view", "::1", None)],
                                    "line_id long, user_name string, action string, ip string, event_time timestamp")
    key = lambda value: hashlib.sha256(("made-up secret" + value).encode()).hexdigest()
    rows = pr.pseudonymize(records, "made-up secret").orderBy("line_id").collect()
    assert [tuple(r) for r in rows] == [(1, key("ann"), "login", None, None), (2, key("ann"), "view", key("::1"), None)]
    with pytest.raises(ValueError):
        pr.pseudonymize(records, "")
