"""Stolen accounts, busy networks, misspelled words and erased users, over rows made up for the tests."""

import collections
import ipaddress
import os
import random

import pytest
from pyspark.sql import functions as F

from logtally.operators import accounts as ac
from logtally.operators import networks as nt
from logtally.operators import spelling as sp
from logtally.plans import audits as a
from logtally.sources.tables import read_table


def test_stolen_account_signs_match_a_direct_search(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("uvw"), rng.choice(["login", "view", "password_reset"]),
             rng.choice([None, *"abcdefghijklmnop"]), rng.randrange(0, 400000, 1800)) for i in range(150)]
    records = spark.createDataFrame(rows, "line_id long, user_name string, action string, ip string, t long")
    found = ac.stolen_account_signs(records.withColumn("event_time", F.timestamp_seconds("t")))
    got = {(r["reset_line_id"], r["login_line_id"], r["login_ip"]) for r in found.collect()}
    want = set()
    for i, user, action, _, t in rows:
        known = {ip for j, u, _, ip, s in rows if u == user and ip and (s, j) < (t, i)}
        later = sorted((s, j, ip) for j, u, act, ip, s in rows
                       if u == user and act == "login" and ip and ip not in known and (t, i) < (s, j) and s <= t + 86400)
        if action == "password_reset" and known and later:
            want.add((i, later[0][1], later[0][2]))
    assert got == want and want


def test_busy_networks_match_a_direct_count(spark):
    rng = random.Random(8)
    odd = [None, "", "10.0.0.01", "1.2.3", "fe80::1%eth0", "2001:DB8:0::1", "2001:db8::1", "::ffff:1.2.3.4", "٣.1.1.1"]
    ips = odd * 3 + [f"10.{rng.randrange(2)}.{rng.randrange(3)}.{rng.randrange(60)}" for _ in range(300)]
    ips += [f"2001:db8:{rng.randrange(3):x}:{rng.randrange(9):x}::{rng.randrange(40):x}" for _ in range(200)]
    got = nt.busy_networks(spark.createDataFrame([(ip,) for ip in ips], "ip string"), share=40).collect()
    valid = []
    for ip in ips:
        try:
            valid += [ipaddress.ip_address(ip)] if ip and "%" not in ip else []
        except ValueError:
            pass
    want, left = {}, list(valid)
    for level in ((32, 128), (24, 64), (16, 48), (8, 32)):
        of = lambda ip: ipaddress.ip_network((ip, level[ip.version == 6]), strict=False)
        own, every = collections.Counter(map(of, left)), collections.Counter(map(of, valid))
        busy = {net for net, n in own.items() if n * 40 >= len(valid)}
        want |= {net: (every[net], own[net]) for net in busy}
        left = [ip for ip in left if of(ip) not in busy]
    assert {ipaddress.ip_network(r["network"]): (r["records"], r["own_records"]) for r in got} == want
    assert len(got) == len(want) > 3
    mapped = nt.busy_networks(spark.createDataFrame([("::ffff:1.2.3.4",), ("1:0:0:2::",)], "ip string")).collect()
    assert {"::ffff:102:304/128", "1:0:0:2::/128"} <= {r["network"] for r in mapped}
    assert nt.busy_networks(spark.createDataFrame([], "ip string")).collect() == []


def _one_slip(a, b):
    drops = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    if len(a) != len(b):
        return a in drops(b) or b in drops(a)
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def test_misspelled_words_match_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(3, 7))): rng.choice([1, 2, 9, 10, 20, 100, 200]) for _ in range(250)}
    words |= {"ab1a": 1, "😀aab": 1, "😀aaa": 10}
    got = sp.misspelled_words(spark.createDataFrame(list(words.items()), "word string, cnt long")).collect()
    usable = {w: n for w, n in words.items() if len(w) >= 4 and "1" not in w}
    want = set()
    for word, n in usable.items():
        better = sorted((-m, other.encode(), other) for other, m in usable.items() if m >= 10 * n and _one_slip(word, other))
        want |= {(word, n, better[0][2], -better[0][0])} if better else set()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_erased_users_leave_no_rows_and_others_stay(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    counts = read_table(spark, folder, "count_records").where("user_name is not null")
    names = [r[0] for r in counts.select("user_name").distinct().orderBy("user_name").limit(3).collect()]
    receipt = a.user_erasure_job(spark, folder, names, scratch).collect()
    assert {r["table_name"] for r in receipt} >= {"count_records"}
    for name in ("access_lines", "count_lines", "count_records"):
        before, after = (read_table(spark, d, name).collect() for d in (folder, scratch))
        fields = lambda r: {r["user_name"]} if name == "count_records" else set((r["line"] or "").replace("\t", " ").split(" "))
        stay = [r for r in before if not fields(r) & set(names)]
        assert sorted(map(repr, after)) == sorted(map(repr, stay))
        assert sum(r["removed"] for r in receipt if r["table_name"] == name) == len(before) - len(stay)
    assert a.user_erasure_job(spark, scratch, names).collect() == []
    with pytest.raises(ValueError):
        a.user_erasure_job(spark, folder, names, folder)
