"""Estimates within their bounds against exact counts, and the laws of sharded sort output."""

from collections import Counter, defaultdict

import pytest

from logtally.operators import access_log as al
from logtally.operators import graph as gr
from logtally.operators import sketches as sk
from logtally.plans import analytics as an
from logtally.plans import reports as r
from logtally.sources.tables import read_table




def exact_login_counts(spark, d):
    proj = al.project_fields(read_table(spark, d, "access_lines"), on_malformed="skip", keep=())
    return {r.user_name: r.cnt for r in proj.filter("action = 'login'").groupBy("user_name").count()
            .withColumnRenamed("count", "cnt").collect()}


def test_approx_distinct_users(spark, sf001):
    est = an.approx_distinct_users(spark, sf001).first().users_est
    exact = r.parse_access_log(spark, sf001).select("user_name").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_daily_distinct_users(spark, sf001):
    est = {row.event_day: row.users_est for row in an.approx_daily_distinct_users(spark, sf001).collect()}
    exact = {row.event_day: row.users for row in r.distinct_users_per_day(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_distinct_words(spark, sf001):
    est = an.approx_distinct_words(spark, sf001).first().words_est
    exact = r.word_count_job(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, sf001):
    exact = exact_login_counts(spark, sf001)
    n = sum(exact.values())
    got = {row.user_name: row.cnt_est for row in an.approx_top_login_users(spark, sf001).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= 0.005 * n
        assert abs(est - exact[user]) <= 0.005 * n
    assert "ops_probe" in got


def test_heavy_hitters_small_capacity(spark):
    # Many distinct items force the summaries to evict; the hot item must survive.
    rows = [("hot",)] * 300 + [(f"u{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "item string").repartition(3)
    got = {row.item: row.cnt_est for row in sk.heavy_hitters(df, "item", 0.2, capacity=20).collect()}
    assert set(got) == {"hot"}
    assert 300 - 1000 / 21 <= got["hot"] <= 300


def test_quantiles_rank_bound(spark, sf001):
    counts = sorted(exact_login_counts(spark, sf001).values())
    n = len(counts)
    got = {row.p: row.cnt for row in an.approx_login_count_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, v in got.items():
        lo = counts.index(v) + 1
        hi = n - counts[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_sampled_boundaries_band(spark, sf001):
    cnts = [row.cnt for row in read_table(spark, sf001, "count_records").collect()]
    n = len(cnts)
    rows = an.sampled_range_boundaries(spark, sf001).collect()
    assert [row.idx for row in rows] == [1]
    b = rows[0].boundary
    assert b in set(cnts)
    assert sum(c > b for c in cnts) <= 0.6 * n
    assert sum(c >= b for c in cnts) >= 0.4 * n


def test_range_sorted_shards_laws(spark, sf001):
    rows = r.range_sorted_shards(spark, sf001).collect()
    by_pos = sorted(rows, key=lambda x: x.pos)
    assert [x.pos for x in by_pos] == list(range(1, len(rows) + 1))
    keys = [(-x.cnt, x.user_name.encode()) for x in by_pos]
    assert keys == sorted(keys)
    shards = [x.shard for x in by_pos]
    assert shards == sorted(shards) and set(shards) <= {0, 1}
    per_cnt = defaultdict(set)
    for x in rows:
        per_cnt[x.cnt].add(x.shard)
    assert all(len(s) == 1 for s in per_cnt.values())


def test_total_sort_desc_job(spark, sf001):
    rows = sorted(r.total_sort_desc_job(spark, sf001).collect(), key=lambda x: x.pos)
    src = sorted((x.cnt, x.user_name) for x in read_table(spark, sf001, "count_records").collect())
    assert sorted((x.cnt, x.user_name) for x in rows) == src
    keys = [(-x.cnt, x.user_name.encode()) for x in rows]
    assert keys == sorted(keys)
    assert [x.shard for x in rows] == sorted(x.shard for x in rows)


def test_key_sorted_shards_laws(spark, sf001):
    rows = r.key_sorted_shards(spark, sf001, num_shards=4).collect()
    shard_of = defaultdict(set)
    ranks = defaultdict(list)
    for x in rows:
        shard_of[x.k].add(x.shard)
        ranks[x.k].append((x.rank_in_key, x.v))
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(0 <= next(iter(s)) < 4 for s in shard_of.values())
    for k, rv in ranks.items():
        rv.sort()
        assert [a for a, _ in rv] == list(range(1, len(rv) + 1))
        assert [b for _, b in rv] == sorted(b for _, b in rv)


@pytest.mark.parametrize("at_once", [2, 1 << 20])
def test_long_chains_are_connected_in_few_rounds(spark, monkeypatch, at_once):
    monkeypatch.setattr(gr, "LINKS_AT_ONCE", at_once)
    written, rounds = gr._first_connected, []
    monkeypatch.setattr(gr, "_first_connected", lambda links, order: rounds.append(order) or written(links, order))
    # Made-up users: a chain of 600 in which each shares an address with the next, and two loners.
    pairs = [(f"u{i:03}", f"{i + k}") for i in range(600) for k in (0, 1)] + [("x", "x"), ("y", None), ("z", None)]
    pairs = spark.createDataFrame(pairs, "node string, attr string")
    got = {row.node: row.component for row in gr.connected_components(pairs).collect()}
    assert got == {f"u{i:03}": "u000" for i in range(600)} | {"x": "x", "y": "y", "z": "z"}
    assert at_once == 2 or len(rounds) <= 2


def test_connected_components_brute_force(spark):
    # Made-up (user, ip) pairs: two linked groups, a chain and a loner.
    pairs = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "3"),
             ("f", "4"), ("g", "5"), ("h", "5"), ("g", "6"), ("i", "6"), ("i", "7"), ("j", "7")]
    df = spark.createDataFrame(pairs, "node string, attr string")
    got = {row.node: row.component for row in gr.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_attr = defaultdict(list)
    for u, a in pairs:
        by_attr[a].append(u)
    for us in by_attr.values():
        for u in us[1:]:
            ra, rb = find(us[0]), find(u)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {u: find(u) for u, _ in pairs}
    groups = defaultdict(list)
    for u, root in want.items():
        groups[root].append(u)
    want = {u: min(members) for members in groups.values() for u in members}
    assert got == want


def test_shared_ip_groups_sizes(spark, sf001):
    rows = an.shared_ip_user_groups(spark, sf001).collect()
    size = Counter(x.group_id for x in rows)
    for x in rows:
        assert x.group_size == size[x.group_id]
        assert x.group_id.encode() <= x.user_name.encode()


def test_shared_ip_groups_equal_union_find(spark, sf001):
    recs = r.parse_access_log(spark, sf001).filter("ip is not null").select("user_name", "ip").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root
    first_user_of_ip = {}
    for row in recs:
        find(row.user_name)
        other = first_user_of_ip.setdefault(row.ip, row.user_name)
        a, b = find(row.user_name), find(other)
        if a != b:
            lo, hi = sorted([a, b], key=lambda s: s.encode())
            parent[hi] = lo
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    want = {}
    for group in members.values():
        gid = min(group, key=lambda s: s.encode())
        for u in group:
            want[u] = (gid, len(group))
    got = {x.user_name: (x.group_id, x.group_size) for x in an.shared_ip_user_groups(spark, sf001).collect()}
    assert got == want
