"""Activity clusters: features equal a direct computation; clear groups are separated."""

import datetime
from collections import defaultdict

from logtally.operators import clustering as cl
from logtally.plans import analytics as an
from logtally.plans import reports as r


def test_features_match_direct_computation(spark, sf001):
    recs = r.parse_access_log(spark, sf001)
    got = {x.user_name: x for x in cl.user_features(recs).collect()}
    by_user = defaultdict(list)
    for x in recs.collect():
        by_user[x.user_name].append(x)
    assert set(got) == set(by_user)
    for user, rows in by_user.items():
        f = got[user]
        assert f.records == len(rows)
        assert abs(f.login_share - sum(x.action == "login" for x in rows) / len(rows)) < 1e-9
        assert f.actions == len({x.action for x in rows})


def test_every_user_gets_one_cluster(spark, sf001):
    rows = an.user_activity_clusters(spark, sf001).collect()
    users = [x.user_name for x in rows]
    assert len(users) == len(set(users))
    assert {x.cluster for x in rows} <= set(range(4))


def test_probes_and_people_fall_apart(spark):
    # Made-up records: probes log in every hour around the clock; people do a few
    # mixed actions in the afternoon.
    base = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    rows, line_id = [], 0
    for p in range(5):
        for h in range(24 * 3):
            rows.append((line_id, f"probe{p}", "login", f"10.0.0.{p}", base + datetime.timedelta(hours=h)))
            line_id += 1
    for u in range(20):
        for i, action in enumerate(["view_user", "new_post", "comment", "search"]):
            when = base + datetime.timedelta(days=u % 3, hours=14, minutes=7 * i)
            rows.append((line_id, f"person{u}", action, f"192.0.2.{u}", when))
            line_id += 1
    df = spark.createDataFrame(rows, "line_id long, user_name string, action string, ip string, event_time timestamp")
    got = {x.user_name: x.cluster for x in cl.activity_clusters(df, k=2).collect()}
    probes = {got[f"probe{p}"] for p in range(5)}
    people = {got[f"person{u}"] for u in range(20)}
    assert len(probes) == 1 and len(people) == 1 and probes != people
