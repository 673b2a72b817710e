"""Login day streaks on hand-built records."""

import datetime

from logtally.operators.activity import login_day_streaks


def test_longest_run_ties_go_to_the_earliest(spark):
    # Made-up records: al logs in on days 1-2 and 5-6 (two runs of two), plus a view on day 3;
    # bo logs in twice on day 4 and on days 7-9.
    day = lambda d, h=12: datetime.datetime(2026, 10, d, h, tzinfo=datetime.timezone.utc)
    rows = [("al", "login", day(1)), ("al", "login", day(2)), ("al", "view", day(3)),
            ("al", "login", day(5)), ("al", "login", day(6)),
            ("bo", "login", day(4, 1)), ("bo", "login", day(4, 23)),
            ("bo", "login", day(7)), ("bo", "login", day(8)), ("bo", "login", day(9))]
    df = spark.createDataFrame(rows, "user_name string, action string, event_time timestamp")
    got = {r.user_name: (r.longest_streak, r.streak_start.day, r.streak_end.day, r.login_days)
           for r in login_day_streaks(df).collect()}
    assert got == {"al": (2, 1, 2, 4), "bo": (3, 7, 9, 4)}
