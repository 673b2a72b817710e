"""Event times, days and hours do not depend on the session time zone."""

import pytest

from logtally.plans import reports as r


@pytest.mark.parametrize("name", ["daily_login_counts", "hourly_action_counts",
                                  "late_arrival_summary", "user_sessions"])
def test_same_result_in_any_session_zone(spark, sf001, name):
    fn = getattr(r, name)
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = sorted(tuple(x) for x in fn(spark, sf001).collect())
        spark.conf.set(key, "Asia/Kolkata")
        other = sorted(tuple(x) for x in fn(spark, sf001).collect())
    finally:
        spark.conf.set(key, old)
    assert utc == other
