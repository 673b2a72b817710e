"""Every report with a reference SQL statement equals it, at sf0.01 and on the odd tables."""

import datetime
import decimal
import os

import pytest

from logtally.plans import reports as r
from conftest import duck

CASES = {
    "login_leaderboard_job": (r.login_leaderboard_job, r.LOGIN_LEADERBOARD_JOB_SQL),
    "login_leaderboard_asc_job": (r.login_leaderboard_asc_job, r.LOGIN_LEADERBOARD_ASC_JOB_SQL),
    "login_counts_job": (r.login_counts_job, r.LOGIN_COUNTS_JOB_SQL),
    "word_count_job": (r.word_count_job, r.WORD_COUNT_JOB_SQL),
    "distinct_users_job": (r.distinct_users_job, r.DISTINCT_USERS_JOB_SQL),
    "sort_login_counts_asc_job": (r.sort_login_counts_asc_job, r.SORT_LOGIN_COUNTS_ASC_JOB_SQL),
    "secondary_sort_report_job": (r.secondary_sort_report_job, r.SECONDARY_SORT_REPORT_JOB_SQL),
    "parse_access_log": (r.parse_access_log, r.PARSE_ACCESS_LOG_SQL),
    "access_log_quarantine": (r.access_log_quarantine, r.ACCESS_LOG_QUARANTINE_SQL),
    "dedup_redelivered_lines": (r.dedup_redelivered_lines, r.DEDUP_REDELIVERED_LINES_SQL),
    "line_quality_by_file": (r.line_quality_by_file, r.LINE_QUALITY_BY_FILE_SQL),
    "split_fields": (r.split_fields, r.SPLIT_FIELDS_SQL),
    "project_fields": (r.project_fields, r.PROJECT_FIELDS_SQL),
    "filter_action": (r.filter_action, r.FILTER_ACTION_SQL),
    "login_rank": (r.login_rank, r.LOGIN_RANK_SQL),
    "top_login_users": (r.top_login_users, r.TOP_LOGIN_USERS_SQL),
    "login_count_histogram": (r.login_count_histogram, r.LOGIN_COUNT_HISTOGRAM_SQL),
    "action_counts_by_user": (r.action_counts_by_user, r.ACTION_COUNTS_BY_USER_SQL),
    "action_totals": (r.action_totals, r.ACTION_TOTALS_SQL),
    "top_users_per_action": (r.top_users_per_action, r.TOP_USERS_PER_ACTION_SQL),
    "daily_login_counts": (r.daily_login_counts, r.DAILY_LOGIN_COUNTS_SQL),
    "login_day_streaks": (r.login_day_streaks, r.LOGIN_DAY_STREAKS_SQL),
    "daily_new_user_cohorts": (r.daily_new_user_cohorts, r.DAILY_NEW_USER_COHORTS_SQL),
    "hourly_action_counts": (r.hourly_action_counts, r.HOURLY_ACTION_COUNTS_SQL),
    "user_first_last_seen": (r.user_first_last_seen, r.USER_FIRST_LAST_SEEN_SQL),
    "distinct_users_per_day": (r.distinct_users_per_day, r.DISTINCT_USERS_PER_DAY_SQL),
    "users_per_ip": (r.users_per_ip, r.USERS_PER_IP_SQL),
    "late_arrival_summary": (r.late_arrival_summary, r.LATE_ARRIVAL_SUMMARY_SQL),
    "action_transition_counts": (r.action_transition_counts, r.ACTION_TRANSITION_COUNTS_SQL),
    "user_sessions": (r.user_sessions, r.USER_SESSIONS_SQL),
    "session_length_histogram": (r.session_length_histogram, r.SESSION_LENGTH_HISTOGRAM_SQL),
    "hourly_user_concurrency": (r.hourly_user_concurrency, r.HOURLY_USER_CONCURRENCY_SQL),
    "scan_key_value_text": (r.scan_key_value_text, r.SCAN_KEY_VALUE_TEXT_SQL),
    "kv_lines_quarantine": (r.kv_lines_quarantine, r.KV_LINES_QUARANTINE_SQL),
    "sum_by_key": (r.sum_by_key, r.SUM_BY_KEY_SQL),
    "kv_batch_summary": (r.kv_batch_summary, r.KV_BATCH_SUMMARY_SQL),
    "key_value_extremes": (r.key_value_extremes, r.KEY_VALUE_EXTREMES_SQL),
    "secondary_sort": (r.secondary_sort, r.SECONDARY_SORT_SQL),
    "parse_counts": (r.parse_counts, r.PARSE_COUNTS_SQL),
    "top_values_per_key": (r.top_values_per_key, r.TOP_VALUES_PER_KEY_SQL),
    "count_lines_quarantine": (r.count_lines_quarantine, r.COUNT_LINES_QUARANTINE_SQL),
    "merged_user_totals": (r.merged_user_totals, r.MERGED_USER_TOTALS_SQL),
    "explode_tokens": (r.explode_tokens, r.EXPLODE_TOKENS_SQL),
    "word_count_top_k": (r.word_count_top_k, r.WORD_COUNT_TOP_K_SQL),
    "word_count_per_file": (r.word_count_per_file, r.WORD_COUNT_PER_FILE_SQL),
    "document_frequency": (r.document_frequency, r.DOCUMENT_FREQUENCY_SQL),
    "word_count_by_topic": (r.word_count_by_topic, r.WORD_COUNT_BY_TOPIC_SQL),
    "inverted_index": (r.inverted_index, r.INVERTED_INDEX_SQL),
    "bigram_count": (r.bigram_count, r.BIGRAM_COUNT_SQL),
    "repeated_lines": (r.repeated_lines, r.REPEATED_LINES_SQL),
    "text_file_stats": (r.text_file_stats, r.TEXT_FILE_STATS_SQL),
    "word_frequency_ranking": (r.word_frequency_ranking, r.WORD_FREQUENCY_RANKING_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in row) for row in rows), key=repr)


def check(spark, tables_dir, name):
    fn, sql = CASES[name]
    df = fn(spark, tables_dir)
    res = duck(tables_dir).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert rows_of(df.collect()) == rows_of(res.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    check(spark, sf001, name)


ODD = ["parse_access_log", "access_log_quarantine", "login_leaderboard_job", "word_count_job",
       "secondary_sort_report_job", "sort_login_counts_asc_job", "user_sessions", "sum_by_key",
       "bigram_count", "distinct_users_job", "line_quality_by_file", "merged_user_totals",
       "top_values_per_key", "top_users_per_action", "kv_batch_summary",
       "session_length_histogram", "word_count_by_topic", "login_day_streaks",
       "daily_new_user_cohorts", "hourly_user_concurrency", "action_transition_counts"]


@pytest.mark.parametrize("name", ODD)
def test_report_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    check(spark, odd, name)
