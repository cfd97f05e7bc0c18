"""Each query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from eventide.plans import click_windows as cw
from eventide.plans import joins, lateness, patterns, rows, running, sql_jobs, words
from eventide.streaming import jobs as stream_jobs

from .compare import assert_same_rows, duck_rows, rows_of
from .conftest import duck_views

CASES = [
    (rows.project_fields, rows.PROJECT_FIELDS_SQL),
    (rows.filter_user, rows.FILTER_USER_SQL),
    (rows.explode_fields, rows.EXPLODE_FIELDS_SQL),
    (rows.user_route_split_job, rows.USER_ROUTE_SPLIT_SQL),
    (rows.click_time_arithmetic, rows.CLICK_TIME_ARITHMETIC_SQL),
    (rows.rowtime_column, rows.ROWTIME_COLUMN_SQL),
    (rows.split_trim, rows.SPLIT_TRIM_SQL),
    (rows.string_length, rows.STRING_LENGTH_SQL),
    (rows.filter_prefix, rows.FILTER_PREFIX_SQL),
    (cw.tumble_reduce, cw.TUMBLE_REDUCE_SQL),
    (cw.tumble_url_views, cw.TUMBLE_URL_VIEWS_SQL),
    (cw.state_window_count, cw.STATE_WINDOW_COUNT_SQL),
    (cw.tumble_mean_time, cw.TUMBLE_MEAN_TIME_SQL),
    (cw.tumble_unique_visitors, cw.TUMBLE_UNIQUE_VISITORS_SQL),
    (cw.hop_views_per_visitor, cw.HOP_VIEWS_PER_VISITOR_SQL),
    (cw.hop_count, cw.HOP_COUNT_SQL),
    (cw.sliding_top_urls_job, cw.SLIDING_TOP_URLS_SQL),
    (cw.session_count, cw.SESSION_COUNT_SQL),
    (cw.window_traffic_summary, cw.WINDOW_TRAFFIC_SUMMARY_SQL),
    (cw.top_n, cw.TOP_N_SQL),
    (cw.group_count, cw.GROUP_COUNT_SQL),
    (cw.count_window, cw.COUNT_WINDOW_SQL),
    (cw.every_n_mean, cw.EVERY_N_MEAN_SQL),
    (cw.periodic_user_views_job, cw.PERIODIC_USER_VIEWS_SQL),
    (running.running_count, running.RUNNING_COUNT_SQL),
    (running.running_max, running.RUNNING_MAX_SQL),
    (running.running_max_by, running.RUNNING_MAX_BY_SQL),
    (running.running_leader, running.RUNNING_LEADER_SQL),
    (running.moving_average, running.MOVING_AVERAGE_SQL),
    (running.state_last_value, running.STATE_LAST_VALUE_SQL),
    (running.state_counts, running.STATE_COUNTS_SQL),
    (running.state_reduce, running.STATE_REDUCE_SQL),
    (running.state_ttl, running.STATE_TTL_SQL),
    (running.event_timers, running.EVENT_TIMERS_SQL),
    (running.processing_timers, running.PROCESSING_TIMERS_SQL),
    (sql_jobs.sql_group_window, sql_jobs.SQL_GROUP_WINDOW_SQL),
    (sql_jobs.sql_tumble, sql_jobs.SQL_TUMBLE_SQL),
    (sql_jobs.sql_hop, sql_jobs.SQL_HOP_SQL),
    (sql_jobs.sql_cumulate, sql_jobs.SQL_CUMULATE_SQL),
    (sql_jobs.windowed_top_users_sql_job, sql_jobs.WINDOWED_TOP_USERS_SQL),
    (sql_jobs.click_csv_table_job, sql_jobs.CLICK_CSV_TABLE_SQL),
    (sql_jobs.udtf_split_url, sql_jobs.UDTF_SPLIT_URL_SQL),
    (sql_jobs.udaf_weighted_average, sql_jobs.UDAF_WEIGHTED_AVERAGE_SQL),
    (joins.window_join, joins.WINDOW_JOIN_SQL),
    (joins.window_cogroup, joins.WINDOW_COGROUP_SQL),
    (joins.history_join, joins.HISTORY_JOIN_SQL),
    (joins.order_click_interval_job, joins.ORDER_CLICK_INTERVAL_SQL),
    (joins.action_rule_alert_job, joins.ACTION_RULE_ALERT_SQL),
    (patterns.login_fail_alert_job, patterns.LOGIN_FAIL_ALERT_SQL),
    (patterns.sequence_matches, patterns.SEQUENCE_MATCHES_SQL),
    (patterns.match_alerts, patterns.MATCH_ALERTS_SQL),
    (patterns.purchase_funnel_job, patterns.PURCHASE_FUNNEL_SQL),
    (joins.order_last_page_job, joins.ORDER_LAST_PAGE_SQL),
    (stream_jobs.url_views_topic_job, stream_jobs.URL_VIEWS_TOPIC_SQL),
    (lateness.watermark_audit, lateness.WATERMARK_AUDIT_SQL),
    (lateness.watermark_monotonic, lateness.WATERMARK_MONOTONIC_SQL),
    (lateness.late_rows, lateness.LATE_ROWS_SQL),
    (lateness.late_data_audit, lateness.LATE_DATA_AUDIT_SQL),
    (lateness.late_url_counts_job, lateness.LATE_URL_COUNTS_SQL),
    (lateness.tumble_close_report, lateness.TUMBLE_CLOSE_REPORT_SQL),
    (words.word_count_batch_job, words.WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (stream_jobs.word_count_stream_job, words.RUNNING_WORD_COUNT_SQL),
    (stream_jobs.user_click_changelog_job, running.USER_CLICK_CHANGELOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    con = duck_views(duck, base)
    assert_same_rows(rows_of(job(spark, base)), duck_rows(con, sql), job.__name__)
