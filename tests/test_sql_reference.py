"""Spark queries against their DuckDB reference SQL, over the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from marten.plans import app_logs, detail, hot_items, payment_history, sensors
from marten.plans import warehouse_reports as reports
from marten.sql import oracle_queries
from marten.streaming import jobs as stream_jobs

QUERIES = {
    "sensor_count_per_id": sensors.sensor_count_per_id_job,
    "sensor_avg_temperature": sensors.sensor_avg_temperature_job,
    "sensor_top2_temperature": sensors.sensor_top2_temperature_job,
    "sensor_filter_select": sensors.sensor_filter_select_job,
    "sensor_id_split_lateral": sensors.sensor_id_split_lateral_job,
    "sensor_id_hash": sensors.sensor_id_hash_job,
    "sensor_id_split_lateral_outer": sensors.sensor_id_split_lateral_outer_job,
    "sensor_hourly_stats": sensors.sensor_hourly_stats_job,
    "sensor_rows_count_avg": sensors.sensor_rows_count_avg_job,
    "sensor_hop_top_sensor": sensors.sensor_hop_top_sensor_job,
    "sensor_hop_count": stream_jobs.sensor_hop_count_job,
    "sensor_tumble_count": stream_jobs.sensor_tumble_count_job,
    "item_window_counts": hot_items.item_window_counts_job,
    "hot_items_topn": hot_items.hot_items_topn_job,
    "hot_items_report": hot_items.hot_items_report_job,
    "log_clean": app_logs.log_clean_job,
    "log_route_topic": app_logs.log_route_topic_job,
    "log_intake": app_logs.log_intake_job,
    "log_topic_hourly_counts": app_logs.log_topic_hourly_counts_job,
    "site_daily_revenue": reports.site_daily_revenue_job,
    "vip_level_revenue": reports.vip_level_revenue_job,
    "regsource_member_counts": reports.regsource_member_counts_job,
    "payment_daily_delta": payment_history.payment_daily_delta_job,
    "ad_member_revenue": reports.ad_member_revenue_job,
    "payment_history_rebuild": payment_history.payment_history_rebuild_job,
    "member_history_as_of": payment_history.member_history_as_of_job,
    "raw_json_quarantine": detail.raw_json_quarantine_job,
    "sensor_rows_count_avg_stream": stream_jobs.sensor_rows_count_avg_stream_job,
    "log_intake_stream": stream_jobs.log_intake_stream_job,
    "hot_items_topn_stream": stream_jobs.hot_items_topn_stream_job,
    "sensor_filter_to_csv": sensors.sensor_filter_to_csv_job,
    "hot_items_approx_topn": hot_items.hot_items_approx_topn_job,
    "payment_history_replay": payment_history.payment_history_replay_job,
    "payment_history_merge": payment_history.payment_history_merge_job,
    "site_daily_payers_approx": reports.site_daily_payers_approx_job,
    "sensor_count_changelog": stream_jobs.sensor_count_changelog_job,
    "sensor_count_changelog_batch": sensors.sensor_count_changelog_batch_job,
    "sensor_top2_changelog": stream_jobs.sensor_top2_changelog_job,
    "sensor_top2_changelog_batch": sensors.sensor_top2_changelog_batch_job,
    "detail_load_all": detail.detail_load_all_job,
    "load_ads": detail.load_ads_job,
    "load_websites": detail.load_websites_job,
    "load_vip_levels": detail.load_vip_levels_job,
    "load_members": detail.load_members_job,
    "load_registrations": detail.load_registrations_job,
    "load_payments": detail.load_payments_job,
    "window_unique_visitors_approx": hot_items.window_unique_visitors_approx_job,
    "sensor_quantiles_approx": sensors.sensor_quantiles_approx_job,
}

TABLES = ("sensor_readings", "user_behavior", "app_log_lines", "pay_log", "vip_level_log", "member_reg_log", "member_log", "ad_log", "website_log")


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    yield con
    con.close()


def test_every_reference_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)
