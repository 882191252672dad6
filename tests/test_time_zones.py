"""Jobs that read or write times give UTC answers whatever the session zone."""

import pytest

from spendflow.plans import analysis, archive, measures, messages, report
from tests.compare import assert_matches_sql

JOBS = {
    "time_labels": measures.time_labels,
    "daily_city_spend": report.daily_city_spend,
    "decode_batches": messages.decode_batches,
    "archive_scan_load": archive.archive_scan_load,
    "arrival_lateness": analysis.arrival_lateness,
    "hourly_active_users": analysis.hourly_active_users,
    "trailing_series_padded": measures.trailing_series_padded,
    "tick_feed": measures.tick_feed,
    "result_tick_feed": messages.result_tick_feed,
    "uptime_labels": measures.uptime_labels,
    "kpi_cards": measures.kpi_cards,
}


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_archive_dates_are_utc(spark, sf0001, half_hour_zone, scratch):
    assert_matches_sql(archive.archive_raw(spark, sf0001, archive_root=scratch), sf0001, "archive_raw")
