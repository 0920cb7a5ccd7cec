"""Each analysis against its plain SQL statement, run by DuckDB over the
same tables, on the regular and the irregular table sets."""

import pytest

from headway.plans import duckdb_sql as S
from headway.plans import queries as q
from headway.plans import reliability_sql as R
from tests.compare import assert_same_rows, data_dir, duckdb_rows

CASES = [
    ("delay_events", S.DELAY_EVENTS_SQL, ["snapshot_id", "entity_index", "update_index"], ()),
    ("latest_stop_visits", S.LATEST_STOP_VISITS_SQL,
     ["trip_id", "stop_id", "stop_sequence", "service_date"], ()),
    ("daily_route_summary", S.DAILY_ROUTE_SUMMARY_SQL, ["service_date", "route_id"], ()),
    ("daily_route_summary_table", S.DAILY_ROUTE_SUMMARY_SQL, ["service_date", "route_id"], ()),
    ("hourly_route_summary", S.HOURLY_ROUTE_SUMMARY_SQL,
     ["service_date", "route_id", "hour_of_day"], ()),
    ("hourly_route_summary_table", S.HOURLY_ROUTE_SUMMARY_SQL,
     ["service_date", "route_id", "hour_of_day"], ()),
    ("hourly_route_summary_zoned", S.HOURLY_ROUTE_SUMMARY_ZONED_SQL,
     ["service_date", "route_id", "hour_of_day"], ()),
    ("route_otp", S.ROUTE_OTP_SQL, ["route_id"], ()),
    ("route_otp_all_routes", S.ROUTE_OTP_ALL_ROUTES_SQL, ["route_id"], ()),
    ("flag_stale_snapshots", S.FLAG_STALE_SNAPSHOTS_SQL, ["snapshot_id"], ()),
    ("feed_health_daily", S.FEED_HEALTH_DAILY_SQL, ["feed_id", "day"], ()),
    ("poll_log", S.POLL_LOG_SQL, ["poll_id"], ("process_duration_ms",)),
    ("daily_rollup_job", S.DAILY_ROLLUP_JOB_SQL, ["date"], ()),
    ("backfill_rollups", S.BACKFILL_ROLLUPS_SQL, ["date"], ()),
    ("backfill_totals", S.BACKFILL_TOTALS_SQL, ["days_processed"], ()),
    ("archive_snapshots", S.ARCHIVE_SNAPSHOTS_SQL, ["path"], ()),
    ("segment_delay_gain", R.SEGMENT_DELAY_GAIN_SQL, ["route_id", "from_stop_id", "to_stop_id"], ()),
    ("prediction_accuracy", R.PREDICTION_ACCURACY_SQL, ["route_id", "minutes_ahead"], ()),
    ("fill_arrival_delays", R.FILL_ARRIVAL_DELAYS_SQL,
     ["trip_id", "stop_id", "stop_sequence", "service_date"], ()),
    ("rejected_updates", R.REJECTED_UPDATES_SQL, ["snapshot_id", "entity_index", "update_index"], ()),
    ("load_routes", S.LOAD_ROUTES_SQL, ["route_id"], ()),
    ("load_stops", S.LOAD_STOPS_SQL, ["stop_id"], ()),
    ("load_trips", S.LOAD_TRIPS_SQL, ["trip_id"], ()),
    ("load_stop_times", S.LOAD_STOP_TIMES_SQL, ["trip_id", "stop_sequence"], ()),
    ("load_calendar", S.LOAD_CALENDAR_SQL, ["service_id"], ()),
    ("load_calendar_dates", S.LOAD_CALENDAR_DATES_SQL, ["service_id", "date"], ()),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key,ignore", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, name, sql, key, ignore):
    root = data_dir(tables)
    assert_same_rows(getattr(q, name)(spark, root), duckdb_rows(root, sql), key, ignore=ignore)
