"""Plain SQL statements of what the named analyses return, for DuckDB.

Each constant is a self-contained query over the source tables registered as
views under their names (feed_polls, feed_entities, ...). They state the
results independently of the Spark plans, and the tests compare the two.
Times are UTC wall clock; thresholds are -60 and 300 seconds.
"""

from __future__ import annotations

def _utc(epoch: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({epoch}))"


def _zoned(zone: str):
    return lambda epoch: f"timezone('{zone}', to_timestamp({epoch}))"


def _delay_events(wall) -> str:
    """Delay events with wall-clock times from `wall(epoch_sql)`."""
    return f"""
WITH polls AS (
  SELECT DISTINCT ON (snapshot_id) snapshot_id, file_path, observed_epoch, header_timestamp
  FROM feed_polls WHERE decode_error IS NULL
), ents AS (
  SELECT DISTINCT ON (snapshot_id, entity_index) snapshot_id, entity_index, trip_update
  FROM feed_entities WHERE trip_update IS NOT NULL
), trips AS (
  SELECT p.snapshot_id, p.file_path, p.observed_epoch, p.header_timestamp, e.entity_index,
         coalesce(e.trip_update.trip.trip_id, '') AS trip_id,
         e.trip_update.trip.route_id AS route_id,
         CASE WHEN regexp_full_match(e.trip_update.trip.start_date, '[0-9]{{8}}')
              THEN CAST(try_strptime(e.trip_update.trip.start_date, '%Y%m%d') AS DATE) END
           AS service_date,
         TRY_CAST(e.trip_update.trip.direction_id AS TINYINT) AS direction_id,
         coalesce(e.trip_update.vehicle.id, e.trip_update.vehicle.label) AS vehicle_id,
         e.trip_update.stop_time_update AS updates
  FROM ents e JOIN polls p USING (snapshot_id)
), valid AS (
  SELECT * FROM trips
  WHERE service_date IS NOT NULL AND route_id IS NOT NULL AND route_id <> ''
), exploded AS (
  SELECT *, unnest(range(len(updates))) AS update_index FROM valid
), stops AS (
  SELECT *, updates[update_index + 1] AS u,
         {wall("observed_epoch")} AS observed_at
  FROM exploded
), derived AS (
  SELECT snapshot_id, file_path, observed_epoch, entity_index,
         CAST(update_index AS INTEGER) AS update_index, observed_at, trip_id,
         u.stop_id AS stop_id, u.stop_sequence AS stop_sequence, service_date, route_id,
         direction_id, vehicle_id,
         u.arrival.delay AS arrival_delay, u.departure.delay AS departure_delay,
         {wall('u.arrival."time"')} AS predicted_arrival,
         {wall('u.departure."time"')} AS predicted_departure,
         {wall("coalesce(header_timestamp, 0)")} AS feed_timestamp
  FROM stops
  WHERE u.stop_id IS NOT NULL AND u.stop_id <> '' AND u.stop_sequence IS NOT NULL
)
SELECT *,
       CAST(hour(coalesce(predicted_arrival, observed_at)) AS TINYINT) AS hour_of_day,
       CAST(isodow(observed_at) - 1 AS TINYINT) AS day_of_week,
       coalesce(arrival_delay, departure_delay) BETWEEN -60 AND 300 AS is_on_time
FROM derived
"""


# Stop-level delay events of decoded snapshots, before keep-latest.
DELAY_EVENTS_SQL = _delay_events(_utc)

_FACT_COLUMNS = """trip_id, stop_id, stop_sequence, service_date, observed_at, observed_epoch,
       file_path, entity_index, update_index, route_id, direction_id, vehicle_id,
       arrival_delay, departure_delay, predicted_arrival, predicted_departure,
       feed_timestamp, hour_of_day, day_of_week, is_on_time"""

def _latest(events_sql: str) -> str:
    return f"""
SELECT {_FACT_COLUMNS}
FROM ({events_sql}) events
QUALIFY row_number() OVER (
  PARTITION BY trip_id, stop_id, stop_sequence, service_date
  ORDER BY observed_epoch DESC, file_path DESC, entity_index DESC, update_index DESC) = 1
"""


# The fact table: latest event per stop visit.
LATEST_STOP_VISITS_SQL = _latest(DELAY_EVENTS_SQL)

# Daily on-time performance per route over facts with an arrival delay.
DAILY_ROUTE_SUMMARY_SQL = f"""
SELECT service_date, route_id,
       CAST(count(*) AS INTEGER) AS total_observations,
       CAST(count(*) FILTER (WHERE is_on_time) AS INTEGER) AS on_time_count,
       CAST(count(*) FILTER (WHERE arrival_delay < -60) AS INTEGER) AS early_count,
       CAST(count(*) FILTER (WHERE arrival_delay > 300) AS INTEGER) AS late_count,
       CAST(CAST(sum(arrival_delay) AS DOUBLE) / count(arrival_delay) AS FLOAT) AS avg_delay_seconds,
       CAST(quantile_cont(arrival_delay, 0.5) AS FLOAT) AS median_delay_seconds,
       CAST(quantile_cont(arrival_delay, 0.95) AS FLOAT) AS p95_delay_seconds,
       max(arrival_delay) AS max_delay_seconds,
       min(arrival_delay) AS min_delay_seconds,
       CAST(100.0 * count(*) FILTER (WHERE is_on_time) / count(*) AS FLOAT) AS on_time_percentage,
       CAST(count(DISTINCT trip_id) AS INTEGER) AS unique_trips,
       CAST(count(DISTINCT vehicle_id) AS INTEGER) AS unique_vehicles,
       CAST(count(DISTINCT stop_id) AS INTEGER) AS unique_stops
FROM ({LATEST_STOP_VISITS_SQL}) facts
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, route_id
"""

def _hourly(facts_sql: str) -> str:
    return f"""
SELECT service_date, route_id, hour_of_day,
       CAST(count(*) AS INTEGER) AS total_observations,
       CAST(count(*) FILTER (WHERE is_on_time) AS INTEGER) AS on_time_count,
       CAST(CAST(sum(arrival_delay) AS DOUBLE) / count(arrival_delay) AS FLOAT) AS avg_delay_seconds,
       CAST(100.0 * count(*) FILTER (WHERE is_on_time) / count(*) AS FLOAT) AS on_time_percentage
FROM ({facts_sql}) facts
WHERE arrival_delay IS NOT NULL
GROUP BY service_date, route_id, hour_of_day
"""


# Hourly on-time performance per route, by the stored hour of day.
HOURLY_ROUTE_SUMMARY_SQL = _hourly(LATEST_STOP_VISITS_SQL)

# The same with every wall-clock time in America/Toronto local time.
HOURLY_ROUTE_SUMMARY_ZONED_SQL = _hourly(_latest(_delay_events(_zoned("America/Toronto"))))

_OTP_MEASURES = """CAST(count(*) AS BIGINT) AS total_observations,
       CAST(count(*) FILTER (WHERE is_on_time) AS BIGINT) AS on_time_count,
       coalesce(100.0 * count(*) FILTER (WHERE is_on_time) / nullif(count(*), 0), 0.0)
         AS on_time_percentage,
       CAST(sum(arrival_delay) AS DOUBLE) / count(arrival_delay) AS avg_delay_seconds,
       quantile_cont(arrival_delay, 0.5) AS median_delay_seconds,
       quantile_cont(arrival_delay, 0.95) AS p95_delay_seconds"""

# Route '1' over service dates 2024-03-05 .. 2024-03-08, every fact row counted.
ROUTE_OTP_SQL = f"""
SELECT '1' AS route_id, {_OTP_MEASURES}
FROM ({LATEST_STOP_VISITS_SQL}) facts
WHERE route_id = '1' AND service_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-08'
"""

# Every route over service dates 2024-03-05 .. 2024-03-08.
ROUTE_OTP_ALL_ROUTES_SQL = f"""
SELECT route_id, {_OTP_MEASURES}
FROM ({LATEST_STOP_VISITS_SQL}) facts
WHERE service_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-08'
GROUP BY route_id
"""

# Decoded snapshots with header age and the stale flag (over 300 s).
FLAG_STALE_SNAPSHOTS_SQL = """
SELECT snapshot_id, feed_id, observed_epoch, header_timestamp,
       observed_epoch - header_timestamp AS age_seconds,
       coalesce(observed_epoch - header_timestamp > 300, false) AS is_stale
FROM (SELECT DISTINCT ON (snapshot_id) * FROM feed_polls WHERE decode_error IS NULL)
"""

_SNAPSHOT_EVENTS = f"""
SELECT s.*, CASE WHEN s.decode_error IS NULL THEN coalesce(c.n, 0) END AS events
FROM (SELECT DISTINCT ON (snapshot_id) * FROM feed_polls) s
LEFT JOIN (SELECT snapshot_id, count(*) AS n FROM ({DELAY_EVENTS_SQL}) GROUP BY snapshot_id) c
  USING (snapshot_id)
"""

# Feed health per feed and UTC day.
FEED_HEALTH_DAILY_SQL = f"""
SELECT feed_id, CAST(TIMESTAMP '1970-01-01' + to_seconds(observed_epoch) AS DATE) AS day,
       count(*) AS snapshots,
       count(*) FILTER (WHERE decode_error IS NOT NULL) AS failed_snapshots,
       count(*) FILTER (WHERE decode_error IS NULL
                        AND observed_epoch - header_timestamp > 300) AS stale_snapshots,
       count(*) FILTER (WHERE decode_error IS NULL AND header_timestamp IS NULL)
         AS no_header_snapshots,
       CAST(coalesce(sum(events), 0) AS BIGINT) AS events
FROM ({_SNAPSHOT_EVENTS})
GROUP BY ALL
"""

# Poll log without the measured processing time.
POLL_LOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY observed_epoch, file_path) AS INTEGER) AS poll_id,
       file_path,
       TIMESTAMP '1970-01-01' + to_seconds(observed_epoch) AS polled_at,
       CAST(events AS INTEGER) AS trip_updates_count,
       CAST(NULL AS INTEGER) AS fetch_duration_ms,
       decode_error AS error_message,
       CASE WHEN decode_error IS NULL
            THEN TIMESTAMP '1970-01-01' + to_seconds(coalesce(header_timestamp, 0)) END
         AS trip_feed_timestamp
FROM ({_SNAPSHOT_EVENTS})
"""

# Rollup rows per date of a range, as the rollup job reports them.
def _rollup_report(start: str, end: str) -> str:
    return f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT service_date AS date, count(*) AS n FROM ({DAILY_ROUTE_SUMMARY_SQL}) GROUP BY 1
), hourly AS (
  SELECT service_date AS date, count(*) AS n FROM ({HOURLY_ROUTE_SUMMARY_SQL}) GROUP BY 1
)
SELECT days.date, CAST(coalesce(daily.n, 0) AS INTEGER) AS daily_route_summaries,
       CAST(coalesce(hourly.n, 0) AS INTEGER) AS hourly_route_summaries
FROM days LEFT JOIN daily USING (date) LEFT JOIN hourly USING (date)
"""


# Rollup job report for service date 2024-03-07.
DAILY_ROLLUP_JOB_SQL = _rollup_report("2024-03-07", "2024-03-07")

# Backfill report for 2024-03-02 .. 2024-03-12.
BACKFILL_ROLLUPS_SQL = _rollup_report("2024-03-02", "2024-03-12")

# Totals of that backfill.
BACKFILL_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS days_processed,
       CAST(coalesce(sum(daily_route_summaries), 0) AS BIGINT) AS total_daily_summaries,
       CAST(coalesce(sum(hourly_route_summaries), 0) AS BIGINT) AS total_hourly_summaries
FROM ({BACKFILL_ROLLUPS_SQL})
"""

_NAME_TIME = (r"strptime(regexp_extract(path, 'trip_updates_([0-9]{8}_[0-9]{6})\.pb\.gz$', 1),"
              r" '%Y%m%d_%H%M%S')")

# Landed files with their name time, day folder, size and bytes.
SNAPSHOT_SCAN_SQL = f"""
SELECT path, CAST(epoch({_NAME_TIME}) AS BIGINT) AS observed_epoch,
       {_NAME_TIME} AS observed_at,
       CAST(strptime(regexp_extract(path, '([0-9]{{8}})/trip_updates_[^/]*$', 1), '%Y%m%d') AS DATE)
         AS archive_date,
       CAST(octet_length(payload) AS BIGINT) AS length, payload
FROM (SELECT DISTINCT ON (path) * FROM feed_files)
WHERE regexp_matches(path, '[0-9]{{8}}/trip_updates_[0-9]{{8}}_[0-9]{{6}}\\.pb\\.gz$')
"""

# Raw files archived once per path under their day folder.
ARCHIVE_SNAPSHOTS_SQL = """
SELECT CAST(strptime(regexp_extract(path, '([0-9]{8})/trip_updates_[^/]*$', 1), '%Y%m%d') AS DATE)
         AS archive_date,
       path, landed_at, payload
FROM (SELECT DISTINCT ON (path) * FROM feed_files)
"""

# Typed timetable tables.
LOAD_ROUTES_SQL = """
SELECT route_id, route_short_name, route_long_name, CAST(route_type AS INTEGER) AS route_type
FROM routes_txt
"""
LOAD_STOPS_SQL = """
SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon
FROM stops_txt
"""
LOAD_TRIPS_SQL = """
SELECT trip_id, route_id, service_id, trip_headsign, CAST(direction_id AS TINYINT) AS direction_id
FROM trips_txt
"""
LOAD_STOP_TIMES_SQL = """
SELECT trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, stop_id, arrival_time,
       departure_time
FROM stop_times_txt
"""
LOAD_CALENDAR_SQL = """
SELECT service_id, monday = '1' AS monday, tuesday = '1' AS tuesday,
       wednesday = '1' AS wednesday, thursday = '1' AS thursday, friday = '1' AS friday,
       saturday = '1' AS saturday, sunday = '1' AS sunday,
       CAST(strptime(start_date, '%Y%m%d') AS DATE) AS start_date,
       CAST(strptime(end_date, '%Y%m%d') AS DATE) AS end_date
FROM calendar_txt
"""
LOAD_CALENDAR_DATES_SQL = """
SELECT service_id, CAST(strptime(date, '%Y%m%d') AS DATE) AS date,
       CAST(exception_type AS INTEGER) AS exception_type
FROM calendar_dates_txt
"""

# Rows loaded per timetable table.
LOAD_TIMETABLE_SQL = """
SELECT 'gtfs_routes' AS table_name, count(*) AS row_count FROM routes_txt
UNION ALL SELECT 'gtfs_stops', count(*) FROM stops_txt
UNION ALL SELECT 'gtfs_trips', count(*) FROM trips_txt
UNION ALL SELECT 'gtfs_stop_times', count(*) FROM stop_times_txt
UNION ALL SELECT 'gtfs_calendar', count(*) FROM calendar_txt
UNION ALL SELECT 'gtfs_calendar_dates', count(*) FROM calendar_dates_txt
"""
