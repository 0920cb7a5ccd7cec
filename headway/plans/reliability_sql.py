"""Plain SQL statements, for DuckDB, of the analyses of predictions, segments and rejects."""

from __future__ import annotations

from headway.plans.duckdb_sql import DELAY_EVENTS_SQL, LATEST_STOP_VISITS_SQL

# Stop updates that ingest leaves out, with the first reason that applies.
REJECTED_UPDATES_SQL = """
WITH ents AS (
  SELECT DISTINCT ON (snapshot_id, entity_index) snapshot_id, entity_index, trip_update AS tu
  FROM feed_entities
  WHERE trip_update IS NOT NULL
    AND snapshot_id IN (SELECT snapshot_id FROM feed_polls WHERE decode_error IS NULL)
), positions AS (
  SELECT *, unnest(range(len(tu.stop_time_update))) AS i FROM ents
), updates AS (
  SELECT *, tu.stop_time_update[i + 1] AS u FROM positions
), judged AS (
  SELECT snapshot_id, entity_index, CAST(i AS INTEGER) AS update_index,
         CASE WHEN NOT coalesce(regexp_full_match(tu.trip.start_date, '[0-9]{8}'), false)
                OR try_strptime(tu.trip.start_date, '%Y%m%d') IS NULL THEN 'start_date'
              WHEN coalesce(tu.trip.route_id, '') = '' THEN 'route_id'
              WHEN coalesce(u.stop_id, '') = '' THEN 'stop_id'
              WHEN u.stop_sequence IS NULL THEN 'stop_sequence' END AS reason,
         tu.trip.trip_id AS trip_id, tu.trip.route_id AS route_id, tu.trip.start_date AS start_date,
         u.stop_id AS stop_id, u.stop_sequence AS stop_sequence
  FROM updates
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

# Delay gained between neighbouring stops of a trip.
SEGMENT_DELAY_GAIN_SQL = f"""
WITH facts AS (
  SELECT * FROM ({LATEST_STOP_VISITS_SQL}) WHERE arrival_delay IS NOT NULL AND trip_id <> ''
), segments AS (
  SELECT route_id, stop_id AS to_stop_id, lag(stop_id) OVER along AS from_stop_id,
         arrival_delay - lag(arrival_delay) OVER along AS gain
  FROM facts
  WINDOW along AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence, stop_id)
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS segments, avg(gain) AS avg_gain_seconds,
       quantile_cont(gain, 0.5) AS median_gain_seconds
FROM segments WHERE from_stop_id IS NOT NULL
GROUP BY ALL
"""

# Errors of earlier arrival predictions against the last one of the stop visit.
PREDICTION_ACCURACY_SQL = f"""
WITH pairs AS (
  SELECT e.route_id, epoch(l.predicted_arrival) - epoch(e.observed_at) AS ahead,
         epoch(e.predicted_arrival) - epoch(l.predicted_arrival) AS error
  FROM ({DELAY_EVENTS_SQL}) e
  JOIN ({LATEST_STOP_VISITS_SQL}) l USING (trip_id, stop_id, stop_sequence, service_date)
  WHERE e.observed_epoch < l.observed_epoch
)
SELECT route_id, CAST(floor(ahead / 60) AS BIGINT) AS minutes_ahead, count(*) AS predictions,
       avg(error) AS avg_error_seconds, avg(abs(error)) AS avg_absolute_error_seconds
FROM pairs WHERE ahead >= 0 AND error IS NOT NULL
GROUP BY 1, 2
"""

# Facts with delays completed from the timetable.
FILL_ARRIVAL_DELAYS_SQL = f"""
WITH clock AS (
  SELECT trip_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, stop_id,
         CASE WHEN regexp_full_match(arrival_time, '[0-9]{{2}}:[0-5][0-9]:[0-5][0-9]')
              THEN CAST(arrival_time[1:2] AS INTEGER) * 3600 + CAST(arrival_time[4:5] AS INTEGER) * 60
                   + CAST(arrival_time[7:8] AS INTEGER) END AS seconds
  FROM stop_times_txt
), filled AS (
  SELECT f.*, CAST(epoch(f.predicted_arrival) - epoch(CAST(f.service_date AS TIMESTAMP)) - c.seconds AS INTEGER) AS own
  FROM ({LATEST_STOP_VISITS_SQL}) f LEFT JOIN clock c USING (trip_id, stop_sequence, stop_id)
)
SELECT trip_id, stop_id, stop_sequence, service_date, route_id,
       coalesce(arrival_delay, own) AS arrival_delay,
       CASE WHEN arrival_delay IS NOT NULL THEN 'feed' WHEN own IS NOT NULL THEN 'timetable' END AS delay_source,
       coalesce(arrival_delay, own, departure_delay) BETWEEN -60 AND 300 AS is_on_time
FROM filled
"""
