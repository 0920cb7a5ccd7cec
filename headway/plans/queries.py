"""Named analyses over a folder of source tables.

Each function takes a SparkSession and the folder holding the source tables
as `<table>.parquet` (feed_polls, feed_entities, feed_files and the
`*_txt` timetable tables) and returns a DataFrame. Functions whose job
writes tables keep them in a fresh folder under the session's checkpoint
root and return what was written, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import Thresholds
from headway.operators import events as ev
from headway.operators import connections, health, reliability, rollups, schedule, waiting
from headway.plans import jobs
from headway.plans.warehouse import Warehouse
from headway.schemas import DAILY_COLUMNS, HOURLY_COLUMNS
from headway.session import new_run_folder
from headway.operators.constraints import check_tables
from headway.sources.raw_files import decoded_polls
from headway.sources.tables import decoded_snapshots, read_table
from headway.sources.timetable import SPECS, typed_table

# Analysis window of the route reports: service dates 2024-03-05 to 2024-03-08.
REPORT_ROUTE = "1"
REPORT_START = dt.date(2024, 3, 5)
REPORT_END = dt.date(2024, 3, 8)
# Service dates whose timetable is compared with the trips seen.
DELIVERY_START = dt.date(2024, 3, 4)
DELIVERY_END = dt.date(2024, 3, 11)
# Zone of the local-time hourly report.
LOCAL_ZONE = "America/Toronto"


def delay_events(spark: SparkSession, root: str) -> DataFrame:
    """Stop-level delay predictions of every decoded snapshot."""
    polls, entities = decoded_snapshots(spark, root)
    return ev.delay_events(polls, entities)


def latest_stop_visits(spark: SparkSession, root: str, time_zone: str = "UTC") -> DataFrame:
    """The fact table: latest prediction per stop visit over all decoded snapshots."""
    polls, entities = decoded_snapshots(spark, root)
    return ev.latest_stop_visits(polls, entities, Thresholds(), time_zone)


def flag_stale_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Decoded snapshots with header age and stale flag."""
    polls, _ = decoded_snapshots(spark, root)
    return health.flag_stale_snapshots(polls)


def poll_log(spark: SparkSession, root: str) -> DataFrame:
    """Feed health log of the decoded snapshots, appended to its table and read back."""
    polls, entities = decoded_snapshots(spark, root)
    wh = _warehouse(spark, "poll-log")
    wh.append_poll_log(health.poll_records(health.snapshot_event_counts(polls, entities)))
    return wh.poll_log()


def poll_log_raw(spark: SparkSession, root: str) -> DataFrame:
    """Feed health log of the landed raw files, zero-byte and corrupt ones included."""
    wh = _warehouse(spark, "poll-log-raw")
    jobs.log_raw_files(wh, read_table(spark, root, "feed_files"))
    return wh.poll_log()


def feed_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Feed health per feed and UTC day."""
    polls, entities = decoded_snapshots(spark, root)
    return health.feed_health_daily(polls, entities)


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """When feeds gave no usable snapshot, decoded or raw."""
    polls, _ = decoded_snapshots(spark, root)
    raw = decoded_polls(jobs.decode_files(read_table(spark, root, "feed_files").dropDuplicates(["path"]), distinct=False))
    columns = ["feed_id", "observed_epoch", "header_timestamp", "decode_error"]
    return health.feed_outages(polls.dropDuplicates(["snapshot_id"]).select(*columns).unionByName(raw.select(*columns)))


def daily_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily on-time performance per route over all service dates."""
    return rollups.daily_route_summary(latest_stop_visits(spark, root))


def stop_otp_daily(spark: SparkSession, root: str) -> DataFrame:
    """On-time performance per stop and service date, to show where delays arise."""
    return rollups.stop_otp_daily(latest_stop_visits(spark, root))


def segment_delay_gain(spark: SparkSession, root: str) -> DataFrame:
    """Between which stops of a route vehicles lose or regain time."""
    return reliability.segment_delay_gain(latest_stop_visits(spark, root))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far arrival predictions were off, per route and minutes ahead."""
    return reliability.prediction_accuracy(delay_events(spark, root))


def fill_arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """The facts with arrival delays completed from the timetable."""
    stop_times = typed_table("gtfs_stop_times", read_table(spark, root, "stop_times_txt"))
    return schedule.fill_arrival_delays(latest_stop_visits(spark, root), stop_times)


def approx_daily_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily route rollup with sketch-based quantiles and distinct counts."""
    return rollups.approx_daily_route_summary(latest_stop_visits(spark, root))


def hourly_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly on-time performance per route and service date."""
    return rollups.hourly_route_summary(latest_stop_visits(spark, root))


def hourly_route_summary_zoned(spark: SparkSession, root: str) -> DataFrame:
    """Hourly route rollup with hours in the agency's local wall time."""
    return rollups.hourly_route_summary(latest_stop_visits(spark, root, LOCAL_ZONE))


def route_otp(spark: SparkSession, root: str) -> DataFrame:
    """On-time performance of the report route over the report window."""
    return rollups.route_otp(latest_stop_visits(spark, root), REPORT_ROUTE,
                             REPORT_START, REPORT_END)


def route_otp_all_routes(spark: SparkSession, root: str) -> DataFrame:
    """On-time performance of every route over the report window."""
    return rollups.route_otp_all_routes(latest_stop_visits(spark, root),
                                        REPORT_START, REPORT_END)


def approx_route_otp_all_routes(spark: SparkSession, root: str) -> DataFrame:
    """route_otp_all_routes with approximate quantiles."""
    return rollups.route_otp_all_routes(latest_stop_visits(spark, root),
                                        REPORT_START, REPORT_END, approx=True)


# -- jobs that write tables ---------------------------------------------------------------

# Dates of the rollup job and the backfill.
ROLLUP_DATE = dt.date(2024, 3, 7)
BACKFILL_START = dt.date(2024, 3, 2)
BACKFILL_END = dt.date(2024, 3, 12)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, purpose))


def _ingested(spark: SparkSession, root: str, purpose: str) -> tuple[Warehouse, dict]:
    """A fresh warehouse whose fact table holds the decoded snapshots, and the
    ingest report (with the service dates it wrote)."""
    wh = _warehouse(spark, purpose)
    polls, entities = decoded_snapshots(spark, root)
    return wh, jobs.ingest(wh, polls, entities)


def _with_decoded_facts(spark: SparkSession, root: str, purpose: str) -> Warehouse:
    return _ingested(spark, root, purpose)[0]


def _with_rollups(spark: SparkSession, root: str, purpose: str, **which: bool) -> Warehouse:
    wh, report = _ingested(spark, root, purpose)
    jobs.run_rollups(wh, report["dates"], **which)
    return wh


def daily_route_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily route rollup written partitioned by service date, read back."""
    return _with_rollups(spark, root, "daily-rollup", hourly=False).table("daily_route_summary").select(
        *DAILY_COLUMNS)


def hourly_route_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Hourly route rollup written partitioned by service date, read back."""
    return _with_rollups(spark, root, "hourly-rollup", daily=False).table("hourly_route_summary").select(
        *HOURLY_COLUMNS)


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest of decoded snapshots and raw files into the fact table."""
    wh = _warehouse(spark, "ingest")
    polls, entities = decoded_snapshots(spark, root)
    jobs.ingest(wh, polls, entities, read_table(spark, root, "feed_files"))
    return wh.facts()


def rejected_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stop updates that ingest leaves out, written to the quarantine table and read back."""
    wh = _warehouse(spark, "rejected")
    wh.quarantine(ev.rejected_updates(*decoded_snapshots(spark, root)))
    return wh.rejected_updates()


def service_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled, observed and extra trips per service date and route."""
    timetable = [typed_table(table, read_table(spark, root, _TIMETABLE_SOURCES[table]))
                 for table in ("gtfs_trips", "gtfs_calendar", "gtfs_calendar_dates")]
    return schedule.service_delivery_daily(ingest_snapshots(spark, root), *timetable, DELIVERY_START, DELIVERY_END)


def _planned_service(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stop times, trips and the dates on which services run."""
    stop_times, trips, calendar, exceptions = (
        typed_table(table, read_table(spark, root, _TIMETABLE_SOURCES[table]))
        for table in ("gtfs_stop_times", "gtfs_trips", "gtfs_calendar", "gtfs_calendar_dates"))
    return stop_times, trips, schedule.running_services(calendar, exceptions, DELIVERY_START, DELIVERY_END)


def excess_wait_daily(spark: SparkSession, root: str) -> DataFrame:
    """How much longer riders wait at each stop than the timetable promises."""
    return waiting.excess_wait_daily(ingest_snapshots(spark, root), *_planned_service(spark, root), DELIVERY_START, DELIVERY_END)


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Where riders miss planned connections between routes."""
    return connections.missed_connections(
        ingest_snapshots(spark, root), connections.planned_connections(*_planned_service(spark, root)))


def merge_raw_day(spark: SparkSession, root: str) -> DataFrame:
    """Merge the raw files' events into a fact table built from decoded snapshots."""
    wh = _with_decoded_facts(spark, root, "merge-raw")
    jobs.ingest(wh, raw_files=read_table(spark, root, "feed_files"))
    return wh.facts()


def archive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Archive every raw file, corrupt ones included, by day."""
    wh = _warehouse(spark, "archive")
    wh.archive(read_table(spark, root, "feed_files"))
    return wh.table("snapshot_archive").select("archive_date", "path", "landed_at", "payload")


def rebuild_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the raw files, then rebuild the fact table from the archive alone."""
    wh = _warehouse(spark, "rebuild")
    wh.archive(read_table(spark, root, "feed_files"))
    jobs.rebuild_from_archive(wh, wh.table("snapshot_archive"))
    return wh.facts()


def daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Rollup job for one service date over the decoded snapshots' facts."""
    return jobs.daily_rollup_job(_with_decoded_facts(spark, root, "rollup-job"), ROLLUP_DATE)


def backfill_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the rollups over the backfill range."""
    wh = _with_decoded_facts(spark, root, "backfill")
    return jobs.backfill_rollups(wh, BACKFILL_START, BACKFILL_END)


def backfill_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the backfill over the backfill range."""
    return jobs.backfill_totals(backfill_rollups(spark, root))


def rollup_touched_dates(spark: SparkSession, root: str) -> DataFrame:
    """Merge the raw files' events, then re-aggregate only the service dates they touched."""
    wh = _with_rollups(spark, root, "touched")
    merged = jobs.ingest(wh, raw_files=read_table(spark, root, "feed_files"))
    jobs.run_rollups(wh, merged["dates"])
    return (wh.table("daily_route_summary")
            .where(F.col("service_date").isin(merged["dates"])).select(*DAILY_COLUMNS))


# -- timetable and constraints --------------------------------------------------------------

_TIMETABLE_SOURCES = {
    "gtfs_routes": "routes_txt", "gtfs_stops": "stops_txt", "gtfs_trips": "trips_txt",
    "gtfs_stop_times": "stop_times_txt", "gtfs_calendar": "calendar_txt",
    "gtfs_calendar_dates": "calendar_dates_txt",
}


def _load(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Load one timetable table from its text scan into a fresh warehouse."""
    wh = _warehouse(spark, table)
    text = read_table(spark, root, _TIMETABLE_SOURCES[table])
    if jobs.load_table(wh, table, text) is None:
        raise ValueError(f"{table}: validation failed; the table was not replaced")
    return wh.table(table).select(*SPECS[table].columns)


def load_routes(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_routes")


def load_stops(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_stops")


def load_trips(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_trips")


def load_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_stop_times")


def load_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_calendar")


def load_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "gtfs_calendar_dates")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key and required-column checks of the typed timetable tables and the facts."""
    tables = {
        table: (typed_table(table, read_table(spark, root, source)),
                jobs.timetable_constraints(table, with_casts=False))
        for table, source in _TIMETABLE_SOURCES.items()
    }
    tables["stop_delay_events"] = (latest_stop_visits(spark, root), jobs.FACT_CONSTRAINTS)
    return check_tables(tables)
