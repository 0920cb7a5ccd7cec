"""Batch jobs over a Warehouse: ingest, merge, rebuild, rollups and backfills.

Each job is a handful of Spark writes; none loops over rows or dates on the
driver except to issue one metadata statement per emptied date.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import DEFAULT_TIME_ZONE, MAX_FEED_AGE_SECONDS, Thresholds
from headway.operators import rollups
from headway.operators.constraints import Constraints, check_table, violations
from headway.operators.events import (
    decoded_entities,
    flatten_events,
    latest_events,
    snapshot_entities,
)
from headway.operators.health import decoded_snapshot_counts, poll_records, snapshot_event_counts
from headway.plans.warehouse import Warehouse
from headway.schemas import FACT_COLUMNS, FACT_REQUIRED, STOP_VISIT_KEY
from headway.session import ensure_checkpoint_dir
from headway.sources.raw_files import decode_snapshots
from headway.sources.timetable import SPECS, TIMETABLE, read_timetable_csv

_SNAPSHOT_COLUMNS = ["file_path", "observed_epoch", "landed_micros", "header_timestamp", "decode_error", "events"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def decode_files(files: DataFrame, path_column: str = "path", distinct: bool = True) -> DataFrame:
    """Decode raw files once and keep the result in the checkpoint folder, so
    events and poll records read it without decoding twice."""
    ensure_checkpoint_dir(files.sparkSession)
    return decode_snapshots(files, path_column, distinct).checkpoint(eager=True)


def ingest(warehouse: Warehouse, polls: DataFrame | None = None,
           entities: DataFrame | None = None, raw_files: DataFrame | None = None,
           thresholds: Thresholds = Thresholds(), time_zone: str = DEFAULT_TIME_ZONE,
           max_age: int = MAX_FEED_AGE_SECONDS, append: bool = False,
           unique_files: bool = False, joined: DataFrame | None = None) -> dict:
    """Ingest decoded snapshots (polls + entities) and/or raw files (path,
    payload): upsert the fact table (or, with `append`, add the batch to the
    fact log for merge-on-read) and append the poll log. `unique_files`
    says raw files come one row per path (a file listing), so copies need
    not be removed. `joined` holds the entities with their snapshot's columns,
    as snapshot_entities returns them, where a caller has them without a join.

    Returns counts (events in the batch, snapshots seen, stale snapshots,
    which are flagged and still ingested) and the service dates touched.
    """
    entity_rows, snapshots = [], []
    if polls is not None:
        # Copies from repeated snapshots need no removal before keep-latest.
        entity_rows.append(snapshot_entities(polls, entities, distinct=False) if joined is None else joined)
        snapshots.append(snapshot_event_counts(polls, entities)
                         .withColumn("landed_micros", F.lit(None).cast("bigint")).select(*_SNAPSHOT_COLUMNS))
    if raw_files is not None:
        decoded = decode_files(raw_files, distinct=not unique_files)
        entity_rows.append(decoded_entities(decoded))
        snapshots.append(decoded_snapshot_counts(decoded).select(*_SNAPSHOT_COLUMNS))
    if not entity_rows:
        return {"events": 0, "snapshots": 0, "stale_snapshots": 0, "dates": []}

    started = time.monotonic()
    # Only the latest prediction of each stop visit is staged and merged.
    events = latest_events(_union(entity_rows), thresholds, time_zone)
    write = warehouse.append_facts if append else warehouse.upsert_facts
    _, dates = write(events)
    process_ms = int((time.monotonic() - started) * 1000)

    ensure_checkpoint_dir(warehouse.spark)
    snapshot_rows = _union(snapshots).checkpoint(eager=True)
    warehouse.append_poll_log(poll_records(snapshot_rows, F.lit(process_ms)))
    age = F.col("observed_epoch") - F.col("header_timestamp")
    health = snapshot_rows.agg(
        F.count(F.lit(1)).alias("snapshots"), F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.count_if(F.col("decode_error").isNull() & (age > F.lit(max_age))).alias("stale")).first()
    return {"events": int(health["events"]), "snapshots": int(health["snapshots"]),
            "stale_snapshots": int(health["stale"]), "dates": dates}


def log_raw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Add a poll log row for every raw file (path, landed_at, payload) that has
    none yet, failed ones included. Facts stay as they are."""
    started = time.monotonic()
    counted = decoded_snapshot_counts(decode_files(files, distinct=False))  # the log drops copies
    warehouse.append_poll_log(poll_records(counted, F.lit(int((time.monotonic() - started) * 1000))))


def rebuild_from_archive(warehouse: Warehouse, archived: DataFrame,
                         thresholds: Thresholds = Thresholds(),
                         time_zone: str = DEFAULT_TIME_ZONE) -> list:
    """Rebuild the fact rows that come from these raw files, as after a loss.

    The service-date partitions that the files speak of are replaced (the day
    before an archive day included, for trips past midnight). Facts in them
    that came from other files stay, and the latest per stop visit wins.
    Returns the rebuilt dates.
    """
    decoded = decode_files(archived, distinct=False)  # keep-latest drops copies
    events = flatten_events(decoded_entities(decoded), thresholds, time_zone).select(*FACT_COLUMNS)
    dates = sorted(r[0] for r in events.select("service_date").distinct().collect())
    others = (warehouse.facts().where(F.col("service_date").isin(dates))
              .join(decoded.select("file_path"), "file_path", "left_anti").select(*FACT_COLUMNS))
    warehouse.replace_facts(events.unionByName(others), dates)
    return dates


# -- rollups -----------------------------------------------------------------------------


def yesterday(now: dt.datetime | None = None) -> dt.date:
    """The UTC date before `now` (default: the present)."""
    return (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)


def _dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def run_rollups(warehouse: Warehouse, dates: list[dt.date],
                thresholds: Thresholds = Thresholds(), daily: bool = True, hourly: bool = True) -> None:
    """Bring the daily and hourly rollups of `dates`, or one of them, up to date with the fact
    table and make them the only rollup rows of those dates. Of the facts,
    only files that are new since the last run are read."""
    if not dates:
        return
    counts = warehouse.counted_facts(dates)
    if daily:
        warehouse.replace_rollup_dates("daily_route_summary", rollups.daily_from_counts(counts, thresholds), dates)
    if hourly:
        warehouse.replace_rollup_dates("hourly_route_summary", rollups.hourly_from_counts(counts), dates)


def rollup_report(warehouse: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of [start, end]: rollup rows now held for it (0 if none)."""
    spark = warehouse.spark
    if start > end:
        return spark.createDataFrame(
            [], "date date, daily_route_summaries int, hourly_route_summaries int")
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    dates = _dates(start, end)
    daily = warehouse.rows_per_date("daily_route_summary", dates).withColumnRenamed("rows", "d")
    hourly = warehouse.rows_per_date("hourly_route_summary", dates).withColumnRenamed("rows", "h")
    return (days.join(daily.withColumnRenamed("service_date", "date"), "date", "left")
            .join(hourly.withColumnRenamed("service_date", "date"), "date", "left")
            .select("date",
                    F.coalesce(F.col("d"), F.lit(0)).cast("int").alias("daily_route_summaries"),
                    F.coalesce(F.col("h"), F.lit(0)).cast("int").alias("hourly_route_summaries")))


def backfill_rollups(warehouse: Warehouse, start: dt.date, end: dt.date | None = None,
                     thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Run the daily rollup job for every date of [start, end] (end defaults
    to yesterday) in one aggregation per rollup. A start after the end does
    nothing and reports no rows."""
    end = end or yesterday()
    if start <= end:
        run_rollups(warehouse, _dates(start, end), thresholds)
    return rollup_report(warehouse, start, end)


def daily_rollup_job(warehouse: Warehouse, date: dt.date | None = None,
                     thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Replace one date's daily and hourly rollups (default: yesterday) and
    report the rows now held for it."""
    date = date or yesterday()
    return backfill_rollups(warehouse, date, date, thresholds)


def backfill_totals(report: DataFrame) -> DataFrame:
    """Days processed and total daily and hourly rollup rows of a backfill report."""
    return report.agg(
        F.count(F.lit(1)).cast("bigint").alias("days_processed"),
        F.coalesce(F.sum("daily_route_summaries"), F.lit(0)).cast("bigint")
        .alias("total_daily_summaries"),
        F.coalesce(F.sum("hourly_route_summaries"), F.lit(0)).cast("bigint")
        .alias("total_hourly_summaries"))


def fact_dates(warehouse: Warehouse) -> list[dt.date]:
    """Service dates present in the fact table (one value per partition)."""
    return sorted(r[0] for r in warehouse.facts().select("service_date").distinct().collect())


# -- timetable ----------------------------------------------------------------------------

# Facts must have a unique stop visit and these columns set. The warehouse
# refuses fact rows that don't.
FACT_CONSTRAINTS = Constraints(STOP_VISIT_KEY, FACT_REQUIRED)


def timetable_constraints(table: str, with_casts: bool = True) -> Constraints:
    spec = SPECS[table]
    return Constraints(spec.key, spec.required, spec.cast_columns() if with_casts else [])


def load_table(warehouse: Warehouse, table: str, text: DataFrame) -> int | None:
    """Type one timetable scan, validate it and only then replace `table` in
    full. Returns the rows written, or None when validation failed (the old
    content stays)."""
    spec = SPECS[table]
    # Read every typed column now: a line that cannot be read fails here, not
    # during the write.
    ensure_checkpoint_dir(warehouse.spark)
    typed = spec.typed(text).checkpoint(eager=True)
    if sum(violations(check_table(table, typed, timetable_constraints(table))).values()):
        return None
    warehouse.replace_table(table, typed.select(*spec.columns))
    return warehouse.table(table).count()


def load_timetable(warehouse: Warehouse, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """Load the timetable files present in `folder` into the typed tables.

    Returns a report (table_name, row_count) of the tables loaded and the
    reason each other table was left unchanged (file missing, a selected
    column missing, a failed cast or date, a null or repeated key).
    """
    spark = warehouse.spark
    loaded, skipped = [], {}
    for spec in TIMETABLE:
        path = f"{folder.rstrip('/')}/{spec.file}"
        if not warehouse.path_exists(path):
            skipped[spec.table] = "file missing"
            continue
        try:
            n = load_table(warehouse, spec.table, read_timetable_csv(spark, path))
        except (PySparkException, Py4JJavaError) as exc:  # a column is missing or a line is malformed
            skipped[spec.table] = f"unreadable: {str(exc).splitlines()[0]}"
            continue
        if n is None:
            skipped[spec.table] = "validation failed"
        else:
            loaded.append((spec.table, n))
    report = spark.createDataFrame(loaded, "table_name string, row_count bigint")
    return report, skipped
