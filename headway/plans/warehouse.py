"""The tables of one deployment and the writes that keep them consistent.

Tables are Parquet catalog tables under one location: the stop delay fact
table partitioned by service_date and trip, both rollups by service_date, the
poll log and the raw archive by day, and six timetable tables. Writes:

* facts are upserted by stop visit, rewriting only the partitions a batch
  touches (dynamic partition overwrite): a partition holds the trips of one
  service date that share a hash. Or they are appended to a fact log that
  readers merge on read and compaction folds in later, so a frequent
  micro-batch costs its own size. A batch that lacks a required value is
  refused before anything is written;
* rollup dates are replaced, and a requested date with no rows is emptied;
* the poll log is appended, skipping snapshots already logged, with ids
  continuing from the previous maximum;
* timetable tables are replaced in full, only after validation: the new rows
  go to a folder of their own, to which the table is switched once they are
  complete. Readers and a writer that fails midway keep the old rows.
"""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway import schemas as S
from headway.operators import rollups
from headway.operators.events import keep_latest
from headway.operators.health import number_polls
from headway.session import ensure_checkpoint_dir, matching_paths

ARCHIVE = T.StructType([
    T.StructField("archive_date", T.DateType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("payload", T.BinaryType(), False),
])

# Partitions of a service date in the fact table. An upsert of few trips
# rewrites few of them; the number must stay the same for a location.
TRIP_PARTITIONS = 8
TRIP_PARTITION = T.StructField("trip_partition", T.IntegerType(), False)

POLL_DAY = T.StructField("polled_on", T.DateType())
SNAPSHOT_DAY = T.StructField("observed_on", T.DateType())

# name -> (schema, partition columns, extra table options)
TABLES: dict[str, tuple[T.StructType, tuple[str, ...], dict[str, str]]] = {
    "stop_delay_events": (T.StructType([*S.STOP_DELAY_EVENTS.fields, TRIP_PARTITION]),
                          ("service_date", "trip_partition"), {}),
    # Appended fact rows not yet folded into stop_delay_events.
    "fact_log": (S.STOP_DELAY_EVENTS, ("service_date",), {}),
    "rejected_updates": (T.StructType([*S.REJECTED_UPDATES.fields, SNAPSHOT_DAY]), ("observed_on",), {}),
    "route_counts": (S.ROUTE_COUNTS, ("service_date",), {}),
    "daily_route_summary": (S.DAILY_ROUTE_SUMMARY, ("service_date",), {}),
    "hourly_route_summary": (S.HOURLY_ROUTE_SUMMARY, ("service_date",), {}),
    "poll_log": (T.StructType([*S.POLL_LOG.fields, POLL_DAY]), ("polled_on",), {}),
    # The highest id given to a poll, in one row.
    "last_poll_id": (T.StructType([T.StructField("poll_id", T.IntegerType())]), (), {}),
    "snapshot_archive": (ARCHIVE, ("archive_date",), {"compression": "gzip"}),
    "gtfs_routes": (S.GTFS_ROUTES, (), {}),
    "gtfs_stops": (S.GTFS_STOPS, (), {}),
    "gtfs_trips": (S.GTFS_TRIPS, (), {}),
    "gtfs_stop_times": (S.GTFS_STOP_TIMES, (), {}),
    "gtfs_calendar": (S.GTFS_CALENDAR, (), {}),
    "gtfs_calendar_dates": (S.GTFS_CALENDAR_DATES, (), {}),
}


class ConstraintViolation(ValueError):
    """Rows that a table doesn't take; nothing of their batch was written."""


KEPT_PLACES = 300_000  # places of files in their source, of about 200 bytes, sent to every executor


def _is_stored(rows: DataFrame) -> bool:
    """Whether rows come straight from files, which then tell their place."""
    try:
        return bool(rows.select("_metadata.row_index").columns)
    except AnalysisException:
        return False


def trip_partition() -> Column:
    return F.pmod(F.hash("trip_id"), F.lit(TRIP_PARTITIONS)).alias("trip_partition")


_VERSION = "version-"  # folders of tables that are replaced in full, in the order of their names


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Catalog tables stored under `location` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or "headway_" + hashlib.sha1(
            self.location.encode()).hexdigest()[:12]
        self.create_tables()

    # -- declaration -----------------------------------------------------------------

    def create_tables(self) -> None:
        """Declare every table if absent and pick up partitions already on disk."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                       f"LOCATION '{self.location}'")
        for name, (schema, partition, options) in TABLES.items():
            registered = self.spark.catalog.tableExists(self.name(name))
            parts = f" PARTITIONED BY ({', '.join(partition)})" if partition else ""
            opts = (" OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
                    if options else "")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({_ddl(schema)}) USING parquet"
                f"{opts}{parts} LOCATION '{self._latest_version(name)}'")
            if partition and not registered and self._exists(f"{self.location}/{name}"):
                # A table folder written by an earlier session: register its partitions.
                self.spark.sql(f"ALTER TABLE {self.name(name)} RECOVER PARTITIONS")

    def _latest_version(self, table: str) -> str:
        """Folder of a table's rows: that of its last complete replacement, if any."""
        versions = matching_paths(self.spark, f"{self.location}/{table}/{_VERSION}*/_SUCCESS")
        return max(versions).rsplit("/", 1)[0] if versions else f"{self.location}/{table}"

    def path_exists(self, location: str) -> bool:
        return self._exists(location)

    def _exists(self, location: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return path.getFileSystem(conf).exists(path)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table(self, table: str) -> DataFrame:
        """Current content of a table. The cached file listing is refreshed
        first: streaming micro-batches write through their own session."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def _columns(self, table: str) -> list[str]:
        return self.table(table).columns

    @contextmanager
    def _dynamic_overwrite(self, session: SparkSession):
        """The mode must hold in the session that writes: with the default mode
        an overwrite would delete every other partition."""
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            yield
        finally:
            session.conf.set(key, previous)

    def _overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in `rows`."""
        with self._dynamic_overwrite(rows.sparkSession):
            rows.select(*self._columns(table)).write.insertInto(self.name(table), overwrite=True)

    def _held_partitions(self, table: str) -> list[dict[str, str]]:
        """The partitions that a table has: values by column, as text."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [dict(part.split("=", 1) for part in r[0].split("/")) for r in rows]

    def _empty_partition(self, table: str, values: dict[str, str]) -> None:
        """Remove every row of one partition."""
        schema, _, _ = TABLES[table]
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in schema.fields if f.name not in values)
        spec = ", ".join(f"`{column}` = '{value}'" for column, value in values.items())
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({spec}) SELECT {cols} WHERE false")

    # -- facts -------------------------------------------------------------------------

    def _checked(self, facts: DataFrame) -> DataFrame:
        """Write fact rows once to the checkpoint folder, which cuts their
        lineage; refuse them if a required column holds a null. Nulls are
        counted while the rows are written."""
        ensure_checkpoint_dir(self.spark)
        nulls = Observation()
        required = [*S.STOP_VISIT_KEY, *S.FACT_REQUIRED]
        rows = facts.select(*S.FACT_COLUMNS).observe(
            nulls, *(F.count_if(F.col(c).isNull()).alias(c) for c in required)).checkpoint(eager=True)
        missing = {column: n for column, n in nulls.get.items() if n}
        if missing:
            raise ConstraintViolation(f"stop_delay_events: rows without a value, by column: {missing}")
        return rows

    def _stage(self, events: DataFrame) -> tuple[DataFrame, int, list]:
        """A checked batch with its row count and service dates."""
        batch = self._checked(events)
        per_date = batch.groupBy("service_date").count().collect()  # a row per date
        return batch, sum(r["count"] for r in per_date), sorted(r["service_date"] for r in per_date)

    def _merge_into_base(self, extra: DataFrame) -> None:
        """Rewrite the base partitions that `extra` touches as keep-latest over
        their current rows and `extra`."""
        extra = extra.withColumn("trip_partition", trip_partition())
        touched: dict = {}
        for r in extra.select("service_date", "trip_partition").distinct().collect():  # partitions, not rows
            touched.setdefault(r["service_date"], []).append(r["trip_partition"])
        where = F.lit(False)
        for day, parts in touched.items():
            where |= (F.col("service_date") == F.lit(day)) & F.col("trip_partition").isin(parts)
        partition = ["service_date", "trip_partition"]
        rows = (self.table("stop_delay_events").where(where).unionByName(extra)
                .repartition(*partition))  # a file per partition; serves keep-latest too
        # Files sorted by route let route filters skip row groups.
        self._overwrite_partitions("stop_delay_events", keep_latest(rows, "trip_partition")
                                   .sortWithinPartitions(*partition, "route_id"))

    def upsert_facts(self, events: DataFrame) -> tuple[int, list]:
        """Insert or replace whole fact rows by stop visit; returns the batch's
        event count and the service dates it touched.

        The staged batch is merged with the partitions that hold its trips,
        which are rewritten; no other file changes. Keeping the greatest
        (observed_epoch, file_path, entity_index, update_index) per visit
        makes the result independent of batch order and of replays.
        """
        batch, n, dates = self._stage(events)
        if dates:
            self._merge_into_base(batch)
        return n, dates

    def append_facts(self, events: DataFrame) -> tuple[int, list]:
        """Append a batch to the fact log; readers see it at once through
        facts(). A replayed batch adds identical rows, which keep-latest
        resolves, so replays do not change the facts."""
        batch, n, dates = self._stage(events)
        if dates:
            batch.select(*self._columns("fact_log")).write.insertInto(self.name("fact_log"))
        return n, dates

    def compact_facts(self) -> list:
        """Fold the fact log into the base table, date by touched date, then
        empty those log partitions. Returns the dates compacted. Until the
        log is emptied, readers still merge it, so a crash in between loses
        nothing."""
        log = self.table("fact_log")
        dates = sorted(r[0] for r in log.select("service_date").distinct().collect())
        if not dates:
            return []
        self._merge_into_base(log.where(F.col("service_date").isin(dates)).select(*S.FACT_COLUMNS))
        for day in dates:
            self._empty_partition("fact_log", {"service_date": day.isoformat()})
        return dates

    def replace_facts(self, rows: DataFrame, dates: list) -> None:
        """Make `rows`, the latest per stop visit, the complete content of the
        fact table for `dates`."""
        facts = self._checked(keep_latest(rows)).withColumn("trip_partition", trip_partition())
        written = {(r[0].isoformat(), str(r[1])) for r in facts.select("service_date", "trip_partition").distinct().collect()}
        self._overwrite_partitions("stop_delay_events", facts.repartition("service_date", "trip_partition"))
        days = {day.isoformat() for day in dates}
        for table in ("stop_delay_events", "fact_log"):
            for part in self._held_partitions(table):
                if part["service_date"] in days and tuple(part.values()) not in written:
                    self._empty_partition(table, part)

    def facts(self) -> DataFrame:
        """The fact table as readers see it: the base table, merged on read
        with any rows still in the fact log. Date filters reach both scans
        (service_date is part of the keep-latest key)."""
        base = self.table("stop_delay_events").select(*S.FACT_COLUMNS)
        log = self.table("fact_log").select(*S.FACT_COLUMNS)
        if not log.limit(1).count():
            return base
        return keep_latest(base.unionByName(log))

    def quarantine(self, rejected: DataFrame) -> None:
        """Append rejected stop updates that the quarantine does not hold yet.

        The quarantine is partitioned by day of the snapshot, so only the
        batch's own days are read, and each gets one more file.
        """
        ensure_checkpoint_dir(self.spark)
        staged = rejected.checkpoint(eager=True)
        days = [r[0] for r in staged.select("observed_on").distinct().collect()]
        held = self.table("rejected_updates").where(F.col("observed_on").isin(days) | F.col("observed_on").isNull())
        (staged.join(held.select(*S.REJECTED_KEY), S.REJECTED_KEY, "left_anti").select(*self._columns("rejected_updates"))
         .repartition("observed_on").write.insertInto(self.name("rejected_updates")))

    def rejected_updates(self) -> DataFrame:
        """The quarantine, one row per rejected stop update."""
        return self.table("rejected_updates").select(*S.REJECTED_UPDATES.names)

    def counted_facts(self, dates: list) -> DataFrame:
        """Counts of the facts of `dates` (ROUTE_COUNTS), kept from one call to the next.

        A fact file never changes, so only files written since the last call
        are read. Counts of files that have been replaced are left out.
        """
        self.compact_facts()
        facts = self.table("stop_delay_events").where(F.col("service_date").isin(dates))
        # One write gives files in several partitions the same name.
        days = {f"service_date={day.isoformat()}" for day in dates}
        paths = ("/".join(unquote(path).split("/")[-3:]) for path in facts.inputFiles())  # of all dates
        files = {path for path in paths if path.split("/")[0] in days}
        counts = self.table("route_counts").where(F.col("service_date").isin(dates))
        new = sorted(files - {r[0] for r in counts.select("source").distinct().collect()})
        if new:
            source = F.substring_index("_metadata.file_path", "/", -3)
            names = {path.rsplit("/", 1)[1] for path in new}  # which other files aren't opened for
            fresh = rollups.route_counts(facts.where(F.col("_metadata.file_name").isin(names) & source.isin(new)), source)
            fresh.select(*self._columns("route_counts")).repartition("service_date").write.insertInto(self.name("route_counts"))
        counts = self.table("route_counts").where(F.col("service_date").isin(dates))
        return counts.where(F.col("source").isin(sorted(files)))

    # -- rollups -----------------------------------------------------------------------

    def replace_dates(self, table: str, rows: DataFrame, dates: list) -> None:
        """Make `rows` the complete content of `table` for each of `dates`.

        The rows are staged once; dates present in them are rewritten in one
        job and requested dates without rows are emptied, so routes without
        events leave no stale rows behind.
        """
        ensure_checkpoint_dir(self.spark)
        staged = rows.checkpoint(eager=True)
        written = {r[0] for r in staged.select("service_date").distinct().collect()}
        self._overwrite_partitions(table, staged)
        gone = {day.isoformat() for day in set(dates) - written}
        for part in self._held_partitions(table):
            if part["service_date"] in gone:
                self._empty_partition(table, part)

    def replace_rollup_dates(self, table: str, rows: DataFrame, dates: list) -> None:
        self.replace_dates(table, rows, dates)

    def rows_per_date(self, table: str, dates: list) -> DataFrame:
        return (self.table(table).where(F.col("service_date").isin(dates))
                .groupBy("service_date").agg(F.count(F.lit(1)).alias("rows")))

    # -- poll log ----------------------------------------------------------------------

    def append_poll_log(self, records: DataFrame) -> None:
        """Append poll records not yet logged (by file_path), numbered after
        the highest id so far in poll order. Replays add nothing.

        The log is partitioned by day of the poll. A logged copy of a snapshot
        has the same poll time, so only the batch's own days are read, and each
        gets one more file. Ids are taken before the rows are written: a
        batch that fails in between leaves a gap, never an id twice.
        """
        ensure_checkpoint_dir(self.spark)
        day = F.to_date("polled_at").alias("polled_on")
        staged = records.dropDuplicates(["file_path"]).select("*", day).checkpoint(eager=True)
        days = [r[0] for r in staged.select("polled_on").distinct().collect()]
        logged = self.table("poll_log").where(F.col("polled_on").isin(days) | F.col("polled_on").isNull()).select("file_path")
        fresh = staged.join(logged, "file_path", "left_anti").checkpoint(eager=True)
        added = fresh.count()
        if not added:
            return
        last = self.table("last_poll_id").agg(F.max("poll_id")).first()[0]
        if last is None:  # a new log, or the last writer was stopped here
            last = self.table("poll_log").agg(F.max("poll_id")).first()[0] or 0
        self.spark.createDataFrame([(last + added,)], "poll_id int").write.insertInto(self.name("last_poll_id"), overwrite=True)
        numbered = number_polls(fresh, first=last + 1).select("*", day)
        numbered.select(*self._columns("poll_log")).repartition("polled_on").write.insertInto(self.name("poll_log"))

    def poll_log(self) -> DataFrame:
        """The feed health log, one row per poll."""
        return self.table("poll_log").select(*S.POLL_LOG_COLUMNS)

    # -- archive -----------------------------------------------------------------------

    def archive(self, files: DataFrame) -> None:
        """Keep raw files (path, landed_at, payload) by day, compressed, each
        path once; files already archived are skipped.

        Rows to keep are chosen by path and place in their source file, so
        payloads aren't shuffled. Only files that aren't read from storage,
        and batches of more than KEPT_PLACES files, take that way.
        """
        from headway.sources.raw_files import archive_date

        day = archive_date(F.col("path")).alias("archive_date")
        days = [r[0] for r in files.select(day).distinct().collect()]
        # Files outside a day folder have no date.
        have = self.table("snapshot_archive").where(F.col("archive_date").isin(days) | F.col("archive_date").isNull()).select("path")
        if _is_stored(files):
            ensure_checkpoint_dir(self.spark)
            place = F.struct("_metadata.file_path", "_metadata.row_index")
            chosen = (files.select("path", place.alias("place")).groupBy("path").agg(F.min("place").alias("place"))
                      .join(have, "path", "left_anti").select("place").checkpoint())
            new = files.withColumn("place", place).join(
                F.broadcast(chosen) if chosen.count() <= KEPT_PLACES else chosen, "place", "left_semi")
        else:
            new = files.dropDuplicates(["path"]).join(have, "path", "left_anti")
        new.select("*", day).select(*self._columns("snapshot_archive")).write.insertInto(self.name("snapshot_archive"))

    # -- timetable ---------------------------------------------------------------------

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Replace a whole unpartitioned table.

        The rows are written to a new folder first; one catalog statement then
        switches the table to it. Earlier folders stay for readers that
        still use them.
        """
        versions = matching_paths(self.spark, f"{self.location}/{table}/{_VERSION}*")
        last = max((int(v.rsplit(_VERSION, 1)[1][:8]) for v in versions), default=0)
        folder = f"{self.location}/{table}/{_VERSION}{last + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self._columns(table)).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
