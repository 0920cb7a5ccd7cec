"""Structured Streaming ingest of landed snapshots.

Two landing layouts are read as file streams:

* decoded snapshots: Parquet files of LANDED_SNAPSHOT rows (one row per
  snapshot: header fields and its entities in feed order);
* raw files: `<feed>/YYYYMMDD/trip_updates_YYYYMMDD_HHMMSS.pb.gz`, read
  from recent day folders and decoded on executors.

Each micro-batch goes through `foreachBatch` into the same batch jobs as a
replay: the fact upsert keeps the greatest (observed_epoch, file_path,
entity_index, update_index) per stop visit and the poll log skips logged
snapshots, so a replayed micro-batch changes nothing and late snapshots are
folded in rather than dropped. There is no watermark. Progress lives in the
checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.config import POLL_INTERVAL_SECONDS
from headway.functions import epoch_day
from headway.operators.events import decoded_entities, flatten_events, snapshot_entities
from headway.operators.health import poll_records, snapshot_event_counts
from headway.plans import jobs
from headway.plans.warehouse import Warehouse
from headway.schemas import DELAY_EVENT_COLUMNS, FEED_ENTITY
from headway.session import matching_paths, nested_rows_singly
from headway.sources.landed_files import FORMAT, LandedFiles

# A decoded snapshot as it lands for streaming.
LANDED_SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("feed_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("observed_epoch", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("gtfs_realtime_version", T.StringType()),
    T.StructField("header_timestamp", T.LongType()),
    T.StructField("decode_error", T.StringType()),
    T.StructField("entity", T.ArrayType(FEED_ENTITY)),
])


def unnest_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """LANDED_SNAPSHOT rows back to the (polls, entities) pair of tables."""
    polls = snapshots.drop("entity")
    entities = snapshots.select("snapshot_id", F.explode("entity").alias("e")).select(
        "snapshot_id", "e.entity_index", "e.entity_id", "e.trip_update")
    return polls, entities


def read_landed_snapshots(spark: SparkSession, landing: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Stream of decoded snapshots landing as Parquet files, oldest files first."""
    reader = spark.readStream.schema(LANDED_SNAPSHOT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_raw_files(spark: SparkSession, root: str, days_back: int = 1) -> DataFrame:
    """Stream of raw snapshot files landing under `root`: path relative to root,
    landed_at and payload. Zero-byte files are included; see sources.landed_files."""
    spark.dataSource.register(LandedFiles)
    return spark.readStream.format(FORMAT).option("days_back", days_back).load(root)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{POLL_INTERVAL_SECONDS} seconds")
    with nested_rows_singly(stream.sparkSession):  # a stream keeps the settings that it starts with
        return writer.start()


def _persisted(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep a micro-batch on disk while a handler reads it several times.
    Whole snapshots are large; in memory they would crowd out the handler's work."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def stream_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = False,
                  rollups: bool = False, compact_every: int | None = None) -> StreamingQuery:
    """Upsert facts and append poll log rows for every micro-batch of decoded
    snapshots; with `rollups`, re-aggregate the service dates each batch
    touched from the whole fact table.

    With `compact_every` = k, micro-batches append to the fact log instead
    of rewriting their dates, and every k-th batch folds the log into the
    base table: per-batch cost then follows the batch, not the day.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        polls, entities = unnest_snapshots(batch)
        # Entities land with their snapshot, so the two need not be joined again.
        result = jobs.ingest(warehouse, polls, entities, append=bool(compact_every), joined=decoded_entities(batch))
        if compact_every and batch_id % compact_every == compact_every - 1:
            warehouse.compact_facts()
        if rollups:
            jobs.run_rollups(warehouse, result["dates"])

    return _start(read_landed_snapshots(spark, landing, files_per_batch), _persisted(handle),
                  checkpoint, available_now, "headway_ingest")


def stream_raw_ingest(spark: SparkSession, root: str, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = False, compact_every: int = 10) -> StreamingQuery:
    """Decode and log raw files as they land, zero-byte files included, and add
    their facts to the fact log, which every `compact_every`-th batch folds
    into the base table. A batch costs its own files, not those before it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest(warehouse, raw_files=batch, unique_files=True, append=True)
        if batch_id % compact_every == compact_every - 1:
            warehouse.compact_facts()

    return _start(read_raw_files(spark, root), handle, checkpoint, available_now, "headway_raw_ingest")


def stream_poll_health(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                       files_per_batch: int | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Append one poll log row per landed snapshot, failed ones included."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        polls, entities = unnest_snapshots(batch)
        warehouse.append_poll_log(poll_records(snapshot_event_counts(polls, entities)))

    return _start(read_landed_snapshots(spark, landing, files_per_batch), _persisted(handle),
                  checkpoint, available_now, "headway_poll_health")


def stream_delay_events(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Write the delay events of landed snapshots to Parquet at `output`.

    A snapshot that lands again is dropped: its poll time is the same, so it
    is looked for among the events written for its day. The stream keeps no
    state, however long it runs, and a repeat is found however late it comes.
    Each micro-batch replaces what an earlier attempt of it wrote.
    """
    output = output.rstrip("/")
    polled_on = F.coalesce(epoch_day(F.col("observed_epoch")), F.lit("1970-01-01").cast("date")).alias("polled_on")

    def handle(batch: DataFrame, batch_id: int) -> None:
        polls, entities = unnest_snapshots(batch)
        days = [f"{output}/polled_on={r[0]}" for r in polls.select(polled_on).distinct().collect()]
        days = [day for day in days if matching_paths(spark, day)]
        if days:
            written = spark.read.schema("snapshot_id bigint, polled_on date, batch_id bigint").option("basePath", output).parquet(*days)
            polls = polls.join(written.where(F.col("batch_id") != batch_id), "snapshot_id", "left_anti")
        events = flatten_events(snapshot_entities(polls, entities))
        (events.select(*DELAY_EVENT_COLUMNS, polled_on, F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("polled_on", "batch_id").parquet(output))

    return _start(read_landed_snapshots(spark, landing, files_per_batch), _persisted(handle), checkpoint,
                  available_now, "headway_delay_events")


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """Events written by stream_delay_events, without the columns of its folders."""
    return spark.read.parquet(output).select(*DELAY_EVENT_COLUMNS)
