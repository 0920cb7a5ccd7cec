"""Landed raw snapshot files: listing, observation time and distributed decode.

Files are named `<feed>/YYYYMMDD/trip_updates_YYYYMMDD_HHMMSS.pb.gz`; the
observation time comes from the name (UTC wall time), never from the clock,
so replays give the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from headway.functions import name_epoch
from headway.schemas import DECODED_SNAPSHOT
from headway.sources import gtfs_realtime

# Ship the codec's code with the decode tasks, so executors need only the
# protobuf package, not an installed copy of this library.
cloudpickle.register_pickle_by_value(gtfs_realtime)

SNAPSHOT_GLOB = "trip_updates_*.pb.gz"
_FILES_PER_SLICE = 64
NO_TIME = "no observation time in the file name"


def archive_date(path) -> F.Column:
    """Date of the YYYYMMDD folder a landed file sits in."""
    day = F.regexp_extract(path, r"([0-9]{8})/trip_updates_[^/]*$", 1)
    return F.try_to_date(F.when(day != "", day), "yyyyMMdd")


def _strip_scheme(root: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", root).rstrip("/")


def relative_path(path_col: F.Column, root: str) -> F.Column:
    return F.regexp_extract(path_col, re.escape(_strip_scheme(root)) + "/(.*)$", 1)


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot file under `root`, zero-byte files included.

    A file whose name holds no valid time is listed with null times.

    Columns: path (relative to root), observed_epoch and observed_at from the
    name, archive_date from the day folder, length, payload (bytes unchanged).
    """
    content = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", SNAPSHOT_GLOB)
               .load(root))
    # The binary reader drops zero-byte files; the file index still lists them.
    # The index gives names as URIs, in which a space is %20. Only paths are joined.
    listed = spark.createDataFrame([(unquote(p),) for p in content.inputFiles()], "full_path string")
    filled = content.select(relative_path(F.col("path"), root).alias("path"), "length", "content")
    empty = (listed.select(relative_path(F.col("full_path"), root).alias("path"))
             .join(filled.select("path"), "path", "left_anti")
             .select("path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content")))
    epoch = name_epoch(F.col("path"))
    return filled.unionByName(empty).select(
        "path", epoch.alias("observed_epoch"),
        F.timestamp_add("SECOND", epoch, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("observed_at"),
        archive_date(F.col("path")).alias("archive_date"), "length", F.col("content").alias("payload"))


def _decoder_for(arrow_schema: pa.Schema, make_decoder) -> Callable:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = make_decoder()
        for batch in batches:
            # Decoded snapshots are much larger than their payloads: emit them
            # in small slices so a task holds few decoded files at a time.
            for start in range(0, batch.num_rows, _FILES_PER_SLICE):
                part = batch.slice(start, _FILES_PER_SLICE)
                rows = []
                columns = ("file_path", "observed_epoch", "landed_micros", "payload")
                for path, epoch, landed, payload in zip(*(part.column(c).to_pylist() for c in columns)):
                    row = decode(payload)
                    if epoch is None:
                        row |= {"decode_error": row["decode_error"] or NO_TIME, "entity": None}
                    row["file_path"] = path
                    row["observed_epoch"] = epoch
                    row["landed_micros"] = landed
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return decode_batches


def decode_snapshots(files: DataFrame, path_column: str = "path",
                     distinct: bool = True) -> DataFrame:
    """Decode raw payloads, one output row per file (DECODED_SNAPSHOT).

    Input needs `path_column` and `payload`, and may have `landed_at`;
    observed_epoch is taken from the file name. With `distinct`, copies of a file (same path) are decoded
    once, at the cost of shuffling payloads; a file listing already has one
    row per path and passes distinct=False. Corrupt files become rows with
    `decode_error` set; they never fail the job.
    """
    unique = files.dropDuplicates([path_column]) if distinct else files
    landed = F.unix_micros("landed_at") if "landed_at" in files.columns else F.lit(None).cast("bigint")
    prepared = unique.select(F.col(path_column).alias("file_path"), name_epoch(F.col(path_column)).alias("observed_epoch"),
                             landed.alias("landed_micros"), "payload")
    decode = _decoder_for(to_arrow_schema(DECODED_SNAPSHOT), gtfs_realtime.make_decoder)
    return prepared.mapInArrow(decode, DECODED_SNAPSHOT)


def decoded_polls(decoded: DataFrame, *extra: str) -> DataFrame:
    """Header rows of decoded files in the shape of feed_polls (the feed is the
    path's first folder), plus any `extra` columns."""
    return decoded.select(
        F.lit(None).cast("bigint").alias("snapshot_id"),
        F.regexp_extract("file_path", r"^([^/]+)/[0-9]{8}/", 1).alias("feed_id"),
        "file_path", "observed_epoch", "gtfs_realtime_version", "header_timestamp",
        "decode_error", *extra)
