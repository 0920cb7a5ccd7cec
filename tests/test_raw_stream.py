"""Raw files that land for the stream."""

import datetime as dt
import glob
import gzip
import os

from headway.plans import jobs
from headway.plans.warehouse import Warehouse
from headway.sources.landed_files import Files, LandedFilesReader
from headway.streaming.ingest import stream_raw_ingest


def test_zero_byte_files_are_logged_once(spark, scratch):
    # Made-up files: an empty snapshot, and broken writes of zero bytes.
    day = f"{scratch}/landing/feed/20240105"
    os.makedirs(day)
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    landed = [("080000", gzip.compress(b"")), ("080100", b""), ("080200", b"")]
    for run in (landed[:2], landed[2:]):
        for at, data in run:
            with open(f"{day}/trip_updates_20240105_{at}.pb.gz", "wb") as file:
                file.write(data)
        stream_raw_ingest(spark, f"{scratch}/landing", warehouse, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    log = [r.file_path[-12:-6] for r in warehouse.table("poll_log").orderBy("file_path").collect()]
    assert log == ["080000", "080100", "080200"]


def test_a_batch_lists_recent_folders_only(scratch, monkeypatch):
    clock = iter(range(1_700_000_000, 1_800_000_000))

    def land(day, name, data=b"x"):
        path = f"{scratch}/feed/{day}/trip_updates_{name}.pb.gz"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)
        os.utime(path, (0, next(clock)))

    for day in ("20240101", "20240102", "20240103"):
        land(day, "a")
    reader = LandedFilesReader({"path": f"file:{scratch}", "overlap_seconds": "0"})
    listed, plain = [], reader._list
    monkeypatch.setattr(reader, "_list", lambda folder: listed.append(folder) or plain(folder))
    first = reader.latestOffset()
    assert [len(p.files) for p in reader.partitions(reader.initialOffset(), first)] == [3]
    land("20240102", "late", b"")
    land("20240104", "b")
    land("20240101", "too late")
    listed.clear()
    second = reader.latestOffset()
    late = [path for part in reader.partitions(first, second) for path, _ in part.files]
    assert late == ["feed/20240102/trip_updates_late.pb.gz", "feed/20240104/trip_updates_b.pb.gz"]
    assert "feed/20240101" not in listed and set(listed) >= {"feed/20240102", "feed/20240104"}
    (batch,) = reader.read(Files([(path, 0) for path in late]))
    assert (batch["path"].to_pylist(), batch["payload"].to_pylist()) == (late, [b"", b"x"])


def test_log_of_raw_files(spark, scratch):
    # Made-up files: one without a time in its name, one broken, one that landed twice.
    at = lambda minute: dt.datetime(2024, 3, 6, 0, minute, tzinfo=dt.timezone.utc)
    good = gzip.compress(b"")
    files = spark.createDataFrame(
        [("f/20240305/trip_updates_20240305_235900.pb.gz", at(1), good), ("f/20240306/trip_updates_x.pb.gz", at(2), good),
         ("f/20240306/trip_updates_20240306_000300.pb.gz", at(9), b"")], "path string, landed_at timestamp, payload binary")
    wh = Warehouse(spark, scratch)
    jobs.log_raw_files(wh, files.limit(1).union(files.limit(1)))
    before = set(glob.glob(f"{scratch}/poll_log/**/*.parquet", recursive=True))
    for _ in range(2):
        jobs.log_raw_files(wh, files)
    rows = wh.poll_log().orderBy("poll_id").collect()
    assert [(r.poll_id, r.polled_at.minute, bool(r.error_message)) for r in rows] == [(1, 59, False), (2, 2, True), (3, 3, True)]
    added = set(glob.glob(f"{scratch}/poll_log/**/*.parquet", recursive=True)) - before
    assert len(added) == 1 and "polled_on=2024-03-06/" in added.pop()
