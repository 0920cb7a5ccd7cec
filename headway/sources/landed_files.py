"""A streaming source of raw snapshot files that looks only at recent folders.

Files land as `<feed>/YYYYMMDD/trip_updates_YYYYMMDD_HHMMSS.pb.gz`. Spark's own
file source lists the whole landing folder for every micro-batch and skips
zero-byte files. This one remembers the newest day and file time it has seen
and lists only the folders from `days_back` days before that day on, so a
batch costs the same after a year as on the first day. Every file is delivered
at least once: those written within `overlap_seconds` before the last one seen
come again, in case they became visible late. Sinks must take repeats.

A file that lands in an older folder than `days_back` allows isn't seen; ingest
it as a batch.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Tasks get this code with the stream, so executors need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "landed_snapshot_files"
_GLOB = "trip_updates_*.pb.gz"
_DAY = re.compile(r"[0-9]{8}")
_TASK_FILES, _TASK_BYTES, _BATCH_FILES = 1000, 128 << 20, 64


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), "/" + re.sub("^file:", "", location).strip("/")
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
    return filesystem, path.rstrip("/")


@dataclass
class Files(InputPartition):
    """Files that one task reads: path relative to the landing folder, and time in ns."""

    files: list[tuple[str, int]]


class LandedFilesReader(DataSourceStreamReader):
    """Offsets are {"day": newest day folder, "time": newest file time in ns}."""

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._days_back = int(options.get("days_back", 1))
        self._overlap = int(float(options.get("overlap_seconds", 5)) * 1e9)

    def _list(self, folder: str) -> list[fs.FileInfo]:
        filesystem, root = open_folder(self._location)
        return filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True))

    def _day_folders(self) -> list[tuple[str, str]]:
        """(day, folder) of every feed's days."""
        feeds = [f.base_name for f in self._list("") if f.type == fs.FileType.Directory]
        return [(d.base_name, f"{feed}/{d.base_name}") for feed in feeds for d in self._list(feed)
                if d.type == fs.FileType.Directory and _DAY.fullmatch(d.base_name)]

    def _files_since(self, day: str, folders: list[tuple[str, str]]) -> list[tuple[str, fs.FileInfo]]:
        """Files in the folders from `days_back` days before `day` on."""
        first = day
        if day:
            try:
                first = f"{dt.datetime.strptime(day, '%Y%m%d') - dt.timedelta(days=self._days_back):%Y%m%d}"
            except (ValueError, OverflowError):  # eight digits that are no date
                first = ""
        return [(f"{folder}/{f.base_name}", f) for name, folder in folders if name >= first
                for f in self._list(folder) if f.type == fs.FileType.File and fnmatch(f.base_name, _GLOB)]

    def initialOffset(self) -> dict:
        return {"day": "", "time": 0}

    def latestOffset(self) -> dict:
        folders = self._day_folders()
        newest = max((day for day, _ in folders), default="")
        return {"day": newest, "time": max((f.mtime_ns for _, f in self._files_since(newest, folders)), default=0)}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        found = sorted((path, f.mtime_ns, f.size) for path, f in self._files_since(start["day"], self._day_folders())
                       if start["time"] - self._overlap < f.mtime_ns <= end["time"])
        tasks, room = [], 0
        for path, time, size in found:
            if not tasks or room < size or len(tasks[-1].files) == _TASK_FILES:
                tasks.append(Files([]))
                room = _TASK_BYTES
            tasks[-1].files.append((path, time))
            room -= size
        return tasks

    def read(self, partition: Files):
        filesystem, root = open_folder(self._location)
        for at in range(0, len(partition.files), _BATCH_FILES):
            paths, times = zip(*partition.files[at:at + _BATCH_FILES])
            payloads = []
            for path in paths:
                with filesystem.open_input_stream(f"{root}/{path}", compression=None) as file:
                    payloads.append(file.read())
            landed = pa.array([time // 1000 for time in times], pa.timestamp("us", "UTC"))
            yield pa.RecordBatch.from_arrays([pa.array(paths), landed, pa.array(payloads, pa.binary())], ["path", "landed_at", "payload"])


class LandedFiles(DataSource):
    """Options: path, days_back (1), overlap_seconds (5)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "path string, landed_at timestamp, payload binary"

    def streamReader(self, schema) -> LandedFilesReader:
        return LandedFilesReader(dict(self.options))
