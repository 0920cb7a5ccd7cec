"""Static GTFS timetable: headered CSV scans and typed table loaders.

Every CSV value is read as text and columns are picked by header name, so
column order and extra columns do not matter and ids such as `001` keep
their zeros. Casts use try_cast so that bad values are counted by the
validation step rather than failing mid-write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import calendar_flag

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def read_timetable_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered GTFS text file (or a folder of them) with every value as text.

    `escape='"'` reads doubled quotes inside quoted fields; empty fields are
    null; whitespace is kept. A malformed line fails the scan.
    """
    text = (spark.read.option("header", "true")
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("inferSchema", "false")
            .csv(path))
    # A byte-order mark may survive in the first header name.
    return text.toDF(*[c.lstrip("\ufeff").strip() for c in text.columns])


def _date_text(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


@dataclass(frozen=True)
class TableSpec:
    """How one timetable file becomes a typed table."""

    file: str
    table: str
    key: list[str]
    required: list[str]
    # column -> (text column, typed expression); a typed null from a non-null
    # text is a failed cast.
    columns: dict[str, Callable[[Column], Column]]

    def typed(self, text: DataFrame) -> DataFrame:
        """The typed table, plus one `_bad_<column>` flag per cast column."""
        out, bad = [], []
        for name, convert in self.columns.items():
            raw = F.col(f"`{name}`")
            value = convert(raw)
            out.append(value.alias(name))
            if convert is not _text:
                bad.append((raw.isNotNull() & value.isNull()).alias(f"_bad_{name}"))
        return text.select(*out, *bad)

    def cast_columns(self) -> list[str]:
        return [c for c, f in self.columns.items() if f is not _text]


def _text(c: Column) -> Column:
    return c


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _tinyint(c: Column) -> Column:
    return c.try_cast("tinyint")


def _double(c: Column) -> Column:
    # A plain cast would also take NaN, Infinity and literals such as 1.5d.
    plain = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return F.when(c.rlike(plain), c.try_cast("double"))


def _flag(c: Column) -> Column:
    return calendar_flag(c)


TIMETABLE: list[TableSpec] = [
    TableSpec("routes.txt", "gtfs_routes", ["route_id"], ["route_id"],
              {"route_id": _text, "route_short_name": _text, "route_long_name": _text,
               "route_type": _int}),
    TableSpec("stops.txt", "gtfs_stops", ["stop_id"], ["stop_id"],
              {"stop_id": _text, "stop_name": _text, "stop_lat": _double, "stop_lon": _double}),
    TableSpec("trips.txt", "gtfs_trips", ["trip_id"], ["trip_id"],
              {"trip_id": _text, "route_id": _text, "service_id": _text,
               "trip_headsign": _text, "direction_id": _tinyint}),
    TableSpec("stop_times.txt", "gtfs_stop_times", ["trip_id", "stop_sequence"],
              ["trip_id", "stop_sequence", "stop_id"],
              {"trip_id": _text, "stop_sequence": _int, "stop_id": _text,
               "arrival_time": _text, "departure_time": _text}),
    TableSpec("calendar.txt", "gtfs_calendar", ["service_id"], ["service_id"],
              {"service_id": _text, **{d: _flag for d in WEEKDAYS},
               "start_date": _date_text, "end_date": _date_text}),
    TableSpec("calendar_dates.txt", "gtfs_calendar_dates", ["service_id", "date"],
              ["service_id", "date"],
              {"service_id": _text, "date": _date_text, "exception_type": _int}),
]
SPECS = {spec.table: spec for spec in TIMETABLE}


def typed_table(table: str, text: DataFrame) -> DataFrame:
    """The typed form of a timetable scan, without validation flags."""
    spec = SPECS[table]
    return spec.typed(text).select(*spec.columns)
