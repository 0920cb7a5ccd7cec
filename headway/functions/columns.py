"""Scalar column functions of the delay model.

Each returns a Column built from built-in Spark functions, so it stays inside
whole-stage code generation. None consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_service_date(text: Column) -> Column:
    """A feed's YYYYMMDD start date, or null unless it is exactly eight digits
    naming a real calendar date (so 20240230, 2024035 and 2024-03-05 fail)."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def strict_date(text: Column) -> Column:
    """A timetable's YYYYMMDD date; a value that does not parse fails the job."""
    return F.to_date(text, "yyyyMMdd")


def resolve_vehicle(vehicle: Column) -> Column:
    """Vehicle id if present (an empty id stays ''), else its label, else null."""
    return F.coalesce(vehicle.getField("id"), vehicle.getField("label"))


def epoch_to_wall(epoch: Column, time_zone: str = "UTC") -> Column:
    """Epoch seconds as a zone-less wall-clock timestamp in `time_zone`.

    The UTC wall time is plain arithmetic on the epoch; other zones are
    converted from it, so daylight-saving gaps and repeats follow the zone
    rules while ordering should still use the epoch itself.
    """
    utc = F.timestamp_add("SECOND", epoch, _unix_epoch())
    if time_zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def wall_seconds(wall: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a zone-less wall-clock timestamp."""
    days = F.unix_date(wall.cast("date")).cast("bigint")
    return days * 86400 + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)


def epoch_day(epoch: Column) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))


def effective_delay(arrival_delay: Column, departure_delay: Column) -> Column:
    """Arrival delay, else departure delay; 0 is a value, not a gap."""
    return F.coalesce(arrival_delay, departure_delay)


def is_on_time(delay: Column, early: int, late: int) -> Column:
    """True when early <= delay <= late; null when the delay is null."""
    return delay.between(F.lit(early), F.lit(late))


def hour_of_day(predicted_arrival: Column, observed_at: Column) -> Column:
    """Hour of the predicted arrival, else of the observation (never departure)."""
    return F.hour(F.coalesce(predicted_arrival, observed_at)).cast("tinyint")


def day_of_week(observed_at: Column) -> Column:
    """Weekday of the observation, Monday = 0 ... Sunday = 6."""
    return F.weekday(observed_at).cast("tinyint")


def calendar_flag(text: Column) -> Column:
    """Timetable weekday flag: '1' is true, any other text false, null stays null."""
    return text == F.lit("1")


def name_epoch(path: Column) -> Column:
    """Observation epoch encoded in a landed file name
    `trip_updates_YYYYMMDD_HHMMSS.pb.gz`, read as UTC wall time; null when
    the name holds no such time, or one that does not exist."""
    name = r"trip_updates_([0-9]{8})_([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\.pb\.gz$"
    part = lambda i: F.regexp_extract(path, name, i)
    days = F.unix_date(F.try_to_date(F.nullif(part(1), F.lit("")), "yyyyMMdd")).cast("bigint")
    number = lambda i: part(i).try_cast("int")
    return days * 86400 + number(2) * 3600 + number(3) * 60 + number(4)
