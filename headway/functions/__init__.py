"""Column expressions shared by the jobs; all run JVM-side."""

from headway.functions.columns import (
    calendar_flag,
    day_of_week,
    effective_delay,
    epoch_day,
    epoch_to_wall,
    hour_of_day,
    is_on_time,
    name_epoch,
    parse_service_date,
    resolve_vehicle,
    strict_date,
    wall_seconds,
)

__all__ = [
    "calendar_flag", "day_of_week", "effective_delay", "epoch_day", "epoch_to_wall",
    "hour_of_day", "is_on_time", "name_epoch", "parse_service_date", "resolve_vehicle",
    "strict_date", "wall_seconds",
]
