"""Scheduled trips against the trips seen, worked out by hand."""

import datetime as dt

from headway.operators.schedule import service_delivery_daily

MONDAY, TUESDAY = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def test_service_delivery(spark):
    trips = spark.createDataFrame([("a", "1", "week"), ("b", "1", "week"), ("c", "2", "special"), ("d", "3", "never")],
                                  "trip_id string, route_id string, service_id string")
    days = ", ".join(f"{d} boolean" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    calendar = spark.createDataFrame(
        [("week", *[True] * 5, None, False, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
         ("never", *[True] * 7, dt.date(2024, 3, 9), dt.date(2024, 3, 1))],
        f"service_id string, {days}, start_date date, end_date date")
    exceptions = spark.createDataFrame([("week", TUESDAY, 2), ("special", TUESDAY, 1)],
                                       "service_id string, date date, exception_type int")
    facts = spark.createDataFrame(
        [(MONDAY, "a", "9"), (MONDAY, "a", "9"), (MONDAY, "x", "2"), (MONDAY, "", "2"),
         (TUESDAY, "a", "1"), (dt.date(2024, 3, 6), "a", "1")], "service_date date, trip_id string, route_id string")
    got = service_delivery_daily(facts, trips, calendar, exceptions, MONDAY, TUESDAY)
    assert sorted(map(tuple, got.collect())) == [
        (MONDAY, "1", 2, 1, 0, 50.0),  # seen under another route name
        (MONDAY, "2", 0, 0, 1, None),
        (TUESDAY, "1", 0, 0, 1, None),  # the service doesn't run that day
        (TUESDAY, "2", 1, 0, 0, 0.0),
    ]
