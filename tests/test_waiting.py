"""Waiting times against a plain Python version."""

import datetime as dt
import random

from headway.operators.waiting import excess_wait_daily

DAY = dt.date(2024, 3, 5)


def wait(times):
    gaps = [b - a for a, b in zip(sorted(times), sorted(times)[1:])]
    return sum(g * g for g in gaps) / (2 * sum(gaps)) if sum(gaps) else None


def test_against_plain_python(spark):
    rng = random.Random(10)
    # Made-up trips: some not in the timetable, some on another route than planned, some without times.
    trips = [(f"t{i}", rng.choice("12"), rng.choice([0, None]), rng.choice(["runs", "runs", "rests"])) for i in range(40)]
    stop_times, facts, visits = [], [], {}
    for trip, route, direction, service in trips:
        for seq in range(3):
            stop, at = f"s{seq}", rng.randrange(80_000, 100_000)
            text = None if stop == "s2" and rng.random() < 0.1 else f"{at // 3600}:{at // 60 % 60:02}:{at % 60:02}"
            stop_times.append((trip, *rng.choice([(text, "1"), (None, text)]), stop, seq))
            if service == "runs":
                visits.setdefault((route, direction, stop), ([], []))[1].append(at if text else None)
    planned = {t: (r, d) for t, r, d, _ in trips}
    for i in range(150):
        trip, stop, at = rng.choice([*planned, "extra", ""]), f"s{rng.randrange(4)}", rng.choice([None, *range(0, 90_000, 7)])
        came = None if at is None else dt.datetime(2024, 3, 5) + dt.timedelta(seconds=at)
        facts.append((trip, DAY, stop, "9", 1, *rng.choice([(came, dt.datetime(2000, 1, 1) if came else None), (None, came)])))
        if trip and came:
            visits.setdefault((*planned.get(trip, ("9", 1)), stop), ([], []))[0].append(at)
    expected = {}
    for (route, direction, stop), (seen, due) in visits.items():
        waits = wait(seen), None if None in due else wait(due)
        expected[DAY, route, direction, stop] = (len(seen), len(due), *waits, None if None in waits else waits[0] - waits[1])
    got = excess_wait_daily(
        spark.createDataFrame(facts, "trip_id string, service_date date, stop_id string, route_id string, direction_id tinyint, "
                                     "predicted_arrival timestamp_ntz, predicted_departure timestamp_ntz"),
        spark.createDataFrame(stop_times, "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"),
        spark.createDataFrame(trips, "trip_id string, route_id string, direction_id tinyint, service_id string"),
        spark.createDataFrame([("runs", DAY)], "service_id string, service_date date"), DAY, DAY).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected and len(got) == len(expected)
