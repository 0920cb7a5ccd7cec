"""Missed connections against a plain Python version."""

import datetime as dt
import random
from collections import Counter

from headway.operators.connections import missed_connections, planned_connections

DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 5)]
MIDNIGHT = dt.datetime(2024, 3, 4)


def clock(seconds):
    return None if seconds is None else f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def test_against_plain_python(spark):
    rng = random.Random(9)
    # Made-up trips around midnight at four stops, some without times.
    trips = {f"t{i:02}": (rng.choice("123"), rng.choice([0, 1, None])) for i in range(40)}
    stops, facts, visits = [], [], []
    for trip, (route, direction) in trips.items():
        at = rng.choice([600, 85_000]) + 100 * rng.randrange(20)
        for seq in range(4):
            arrives, departs = [None if rng.random() < 0.1 else at + 300 * seq + wait for wait in (0, 100)]
            stop = f"s{rng.randrange(4)}"
            stops.append((trip, clock(arrives), clock(departs), stop, seq))
            for d, day in enumerate(DAYS):
                seen = [None if rng.random() < 0.3 else MIDNIGHT + dt.timedelta(d, (t or 0) + rng.randrange(900)) for t in (arrives, departs)]
                if rng.random() < 0.8:
                    facts.append((trip, day, seq, stop, *seen))
                visits.append((trip, day, seq, stop, route, direction, *(None if t is None else t + 86400 * d for t in (arrives, departs))))
    happened = {f[:3]: f[4:] for f in facts}
    planned, observed, missed = Counter(), Counter(), Counter()
    for trip, day, seq, stop, route, _, arrives, _ in visits:
        if seq == 0 or arrives is None:
            continue
        first = {}
        for t, d, s, at, r, direction, _, departs in visits:
            if s < 3 and at == stop and r != route and departs is not None and 0 <= departs - arrives <= 900:
                first[r, direction] = min(first.get((r, direction), (departs, t, d, s)), (departs, t, d, s))
        for (r, direction), (_, *visit) in first.items():
            key = stop, route, r, direction
            came, left = happened.get((trip, day, seq), (None, None))[0], happened.get(tuple(visit), (None, None))[1]
            planned[key] += 1
            observed[key] += bool(came and left)
            missed[key] += bool(came and left and left < came)
    expected = {(*k, n, observed[k], missed[k], 100 * missed[k] / observed[k] if observed[k] else None) for k, n in planned.items()}

    services = spark.createDataFrame([("x", day) for day in DAYS], "service_id string, service_date date")
    connections = planned_connections(
        spark.createDataFrame(stops, "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"),
        spark.createDataFrame([(t, *v, "x") for t, v in trips.items()], "trip_id string, route_id string, direction_id tinyint, service_id string"),
        services)
    got = missed_connections(spark.createDataFrame(
        facts, "trip_id string, service_date date, stop_sequence int, stop_id string, predicted_arrival timestamp_ntz, predicted_departure timestamp_ntz"),
        connections).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) and sum(missed.values()) > 10
