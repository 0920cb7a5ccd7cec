"""Outages of feeds against a plain Python version."""

import datetime as dt
import random

from headway.operators.health import feed_outages
from headway.plans import queries
from tests.compare import data_dir


def by_hand(polls):
    rows = set()
    for feed in {p[0] for p in polls}:
        own = [(at, error is None and not (header is not None and at - header > 300)) for f, at, header, error in polls
               if f == feed and at is not None]
        usable = {at for at, good in own if good}
        times = sorted(usable | {min(own)[0], max(own)[0]}) if own else []
        for a, b in zip(times, times[1:]):
            if b - a > 300:
                wall = [dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None) for t in (a, b)]
                rows.add((feed, *wall, b - a, sum(a <= at <= b and not good for at, good in own), not any(at >= b for at in usable)))
    return rows


def test_against_plain_python(spark):
    rng = random.Random(8)
    # Made-up polls: feeds that fail at the start or end, one that never works, one polled once, one without times.
    polls = [("b", 60 * i + rng.randrange(3), rng.choice([None, 60 * i, 60 * i - 400]), rng.choice([None, None, "bad"]))
             for i in range(300) if i % 50 > 6]
    polls += [("c", 100 * i, 100 * i, None if 10 < i < 20 else "bad") for i in range(40)] + [("c", 1100, 0, None), ("c", 1100, 0, None)]
    polls += [("d", 100 * i, None, "bad") for i in range(9)] + [("e", 5, 5, None), ("f", None, 5, "bad")]
    table = spark.createDataFrame(polls, "feed_id string, observed_epoch long, header_timestamp long, decode_error string")
    got = feed_outages(table).collect()
    assert {tuple(r) for r in got} == by_hand(polls) and len(got) == len(by_hand(polls)) > 5


def test_query_counts_raw_files(spark):
    found = queries.feed_outages(spark, data_dir("sf0.001"))
    assert found.where("outage_seconds <= 300 OR started_at IS NULL OR unusable_snapshots < 0").count() == 0
