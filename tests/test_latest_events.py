"""Where the latest prediction of each stop visit is chosen."""

from headway.operators.events import delay_events, keep_latest, latest_stop_visits
from tests.fixtures import epoch, frames, stop, trip


def test_updates_are_sorted_only_once_their_visit_is_complete(spark):
    # Made-up polls: a trip that loses a stop, one without an id, a stop update without a stop.
    at = epoch("2024-03-05T10:00:00")
    polls, entities = frames(spark, [
        (1, at, at, [trip("a", "1", "20240305", [stop(1, "x", 10, at), stop(2, "y", 20)]), trip(None, "2", "20240305", [stop(0, "x", dep_delay=5)])]),
        (2, at + 60, None, [trip("a", "1", "20240305", [stop(2, "y", None, at + 90), stop(3, None, 7)]), trip("b", "2", "20240305", [])]),
    ])
    latest = latest_stop_visits(polls, entities)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "WindowGroupLimit" not in plan[plan.index("Exchange"):]  # what feeds the shuffle
    expected = keep_latest(delay_events(polls, entities))
    assert latest.count() == 3
    assert sorted(map(str, latest.collect())) == sorted(map(str, expected.select(*latest.columns).collect()))
