"""Table laws: replays and batch order do not change the fact table, emptied
dates lose their rollups, and the poll log is replay-safe."""

import datetime as dt

from pyspark.sql import functions as F

from headway.operators import events as ev
from headway.operators.health import poll_records, snapshot_event_counts
from headway.plans import jobs
from headway.plans.warehouse import Warehouse
from tests.fixtures import epoch, frames, stop, trip

D = "20240305"


def _snapshots(spark):
    # Made-up: three polls that re-predict the same two stop visits.
    return [
        (1, epoch("2024-03-05T08:00:00"), None, [trip("A", "1", D, [stop(1, "S1", 10), stop(2, "S2", 20)])]),
        (2, epoch("2024-03-05T08:01:00"), None, [trip("A", "1", D, [stop(2, "S2", 25)])]),
        (3, epoch("2024-03-05T08:02:00"), None, [trip("B", "2", "20240306", [stop(1, "S3", 400)])]),
    ]


def _facts(wh):
    return sorted(tuple(r) for r in wh.facts().collect())


def test_upsert_is_order_and_replay_independent(spark, scratch):
    snaps = _snapshots(spark)
    whole = Warehouse(spark, f"{scratch}/whole")
    polls, entities = frames(spark, snaps)
    jobs.ingest(whole, polls, entities)
    pieces = Warehouse(spark, f"{scratch}/pieces")
    for part in ([snaps[2]], [snaps[1]], [snaps[0], snaps[1]], [snaps[2]]):
        jobs.ingest(pieces, *frames(spark, part))
    assert _facts(whole) == _facts(pieces)
    expected = sorted(tuple(r) for r in ev.keep_latest(ev.delay_events(polls, entities)).collect())
    assert _facts(whole) == expected
    log = pieces.table("poll_log").orderBy("poll_id").collect()
    assert [r.poll_id for r in log] == [1, 2, 3]


def test_emptied_date_loses_its_rollups(spark, scratch):
    wh = Warehouse(spark, scratch)
    jobs.ingest(wh, *frames(spark, _snapshots(spark)))
    report = {r.date: r for r in jobs.backfill_rollups(wh, dt.date(2024, 3, 4), dt.date(2024, 3, 6)).collect()}
    assert report[dt.date(2024, 3, 5)].daily_route_summaries == 1
    assert report[dt.date(2024, 3, 4)].daily_route_summaries == 0
    # The facts of 2024-03-05 go away; re-aggregating removes its rollups only.
    wh.replace_facts(wh.facts().where(F.lit(False)), [dt.date(2024, 3, 5)])
    again = {r.date: r for r in jobs.daily_rollup_job(wh, dt.date(2024, 3, 5)).collect()}
    assert again[dt.date(2024, 3, 5)].daily_route_summaries == 0
    assert again[dt.date(2024, 3, 5)].hourly_route_summaries == 0
    left = wh.table("daily_route_summary").collect()
    assert [r.service_date for r in left] == [dt.date(2024, 3, 6)]


def test_backfill_with_start_after_end_does_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    report = jobs.backfill_rollups(wh, dt.date(2024, 3, 9), dt.date(2024, 3, 1))
    assert report.count() == 0
    totals = jobs.backfill_totals(report).first()
    assert tuple(totals) == (0, 0, 0)


def test_poll_log_skips_logged_snapshots(spark, scratch):
    wh = Warehouse(spark, scratch)
    polls, entities = frames(spark, _snapshots(spark)[:2])
    records = poll_records(snapshot_event_counts(polls, entities))
    wh.append_poll_log(records)
    wh.append_poll_log(records)
    more, more_entities = frames(spark, _snapshots(spark))
    wh.append_poll_log(poll_records(snapshot_event_counts(more, more_entities)))
    rows = wh.table("poll_log").orderBy("poll_id").collect()
    assert [r.poll_id for r in rows] == [1, 2, 3]
    assert [r.trip_updates_count for r in rows] == [2, 1, 1]


def test_appended_facts_merge_on_read_and_compact(spark, scratch):
    snaps = _snapshots(spark)
    first_two = Warehouse(spark, f"{scratch}/first_two")
    jobs.ingest(first_two, *frames(spark, snaps[:2]))
    upserted = Warehouse(spark, f"{scratch}/upserted")
    jobs.ingest(upserted, *frames(spark, snaps))
    logged = Warehouse(spark, f"{scratch}/logged")
    for part in ([snaps[1]], [snaps[0]], [snaps[1]]):
        jobs.ingest(logged, *frames(spark, part), append=True)
    assert _facts(logged) == _facts(first_two)
    assert logged.compact_facts() == [dt.date(2024, 3, 5)]
    assert logged.table("fact_log").count() == 0
    jobs.ingest(logged, *frames(spark, [snaps[2]]), append=True)
    assert _facts(logged) == _facts(upserted)
    report = {r.date: r.daily_route_summaries for r in
              jobs.backfill_rollups(logged, dt.date(2024, 3, 5), dt.date(2024, 3, 6)).collect()}
    assert report == {dt.date(2024, 3, 5): 1, dt.date(2024, 3, 6): 1}
