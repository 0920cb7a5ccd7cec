"""Writes that touch no more than they must, and keep old rows when they fail."""

import datetime as dt
import glob
import os
import random

import pytest
from headway.operators import rollups
from headway.plans import jobs
from headway.plans.warehouse import ConstraintViolation, Warehouse, trip_partition
from headway.sources.gtfs_realtime import encode_snapshot
from pyspark.sql import functions as F
from tests.fixtures import epoch, frames, path_for, stop, trip

# Made-up feeds and timetables throughout.
T0 = epoch("2024-03-05T10:00:00")


def facts(spark, trips, at=T0, day="20240305"):
    from headway.operators.events import latest_stop_visits

    return latest_stop_visits(*frames(spark, [(1, at, at, [trip(t, "1", day, [stop(1, "s1", 10)]) for t in trips])]))


def files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_batch_of_one_trip_rewrites_one_partition(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert_facts(facts(spark, [f"t{i}" for i in range(40)]))
    before = files(f"{scratch}/stop_delay_events")
    wh.upsert_facts(facts(spark, ["t7"], at=T0 + 60))
    after = files(f"{scratch}/stop_delay_events")
    touched = spark.createDataFrame([("t7",)], "trip_id string").select(trip_partition()).first()[0]
    changed = {p for p in set(before) ^ set(after)} | {p for p in set(before) & set(after) if before[p] != after[p]}
    assert len(before) > 4 and changed and all(f"trip_partition={touched}/" in p for p in changed)
    got = {r.trip_id: r.observed_epoch for r in wh.facts().collect()}
    assert len(got) == 40 and [t for t, e in got.items() if e > T0] == ["t7"]


def test_facts_without_a_required_value_are_refused(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.upsert_facts(facts(spark, ["a"]))
    bad = facts(spark, ["b", "c"]).withColumn("route_id", F.when(F.col("trip_id") == "b", F.col("route_id")))
    for write in (wh.upsert_facts, wh.append_facts, lambda rows: wh.replace_facts(rows, [dt.date(2024, 3, 5)])):
        with pytest.raises(ConstraintViolation, match="route_id"):
            write(bad)
    assert [r.trip_id for r in wh.facts().collect()] == ["a"]


def test_a_table_write_that_fails_midway_keeps_the_old_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    stops = lambda *ids: spark.createDataFrame([(i, "name", 1.0, 2.0) for i in ids], wh.table("gtfs_stops").schema)
    wh.replace_table("gtfs_stops", stops("old"))
    failing = stops("x", "y").withColumn("stop_lat", F.when(F.col("stop_id") == "y", F.raise_error(F.lit("lost"))).otherwise(F.lit(1.0)))
    with pytest.raises(Exception, match="lost"):
        wh.replace_table("gtfs_stops", failing)
    assert [r.stop_id for r in wh.table("gtfs_stops").collect()] == ["old"]
    wh.replace_table("gtfs_stops", stops("new"))
    # A catalog that doesn't know the folder finds its last complete version.
    other = Warehouse(spark, scratch, database="headway_other_catalog")
    assert [r.stop_id for r in other.table("gtfs_stops").collect()] == ["new"]
    wh.replace_table("gtfs_stops", wh.table("gtfs_stops").where("false"))
    assert wh.table("gtfs_stops").count() == 0


def raw_file(at, *trips):
    return path_for(at), dt.datetime.fromtimestamp(at, dt.timezone.utc), encode_snapshot(at, [{"trip_update": t} for t in trips])


def test_rebuild_keeps_facts_of_other_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    night = trip("night", "1", "20240304", [stop(1, "s1", 10)])
    day_before, archived = epoch("2024-03-04T12:00:00"), epoch("2024-03-05T00:20:00")
    jobs.ingest(wh, *frames(spark, [
        (1, day_before, day_before, [trip("day", "1", "20240304", [stop(1, "s1", 5)]), night]),
        (2, archived, archived, [night, trip("lost file's fact", "1", "20240305", [stop(1, "s1", 5)])])]))
    # The archive's file for the second poll holds the night trip only.
    wh.archive(spark.createDataFrame([raw_file(archived, night)], "path string, landed_at timestamp, payload binary"))
    assert jobs.rebuild_from_archive(wh, wh.table("snapshot_archive")) == [dt.date(2024, 3, 4)]
    got = {(r.trip_id, r.observed_epoch) for r in wh.facts().where("service_date = '2024-03-04'").collect()}
    assert got == {("day", day_before), ("night", archived)}


def test_archiving_again_adds_nothing_without_a_day_folder(spark, scratch):
    wh = Warehouse(spark, scratch)
    at = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = [("loose/trip_updates_x.pb.gz", at, b""), raw_file(T0), raw_file(T0)]
    batch = spark.createDataFrame(rows, "path string, landed_at timestamp, payload binary")
    for _ in range(2):
        wh.archive(batch)
    assert wh.table("snapshot_archive").count() == 2
    batch.union(spark.createDataFrame([raw_file(T0 + 60)] * 2, batch.schema)).repartition(3).write.parquet(f"{scratch}/landed")
    for _ in range(2):
        wh.archive(spark.read.parquet(f"{scratch}/landed"))
    assert sorted(r.path for r in wh.table("snapshot_archive").collect()) == sorted({rows[0][0], path_for(T0), path_for(T0 + 60)})


def test_distinct_coverage(spark):
    rows = [("a", None, "s"), ("a", "", "s"), ("b", "", "t"), ("c", "v", "u")]
    table = spark.createDataFrame([(dt.date(2024, 3, 5), "1", *r, 1 if r[0] != "c" else None) for r in rows],
                                  "service_date date, route_id string, trip_id string, vehicle_id string, stop_id string, arrival_delay int")
    row = rollups.distinct_coverage(table).first()
    assert (row.trips, row.vehicles, row.stops) == (2, 1, 2)


def test_rollups_after_several_batches_equal_a_full_recomputation(spark, scratch):
    wh = Warehouse(spark, scratch)
    days = [dt.date(2024, 3, 5), dt.date(2024, 3, 6)]
    rng = random.Random(3)
    for batch in range(3):
        at = T0 + 60 * batch
        rows = [trip(f"t{rng.randrange(12)}", rng.choice("12"), f"202403{rng.choice(['05', '06'])}",
                     [stop(s, f"s{s}", rng.choice([None, -200, 10, 10, 400, 5000])) for s in range(4)],
                     vehicle={"id": rng.choice([None, "", "v"]), "label": None}) for _ in range(9)]
        jobs.ingest(wh, *frames(spark, [(batch, at, at, rows)]), append=batch == 1)
        jobs.run_rollups(wh, days)
        for table, whole in (("daily_route_summary", rollups.daily_route_summary), ("hourly_route_summary", rollups.hourly_route_summary)):
            expected = whole(wh.facts())
            assert sorted(map(tuple, wh.table(table).select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    # Facts that didn't change aren't counted again.
    held = wh.table("route_counts").count()
    jobs.run_rollups(wh, days)
    assert wh.table("route_counts").count() == held


def test_quarantine_adds_new_days_only(spark, scratch):
    from headway.operators.events import rejected_updates

    def batch(*days):
        return rejected_updates(*frames(spark, [
            (i, T0 + i * 86400, T0, [trip("t", "1", "", [stop(1, "s1", 10), stop(2, "s2", 20)])]) for i in days]))

    wh = Warehouse(spark, scratch)
    wh.quarantine(batch(0, 1))
    before = files(f"{scratch}/rejected_updates")
    wh.quarantine(batch(1, 1, 2))  # a repeated snapshot and a new one
    added = set(files(f"{scratch}/rejected_updates")) - set(before)
    assert len(before) == 2 and len(added) == 1 and "observed_on=2024-03-07/" in added.pop()
    got = sorted((r.snapshot_id, r.update_index, r.reason) for r in wh.rejected_updates().collect())
    assert got == [(i, u, "start_date") for i in range(3) for u in range(2)]
    wh.quarantine(batch())
    assert wh.rejected_updates().count() == 6
