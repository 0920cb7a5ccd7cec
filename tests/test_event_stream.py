"""The stream of delay events over snapshots that land again."""

from headway.operators.events import delay_events
from headway.plans import jobs
from headway.streaming.ingest import LANDED_SNAPSHOT, read_stream_output, stream_delay_events, stream_ingest
from pyspark.sql import functions as F
from tests.fixtures import epoch, frames, stop, trip


def test_no_event_doubles_over_restarts(spark, scratch):
    # Made-up polls over two days; some land again in a later batch or twice in one.
    times = [epoch(f"2024-03-05T{h}:00") for h in ("10:00", "23:59")] + [epoch(f"2024-03-06T00:0{m}:00") for m in range(3)]
    polls, entities = frames(spark, [(i, t, t, [trip("a", "1", "20240305", [stop(s, f"s{s}", i) for s in range(3)])]) for i, t in enumerate(times)])
    nested = entities.groupBy("snapshot_id").agg(F.collect_list(F.struct("entity_index", "entity_id", "trip_update")).alias("entity"))
    landed = polls.join(nested, "snapshot_id").select(*LANDED_SNAPSHOT.fieldNames()).checkpoint()
    for ids in ([0, 1], [1, 2, 2], [0, 3], [4, 2]):
        for i in ids:
            landed.where(F.col("snapshot_id") == i).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream_delay_events(spark, f"{scratch}/landing", f"{scratch}/events", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    got = read_stream_output(spark, f"{scratch}/events")
    expected = delay_events(polls, entities)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_whole_snapshots_are_read_singly_and_not_joined_again(spark, scratch, monkeypatch):
    # A made-up snapshot.
    at = epoch("2024-03-05T10:00:00")
    polls, entities = frames(spark, [(1, at, at, [trip("a", "1", "20240305", [stop(1, "x", 10)])])])
    nested = entities.groupBy("snapshot_id").agg(F.collect_list(F.struct("entity_index", "entity_id", "trip_update")).alias("entity"))
    polls.join(nested, "snapshot_id").select(*LANDED_SNAPSHOT.fieldNames()).write.parquet(f"{scratch}/landing")
    key, seen = "spark.sql.parquet.enableNestedColumnVectorizedReader", []

    def ingest(warehouse, polls, entities, joined, **options):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        seen.append((joined.sparkSession.conf.get(key), "Join" in plan, [r["observed_epoch"] for r in joined.collect()]))
        return {"dates": []}

    monkeypatch.setattr(jobs, "ingest", ingest)
    before = spark.conf.get(key)
    stream_ingest(spark, f"{scratch}/landing", None, f"{scratch}/checkpoint", available_now=True).awaitTermination()
    assert seen == [("false", False, [at])]
    assert spark.conf.get(key) == before
