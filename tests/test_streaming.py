"""Streams: results equal the batch definition, also across a stop and restart."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from freshlake.plans import streams
from freshlake.session import read_input
from freshlake.specs import BIKE_STATUS
from freshlake.streaming.current_state import current_state_updates, latest_state_folder, stream_current_state
from freshlake.streaming.ingest import ingest_new_files, landed_stream


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_current_state_survives_restart(spark, sf001, workdir):
    feed = read_input(spark, sf001, BIKE_STATUS.table)
    instants = sorted(r[0] for r in feed.select("landed_at").distinct().collect())
    landing = os.path.join(workdir, "landing")
    # Land the first half, run, land the rest, run again with the same checkpoint.
    first, rest = instants[: len(instants) // 2], instants[len(instants) // 2:]
    _land(feed.where(F.col("landed_at").isin(first)), landing, "part1")
    table, ckpt = os.path.join(workdir, "table"), os.path.join(workdir, "ckpt")
    schema = feed.schema
    stream_current_state(BIKE_STATUS, landed_stream(spark, landing, schema), table, ckpt).awaitTermination()
    _land(feed.where(F.col("landed_at").isin(rest)), landing, "part2")
    stream_current_state(BIKE_STATUS, landed_stream(spark, landing, schema), table, ckpt).awaitTermination()
    got = spark.read.parquet(latest_state_folder(spark, table))
    want = current_state_updates(BIKE_STATUS, feed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_late_envelope_adds_keys_but_never_overwrites(spark, workdir):
    from helpers import bike, bike_envelopes

    env = bike_envelopes(spark, [(0, 200, [bike("a", lat=1.0)], "f1"), (10, 150, [bike("a", lat=2.0), bike("z")], "f2")])
    got = {r.bike_id: (r.lat, r.last_updated) for r in current_state_updates(BIKE_STATUS, env).collect()}
    assert got == {"a": (1.0, 200), "z": (45.0, 150)}


def test_ingest_once_reads_nothing_on_second_run(spark, sf001, workdir):
    feed = read_input(spark, sf001, BIKE_STATUS.table)
    landing = os.path.join(workdir, "landing")
    _land(feed, landing, "part1")
    table, ckpt = os.path.join(workdir, "bronze"), os.path.join(workdir, "ckpt")
    ingest_new_files(landed_stream(spark, landing, feed.schema), table, ckpt, one_row_per_file=True).awaitTermination()
    n = spark.read.parquet(table).count()
    assert n == feed.select("source_file").distinct().count()
    # Land the same files again (a copy landed later): the checkpoint and the table both hold.
    _land(feed.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 HOURS")), landing, "part2")
    ingest_new_files(landed_stream(spark, landing, feed.schema), table, ckpt, one_row_per_file=True).awaitTermination()
    assert spark.read.parquet(table).count() == n
    q = ingest_new_files(landed_stream(spark, landing, feed.schema), table, ckpt, one_row_per_file=True)
    q.awaitTermination()
    assert q.lastProgress is None or q.lastProgress["numInputRows"] == 0


def test_streaming_queries_match_batch(spark, sf001):
    bronze = streams.streaming_bike_feed_ingest_once(spark, sf001)
    feed = read_input(spark, sf001, BIKE_STATUS.table)
    assert bronze.count() == feed.select("source_file").distinct().count()
    listing = streams.streaming_listing_ingest_once(spark, sf001)
    raw = read_input(spark, sf001, "listing_landed")
    first = raw.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    assert listing.count() == raw.join(first, ["source_file", "landed_at"], "left_semi").count()


def test_json_landing_files_load_once(spark, workdir):
    from freshlake.specs import DIRECTORY_RAW_SCHEMA
    from freshlake.streaming.ingest import json_landing_stream

    landing = os.path.join(workdir, "landing", "r1")
    os.makedirs(landing)
    # Made-up listing records in two landing files.
    for n, ids in [(1, ["a", "b"]), (2, ["c"])]:
        with open(os.path.join(landing, f"PART_{n}_AT_2024_05_06.json"), "w") as f:
            f.write("[\n" + ",\n".join('{"id": "%s", "name": "x"}' % i for i in ids) + "\n]")
    table, ckpt = os.path.join(workdir, "t"), os.path.join(workdir, "ckpt")
    stream = json_landing_stream(spark, os.path.join(workdir, "landing"), DIRECTORY_RAW_SCHEMA)
    ingest_new_files(stream, table, ckpt).awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == ["a", "b", "c"]
    with open(os.path.join(landing, "PART_3_AT_2024_05_07.json"), "w") as f:
        f.write('[{"id": "d"}]')
    stream = json_landing_stream(spark, os.path.join(workdir, "landing"), DIRECTORY_RAW_SCHEMA)
    ingest_new_files(stream, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert sorted(r.id for r in got.collect()) == ["a", "b", "c", "d"]
    assert got.where(F.col("source_file").endswith("PART_3_AT_2024_05_07.json")).count() == 1


def test_a_landing_split_over_batches_loads_whole_and_a_replay_adds_nothing(spark, workdir):
    from freshlake.streaming.ingest import read_ingested

    # Made-up listing: one landing in two files read by two batches, then the same file landed later.
    schema = "id string, source_file string, landed_at timestamp"
    at = lambda h: dt.datetime(2024, 5, 6, h, tzinfo=dt.timezone.utc)
    landing, table = os.path.join(workdir, "landing"), os.path.join(workdir, "t")
    for n, rows in enumerate([[("a", "f", at(8))], [("b", "f", at(8))], [("a", "f", at(9)), ("b", "f", at(9)), ("c", "g", at(9))]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"p{n}"))
        time.sleep(1.1)  # files are taken by modification time
    typed = spark.read.parquet(os.path.join(landing, "p0")).schema
    for checkpoint in ("c1", "c2"):  # the second run replays all batches
        stream = landed_stream(spark, landing, typed, max_files_per_trigger=1)
        ingest_new_files(stream, table, os.path.join(workdir, checkpoint)).awaitTermination()
        assert sorted(r.id for r in read_ingested(spark, table, typed).collect()) == ["a", "b", "c"]


def test_polls_are_taken_once_and_stay_where_they_are(spark, workdir):
    from freshlake.session import stored
    from freshlake.streaming.ingest import first_landings, read_ingested, rows_landed
    from helpers import bike, bike_envelopes

    # Made-up polls: f1 landed twice at one instant and once later, f2 once.
    polls = bike_envelopes(spark, [(0, 100, [bike("a")], "f1"), (0, 100, [bike("a")], "f1"), (5, 100, [bike("a")], "f1"), (9, 200, [bike("b")], "f2")])
    firsts = stored(first_landings(polls), "firsts")
    assert sorted((r.source_file, r.landed_at.minute) for r in rows_landed(polls, firsts, one_row_per_file=True).collect()) == [("f1", 0), ("f2", 9)]
    assert rows_landed(polls, firsts).count() == 3
    table, key = os.path.join(workdir, "t"), "spark.sql.autoBroadcastJoinThreshold"
    polls.write.parquet(table)
    held = spark.conf.get(key)
    spark.conf.set(key, -1)
    try:
        single = polls.where("source_file = 'f2'")
        assert "Exchange hashpartitioning" not in _plan(rows_landed(single, stored(first_landings(single), "firsts"), one_row_per_file=True))
        assert "SortMergeJoin" not in _plan(read_ingested(spark, table, polls.schema))
    finally:
        spark.conf.set(key, held)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
