"""Streaming jobs over small files landed in two steps: the second run resumes from the
first run's checkpoint, and the final result equals the batch operator's."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from sluice.operators import cells, lookup, messages, text
from sluice.sinks import tables
from sluice.streaming import jobs
from sluice.streaming.sources import file_stream, text_file_stream

BASE = dt.datetime(2026, 3, 2)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def land_in_two_runs(spark, tmp_path, df, order, run):
    """Write ``df`` as files in ``order`` and run the job once per half."""
    staged = str(tmp_path / "staged")
    df.repartitionByRange(4, *order).sortWithinPartitions(*order).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part-"))
    landing = tmp_path / "landing"
    landing.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    start = time.time() - 100
    half = len(parts) // 2
    for i, group in enumerate((parts[:half], parts[half:])):
        for j, p in enumerate(group):
            dst = landing / p
            os.rename(os.path.join(staged, p), dst)
            os.utime(dst, (start + 10 * i + j, start + 10 * i + j))
        run(file_stream(spark, str(landing), df.schema, max_files_per_trigger=1), checkpoint)


MSG_SCHEMA = "msg_id long, publish_ts timestamp, received_at timestamp, payload string, source string, attempt int"


def message_rows():
    rows = []
    for i in range(60):
        pub = at(i * 7)
        rows.append((i, pub, pub + dt.timedelta(seconds=1), str(i % 5), None if i % 4 else "edge", 1))
        if i % 6 == 0:
            # a redelivery arriving later, and a replayed copy of it
            rows.append((i, pub, pub + dt.timedelta(seconds=200), str(i % 5), "edge", 2))
            rows.append((i, pub, pub + dt.timedelta(seconds=200), str(i % 5), "edge", 2))
    rows.append((999, at(5), at(5) + dt.timedelta(hours=2), None, None, 1))
    return rows


def test_dedup_and_window_counts_equal_batch(spark, tmp_path):
    df = spark.createDataFrame(message_rows(), MSG_SCHEMA)
    out, state = str(tmp_path / "unique"), str(tmp_path / "unique-checkpoint")
    land_in_two_runs(spark, tmp_path / "a", df, ["received_at"], lambda s, _: jobs.run_dedup(s, out, state, delay="1 minute"))
    once = [r.msg_id for r in spark.read.parquet(out).collect()]
    assert once and len(once) == len(set(once))
    got = sorted(tuple(r) for r in jobs.read_dedup(spark, out, state).collect())
    want = sorted(tuple(r)[:-1] for r in messages.first_deliveries(df).select(*jobs.MESSAGE_FIELDS, "deliveries").collect())
    # message 999 lands two hours after publishing, far behind the one-minute watermark
    assert got == [w for w in want if w[0] != 999]
    out, state = str(tmp_path / "windows"), str(tmp_path / "windows-checkpoint")
    land_in_two_runs(spark, tmp_path / "b", df, ["received_at"], lambda s, _: jobs.run_window_counts(s, out, state))
    got = sorted(tuple(r) for r in jobs.read_window_counts(spark, out, state).collect())
    want = sorted(
        tuple(r) for r in messages.tumbling_counts(df, 20).select("window_start", "window_end", "messages", "distinct_messages").collect()
    )
    assert got == want


def test_closed_windows_come_out_once_while_the_stream_runs(spark, tmp_path):
    df = spark.createDataFrame(message_rows(), MSG_SCHEMA).where("msg_id <> 999")
    landing, out, state = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    df.where("publish_ts < '2026-03-02 00:04:00'").write.parquet(landing)
    query = jobs.run_window_counts(file_stream(spark, landing, df.schema), out, state, delay="2 minutes", every="1 second")
    try:
        query.processAllAvailable()
        early = {r.window_start: tuple(r) for r in jobs.read_closed_windows(spark, out).collect()}
        assert query.isActive and early and max(early) < at(240 - 120)
        df.where("publish_ts >= '2026-03-02 00:04:00'").write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    done = jobs.read_closed_windows(spark, out).collect()
    assert len({r.window_start for r in done}) == len(done) > len(early)
    final = {r.window_start: tuple(r) for r in jobs.read_window_counts(spark, out, state).collect()}
    assert all(final[start] == row for start, row in early.items())
    assert len(final) == messages.tumbling_counts(df, 20).count()


def test_word_counts_and_cells_equal_batch(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(["a b a", "", "B b", "é, é", " \t", "a"] * 5)],
        "file_uri string, line_no long, line string",
    )
    wc = tables.new_table(spark, "s_words")
    land_in_two_runs(spark, tmp_path / "w", lines, ["file_uri", "line_no"], lambda s, c: jobs.run_word_counts(s, wc, c))
    assert sorted(tuple(r) for r in jobs.read_word_counts(spark, wc).collect()) == sorted(
        tuple(r) for r in text.word_counts(lines).collect()
    )
    puts = spark.createDataFrame(
        [(f"r{i % 3}".encode(), "cf", b"q", f"v{i}".encode(), at(100 - i % 7), i) for i in range(40)],
        "row_key binary, family string, qualifier binary, value binary, cell_ts timestamp, seq long",
    )
    path = str(tmp_path / "cells")
    land_in_two_runs(spark, tmp_path / "c", puts, ["seq"], lambda s, c: jobs.run_cell_writes(s, path, c))
    assert sorted(tuple(r) for r in jobs.read_current_cells(spark, path).collect()) == sorted(
        tuple(r) for r in cells.current_cells(puts).collect()
    )


CHANGE_SCHEMA = "change_id long, event_id long, event_ts string, op string, changed_at timestamp"


def change_rows():
    rows = []
    for k in range(6):
        rows.append((100 + k, k, f"v{k}", "upsert", at(-10)))
    rows += [(200, 1, None, "DELETE", at(15)), (201, 2, "w2", "Upsert", at(35)), (202, 2, "w2b", "upsert", at(35)),
             (203, 3, None, "upsert", at(8)), (50, 4, "early", "upsert", at(60)), (204, 1, "back", "upsert", at(95))]
    return rows


def test_lookup_merge_and_enrichment_streams_equal_batch(spark, tmp_path):
    changes = spark.createDataFrame(change_rows(), CHANGE_SCHEMA)
    log = str(tmp_path / "log")
    land_in_two_runs(spark, tmp_path / "l", changes, ["change_id"], lambda s, c: jobs.run_lookup_changes(s, log, c))
    assert sorted(tuple(r) for r in jobs.read_lookup_current(spark, log).collect()) == sorted(
        tuple(r) for r in lookup.state_at(changes).collect()
    )
    msgs = spark.createDataFrame(message_rows(), MSG_SCHEMA)
    latest = tables.new_table(spark, "s_latest")
    land_in_two_runs(
        spark, tmp_path / "e", msgs, ["received_at"], lambda s, c: jobs.run_enrich_latest(s, lambda: changes, latest, c)
    )
    got = jobs.read_enriched(spark, latest, jobs.LATEST_COLUMNS)
    assert got.count() == msgs.count()
    step = F.timestamp_micros(F.unix_micros("received_at") - F.pmod(F.unix_micros("received_at"), F.lit(10_000_000)))
    want = lookup.lookup_by_text_key_at(msgs, "payload", step, changes, "refreshed_at")
    assert sorted((r.msg_id, r.attempt, r.value) for r in got.collect()) == sorted(
        (r.msg_id, r.attempt, r.value) for r in want.collect()
    )


def test_periodic_snapshots_resume_at_the_next_tick(spark, tmp_path):
    changes = spark.createDataFrame(change_rows(), CHANGE_SCHEMA)
    snaps, checkpoint = str(tmp_path / "snapshots"), str(tmp_path / "ticks")
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for seconds in (20, 20, 40, 45):
        end = start + dt.timedelta(seconds=seconds)
        jobs.run_periodic_snapshots(spark, lambda: changes, snaps, checkpoint, 10, start, end)
    got = {}
    for r in jobs.read_snapshots(spark, snaps).collect():
        got.setdefault(r.snapshot_ts, {})[r.key] = r.value
    assert sorted(got) == [at(0), at(10), at(20), at(30), at(40)]
    for t, snap in got.items():
        want = {r.key: r.value for r in lookup.unique_key_value(lookup.state_at(changes, F.lit(t)), "event_id", "event_ts").collect()}
        assert snap == want


def test_a_stopped_snapshot_job_loses_no_tick(spark, tmp_path):
    changes = spark.createDataFrame(change_rows(), CHANGE_SCHEMA)
    snaps, checkpoint = str(tmp_path / "snapshots"), str(tmp_path / "ticks")
    start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    slow = {"wait": 2.0}

    def load():
        time.sleep(slow["wait"])  # so that the stop comes in the middle of a tick
        return changes

    for _ in range(2):
        query = jobs.run_periodic_snapshots(spark, load, snaps, checkpoint, 1, start)
        query.awaitTermination(3)
        query.stop()
    slow["wait"] = 0.0
    end = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=2)
    jobs.run_periodic_snapshots(spark, load, snaps, checkpoint, 1, start, end)
    ticks = sorted(r.snapshot_ts for r in jobs.read_snapshots(spark, snaps).select("snapshot_ts").distinct().collect())
    first = start.replace(tzinfo=None)
    assert ticks == [first + dt.timedelta(seconds=i) for i in range(len(ticks))]
    assert ticks[-1] >= first + dt.timedelta(seconds=6)


def test_aligned_join_stream_sees_the_last_snapshot_of_each_window(spark, tmp_path):
    snaps = tmp_path / "snaps"
    msgs = tmp_path / "msgs"
    rows = [(0, "a", "a0"), (0, "b", "b0"), (10, "a", "a1"), (20, "a", "a2"), (30, "a", "a3"), (30, "b", "b3"),
            (110, "z", "late-marker")]
    spark.createDataFrame([(at(s), k, v) for s, k, v in rows], "snapshot_ts timestamp, key string, value string").write.parquet(str(snaps))
    m = [(1, 3, "a"), (2, 7, "b"), (3, 19, "a"), (4, 20, "a"), (5, 25, "b"), (6, 100, "z")]
    spark.createDataFrame(
        [(i, at(s), at(s), p, None, 1) for i, s, p in m], MSG_SCHEMA
    ).write.parquet(str(msgs))
    out = str(tmp_path / "out")
    jobs.run_enrich_aligned_join(
        file_stream(spark, str(msgs), MSG_SCHEMA),
        file_stream(spark, str(snaps), "snapshot_ts timestamp, key string, value string"),
        out,
        str(tmp_path / "checkpoint"),
        delay="0 seconds",
    )
    got = {r.msg_id: r.value for r in spark.read.parquet(out).collect()}
    assert {k: got[k] for k in (1, 2, 3, 4, 5)} == {1: "a1", 2: None, 3: "a1", 4: "a3", 5: "b3"}


def test_many_files_are_looked_up_by_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"{i}.txt").write_text(f"line {i}\n")
    lines = []
    writer = text_file_stream(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: lines.append(batch.count()))
    query = writer.option("checkpointLocation", str(tmp_path / "_checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(lines) == 150
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 32 < max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 100
