"""Properties that must hold for any input: enrichment keeps the row count, conversion keeps
every row, ids and hashes do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.hashing import hashed_id
from sluice.operators import ids, lookup
from sluice.session import fresh_location
from sluice.sinks import loads
from sluice.sources.files import AVRO_FORMAT_CLASS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

payloads = st.one_of(st.none(), st.sampled_from(["1", "2", "01", " 1", "1\n", "", "x", "４２"]), st.integers(-3, 30).map(str))


@SETTINGS
@given(st.lists(payloads, max_size=40), st.lists(st.tuples(st.integers(0, 9), st.booleans()), max_size=12))
def test_enrichment_keeps_every_row(spark, msgs, keys):
    changes = spark.createDataFrame(
        [(i, k, f"v{i}", "delete" if d else "upsert", dt.datetime(2026, 3, 1, 0, 0, i)) for i, (k, d) in enumerate(keys)],
        "change_id long, event_id long, event_ts string, op string, changed_at timestamp",
    )
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(msgs)], "i long, payload string")
    out = lookup.enrich_by_text_key(rows, "payload", lookup.state_at(changes)).collect()
    assert sorted(r.i for r in out) == list(range(len(msgs)))
    present = {str(r.event_id) for r in lookup.state_at(changes).collect()}
    assert all(r.found == (r.payload in present) for r in out)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=60), st.integers(1, 5))
def test_dense_ids_and_hashes_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    numbered = ids.dense_row_ids(df, ["a", "b"], partitions=parts).collect()
    assert sorted(r.row_id for r in numbered) == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.row_id)] == sorted(rows)
    h1 = sorted(tuple(r) for r in df.select("b", hashed_id(42, F.col("b")).alias("h")).collect())
    h2 = sorted(tuple(r) for r in df.coalesce(1).select("b", hashed_id(42, F.col("b")).alias("h")).collect())
    assert h1 == h2


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**16)), max_size=30))
def test_avro_to_parquet_keeps_every_row(spark, micros):
    df = spark.createDataFrame([(f"p{i}", m, "start") for i, m in enumerate(micros)], "play_id string, us long, event string")
    recs = df.select("play_id", F.timestamp_micros("us").alias("dateTime"), "event")
    src = fresh_location(spark, "prop_avro")
    recs.write.format(AVRO_FORMAT_CLASS).save(src)
    back = loads.convert_avro_to_parquet(spark, [src], fresh_location(spark, "prop_parquet")).collect()
    assert sorted((r.play_id, r.dateTime) for r in back) == sorted((r.play_id, r.dateTime) for r in recs.collect())
    assert all((r.DATE_FOR_PARTITIONING is None) == (r.dateTime is None) for r in back)
