"""Starting, finishing and replay-safe writing of streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.sinks import tables


def run_available(
    writer: DataStreamWriter, checkpoint: str, path: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Run until everything available at start is processed, then stop; returns the finished
    query. With ``every``, such as "10 seconds",
    the query starts a batch at that interval instead and is returned while it runs, until it is
    stopped. Progress lives in ``checkpoint``, so the next run resumes after the last committed batch."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    if every:
        return query
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def open_state(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame:
    """What a stateful operator of a query holds as of its last finished batch: ``key`` and ``value``. The
    operator nearest to the sink has number 0."""
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)


def to_files(
    stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, every: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files with the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer, checkpoint, path, every)


def batch_partition_writer(
    table: tables.Table, create_schema_of: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing partition ``batch_id`` of ``table`` with the
    batch, so a replayed batch rewrites its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if create_schema_of is None else create_schema_of(batch)
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        spark = rows.sparkSession
        if not tables.exists(spark, table):
            tables.create(spark, table, rows.schema, partition_by=["batch_id"])
        replace_batch(rows, table, batch_id)

    return write


def replace_batch(rows: DataFrame, table: tables.Table, batch_id: int) -> None:
    """Static overwrite of partition ``batch_id`` with ``rows`` (which carry that id)."""
    spark = rows.sparkSession
    target = spark.table(table.name).schema
    cols = ", ".join(f"`{f.name}`" for f in target.fields if f.name != "batch_id")
    view = f"__batch_{table.name}_{batch_id}"
    tables.conform(rows, target).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table.name} PARTITION (batch_id = {batch_id}) SELECT {cols} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
