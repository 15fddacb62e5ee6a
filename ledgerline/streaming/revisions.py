"""Streaming jobs over the change records as they are delivered.

Every job reads Parquet delivery files as a file stream, uses ``delivered_at``
as event time with a watermark that tolerates the deliveries' disorder, and
keeps its progress in a checkpoint folder, so a restart resumes where the last
committed micro-batch ended. Sinks are either Spark's file sink (exactly once
through its commit log) or ``foreachBatch`` writes that are idempotent per
batch id, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import calendar
from ledgerline.functions.sums import exact_sum
from ledgerline.functions.text import change_kind
from ledgerline.operators import clean, revisions
from ledgerline.plans import layers
from ledgerline.sources import storage
from ledgerline.sources.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_SCHEMA, REVISION_COLUMNS, REVISION_SCHEMA

# Event-time tolerance: deliveries are at most a few days out of order.
LATENESS = "7 days"

GOLD_LINE_SCHEMA = T.StructType(
    [T.StructField("revision_id", T.LongType()), T.StructField("delivered_at", T.TimestampNTZType())]
    + list(GOLD_SCHEMA.fields)
)


def read_deliveries(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Change records as a stream; ``path`` is a folder or a glob of delivery files.

    Adds ``event_time``, which watermarks and windows need: the delivery time
    read as UTC, so that days start at midnight whatever the session's zone.
    """
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).withColumn("event_time", F.concat(F.col("delivered_at").cast("string"), F.lit("Z")).cast(T.TimestampType()))


def utc_date(time: Column) -> Column:
    """The date in UTC of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def unique_records(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """First arrival of every ``revision_id``; state is kept only within the watermark."""
    return stream.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["revision_id"])


def _kind() -> Column:
    return change_kind("change_kind")


def valid_upserts(stream: DataFrame) -> DataFrame:
    return stream.where((_kind() == revisions.UPSERT) & clean.is_valid())


@contextmanager
def small_state(spark: SparkSession):
    """Streams started within keep their state in one partition per core at most.

    Every micro-batch opens and commits each partition of the state, so a stream of many
    small micro-batches spends its time on partitions that hold next to nothing.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_to_end(writer):
    """Process everything available now, then stop; a rerun resumes from the checkpoint.

    Returns the finished query, whose progress reports what each micro-batch did.
    """
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def rows_dropped_by_watermark(query) -> int:
    """Input rows the query's stateful operators dropped as late, over its micro-batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """A sink read with its declared schema (a ``StructType`` or DDL string);
    empty until a first micro-batch has written it."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _latest_per_key(spark: SparkSession, path: str, keys: list[str], schema_cols: list[str], schema: str) -> DataFrame:
    """Read per-batch snapshots of updated groups; keep each group's latest version."""
    snap = read_sink(spark, path, schema + ", batch_id bigint")
    latest = snap.groupBy(*keys).agg(F.max_by(F.struct(*schema_cols), F.col("batch_id")).alias("_r"))
    return latest.select("_r.*")


def _snapshot_writer(path: str):
    """Each micro-batch's updated groups in folder ``batch_id=<id>``; a replay rewrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(storage.join(path, f"batch_id={batch_id}"))

    return write


# Jobs ----------------------------------------------------------------------------------


def dedupe_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Each revision once, all 26 columns, appended to a Parquet folder."""
    out = unique_records(read_deliveries(spark, source, files_per_batch)).select(*REVISION_COLUMNS)
    run_to_end(out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return read_sink(spark, sink, REVISION_SCHEMA).select(*REVISION_COLUMNS)


def gold_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Valid upserts in gold form, appended to a folder partitioned by year and month."""
    rows = valid_upserts(unique_records(read_deliveries(spark, source, files_per_batch)))
    gold = clean.add_gold_features(layers.bronze_rows(rows))
    cols = ["revision_id", "delivered_at", *GOLD_COLUMNS]
    run_to_end(
        gold.select(*cols)
        .writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return read_sink(spark, sink, GOLD_LINE_SCHEMA).select(*cols)


def monthly_totals_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running sales per sale month of the valid upserts; every revision counts once.

    The result has one row per calendar month, so each micro-batch rewrites it
    whole (complete mode), which makes a replayed batch harmless.
    """
    rows = valid_upserts(unique_records(read_deliveries(spark, source, files_per_batch)))
    agg = rows.groupBy(calendar.month_start("date").alias("month")).agg(
        exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("changes")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    run_to_end(agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint))
    return read_sink(spark, sink, "month date, sales double, changes bigint")


DAILY_COUNT_COLUMNS = ["window_start", "upserts", "deletes", "total"]


def delivery_daily_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Records per delivery day in one-day event-time windows.

    A day is written to the sink once, when the watermark closes its window
    (append mode, exactly once through the file sink's commit log). The days
    still open when the available deliveries run out are read from the
    query's checkpointed state, so the returned table has every day.
    """
    rows = unique_records(read_deliveries(spark, source, files_per_batch))
    agg = rows.groupBy(F.window("event_time", "1 day").alias("w")).agg(
        F.count_if(_kind() == revisions.UPSERT).alias("upserts"),
        F.count_if(_kind() == revisions.DELETE).alias("deletes"),
        F.count(F.lit(1)).alias("total"),
    ).select(utc_date(F.col("w.start")).cast("timestamp_ntz").alias("window_start"), "upserts", "deletes", "total")
    run_to_end(agg.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    closed = read_sink(spark, sink, "window_start timestamp_ntz, upserts bigint, deletes bigint, total bigint")
    return closed.unionByName(open_daily_windows(spark, checkpoint))


def open_daily_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows of the daily counts not yet closed, from the latest committed state.

    The state of a count aggregate holds the three counts in the order they
    are declared; they are renamed by position.
    """
    if not storage.exists(spark, storage.join(checkpoint, "state")):  # nothing has been delivered yet
        return spark.createDataFrame([], "window_start timestamp_ntz, upserts bigint, deletes bigint, total bigint")
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    counts = F.col("value").cast("struct<upserts:bigint,deletes:bigint,total:bigint>")
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint).select(
        utc_date(F.col("key.window.start")).cast("timestamp_ntz").alias("window_start"),
        counts.upserts.alias("upserts"),
        counts.deletes.alias("deletes"),
        counts.total.alias("total"),
    )


def late_window_totals_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    window: str = "7 days",
    lateness: str = "30 days",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Sales per sale-date window, with the sale date as event time.

    Once the watermark (latest sale date seen minus ``lateness``) passes a
    window, later changes for it are dropped instead of reopening it, so the
    totals of closed windows are final. Delivery files are read one per
    micro-batch by default, in the order they arrived, so lateness is judged
    against what had been delivered before. The number of dropped rows is
    written to the run report beside the sink.
    """
    stream = read_deliveries(spark, source, files_per_batch)
    timed = stream.withColumn("sale_time", F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)).where(F.col("sale_time").isNotNull())
    unique = timed.withWatermark("sale_time", lateness).dropDuplicatesWithinWatermark(["revision_id"])
    agg = (
        valid_upserts(unique)
        .groupBy(F.window("sale_time", window).alias("w"))
        .agg(exact_sum("sale_dollars").alias("sales"), F.count(F.lit(1)).alias("changes"))
        .select(
            utc_date(F.col("w.start")).alias("window_start"),
            utc_date(F.col("w.end")).alias("window_end"),
            "sales",
            "changes",
        )
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_snapshot_writer(sink)).option("checkpointLocation", checkpoint)
    with small_state(spark):
        q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    from ledgerline.sources import sinks

    sinks.write_report(spark, {"rows_dropped_by_watermark": rows_dropped_by_watermark(q)}, sink + "_report")
    cols = ["window_start", "window_end", "sales", "changes"]
    schema = "window_start date, window_end date, sales double, changes bigint"
    return _latest_per_key(spark, sink, ["window_start"], cols, schema)


def land_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Land deliveries into the bronze change log exactly once (see ``land_batch``)."""
    from ledgerline.plans.incremental import land_batch

    def write(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, log_path)

    run_to_end(read_deliveries(spark, source, files_per_batch).drop("event_time").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    log_schema = T.StructType(list(REVISION_SCHEMA.fields) + list(BRONZE_SCHEMA.fields[-2:]))
    return read_sink(spark, log_path, log_schema).select(*REVISION_COLUMNS, "year", "month")
