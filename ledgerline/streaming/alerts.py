"""Alerts on delivered lines whose amount is unusual for their store or item.

A line is judged by the least-squares model and by the residuals that the cleaned history
has for the same store and the same item. Model and residual statistics are saved when the
stream first starts and stay fixed, so no delivered line changes how later ones are judged.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import clean, models
from ledgerline.operators.joins import small_side
from ledgerline.plans import modeling
from ledgerline.sources import sinks, storage
from ledgerline.streaming import revisions as streams

JUDGED_BY = {"store_z": "store_number", "item_z": "item_number"}
ALERT_SCHEMA = (
    "revision_id BIGINT, delivered_at TIMESTAMP_NTZ, invoice_line_id STRING, store_number STRING, item_number STRING, "
    "sale_dollars DOUBLE, prediction DOUBLE, residual DOUBLE, store_z DOUBLE, item_z DOUBLE"
)
ALERT_COLUMNS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]
RESIDUAL = F.col(models.LABEL) - F.col("prediction")


def save_history(gold: DataFrame, path: str) -> None:
    """Save the model, then the mean and deviation of the residuals of every store and item."""
    spark = gold.sparkSession
    rows, fit = modeling.keyed_linear(gold)
    storage.write_text(spark, storage.join(path, "model.json"), json.dumps([fit.intercept, *fit.coefficients]))
    scored = models.predict(fit, rows)
    for key in JUDGED_BY.values():
        spread = F.stddev_samp(RESIDUAL)
        usual = scored.groupBy(key).agg(F.avg(RESIDUAL).alias("mean"), F.when(spread > 0, spread).alias("spread"))
        sinks.export_parquet(usual.where("spread IS NOT NULL"), storage.join(path, key))
    rows.unpersist()


def saved_history(spark: SparkSession, path: str) -> tuple[models.LinearFit, dict[str, DataFrame]] | None:
    """What ``save_history`` saved, null if it did not finish."""
    if not all(storage.is_complete(spark, storage.join(path, key)) for key in JUDGED_BY.values()):
        return None
    intercept, *weights = json.loads(storage.read_text(spark, storage.join(path, "model.json")))
    tables = {key: spark.read.schema(f"{key} STRING, mean DOUBLE, spread DOUBLE").parquet(storage.join(path, key)) for key in JUDGED_BY.values()}
    return models.LinearFit(intercept, tuple(weights)), tables


def unusual(lines: DataFrame, fit: models.LinearFit, usual: dict[str, DataFrame], threshold: float) -> DataFrame:
    """The valid upserts among ``lines`` more than ``threshold`` deviations from the mean of their store or item.

    A deviation is null for stores and items with fewer than two lines in the history, or with equal residuals only.
    """
    featured = clean.add_gold_features(streams.valid_upserts(lines)).where(models.usable())
    scored = models.predict(fit, featured).withColumn("residual", RESIDUAL)
    for name, key in JUDGED_BY.items():
        scored = scored.join(usual[key], key, "left").withColumn(name, (F.col("residual") - F.col("mean")) / F.col("spread")).drop("mean", "spread")
    beyond: Column = F.greatest(*(F.abs(F.col(name)) for name in JUDGED_BY)) > threshold
    return scored.where(beyond).select(*ALERT_COLUMNS)


def alerts_stream(
    spark: SparkSession, source: str, history: str, sink: str, checkpoint: str, threshold: float = 3.0, files_per_batch: int | None = None
) -> DataFrame:
    """Judge all deliveries that arrived since the last run; return every alert so far, one for each revision.

    Each micro-batch writes its alerts to a folder of its own, which a repeated batch
    replaces, and leaves out revisions that earlier batches raised. So neither a restart
    nor a record sent again, however late, loses or repeats an alert, and only alerts are
    kept, not every revision seen.
    """
    fit, tables = saved_history(spark, history)
    usual = {key: small_side(table) for key, table in tables.items()}

    def raised() -> DataFrame:
        return streams.read_sink(spark, sink, f"{ALERT_SCHEMA}, batch_id BIGINT")

    def write(batch: DataFrame, batch_id: int) -> None:
        known = raised().where(F.col("batch_id") < batch_id).select("revision_id")
        found = unusual(batch, fit, usual, threshold).dropDuplicates(["revision_id"])
        sinks.export_parquet(found.join(known, "revision_id", "left_anti").select(*ALERT_COLUMNS), storage.join(sink, f"batch_id={batch_id}"))

    deliveries = streams.read_deliveries(spark, source, files_per_batch).drop("event_time")
    streams.run_to_end(deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return raised().select(*ALERT_COLUMNS)
