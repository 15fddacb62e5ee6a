"""Publishing the layers as named tables that others can query.

Each table is written to a new folder and only then put in the place of the earlier one,
so readers never see half a table, and a run after one that stopped replaces all of them.
The folders of earlier versions stay until the warehouse's own clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sums import exact_sum
from ledgerline.operators import clean, models
from ledgerline.plans import layers, modeling
from ledgerline.sources import storage, tables
from ledgerline.sources.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, INVOICE_LINE_SCHEMA, require_schema


def _publish(rows: DataFrame, name: str, root: str, by: tuple[str, ...] = ()) -> DataFrame:
    spark, folder = rows.sparkSession, storage.join(root, f"{name}-{uuid.uuid4().hex}")
    writer = rows.write.format("parquet").mode("overwrite").option("path", folder)
    (writer.partitionBy(*by) if by else writer).saveAsTable(name)
    return tables.scan_table(spark, name)


def _fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and an order-free sum of their hashes."""
    columns = [F.col(f.name) for f in BRONZE_SCHEMA.fields]
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def publish_tables(spark: SparkSession, source: str, bronze: str, gold: str, predictions: str, root: str) -> DataFrame:
    """Refresh the three tables from the table ``source``; the files go to folders under ``root``.

    Gold is partitioned by year and month. Stops before gold if the bronze table read back
    doesn't hold exactly the source's rows with their year and month. Returns a summary row
    for each table as read back by name.
    """
    if source in (bronze, gold, predictions):
        raise ValueError(f"{source} is the source and can't be replaced")
    lines = tables.scan_table(spark, source)
    require_schema(lines, INVOICE_LINE_SCHEMA, source)
    wanted = layers.bronze_rows(lines.select(*INVOICE_LINE_SCHEMA.fieldNames()))
    landed = _publish(wanted, bronze, root)
    if landed.columns != BRONZE_SCHEMA.fieldNames() or _fingerprint(landed) != _fingerprint(wanted):
        raise RuntimeError(f"{bronze} doesn't hold the rows of {source}: gold and predictions were left as they are")
    # A month's rows meet in few tasks, so that each writes few files. They get their features there.
    distinct = clean.dedupe(clean.keep_valid(landed)).hint("rebalance", "year", "month")
    built = _publish(clean.add_gold_features(distinct).select(*GOLD_COLUMNS), gold, root, ("year", "month")).select(*GOLD_COLUMNS)
    rows, fit = modeling.keyed_linear(built)
    test = models.predict(fit, rows.where(~F.col("is_train"))).withColumn("residual", F.col("sale_dollars") - F.col("prediction"))
    guessed = _publish(test.select(*modeling.PREDICTION_COLUMNS), predictions, root)

    def summary(layer: str, df: DataFrame) -> DataFrame:
        sales = exact_sum(F.when(~F.isnan("sale_dollars"), F.col("sale_dollars")))
        return df.agg(
            F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("records"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date"), sales.alias("sales"),
        )

    return summary("bronze", landed).union(summary("gold", built)).union(summary("predictions", guessed))
