"""Sources and sinks: declared schemas, tables, partitioned round trips, reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import clean, models
from ledgerline.plans import profiling
from ledgerline.sources import sinks, tables
from ledgerline.sources.schemas import SchemaMismatch
from tests.frames import spark_rows


def test_declared_schema_is_checked(spark, sf001):
    with pytest.raises(SchemaMismatch):
        tables.read_invoice_lines(spark, f"{sf001}/category_codes.parquet")
    assert tables.invoice_lines(spark, sf001).count() > 0


def test_table_round_trip(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    stage = lines.where(F.col("bottles_sold") > 0)
    stage.write.mode("overwrite").saveAsTable("ledger_stage")
    sinks.materialize_table(tables.scan_table(spark, "ledger_stage"), "ledger_lines", drop=["ledger_stage"])
    assert not spark.catalog.tableExists("ledger_stage")
    assert spark_rows(tables.scan_table(spark, "ledger_lines")) == spark_rows(stage)
    spark.sql("DROP TABLE ledger_lines")


def test_partitioned_round_trip_and_dynamic_overwrite(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bronze = clean.add_calendar(tables.invoice_lines(spark, sf001))
    sinks.write_partitioned(bronze, f"{out}/p")
    back = tables.scan_partitioned(spark, f"{out}/p").select(*bronze.columns)
    assert spark_rows(back) == spark_rows(bronze)
    one_month = bronze.where((F.col("year") == 2020) & (F.col("month") == 5))
    sinks.write_partitioned(one_month.limit(1), f"{out}/p", dynamic=True)
    again = tables.scan_partitioned(spark, f"{out}/p")
    assert again.where("year = 2020 AND month = 5").count() == 1
    assert again.where("NOT (year = 2020 AND month = 5) OR year IS NULL").count() == bronze.count() - one_month.count()


def test_profile_job_writes_every_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = profiling.run_profile(tables.invoice_lines(spark, sf001), out, sample_percent=10.0)
    assert set(paths) >= {"profile", "top_categories", "latest_rows", "recent_months", "sample_rows"}
    assert spark.read.parquet(paths["profile"]).count() == 1
    assert spark.read.parquet(paths["sample_rows"]).count() == 5
    assert os.path.isdir(paths["top_stores"])


def test_split_helpers(spark, sf001):
    rows = models.training_rows(clean.gold_rows(clean.add_calendar(tables.invoice_lines(spark, sf001))), keep=["invoice_line_id"])
    n = rows.count()
    for key in (None, "invoice_line_id"):
        train, test = models.train_test_split(rows, 0.8, 42, key)
        a, b = train.count(), test.count()
        assert a + b == n and 0.7 < a / n < 0.9
        assert train.join(test, rows.columns, "inner").count() == 0
    scored = rows.withColumn("prediction", F.col("sale_dollars") * 0.5)
    assert models.rmse(scored) >= models.mae(scored)
    assert models.r2(scored) < 1


def test_reports_round_trip(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = spark.createDataFrame([(3, 1.5, ["a", "b"])], "records_read bigint, share double, names array<string>")
    sinks.write_metrics(frame, f"{out}/framed")
    assert spark.read.schema(frame.schema).json(f"{out}/framed").collect() == frame.collect()
    sinks.write_report(spark, {"records_read": 3, "share": 1.5, "names": ["a", "b"]}, f"{out}/direct")
    assert spark.read.schema(frame.schema).json(f"{out}/direct").collect() == frame.collect()
    assert os.path.exists(f"{out}/direct/_SUCCESS")


def test_training_partitions_are_bounded(spark, sf001):
    rows = models.training_rows(clean.gold_rows(clean.add_calendar(tables.invoice_lines(spark, sf001))))
    wide = rows.repartition(200)
    bounded = models.bounded_partitions(wide)
    cores = spark.sparkContext.defaultParallelism
    assert bounded.rdd.getNumPartitions() == models.PARTITIONS_PER_CORE * cores
    assert bounded.count() == rows.count()
    assert models.bounded_partitions(rows.coalesce(1)).rdd.getNumPartitions() == 1
