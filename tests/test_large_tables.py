"""What keeps jobs on large tables within the memory and disks of a cluster."""

import tempfile
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import clean, joins, models, quality
from ledgerline.plans import layers, modeling
from ledgerline.sources.schemas import INVOICE_LINE_SCHEMA
from tests.frames import spark_rows
from tests.test_edge_cases import line

NAN = float("nan")


@pytest.fixture
def large(monkeypatch):
    """Every table counts as a large one."""
    monkeypatch.setattr(clean, "SHUFFLED_BYTES", 0)


@pytest.fixture
def lines(spark):
    rows = [line(i, date(2020, 1 + i % 12, 1), 5.0 + i, 1, 1.0) for i in range(60)]
    rows += [rows[3], rows[3], line(7, None, 1.0, 1, 1.0), line(90, None, NAN, 1, None), line(90, None, NAN, 1, None)]
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)


def test_only_rows_with_a_repeated_hash_are_compared(lines, large):
    once, rest = clean.set_apart(lines, lines.columns)
    assert (once.count(), rest.count()) == (59 + 1, 3 + 2)


def test_large_tables_get_the_same_answers(lines, large, monkeypatch):
    reports = (clean.dedupe, clean.row_versions, clean.removal_breakdown, quality.restated_lines)
    got = [spark_rows(r(lines)) for r in reports]
    monkeypatch.setattr(clean, "SHUFFLED_BYTES", 1 << 70)
    assert got == [spark_rows(r(lines)) for r in reports]
    monkeypatch.setattr(clean, "SHUFFLED_BYTES", 0)
    monkeypatch.setattr(clean, "REPEATED_HASHES", 1)
    assert got == [spark_rows(r(lines)) for r in reports]


def test_comparison_tells_apart_where_nulls_stand(spark):
    schema = "a string, b string, s struct<x: double, y: double>, l array<int>"
    one = spark.createDataFrame([("v", None, (1.0, None), [1, None]), ("v", None, (NAN, 0.0), None)], schema)
    other = spark.createDataFrame([(None, "v", (1.0, None), [1, None]), ("v", None, (NAN, -0.0), None)], schema)
    r = quality.compare_datasets(one, other).first()
    assert (r.rows_a, r.rows_b, r.only_in_a, r.only_in_b, r.identical) == (2, 2, 1, 1, False)
    moved = one.withColumn("s", F.struct(F.col("s.y").alias("x"), F.col("s.x").alias("y")))
    assert quality.compare_datasets(one, moved).first().only_in_a == 2
    assert "Exchange hashpartitioning(_x" in quality.compare_datasets(one, one)._jdf.queryExecution().toString()


def test_gold_is_written_by_tasks_of_like_size(spark, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_TASK", 20)
    rows = [line(i, date(2000 + i % 20, 1 + i // 20 % 12, 1), 5.0, 1, 1.0) for i in range(480)]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layers.build_gold(clean.add_calendar(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)), out, rows_per_file=20)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    sizes = [r["count"] for r in spark.read.parquet(out).groupBy(task.alias("task")).count().collect()]
    assert len(sizes) == 24 and max(sizes) == 20


def test_training_rows_are_not_copied_to_disk(lines):
    gold = clean.gold_rows(clean.add_calendar(lines))
    assert not modeling.split_rows(gold).storageLevel.useDisk
    assert not modeling.keyed_linear(gold)[0].storageLevel.useDisk


def test_boosted_trees_read_large_tables_in_small_parts(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(0, 120, 1, 12).select(*(F.col("id").cast("double").alias(c) for c in (*models.FEATURES, models.LABEL)))
    rows.write.mode("overwrite").parquet(out)
    monkeypatch.setattr(models, "GBTRegressor", lambda **_: SimpleNamespace(fit=lambda df: df.rdd.getNumPartitions()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert models.fit_gbt(spark.read.parquet(out)) < 12
    monkeypatch.setattr(models, "LARGE_PER_CORE", 0)
    monkeypatch.setattr(models, "SCAN_BYTES", 1 << 20)
    assert models.fit_gbt(spark.read.parquet(out)) == 12
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_many_keys_are_left_out_by_hash(spark, monkeypatch):
    df = spark.createDataFrame([("a", 1), ("bb", 2), ("bb", 3), ("cc", 4), ("ddd", 5), (None, 6)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("bb",)], "k string")
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 1)
    # Lengths as hashes: "cc" has the one of "bb".
    monkeypatch.setattr(joins.F, "xxhash64", lambda c: F.coalesce(F.length(c), F.lit(0)))
    rest = joins.without_keys(df, keys, "k")
    assert sorted(r.v for r in rest.collect()) == [4, 5, 6]
