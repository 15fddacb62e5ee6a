"""Bronze and gold jobs.

bronze: every source row and column plus calendar ``year`` and ``month``, as
flat Parquet. gold: valid, distinct bronze rows with five features, Parquet
partitioned by ``year`` and ``month``. Both replace their whole output, so a
rerun after a failure leaves exactly one copy of the result.
"""

from __future__ import annotations

import heapq
import math
import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import clean
from ledgerline.sources import sinks, storage
from ledgerline.sources.schemas import (
    BRONZE_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    INVOICE_LINE_SCHEMA,
    REQUIRED_FOR_GOLD,
    require_columns,
    require_schema,
)

# Rows per gold file. About 30 bytes per row compressed, so roughly 100 MB files.
ROWS_PER_FILE = 3_000_000
# Rows per writing task, unless one file has more: a task sorts its rows by month in memory.
ROWS_PER_TASK = 1_000_000

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("records_read", T.LongType()),
        T.StructField("records_cleaned", T.LongType()),
        T.StructField("records_removed", T.LongType()),
        T.StructField("removal_percentage", T.DoubleType()),
        T.StructField("features_added", T.ArrayType(T.StringType())),
    ]
)


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Source rows with calendar ``year`` and ``month`` appended; no row removed."""
    return clean.add_calendar(lines)


def rows_per_landed_file(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """File size bound for landing ``df``, in rows.

    Large inputs have more partitions than cores and get the plain bound. A
    small input read by fewer tasks than cores (one row group, say) is split
    into about one file per core, so later scans use every core; the split
    happens inside the writing task, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return rows_per_file
    return max(1, min(rows_per_file, math.ceil(df.count() / cores)))


def build_bronze(lines: DataFrame, path: str, report_path: str | None = None) -> dict:
    """Land ``lines`` at ``path`` as flat Parquet, replacing old contents.

    Returns the run report: rows read and rows written, both counted during the
    single write pass.
    """
    require_schema(lines, INVOICE_LINE_SCHEMA, "bronze source")
    spark = lines.sparkSession
    start = time.time()
    from pyspark.sql import Observation

    read_obs = Observation("bronze_read")
    observed = lines.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    per_file = rows_per_landed_file(lines)
    written = sinks.observed_write(
        bronze_rows(observed), "bronze_written", lambda d: sinks.export_parquet(d, path, max_records_per_file=per_file)
    )
    report = {
        "phase": "bronze",
        "output_path": path,
        "records_read": int(read_obs.get["rows"]),
        "records_written": int(written["rows"]),
        "elapsed_seconds": round(time.time() - start, 3),
        "completed_at": datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
    }
    if report_path:
        sinks.write_report(spark, report, report_path)
    return report


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def month_counts(bronze: DataFrame) -> list[tuple[int | None, int | None, int]]:
    """Rows per (year, month). One row per calendar month present, so the result
    is bounded by the calendar, not by the data volume."""
    rows = bronze.groupBy("year", "month").count().collect()
    return [(r["year"], r["month"], int(r["count"])) for r in rows]


def _layout_tasks(counts, rows_per_file: int, cores: int) -> tuple[Column, int]:
    """The writing task of a row, and the number of tasks.

    A month gets ceil(rows / rows_per_file) buckets; a row's bucket is a hash of
    the whole row, so copies of one row share it. Buckets are dealt to tasks, the largest
    first and each to the task with the fewest rows, so that no task has many more than others.
    """
    buckets, months = [], []
    for y, m, n in sorted(counts, key=str):
        k = max(1, math.ceil(n / rows_per_file))
        # Null dates are month 0.
        months += [F.lit((y or 0) * 100 + (m or 0)), F.struct(F.lit(len(buckets)).alias("first"), F.lit(k).alias("buckets"))]
        buckets += [n / k] * k
    if not buckets:
        return F.lit(0), 1
    tasks = min(len(buckets), max(cores, math.ceil(sum(buckets) / ROWS_PER_TASK)))
    loads, task_of = [(0.0, t) for t in range(tasks)], [0] * len(buckets)
    for b in sorted(range(len(buckets)), key=lambda b: -buckets[b]):
        load, task_of[b] = heapq.heappop(loads)
        heapq.heappush(loads, (load + buckets[b], task_of[b]))
    month = F.element_at(F.create_map(*months), F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0)))
    hashed = F.xxhash64(*[F.col(c) for c in GOLD_COLUMNS if c not in clean.GOLD_FEATURES])
    bucket = month["first"] + F.pmod(hashed, month["buckets"].cast("long"))
    return F.element_at(F.array(*[F.lit(t) for t in task_of]), (bucket + 1).cast("int")), tasks


def laid_out(rows: DataFrame, counts: list[tuple[int | None, int | None, int]], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Gold rows dealt by one exchange, so that each task has whole files of its months.

    ``counts`` (rows per month, an upper bound is enough) sets each month's bucket count.
    The features follow from the other columns, so they are worked out after the exchange.
    """
    task, n_tasks = _layout_tasks(counts, rows_per_file, rows.sparkSession.sparkContext.defaultParallelism)
    dealt = rows.drop(*clean.GOLD_FEATURES).withColumn("_task", task).repartitionById(n_tasks, "_task")
    return clean.add_gold_features(dealt).select(*GOLD_COLUMNS)


def write_gold_files(
    rows: DataFrame,
    path: str,
    counts: list[tuple[int | None, int | None, int]],
    rows_per_file: int = ROWS_PER_FILE,
    dynamic: bool = False,
    name: str = "gold",
) -> dict:
    """Write gold rows partitioned by year and month with bounded files per month.

    See ``laid_out`` for ``counts``. With ``dynamic`` only the months present in ``rows``
    are replaced.
    """
    return sinks.observed_write(laid_out(rows, counts, rows_per_file), name, lambda d: sinks.write_partitioned(d, path, dynamic=dynamic))


def build_gold(
    bronze: DataFrame,
    path: str,
    report_path: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    label: str = "main",
) -> dict:
    """Clean ``bronze`` into gold at ``path`` (partitioned by year and month).

    Plan: filter on the scan, dedupe, then one exchange so that each task writes
    whole files of its months, with features. Returns the cleaning audit and run report.
    """
    require_columns(bronze, REQUIRED_FOR_GOLD, "gold input")
    require_schema(bronze, BRONZE_SCHEMA, "gold input")
    spark = bronze.sparkSession
    start = time.time()
    bronze = bronze.select(*[f.name for f in BRONZE_SCHEMA.fields])
    counts = month_counts(bronze)
    records_read = sum(n for _, _, n in counts)
    rows = clean.gold_rows(bronze).select(*GOLD_COLUMNS)
    written = write_gold_files(rows, path, counts, rows_per_file, name=f"gold_{label}")
    records_cleaned = int(written["rows"])
    audit = cleaning_audit_row(records_read, records_cleaned)
    report = {
        "phase": "gold",
        "run_label": label,
        "output_path": path,
        **audit,
        "elapsed_seconds": round(time.time() - start, 3),
        "completed_at": datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
    }
    if report_path:
        sinks.write_report(spark, report, report_path)
    return report


def round_half_up(x: float, digits: int) -> float:
    """Round as Spark's ``round`` does: half away from zero on the decimal form."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def cleaning_audit_row(records_read: int, records_cleaned: int) -> dict:
    removed = records_read - records_cleaned
    pct = None if records_read == 0 else round_half_up(100.0 * removed / records_read, 2)
    return {
        "records_read": records_read,
        "records_cleaned": records_cleaned,
        "records_removed": removed,
        "removal_percentage": pct,
        "features_added": list(clean.GOLD_FEATURES),
    }


def cleaning_audit_frame(spark: SparkSession, report: dict) -> DataFrame:
    row = {k: report[k] for k in AUDIT_SCHEMA.fieldNames()}
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def cleaning_audit(bronze: DataFrame) -> DataFrame:
    """The audit computed directly from bronze, without writing gold."""
    versions = clean.row_versions(bronze)
    valid = clean.is_valid()
    return versions.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("records_read"),
        F.count_if(valid).alias("records_cleaned"),
    ).select(
        "records_read",
        "records_cleaned",
        (F.col("records_read") - F.col("records_cleaned")).alias("records_removed"),
        clean.removal_percentage("records_removed", "records_read").alias("removal_percentage"),
        F.array(*[F.lit(f) for f in clean.GOLD_FEATURES]).alias("features_added"),
    )


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold with ``year`` and ``month`` recovered from folder names, columns in gold order."""
    return (
        spark.read.schema(GOLD_SCHEMA).option("basePath", path).parquet(path).select(*GOLD_COLUMNS)
    )


def gold_exists(spark: SparkSession, path: str) -> bool:
    return storage.is_complete(spark, path)
