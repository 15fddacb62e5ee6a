"""Sinks: tables, flat and partitioned Parquet, and JSON run reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation


def materialize_table(df: DataFrame, name: str, drop: Sequence[str] = ()) -> None:
    """Store a result as a catalog table, replacing old contents; drop staging tables after."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    for staging in drop:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {staging}")


def export_parquet(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Many Parquet files in one folder, replacing what the folder held."""
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("year", "month"),
    dynamic: bool = False,
) -> None:
    """Partitioned Parquet.

    By default the whole dataset is replaced. ``dynamic=True`` replaces only the
    partitions that ``df`` has rows for and leaves every other partition's files
    as they are.
    """
    writer = df.write.mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_metrics(report_df: DataFrame, path: str) -> None:
    """A run report (a one-row frame of counts, parameters and metrics) as JSON."""
    report_df.coalesce(1).write.mode("overwrite").json(path)


def write_report(spark, record: dict, path: str) -> None:
    """A run report already on the driver (one small JSON object) in folder ``path``.

    Written through the file system, without a Spark job: ``report.json`` and a
    ``_SUCCESS`` marker, so ``spark.read.json(path)`` reads it like a Spark-written
    report and an interrupted write is never taken for a finished one.
    """
    import json

    from ledgerline.sources import storage

    storage.write_text(spark, storage.join(path, "report.json"), json.dumps(record, default=str) + "\n")
    storage.write_text(spark, storage.join(path, "_SUCCESS"), "")


def observed_write(df: DataFrame, name: str, write) -> dict:
    """Run ``write(frame)`` and return the row count seen by that same write.

    The count is gathered by an ``Observation`` during the write itself, so it
    costs no extra pass over the data.
    """
    from pyspark.sql import functions as F

    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return obs.get
