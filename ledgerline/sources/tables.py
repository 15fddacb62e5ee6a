"""Scans: named warehouse tables, flat Parquet, partitioned Parquet and the ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources.schemas import (
    CATEGORY_CODE_SCHEMA,
    INVOICE_LINE_SCHEMA,
    REVISION_SCHEMA,
    require_schema,
)
from ledgerline.sources.workspace import table_path


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a table registered in the session catalog."""
    return spark.table(name)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Flat Parquet; the schema comes from the footers unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Partitioned Parquet; ``year=``/``month=`` folder names come back as columns.

    Passing a schema lets an empty or not yet written dataset be read, and fixes
    the partition column types instead of inferring them from folder names.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    # Check the stored footer schema first, so a wrong file fails with a clear
    # message instead of a decoding error inside a task.
    require_schema(spark.read.parquet(path), schema, what)
    return spark.read.schema(schema).parquet(path)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark, path, INVOICE_LINE_SCHEMA, "invoice_lines")


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark, path, REVISION_SCHEMA, "invoice_line_revisions")


def read_category_codes(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark, path, CATEGORY_CODE_SCHEMA, "category_codes")


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(source_dir, "invoice_lines"))


def revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_revisions(spark, table_path(source_dir, "invoice_line_revisions"))


def category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_category_codes(spark, table_path(source_dir, "category_codes"))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """One partition per core when ``df`` is read by fewer tasks than cores.

    A table stored as a single row group is scanned by one task, and every
    aggregate above it would then run on one core. Its rows are dealt
    round-robin to one partition per core; Spark still prunes columns and
    pushes filters into the scan below. Inputs already split at least that
    wide (any large table) are returned unchanged, so no shuffle is added at
    scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
