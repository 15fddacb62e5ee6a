"""Checks that a landed dataset matches its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import storage

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("source_records", T.LongType()),
        T.StructField("bronze_records", T.LongType()),
        T.StructField("counts_match", T.BooleanType()),
        T.StructField("files_readable", T.BooleanType()),
        T.StructField("schema_match", T.BooleanType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("extra_columns", T.ArrayType(T.StringType())),
        T.StructField("passed", T.BooleanType()),
    ]
)


class ExportValidationError(RuntimeError):
    pass


def validate_export(spark: SparkSession, source: DataFrame, bronze_path: str) -> DataFrame:
    """Row counts, readability of every file (every column decoded) and schema.

    The readability pass hashes every column of every row, so a file that
    only has a readable footer still fails.
    """
    source_records = source.count()
    expected = {f.name: f.dataType for f in source.schema.fields}
    expected.update({"year": T.IntegerType(), "month": T.IntegerType()})
    try:
        bronze = spark.read.parquet(bronze_path)
        have = {f.name: f.dataType for f in bronze.schema.fields}
        row = bronze.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*bronze.columns)).alias("h")).first()
        bronze_records, readable = int(row["n"]), True
    except Exception:
        readable = False
        lenient = spark.read.option("ignoreCorruptFiles", "true").parquet(bronze_path)
        have = {f.name: f.dataType for f in lenient.schema.fields}
        bronze_records = lenient.count()
    if not storage.list_files(spark, bronze_path, ".parquet"):
        readable = False
    missing = sorted(set(expected) - set(have))
    extra = sorted(set(have) - set(expected))
    schema_match = not missing and not extra and all(have[c] == t for c, t in expected.items())
    counts_match = source_records == bronze_records
    row = (
        source_records,
        bronze_records,
        counts_match,
        readable,
        schema_match,
        missing,
        extra,
        counts_match and readable and schema_match,
    )
    return spark.createDataFrame([row], VALIDATION_SCHEMA)


def require_passed(validation: DataFrame) -> None:
    r = validation.first()
    if not r["passed"]:
        raise ExportValidationError(
            "bronze export failed validation: "
            f"counts {r['source_records']} vs {r['bronze_records']}, readable={r['files_readable']}, "
            f"missing={list(r['missing_columns'])}, extra={list(r['extra_columns'])}"
        )
