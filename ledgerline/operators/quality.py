"""Data-quality checks on raw lines and between datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import category_code, city_key
from ledgerline.operators.clean import row_versions, set_apart
from ledgerline.operators.joins import small_side
from ledgerline.sources.schemas import reject_map_columns


def restated_lines(lines: DataFrame, key: str = "invoice_line_id") -> DataFrame:
    """Ids that occur with at least two distinct full rows.

    Ids that occur once drop out first. Then every distinct full row with its copy count
    (partial aggregate), then a second partial aggregate per id: a heavy id or a heavily
    copied row is collapsed before either shuffle.
    """
    versions = row_versions(set_apart(lines, [key])[1])
    return (
        versions.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def store_multi_city(lines: DataFrame) -> DataFrame:
    """Stores whose rows name two or more cities once case and outer spaces are ignored."""
    pairs = (
        lines.where(F.col("city").isNotNull())
        .select("store_number", city_key("city").alias("city"))
        .distinct()
    )
    return (
        pairs.groupBy("store_number")
        .agg(F.sort_array(F.collect_list("city")).alias("cities"), F.count(F.lit(1)).alias("city_count"))
        .where(F.col("city_count") >= 2)
    )


def city_spelling_variants(lines: DataFrame) -> DataFrame:
    """Cities stored in two or more spellings that differ only in case or outer spaces."""
    spellings = lines.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(city_key("city").alias("city_key"))
        .agg(
            F.sort_array(F.collect_list("city")).alias("spellings"),
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("_variants"),
        )
        .where(F.col("_variants") >= 2)
        .drop("_variants")
    )


def category_code_check(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored category values that are not exact codes, and whether they match once normalised."""
    stored = lines.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    listed = small_side(codes.select("category", "retired"))
    unknown = stored.join(listed.select("category"), "category", "left_anti")
    by_code = listed.select(F.col("category").alias("normalized"), F.col("retired"))
    return (
        unknown.withColumn("normalized", category_code("category"))
        .join(by_code, "normalized", "left")
        .select(
            "category",
            "normalized",
            F.col("retired").isNotNull().alias("known"),
            "retired",
            "rows",
        )
    )


def _values(c: Column, kind: T.DataType) -> list[Column]:
    """What to hash of a column so that nulls count where they stand: hashes skip them."""
    if isinstance(kind, T.StructType):
        return [c.isNull(), *(v for f in kind for v in _values(c.getField(f.name), f.dataType))]
    if isinstance(kind, T.ArrayType):
        c = F.to_json(c, {"ignoreNullFields": "false"})
    return [c.isNull(), c]


def compare_datasets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Row multisets of two datasets compared by column name.

    Rows are told apart by 128 bits of hashes over every column, so that no whole row is
    shuffled, and counted on each side; only the surplus of one side over the other counts.
    Row order and file layout do not matter, and nulls and NaN equal themselves.
    """
    reject_map_columns(a, "compare A")
    cols = sorted(a.columns)
    if sorted(b.columns) != cols:
        missing = sorted(set(a.columns) ^ set(b.columns))
        raise ValueError(f"datasets differ in columns: {', '.join(missing)}")
    tagged = a.select(*cols, F.lit(True).alias("_a")).unionByName(b.select(*cols, F.lit(False).alias("_a")))
    values = [v for c in cols for v in _values(F.col(c), tagged.schema[c].dataType)]
    prints = F.xxhash64(*values).alias("_x"), F.xxhash64(F.lit(1), *reversed(values)).alias("_y")
    per_row = tagged.select("_a", *prints).groupBy("_x", "_y").agg(F.count_if("_a").alias("na"), F.count_if(~F.col("_a")).alias("nb"))
    return per_row.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_b"),
    ).withColumn("identical", (F.col("only_in_a") == 0) & (F.col("only_in_b") == 0))
