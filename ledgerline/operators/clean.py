"""Row selection and cleaning: the gold rules.

A line is valid when its amount, quantity and volume are present and greater
than zero. NaN compares greater than every number in Spark, so a NaN measure
passes, as it does in the published pipeline. Validity says nothing about the
date, city or category, which may be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar, ratios
from ledgerline.operators.joins import stored_bytes
from ledgerline.sources.schemas import reject_map_columns

MEASURES = ("sale_dollars", "bottles_sold", "volume_sold_liters")
GOLD_FEATURES = ("day_of_week", "quarter", "is_weekend", "price_per_bottle", "volume_per_bottle")


PREVIEW_COLUMNS = ("date", "store_number", "city", "category", "item_number", "sale_dollars", "bottles_sold")


def project(df: DataFrame, cols: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """Keep ``cols`` in that order (the preview columns by default)."""
    return df.select(*cols)


def measure_ok(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c > 0)


def is_valid(measures: Sequence[str] = MEASURES) -> Column:
    """Never null: a null measure makes the row invalid."""
    return reduce(lambda a, b: a & b, [measure_ok(m) for m in measures])


def keep_valid(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows whose measures are all present and positive; nothing is collapsed."""
    return df.where(is_valid(measures))


def failed_measures(measures: Sequence[str] = MEASURES) -> Column:
    """Names of the measures that are null or not positive, in the given order."""
    flags = F.array(*[F.when(~measure_ok(m), F.lit(m)) for m in measures])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_rows(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The rows ``keep_valid`` rejects, each with a non-empty ``reasons`` list."""
    return df.where(~is_valid(measures)).withColumn("reasons", failed_measures(measures))


# Input up to which all rows are shuffled to find equal ones: reading it again would cost more.
SHUFFLED_BYTES = 128 << 20
# Most hashes that are sent whole to every task.
REPEATED_HASHES = 4_000_000


def set_apart(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """Rows that differ from all others in ``columns``, and the rest, which may hold equal ones.

    Equal rows have equal hashes, so a row whose hash occurs once needs no comparison. Of a
    large input only the hashes are shuffled, and it is read again for the rows. A small
    one, or one with very many copies, is all rest (the first frame is None).
    """
    if stored_bytes(df) <= SHUFFLED_BYTES:
        return None, df
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash").persist()
    if repeated.count() > REPEATED_HASHES:
        repeated.unpersist()
        return None, df
    once, rest = (hashed.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once, rest


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls and NaN compare equal to themselves.

    Spark plans this as a partial aggregate before the shuffle, so a row that
    is copied many times is collapsed in each map task and never lands in one
    task as a whole. Rows of a large input that can have no copy aren't shuffled.
    """
    reject_map_columns(df, "dedupe")
    once, rest = set_apart(df, df.columns)
    return once.union(rest.dropDuplicates()) if once else rest.dropDuplicates()


def add_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    y, m = calendar.year_month(date)
    return df.withColumns({"year": y, "month": m})


def add_gold_features(df: DataFrame, date: str = "date") -> DataFrame:
    """The five gold features, in one projection."""
    return df.withColumns(
        {
            "day_of_week": calendar.day_of_week(date),
            "quarter": calendar.quarter(date),
            "is_weekend": calendar.is_weekend(date),
            "price_per_bottle": ratios.unit_price("sale_dollars", "bottles_sold"),
            "volume_per_bottle": ratios.unit_volume("volume_sold_liters", "bottles_sold"),
        }
    )


def gold_rows(bronze: DataFrame) -> DataFrame:
    """Valid, distinct bronze rows with the five features (not yet written)."""
    return add_gold_features(dedupe(keep_valid(bronze)))


def since_year(df: DataFrame, min_year: int | None = 2022, mode: str = "subset") -> DataFrame:
    """Rows with ``year >= min_year`` in 'subset' mode; any other mode keeps all rows.

    Filtering the partition column (not ``year(date)``) lets the scan skip
    whole year folders.
    """
    if mode != "subset" or min_year is None:
        return df
    return df.where(F.col("year") >= F.lit(min_year))


def cap_partitions(df: DataFrame, n: int | None) -> DataFrame:
    """Fewer partitions without a shuffle; rows are unchanged."""
    if not n:
        return df
    return df.coalesce(n)


def sample_rows(df: DataFrame, percent: float = 0.001, n: int = 5, seed: int | None = None) -> DataFrame:
    """Each row drawn with probability ``percent / 100``, at most ``n`` of them kept."""
    return df.sample(withReplacement=False, fraction=percent / 100.0, seed=seed).limit(n)


def row_versions(df: DataFrame) -> DataFrame:
    """One row per distinct full row with ``copies``, the number of input rows equal to it.

    Counting copies per distinct row keeps every later count exact (read,
    invalid, kept) from a single shuffle, and the partial aggregate collapses
    heavy copies before they move. Rows of a large input that can have no copy aren't shuffled.
    """
    reject_map_columns(df, "row_versions")
    once, rest = set_apart(df, df.columns)
    counted = rest.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return once.withColumn("copies", F.lit(1).cast("long")).union(counted) if once else counted


def _count_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")


def removal_breakdown(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Why rows leave the cleaning: per-measure failures, invalid rows, copies, kept rows."""
    versions = row_versions(df)
    valid = is_valid(measures)
    return versions.agg(
        _count_where(F.lit(True)).alias("records_read"),
        _count_where(~measure_ok(measures[0])).alias("bad_sale_dollars"),
        _count_where(~measure_ok(measures[1])).alias("bad_bottles_sold"),
        _count_where(~measure_ok(measures[2])).alias("bad_volume"),
        _count_where(~valid).alias("invalid_rows"),
        F.count_if(valid).alias("records_cleaned"),
    ).select(
        "records_read",
        "bad_sale_dollars",
        "bad_bottles_sold",
        "bad_volume",
        "invalid_rows",
        (F.col("records_read") - F.col("invalid_rows") - F.col("records_cleaned")).alias("duplicates_removed"),
        "records_cleaned",
    )


def cleaning_audit_by_month(bronze: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rows read, kept and removed by the gold cleaning per year and month."""
    versions = row_versions(bronze)
    return (
        versions.groupBy("year", "month")
        .agg(
            _count_where(F.lit(True)).alias("records_read"),
            F.count_if(is_valid(measures)).alias("records_cleaned"),
        )
        .withColumn("records_removed", F.col("records_read") - F.col("records_cleaned"))
        .withColumn("removal_percentage", removal_percentage("records_removed", "records_read"))
    )


def removal_percentage(removed: str, read: str) -> Column:
    """100 * removed / read, two decimals; null when nothing was read."""
    return F.round(F.try_divide(F.col(removed) * F.lit(100.0), F.col(read)), 2)
