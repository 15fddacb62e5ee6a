"""Declared schemas of the ledger tables and checks against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LOCATION_TYPE = T.StructType(
    [
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

# The 23 columns of one invoice line, in stored order.
LINE_FIELDS = [
    T.StructField("invoice_line_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_number", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("store_location", LOCATION_TYPE),
    T.StructField("county", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("vendor_number", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("item_number", T.StringType()),
    T.StructField("item_description", T.StringType()),
    T.StructField("pack", T.LongType()),
    T.StructField("bottle_volume_ml", T.LongType()),
    T.StructField("state_bottle_cost", T.DoubleType()),
    T.StructField("state_bottle_retail", T.DoubleType()),
    T.StructField("bottles_sold", T.LongType()),
    T.StructField("sale_dollars", T.DoubleType()),
    T.StructField("volume_sold_liters", T.DoubleType()),
    T.StructField("volume_sold_gallons", T.DoubleType()),
]
LINE_COLUMNS = [f.name for f in LINE_FIELDS]
INVOICE_LINE_SCHEMA = T.StructType(LINE_FIELDS)

REVISION_HEAD_FIELDS = [
    T.StructField("revision_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("change_kind", T.StringType()),
]
REVISION_SCHEMA = T.StructType(REVISION_HEAD_FIELDS + LINE_FIELDS)
REVISION_COLUMNS = [f.name for f in REVISION_SCHEMA.fields]

CATEGORY_CODE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("retired", T.BooleanType()),
    ]
)

CALENDAR_FIELDS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
]
BRONZE_SCHEMA = T.StructType(LINE_FIELDS + CALENDAR_FIELDS)

FEATURE_FIELDS = [
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("price_per_bottle", T.DoubleType()),
    T.StructField("volume_per_bottle", T.DoubleType()),
]
GOLD_SCHEMA = T.StructType(LINE_FIELDS + CALENDAR_FIELDS + FEATURE_FIELDS)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# The columns the cleaning and feature steps read, with the types they need.
REQUIRED_FOR_GOLD = {
    "date": T.DateType(),
    "sale_dollars": T.DoubleType(),
    "bottles_sold": T.LongType(),
    "volume_sold_liters": T.DoubleType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
}


class SchemaMismatch(ValueError):
    """Raised when a frame lacks a required column or has it with another type."""


def require_columns(df: DataFrame, required: dict[str, T.DataType], what: str = "input") -> None:
    """Fail early, naming every missing or mistyped column."""
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(c for c in required if c not in have)
    mistyped = sorted(
        f"{c} is {have[c].simpleString()}, expected {t.simpleString()}"
        for c, t in required.items()
        if c in have and have[c] != t
    )
    if missing or mistyped:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if mistyped:
            parts.append("; ".join(mistyped))
        raise SchemaMismatch(f"{what}: " + "; ".join(parts))


def require_schema(df: DataFrame, schema: T.StructType, what: str = "input") -> None:
    """Check every field of ``schema`` by name and type; extra columns are allowed."""
    require_columns(df, {f.name: f.dataType for f in schema.fields}, what)


def reject_map_columns(df: DataFrame, what: str = "input") -> None:
    """Whole-row comparison cannot group map values; say so before any work starts."""
    bad = [f.name for f in df.schema.fields if _has_map(f.dataType)]
    if bad:
        raise SchemaMismatch(f"{what}: map columns cannot be compared row by row: {', '.join(bad)}")


def _has_map(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return True
    if isinstance(t, T.StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _has_map(t.elementType)
    return False
