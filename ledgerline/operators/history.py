"""Where each store stood when, from the details that its lines carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import city_key

DETAILS = ["store_name", "address", "city"]


def store_history(lines: DataFrame) -> DataFrame:
    """Periods in which a store kept its name, address and city, without gaps or overlaps.

    A day counts with the details on most of its lines, so single misspelt lines don't start a
    period; neither do case and surrounding white space. Lines are counted by day before
    periods are formed: a window holds a store's days, however many lines it has.
    """
    complete = lines.where("date IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL")
    spelt = complete.groupBy("store_number", "date", *DETAILS).agg(F.count(F.lit(1)).alias("n"))
    counts = spelt.groupBy("store_number", "date", *(city_key(c).alias(c) for c in DETAILS)).agg(F.sum("n").alias("n"))
    days = counts.groupBy("store_number", "date").agg(F.min(F.struct((-F.col("n")).alias("n"), *DETAILS)).alias("most"))
    days = days.select("store_number", "date", F.struct(*(F.col(f"most.{c}") for c in DETAILS)).alias("details"))
    by_day = Window.partitionBy("store_number").orderBy("date")
    changed = F.when(F.col("details") != F.lag("details").over(by_day), 1).otherwise(0)
    periods = (
        days.withColumn("changed", changed)
        .withColumn("period", F.sum("changed").over(by_day))
        .groupBy("store_number", "period")
        .agg(F.min("date").alias("valid_from"), F.first("details").alias("details"), F.count(F.lit(1)).alias("days"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("store_number").orderBy("valid_from"))
    return periods.select("store_number", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "details.*", "days")
