"""Items that are often ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import small_side


def item_affinities(gold: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of items on at least ``min_share`` of all invoices, with how far beyond chance they meet.

    An invoice is a line id without its two-digit line number. A pair can't be more
    frequent than its rarer item, so rare items go before items are paired; an invoice has
    at most a hundred lines, which bounds its pairs. Pairs are summed within tasks first, so a
    popular item never has all its pairs in one.
    """
    invoice = F.expr("substring(invoice_line_id, 1, greatest(length(invoice_line_id) - 2, 0))")
    ordered = gold.where("item_number IS NOT NULL").select(invoice.alias("invoice"), F.col("item_number").alias("item")).distinct().persist()
    total = ordered.select("invoice").distinct().count()
    often = lambda c: F.col(c) / F.lit(max(total, 1)) >= F.lit(min_share)
    items = ordered.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(often("n")).persist()
    frequent = ordered.join(small_side(items.select("item")), "item", "left_semi")
    left, right = frequent.withColumnRenamed("item", "item_a"), frequent.withColumnRenamed("item", "item_b")
    pairs = left.join(right, "invoice").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices")).where(often("invoices"))
    named = lambda c: small_side(items.select(F.col("item").alias(f"item_{c}"), F.col("n").alias(f"n_{c}")))
    a_to_b = F.col("invoices") / F.col("n_a")
    return pairs.join(named("a"), "item_a").join(named("b"), "item_b").select(
        "item_a", "item_b", "invoices", (F.col("invoices") / F.lit(total)).alias("support"), a_to_b.alias("a_to_b"),
        (F.col("invoices") / F.col("n_b")).alias("b_to_a"), (a_to_b / (F.col("n_b") / F.lit(total))).alias("lift"),
    )
