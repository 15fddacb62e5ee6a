"""Delivered line changes: de-duplication, the last change per line, and the
current state of every line.

The last change of a line is the one with the latest ``delivered_at``, ties
to the higher ``revision_id``. It is found with a ``max`` over a struct led
by those two fields: an aggregate with a map-side partial step, so a line
changed very many times never gathers its changes in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import change_kind
from ledgerline.operators import clean
from ledgerline.operators.joins import small_side, without_keys
from ledgerline.sources.schemas import LINE_COLUMNS, REVISION_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def distinct_revisions(revs: DataFrame) -> DataFrame:
    """One row per ``revision_id``; re-sent copies of a record are identical."""
    return revs.dropDuplicates(["revision_id"])


def with_kind(revs: DataFrame) -> DataFrame:
    return revs.withColumn("_kind", change_kind("change_kind"))


def last_changes(revs: DataFrame) -> DataFrame:
    """The last change of every changed line: its revision columns plus ``_kind``.

    Re-sent copies of a record are identical, so they need no removal first:
    the maximum is the same record either way.
    """
    payload = F.struct(*[F.col(c) for c in REVISION_COLUMNS])
    latest = (
        with_kind(revs)
        .groupBy("invoice_line_id")
        .agg(F.max(F.struct(F.col("delivered_at"), F.col("revision_id"), F.col("_kind"), payload.alias("row"))).alias("_last"))
    )
    return latest.select(F.col("_last.row.*"), F.col("_last._kind").alias("_kind"))


def apply_revisions(lines: DataFrame, revs: DataFrame) -> DataFrame:
    """Current state of every line: the 23 line columns and ``revision_id``.

    Lines without a change keep all their rows (null ``revision_id``); a line
    whose last change is an upsert becomes that one row; a delete removes it.
    """
    last = last_changes(revs)
    # Any change replaces or removes all of a line's rows, so the lines kept as
    # they are those whose id has no change record. Changed ids are few next to
    # the lines, which are filtered where they are read, unshuffled.
    unchanged = without_keys(lines, revs.select("invoice_line_id").distinct(), "invoice_line_id").select(
        *LINE_COLUMNS, F.lit(None).cast("bigint").alias("revision_id")
    )
    upserted = last.where(F.col("_kind") == UPSERT).select(*LINE_COLUMNS, "revision_id")
    return unchanged.unionByName(upserted)


def valid_upserts(revs: DataFrame) -> DataFrame:
    """Distinct upsert records that pass the gold validity rule."""
    return with_kind(distinct_revisions(revs)).where((F.col("_kind") == UPSERT) & clean.is_valid()).drop("_kind")


def touched_months(lines: DataFrame, revs: DataFrame) -> DataFrame:
    """(year, month) of the old and new date of every changed line; null dates are one month."""
    changed = distinct_revisions(revs).select("invoice_line_id", "date")
    ids = small_side(changed.select("invoice_line_id").distinct())
    old = lines.join(ids, "invoice_line_id", "left_semi").select("date")
    both = old.unionByName(changed.select("date"))
    return both.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()


def revision_lag_stats(revs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery month: changes by kind, days from sale to delivery, and lines new to the table."""
    unique = with_kind(distinct_revisions(revs))
    # Only lines whose id was changed are looked up, so the lines table is
    # filtered by the (size-checked) changed ids instead of shuffled whole.
    changed_ids = small_side(unique.select("invoice_line_id").distinct())
    known = (
        lines.select("invoice_line_id")
        .join(changed_ids, "invoice_line_id", "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    r = unique.join(known, "invoice_line_id", "left")
    lag = F.datediff(F.to_date("delivered_at"), F.col("date"))
    return r.groupBy(
        F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_kind") == UPSERT).alias("upserts"),
        F.count_if(F.col("_kind") == DELETE).alias("deletes"),
        F.min(lag).cast("int").alias("min_lag"),
        F.max(lag).cast("int").alias("max_lag"),
        F.avg(lag).alias("avg_lag"),
        F.count_if(F.col("_known").isNull()).alias("new_lines"),
    )
