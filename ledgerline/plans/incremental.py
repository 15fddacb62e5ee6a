"""Incremental gold maintenance and the bronze change log.

Both gold jobs rewrite only the (year, month) partitions that the changes
touch, with dynamic partition overwrite, so every other partition keeps its
files byte for byte. The new contents are first written to a staging folder
this run creates, then copied into gold: gold is never read and overwritten
by the same write, and a rerun after a failure simply rewrites the same
partitions again.

A gold that doesn't exist yet can start from another one: its rows and the changes are
then written in one go, without a copy first.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import clean, revisions
from ledgerline.operators.joins import small_side, without_keys
from ledgerline.plans import layers
from ledgerline.plans.applied_changes import AppliedChanges
from ledgerline.sources import sinks, storage
from ledgerline.sources.schemas import GOLD_COLUMNS, LINE_COLUMNS, REVISION_COLUMNS


def _month_list(df: DataFrame) -> list[tuple[int | None, int | None]]:
    # One row per calendar month at most: bounded by the calendar.
    return sorted({(r["year"], r["month"]) for r in df.select("year", "month").distinct().collect()}, key=str)


def _in_months(months: list[tuple[int | None, int | None]]) -> Column:
    # One look-up per row, however many months there are. Null dates are month 0.
    return F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0)).isin([(y or 0) * 100 + (m or 0) for y, m in months])


def _month_folder(gold_path: str, month: tuple[int | None, int | None]) -> str:
    names = ["__HIVE_DEFAULT_PARTITION__" if x is None else str(x) for x in month]
    return storage.join(gold_path, f"year={names[0]}", f"month={names[1]}")


def _write_staged(spark: SparkSession, staging: str, gold_path: str, months: list[tuple[int | None, int | None]]) -> list[tuple[int | None, int | None]]:
    """Put the staged rows in place of ``months``; running it again gives the same gold."""
    staged = spark.read.schema(layers.GOLD_SCHEMA).parquet(staging).select(*GOLD_COLUMNS)
    counts = layers.month_counts(staged)
    # Dynamic overwrite leaves months without rows alone; those get an empty
    # file in their own folder.
    emptied = [ym for ym in months if ym not in {(y, m) for y, m, _ in counts} and storage.exists(spark, _month_folder(gold_path, ym))]
    if counts:
        layers.write_gold_files(staged, gold_path, counts, dynamic=True, name="gold_months")
    fields = [f for f in layers.GOLD_SCHEMA.fields if f.name not in ("year", "month")]
    for ym in emptied:
        spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(_month_folder(gold_path, ym))
    return emptied


def _replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    gold_path: str,
    staging_root: str,
    months: list[tuple[int | None, int | None]],
) -> list[tuple[int | None, int | None]]:
    """Replace the touched ``months`` of gold with ``rows``; returns the months left empty.

    The rows are first landed in a staging folder (gold is read by ``rows``, so it
    cannot be overwritten by the same write), and a marker names that folder until
    all months are in place. So a run that stops midway, with a month deleted but
    not yet replaced, loses nothing: the next one finishes from the staged copy.
    """
    staging = storage.join(staging_root, f"staging-{uuid.uuid4().hex}")
    sinks.export_parquet(rows.select(*GOLD_COLUMNS), staging)
    marker = _marker(staging_root)
    storage.write_text(spark, marker, json.dumps({"staging": staging, "gold": gold_path, "months": months}))
    emptied = _write_staged(spark, staging, gold_path, months)
    storage.write_text(spark, marker, "{}")
    storage.remove_own_folder(spark, staging)
    return emptied


def _write_new(spark: SparkSession, rows: DataFrame, gold_path: str, start: str, months: list[tuple[int | None, int | None]]) -> list[tuple[int | None, int | None]]:
    """Write a whole new gold; returns those of ``months`` that the gold at ``start`` has and the new one hasn't."""
    sinks.write_partitioned(rows.select(*GOLD_COLUMNS), gold_path)
    return [ym for ym in months if storage.exists(spark, _month_folder(start, ym)) and not storage.exists(spark, _month_folder(gold_path, ym))]


def _marker(staging_root: str) -> str:
    return storage.join(staging_root, "unfinished.json")


def finish_interrupted(spark: SparkSession, gold_path: str, work_path: str) -> bool:
    """Complete a replacement of months that an earlier run began; true if there was one."""
    left = json.loads(storage.read_text(spark, _marker(work_path)) or "{}")
    if left.get("gold") != gold_path:
        return False
    _write_staged(spark, left["staging"], gold_path, [tuple(m) for m in left["months"]])
    storage.write_text(spark, _marker(work_path), "{}")
    return True


def _write_state(spark: SparkSession, path: str, top: int | None, months, emptied=()) -> dict:
    state = {
        "max_revision_id": top,
        "rewritten_months": [{"year": y, "month": m} for y, m in months],
        "emptied_months": [{"year": y, "month": m} for y, m in emptied],
    }
    storage.write_text(spark, path, json.dumps(state))
    return state


def changed_gold_rows(last: DataFrame) -> DataFrame:
    """Gold rows of the lines whose last change is a valid upsert."""
    upserts = last.where(F.col("_kind") == revisions.UPSERT).select(*LINE_COLUMNS)
    return clean.gold_rows(layers.bronze_rows(upserts)).select(*GOLD_COLUMNS)


def merge_revisions_into_gold(spark: SparkSession, gold_path: str, revs: DataFrame, work_path: str, start: str | None = None) -> dict:
    """Upsert the delivered changes that gold doesn't hold yet, by line id; returns the recorded state.

    What was applied to each line is kept under ``work_path``, so a run without new
    changes reads only revision ids and writes nothing, and one with few rewrites their
    months only. With ``start``, a new gold is written from the one at that path and all changes.
    """
    if not start:
        finish_interrupted(spark, gold_path, work_path)
    applied = AppliedChanges(spark, storage.join(work_path, "applied"), anew=bool(start))
    pending = applied.pending(revs).persist()
    months, emptied = [], []
    if start or not pending.isEmpty():
        gold, ids = layers.read_gold(spark, start or gold_path), pending.select("invoice_line_id")
        new_rows = changed_gold_rows(pending).persist()
        old_months = gold.join(small_side(ids), "invoice_line_id", "left_semi").select("year", "month")
        months = _month_list(old_months.unionByName(new_rows.select("year", "month")))
        if start:
            # The files of gold hold one month each, so only the new rows have to be dealt.
            added = layers.laid_out(new_rows, layers.month_counts(new_rows))
            emptied = _write_new(spark, without_keys(gold, ids, "invoice_line_id").unionByName(added), gold_path, start, months)
        elif months:
            kept = without_keys(gold.where(_in_months(months)), ids, "invoice_line_id")
            emptied = _replace_partitions(spark, kept.unionByName(new_rows), gold_path, work_path, months)
        applied.record(pending, revs)
        new_rows.unpersist()
    pending.unpersist()
    return _write_state(spark, storage.join(work_path, "merge_state.json"), applied.state.get("position", [None])[0], months, emptied)


def refresh_gold_months(spark: SparkSession, gold_path: str, lines: DataFrame, revs: DataFrame, work_path: str, start: str | None = None) -> dict:
    """Rebuild only the months the changes touch from the current line states.

    With ``start``, a new gold is written: those months, and the others of the gold at that path.
    """
    if not start:
        finish_interrupted(spark, gold_path, work_path)
    distinct = revisions.distinct_revisions(revs).persist()
    months = _month_list(revisions.touched_months(lines, distinct))
    emptied = []
    if months or start:
        current = revisions.apply_revisions(lines, distinct).select(*LINE_COLUMNS)
        rebuilt = clean.gold_rows(layers.bronze_rows(current).where(_in_months(months)))
        if start:
            dates = layers.bronze_rows(lines.select("date").unionByName(distinct.select("date")))
            others = layers.read_gold(spark, start).where(~_in_months(months))
            dealt = layers.laid_out(rebuilt, layers.month_counts(dates.where(_in_months(months))))
            emptied = _write_new(spark, dealt.unionByName(others), gold_path, start, months)
        else:
            emptied = _replace_partitions(spark, rebuilt, gold_path, work_path, months)
    top = distinct.agg(F.max("revision_id")).first()[0]
    state = _write_state(spark, storage.join(work_path, "refresh_state.json"), top, months, emptied)
    distinct.unpersist()
    return state


def land_batch(batch: DataFrame, log_path: str) -> int:
    """Append records not yet in the log; returns the number appended.

    Re-sent copies collapse to one row, and records already landed (by an
    earlier run, or by this batch before a restart) are skipped, so landing the
    same deliveries again adds nothing.
    """
    spark = batch.sparkSession
    fresh = revisions.distinct_revisions(batch).select(*REVISION_COLUMNS).persist()
    # A log whose first write stopped has no files yet, hence the declared schema.
    if storage.exists(spark, log_path):
        lowest = fresh.agg(F.min("revision_id")).first()[0]
        # Ids grow with recording time and the log is appended in that order,
        # so only its recent files can hold ids this batch has; the filter
        # reaches the Parquet scan and older files are skipped by their
        # min/max statistics.
        landed = spark.read.schema("revision_id long").parquet(log_path).where(F.col("revision_id") >= F.lit(lowest))
        fresh = fresh.join(landed, "revision_id", "left_anti")
    out = layers.bronze_rows(fresh).select(*REVISION_COLUMNS, "year", "month")
    written = sinks.observed_write(out, "landed", lambda d: d.write.mode("append").parquet(log_path))
    fresh.unpersist()
    return int(written["rows"])
