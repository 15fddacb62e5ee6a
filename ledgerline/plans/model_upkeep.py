"""The least-squares model, kept up to date by delivered changes.

The moments of the training rows (see ``operators.least_squares``) are saved. A change
takes out what its line added before and puts in what it adds now, so the model equals a
fit on the merged gold rows, and no model is fitted to the whole history again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import least_squares, models
from ledgerline.operators.joins import small_side
from ledgerline.operators.revisions import UPSERT
from ledgerline.operators import clean
from ledgerline.plans import layers
from ledgerline.plans.applied_changes import AppliedChanges
from ledgerline.sources.schemas import LINE_COLUMNS

# What a line adds to the moments; null for a line that was deleted or has no training row.
ADDED = ", ".join(f"{c} DOUBLE" for c in (*models.FEATURES, models.LABEL))


def _train_side(rows: DataFrame) -> DataFrame:
    """Only these lines weigh: the split follows the line id, so a line never changes sides."""
    return models.keyed_split(rows).where("is_train").drop("is_train")


def update_linear_model(spark: SparkSession, gold: DataFrame, revs: DataFrame, path: str) -> DataFrame:
    """Apply the changes in ``revs`` that the model at ``path`` doesn't hold yet.

    ``gold`` holds the rows of the lines as first delivered; the model starts from them.
    Returns each coefficient before any change and now. Lines changed for the first time
    are looked up in ``gold`` by id, reading only the model's columns; what other lines
    added is kept with the applied changes.
    """
    applied = AppliedChanges(spark, path, ADDED)
    original = _train_side(models.training_rows(gold, keep=["invoice_line_id"]))
    if not applied.state:
        start = least_squares.moments(original)
        applied.record(None, revs.limit(0), start=start.tolist(), now=start.tolist())
    start, now = (np.array(applied.state[k]) for k in ("start", "now"))

    pending = _train_side(applied.pending(revs)).persist()
    if not pending.isEmpty():
        before = applied.of(pending).persist()
        first = pending.join(before, "invoice_line_id", "left_anti").select("invoice_line_id")
        replaced = original.join(small_side(first), "invoice_line_id", "left_semi")
        upserts = layers.bronze_rows(pending.where(F.col("_kind") == UPSERT).select(*LINE_COLUMNS))
        new = models.training_rows(clean.gold_rows(upserts), keep=["invoice_line_id"])
        kept = before.where(F.col(models.LABEL).isNotNull())
        now = now - least_squares.moments(replaced) - least_squares.moments(kept) + least_squares.moments(new)
        done = pending.select("invoice_line_id", "delivered_at", "revision_id").join(new, "invoice_line_id", "left")
        applied.record(done, revs, start=start.tolist(), now=now.tolist())
        before.unpersist()
    pending.unpersist()
    old, fit = least_squares.solve(start), least_squares.solve(now)
    rows = [(i, term, a, b) for (i, term, a), (_, _, b) in zip(models.coefficient_rows(old), models.coefficient_rows(fit))]
    return spark.createDataFrame(rows, "position INT, term STRING, old_coefficient DOUBLE, coefficient DOUBLE")
