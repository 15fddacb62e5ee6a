"""Which line changes a derived dataset already holds.

Datasets kept up to date by delivered changes need to know the last change applied to
each line: a change delivered twice counts once, and one that arrives after a later
change of its line doesn't count at all. The record is a folder of Parquet runs, one for
each update, and a small state file that names the finished ones. An update that stops
before its state is written has left nothing that counts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import revisions
from ledgerline.operators.joins import small_side
from ledgerline.sources import storage

KEY = "invoice_line_id STRING, delivered_at TIMESTAMP_NTZ, revision_id BIGINT"


class AppliedChanges:
    """The record at ``path``; ``kept`` names further columns that it keeps of each change.

    With ``anew`` what an earlier run may have recorded there doesn't count.
    """

    def __init__(self, spark: SparkSession, path: str, kept: str = "", anew: bool = False):
        self.spark, self.path = spark, path
        self.schema = KEY + (f", {kept}" if kept else "")
        self.state = {} if anew else json.loads(storage.read_text(spark, storage.join(path, "state.json")) or "{}")

    def _position(self, revs: DataFrame, top: int | None) -> list:
        """The highest id up to ``top``, and how many records there are up to it with which ids."""
        below = revs if top is None else revs.where(F.col("revision_id") <= F.lit(top))
        row = below.agg(F.max("revision_id"), F.count(F.lit(1)), F.sum(F.col("revision_id").cast("decimal(38,0)"))).first()
        return [row[0], row[1], str(row[2])]

    def pending(self, revs: DataFrame) -> DataFrame:
        """The last change of every line that has one later than what was applied.

        Only records above the highest applied id are read, unless others have appeared below it.
        """
        if not self.state:
            return revisions.last_changes(revs)
        position = self.state["position"]
        if position[0] is not None and self._position(revs, position[0]) == position:
            revs = revs.where(F.col("revision_id") > F.lit(position[0]))
        last = revisions.last_changes(revs)
        known = self.of(last).select("invoice_line_id", F.struct("delivered_at", "revision_id").alias("_applied"))
        later = F.col("_applied").isNull() | (F.struct("delivered_at", "revision_id") > F.col("_applied"))
        return last.join(known, "invoice_line_id", "left").where(later).drop("_applied")

    def of(self, lines: DataFrame) -> DataFrame:
        """The last applied change of each of ``lines`` that has one."""
        runs = [storage.join(self.path, r) for r in self.state.get("runs", [])]
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*runs)
        rows = rows.join(small_side(lines.select("invoice_line_id").distinct()), "invoice_line_id", "left_semi")
        latest = F.max_by(F.struct(*rows.columns), F.struct("delivered_at", "revision_id"))
        return rows.groupBy("invoice_line_id").agg(latest.alias("_last")).select("_last.*")

    def record(self, applied: DataFrame | None, revs: DataFrame, **facts) -> dict:
        """Keep that ``applied`` (None: nothing new) and everything up to now in ``revs`` are done, with ``facts`` about it."""
        runs = list(self.state.get("runs", []))
        if applied is not None:
            run = f"run-{uuid.uuid4().hex}"
            columns = [c.strip().split(" ")[0] for c in self.schema.split(",")]
            applied.select(*columns).write.parquet(storage.join(self.path, run))
            runs.append(run)
        self.state = {"position": self._position(revs, None), "runs": runs, **facts}
        storage.write_text(self.spark, storage.join(self.path, "state.json"), json.dumps(self.state))
        return self.state
