"""Where a run keeps what it writes: bronze, gold, logs, reports and checkpoints.

The root is the session's ``ledgerline.work.dir`` setting, else a folder
inside ``spark.checkpoint.dir``, the shared folder a cluster names for
lineage cuts, else one inside the session's table warehouse
(``spark.sql.warehouse.dir``). Datasets derived from one source folder live under a key made
from that folder's path and the size and time stamp of its files, so a
changed source never reuses stale outputs.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from ledgerline.sources import storage

WORK_DIR_KEY = "ledgerline.work.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value
    try:
        runtime = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        runtime = None
    if runtime:
        return runtime
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return storage.join(ckpt, "ledgerline")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise RuntimeError(
            "no work folder: set spark.checkpoint.dir to a shared folder "
            f"(or {WORK_DIR_KEY}) before running ledger jobs"
        )
    return storage.join(warehouse, "ledgerline")


def source_key(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = ("invoice_lines",)) -> str:
    """Stable name for outputs derived from ``source_dir``'s tables."""
    h = hashlib.sha1(source_dir.rstrip("/").encode("utf-8"))
    for t in tables:
        for f in storage.list_files(spark, table_path(source_dir, t)):
            h.update(f"{f.path}|{f.length}|{f.modified}".encode("utf-8"))
    label = re.sub(r"[^A-Za-z0-9_.-]+", "_", source_dir.rstrip("/").split("/")[-1]) or "source"
    return f"{label}-{h.hexdigest()[:12]}"


def table_path(source_dir: str, name: str) -> str:
    """A table of the source folder is one Parquet dataset named ``<name>.parquet``."""
    return storage.join(source_dir, f"{name}.parquet")


class Workspace:
    """Paths of everything derived from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, tables: tuple[str, ...] = ("invoice_lines",)):
        self.spark = spark
        self.source_dir = source_dir
        self.base = storage.join(work_root(spark), source_key(spark, source_dir, tables))

    def path(self, *parts: str) -> str:
        return storage.join(self.base, *parts)

    @property
    def bronze(self) -> str:
        return self.path("bronze", "invoice_lines")

    def gold(self, label: str = "main") -> str:
        return self.path(f"gold_{label}", "invoice_lines")

    def report(self, name: str) -> str:
        return self.path("reports", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)
