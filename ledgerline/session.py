"""Session settings the jobs are designed for.

On a cluster, pass the cluster's own builder; ``configure`` only sets what is
still unset, so cluster-wide choices win.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans shuffles at run time
# (coalescing small partitions, splitting skewed join partitions), UTC keeps
# date parts stable, and stream state (de-duplication keys, open windows) is
# kept in RocksDB on local disk rather than in executor memory.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add the defaults the cluster configuration does not already set."""
    preset = SparkConf()
    for k, v in DEFAULTS.items():
        if not preset.contains(k):
            builder = builder.config(k, v)
    return builder


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None, **conf) -> SparkSession:
    """A single-machine session for development and tests."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerline")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    b = configure(b)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
