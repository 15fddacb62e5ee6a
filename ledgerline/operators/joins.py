"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Most hashes shipped whole to every task: they take far less memory than rows with text.
BROADCAST_HASH_LIMIT = 8_000_000


def stored_bytes(df: DataFrame) -> int:
    """Spark's estimate of the input that ``df`` reads; huge where nothing is known about it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the limit the frame is
    returned as is and Spark picks a shuffle join, which adaptive execution
    can still convert once it sees the real size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` isn't among ``keys``, in the partitions they were read in.

    Many keys are sent to the tasks as hashes. Other keys with the hash of one of them are
    looked up beforehand, so that their rows stay. Only beyond ``BROADCAST_HASH_LIMIT`` keys
    are all rows shuffled.
    """
    n = keys.limit(BROADCAST_HASH_LIMIT + 1).count()
    if n <= BROADCAST_ROW_LIMIT or n > BROADCAST_HASH_LIMIT:
        return df.join(F.broadcast(keys) if n <= BROADCAST_ROW_LIMIT else keys, key, "left_anti")
    hashes = F.broadcast(keys.select(F.xxhash64(key).alias("_hash")).distinct())
    hashed = df.withColumn("_hash", F.xxhash64(key))
    others = hashed.select(key, "_hash").join(hashes, "_hash", "left_semi").select(key).distinct().join(keys, key, "left_anti").persist()
    rest = hashed.join(hashes, "_hash", "left_anti").select(*df.columns)
    return rest if others.isEmpty() else rest.union(df.join(small_side(others), key, "left_semi").select(*df.columns))
