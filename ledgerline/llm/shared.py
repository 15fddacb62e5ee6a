"""Helpers that several corpus operations need."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.workspace import checkpoint_dir

# What separates words: blank, tab, line breaks and form feeds of ASCII.
SPACES = "\t\n\x0b\x0c\r"

# Rows of two numbers that may be sent whole to every task: tens of megabytes.
BROADCAST_ROWS = 1_500_000
# Links or other short rows that one task of a small step handles.
ROWS_PER_TASK = 100_000


def words(text) -> F.Column:
    """The words of a text, as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[ {SPACES}]+"), "")


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints that all executors see; a session without one (a local one) gets a new folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(spark) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a checkpoint in the session's shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, saved frame for broadcast if it has at most ``max_rows`` rows; else it is shuffled."""
    return if_small(df, df.count(), max_rows)


def if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow frame known to have at most ``rows`` rows for broadcast if these are no more than ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more tasks than its number of ``rows`` needs, so that small steps don't write a file for every pair of tasks."""
    return df.coalesce(rows // ROWS_PER_TASK + 1)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, by union-find over the cluster.

    ``edges`` has two columns of one type. Alternates the large-star and
    small-star steps, which hang every node under the smallest neighbour seen so
    far, until each node hangs directly under the smallest node of its component.
    Returns ``node`` and ``component`` (that smallest node) for every node with
    an edge to another node. Nulls and loops are left out.
    """
    a, b = edges.columns
    links = saved(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, n = state, state[0]
        both = gathered(links.union(links.select("v", "u")), n)
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(if_small(lowest, 2 * n), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = gathered(large.distinct(), n)
        lowest = gathered(large.groupBy("u").agg(F.min("v").alias("m")), n)
        small = large.join(if_small(lowest, 2 * n), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(gathered(gathered(small.union(lowest.select("u", "m")), n).distinct(), n))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def tiles(keyed: DataFrame, columns: list[str], reach: int, part: int) -> DataFrame:
    """What tasks have to compare so that all rows with an equal ``key`` and levels at most ``reach`` apart meet.

    ``keyed`` has ``columns``, a whole number ``key`` and a small whole number ``level``.
    Returns ``tile``, ``side``, ``columns`` and ``level``. A key of at most ``part`` rows
    is one tile with a single side. Others are cut into parts by level; each pair of parts
    that can meet is a tile with two sides, so no tile has many more than twice that many rows.
    """
    crowded = saved(keyed.groupBy("key").count().where(F.col("count") > part).select("key"))
    whole = keyed.join(small_side(crowded), "key", "left_anti").select(F.col("key").alias("tile"), F.lit(0).alias("side"), *columns, "level")
    if crowded.isEmpty():
        return whole

    # Rows of one level are dealt over that level's share of the parts by hash.
    split = keyed.join(small_side(crowded), "key", "left_semi")
    before = Window.partitionBy("key").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(split.groupBy("key", "level").count().withColumn("base", F.coalesce(F.sum("count").over(before), F.lit(0))))
    part_of = lambda place: F.floor(place / part)
    span = F.sequence(part_of(F.col("base")), part_of(F.col("base") + F.col("count") - 1))
    parts = saved(counts.select("key", "level", F.explode(span).alias("part")).groupBy("key", "part").agg(F.min("level").alias("low"), F.max("level").alias("high")))
    later = parts.select("key", F.col("part").alias("later"), F.col("low").alias("later_low"))
    pairs = parts.join(later, "key").where((F.col("part") <= F.col("later")) & (F.col("later_low") - F.col("high") <= reach))
    pairs = pairs.select("key", "part", "later", F.xxhash64("key", "part", "later").alias("tile"))
    sides = pairs.select("key", "part", "tile", F.lit(0).alias("side")).union(pairs.where("part < later").select("key", "later", "tile", F.lit(1)))
    place = F.col("base") + F.pmod(F.xxhash64(*columns, "key"), F.col("count"))
    placed = split.join(counts, ["key", "level"]).withColumn("part", part_of(place))
    return whole.union(placed.join(sides, ["key", "part"]).select("tile", "side", *columns, "level"))
