"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot i takes the point
i * golden ratio (its fraction), which falls into one source's stretch of the
cumulative target weights. So every stretch of the mix, not just the whole, holds
the sources close to their weights. A source's slots are numbered; its documents,
shuffled, form a sequence that is cut into blocks of a slot's size, and slot k
takes block k, starting over when the source has been used up.

Sources of few blocks are too small for slots to hit their targets. The mix takes
exactly as many words of them as it should, in passes over their sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, small_side, words

GOLDEN = 0.6180339887498949
SLOTS = 1 << 20
BUCKETS = 4096
LEAST_BLOCKS = 1000  # a source with fewer words, or fewer words wanted, than these blocks hold is taken exactly


def reshared_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, no share above ``most`` times its size.

    What a capped share can't take is shared again among the others.
    """
    targets, capped = [0.0] * len(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = sum(sizes) - sum(targets[i] for i in capped)
        weight = sum(weights[i] for i in free)
        for i in free:
            targets[i] = rest * weights[i] / weight if weight else 0.0
        over = [i for i in free if targets[i] > most * sizes[i]]
        if not over:
            return targets
        for i in over:
            targets[i] = float(most * sizes[i])
        capped.update(over)


def schedule(spark, targets: Sequence[float], slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``turn`` (the slot's number among its source's) for every slot."""
    total, bounds = sum(targets), []
    for t in targets[:-1]:
        bounds.append((bounds[-1] if bounds else 0.0) + t / total)
    point = (F.col("id") + 0.5) * GOLDEN % 1
    inside = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("point"))
    drawn = spark.range(slots).withColumn("point", point).select(F.col("id").alias("slot"), F.size(inside).alias("source_no"))
    # Numbering by stretches keeps a large source out of a single task.
    drawn = drawn.withColumn("stretch", F.floor(F.col("slot") / 65_536))
    before = (
        drawn.groupBy("source_no", "stretch").count()
        .withColumn("base", F.coalesce(F.sum("count").over(Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("count")
    )
    place = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot"))
    return drawn.withColumn("place", place).join(before, ["source_no", "stretch"]).select("slot", "source_no", (F.col("base") + F.col("place") - 1).alias("turn"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, slots: int = SLOTS, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What a mix of as many words as ``docs`` has takes of every document.

    Sources, ordered by code point with null last, have ``weights`` in turn; no
    source's target exceeds ``most`` times its words. Returns one row per input
    row: the id, ``text_hash`` (of the text, to find the row again), ``source``,
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``taken`` (words the mix takes, repeats counted) and ``copies`` (how often the
    mix begins the document). No document is taken more than ``most`` times.

    Null and blank texts have size 0 and are never taken; with no words at all
    every target is 0. The order of documents depends on ``seed``, id and text
    alone, so reruns agree.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(source_col).cast("string").alias("source"),
            F.size(words(text)).cast("long").alias("size"),
        )
        .withColumn("order", F.xxhash64(F.lit(seed), "id", "text_hash"))
        .withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    )
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # a row per source
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = reshared_targets([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most)
    all_words = sum(totals.values())
    block = max(1, -(-all_words // slots))
    known = spark.createDataFrame(
        [(i, s, totals[s], t) for i, (s, t) in enumerate(zip(names, targets))], "source_no int, named string, source_size long, target double"
    )
    sized = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("named"))).drop("named")

    # Where each document begins in its source's sequence: before its bucket, then within it.
    earlier = (Window.unboundedPreceding, -1)
    buckets = sized.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    base = F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket").rowsBetween(*earlier))
    inner = F.sum("size").over(Window.partitionBy("source_no", "bucket").orderBy("order", "id", "text_hash").rowsBetween(*earlier))
    begun = (
        sized.withColumn("inner", F.coalesce(inner, F.lit(0)))
        .join(buckets.select("source_no", "bucket", F.coalesce(base, F.lit(0)).alias("base")), ["source_no", "bucket"])
        .withColumn("start", F.col("base") + F.col("inner"))
    )
    if not all_words:
        return begun.select("id", "text_hash", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("copies")).withColumnRenamed("id", id_col)

    blocks = F.ceil(F.col("source_size") / block)
    draws = (
        schedule(spark, targets, -(-all_words // block))
        .join(F.broadcast(known), "source_no")
        .where(F.col("turn") < most * blocks)
        .groupBy("source_no", (F.col("turn") % blocks).alias("block")).agg(F.count("*").alias("draws"))
    )
    exact = F.least(F.col("source_size"), F.col("target")) < LEAST_BLOCKS * block
    pieces = begun.where("size > 0").where(~exact).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)))
    )
    end = F.col("start") + F.col("size")
    part = F.least(end, (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    first = F.when(F.col("block") == F.floor(F.col("start") / block), F.col("draws"))
    key = ["source_no", "start"]  # a document with words begins where no other does
    taken = pieces.join(draws, ["source_no", "block"]).groupBy(*key).agg(F.sum(part * F.col("draws")).alias("taken"), F.max(first).alias("copies"))
    whole = begun.where("size > 0").join(taken, key, "left").unionByName(begun.where("size = 0"), allowMissingColumns=True)
    wanted = F.when(F.col("target") > 0, F.greatest(F.round("target"), F.lit(1))).otherwise(0).cast("long")
    passes, rest = F.floor(wanted / F.col("source_size")), wanted % F.col("source_size")
    small = exact & (F.col("size") > 0)
    all_of = passes * F.col("size") + F.greatest(F.least(F.col("size"), rest - F.col("start")), F.lit(0))
    begins = passes + (F.col("start") < rest).cast("int")
    return whole.select(
        F.col("id").alias(id_col), "text_hash", "source", "size", "source_size", "target",
        F.when(small, all_of).otherwise(F.coalesce("taken", F.lit(0))).cast("long").alias("taken"),
        F.when(small, begins).otherwise(F.coalesce("copies", F.lit(0))).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with all their columns: each as often as the mix begins it."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    takes = saved(mix_sources(docs, **options).where("copies > 0").groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("copies").alias("_copies")))
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("_hash"))
    return docs.join(small_side(takes), same).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)
