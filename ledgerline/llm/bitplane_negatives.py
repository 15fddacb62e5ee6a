"""Hard negatives for contrastive training, scored by table look-ups.

Vectors are whole numbers. For every group of eight dimensions an anchor has a table of
256 sums, one for each subset of its eight components. A candidate's components are kept
as bit planes: for each plane and group one byte, which says whose components have that
bit. An anchor's exact inner product with a candidate is then the sum of the tables'
entries at those bytes, each shifted by its plane (the method of the Four Russians).

Anchors and candidates meet block by block, so no task holds more than a block of each,
and a block hands on no more rows than may be wanted. All candidates are scored twice:
the positives have to be known before negatives can be chosen by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved

BLOCK = 4096  # candidates
ANCHORS = 512


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The bytes of ``vectors`` (whole numbers in two's complement): planes x groups x rows."""
    bits = (vectors[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions, the sums of all subsets of each anchor's components: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((len(anchors), groups * 8), np.int64)
    parts[:, : anchors.shape[1]] = anchors
    parts = parts.reshape(len(anchors), groups, 8).transpose(1, 2, 0)
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for k in range(8):
        tables[:, 1 << k : 2 << k] = tables[:, : 1 << k] + parts[:, k, None]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for plane in range(len(planes) - 1, -1, -1):
        # Horner's rule shifts each plane by its place; the highest one is the sign's.
        total <<= 1
        for table, group in zip(tables, planes[plane]):
            if plane == len(planes) - 1:
                total -= table[group]
            else:
                total += table[group]
    return total


def _values(column: pa.Array, field: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(column).field(field))


def _vectors(column: pa.Array) -> np.ndarray:
    rows = pc.list_flatten(column)
    return np.asarray(pc.list_flatten(rows.field("vector"))).astype(np.int64).reshape(len(rows), -1)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each block with a group of anchors: both sides' columns, and the scores."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, anchors = batch.column("rows").slice(i, 1), batch.column("anchors").slice(i, 1)
            planes = np.frombuffer(batch.column("planes")[i].as_py(), np.uint8).reshape(batch.column("depth")[i].as_py(), -1, len(pc.list_flatten(rows)))
            yield rows, anchors, scores(subset_sums(_vectors(anchors)), planes)


def _pack(planes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows").slice(i, 1)
                kept = pa.StructArray.from_arrays([pc.list_flatten(rows).field(c) for c in ("id", "label")], ["id", "label"])
                packed = bit_planes(_vectors(rows), planes).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), pa.array([packed], pa.binary()), pa.array([planes], pa.int32())],
                    ["block", "rows", "planes", "depth"],
                )

    return pack


def _positives(k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors, score in _met(batches):
            ids, labels = _values(rows, "id"), _values(rows, "label")
            out = []
            for a, (anchor, label) in enumerate(zip(_values(anchors, "id").tolist(), _values(anchors, "label").tolist())):
                same = np.flatnonzero((labels == label) & (ids != anchor))
                best = same[np.lexsort((ids[same], -score[same, a]))[:k]]
                out += zip([anchor] * len(best), ids[best].tolist(), score[best, a].tolist())
            yield _batch(out, ["anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(k: int, low: int, high: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, anchors, score in _met(batches):
            ids, labels = _values(rows, "id"), _values(rows, "label")
            out, positives = [], pc.list_flatten(anchors).field("positives")
            for a, (anchor, label) in enumerate(zip(_values(anchors, "id").tolist(), _values(anchors, "label").tolist())):
                others = np.flatnonzero(labels != label)
                others = others[np.lexsort((ids[others], -score[others, a]))]
                falling = -score[others, a]
                for p in positives[a].as_py():
                    most, least = high * p["score"] // 100, -(-low * p["score"] // 100)
                    start, stop = np.searchsorted(falling, -most, "left"), np.searchsorted(falling, -least, "right")
                    best = others[start : min(stop, start + k)]
                    out += zip([anchor] * len(best), [p["id"]] * len(best), ids[best].tolist(), [p["score"]] * len(best), score[best, a].tolist())
            yield _batch(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return find


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(names))], names)


def hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that aren't too near.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    of these whole numbers. Of the ``positives`` rows with the anchor's label that score
    highest, each gets up to ``negatives`` rows of other labels whose score is from
    ``low`` to ``high`` percent of its own, highest first, ties by smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``. The search is exact.

    Left out are rows with a null id or label and vectors that are null, empty, hold a
    null or a non-finite number, or have another length than most. An anchor isn't its
    own positive; rows that repeat an id are candidates each for itself, but one anchor.
    Components so large that a score could exceed 64 bits are an error. No rows or no
    anchors give no rows.
    """
    spark, scaled = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("asks"))
    good = good.where("id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
    nothing = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sizes = good.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    if sizes is None:
        return nothing
    good = good.where(F.size("vector") == sizes["n"])
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    total, asking, largest = good.agg(F.count("*"), F.count_if("asks"), largest).first()
    if not asking:
        return nothing
    planes = int(largest * scale + 1).bit_length() + 1  # with one for the sign
    if 2 * planes + sizes["n"].bit_length() > 63:
        raise ValueError(f"scores could exceed 64 bits: the largest component is {largest * scale:g} after scaling")
    good = good.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))

    groups = -(-asking // ANCHORS)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows are dealt by hash: BLOCK on average, so none grows with the table.
    dealt = good.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(-(-total // BLOCK)))).groupBy("block")
    blocks = saved(dealt.agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")).mapInArrow(
        _pack(planes), "block long, rows array<struct<id: long, label: long>>, planes binary, depth int"))
    blocks = blocks.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    anchors = saved(good.where("asks").dropDuplicates(["id"]).select("id", "label", "vector", group))

    def meet(rows: DataFrame, work, schema: str) -> DataFrame:
        asked = rows.groupBy("group").agg(F.collect_list(F.struct(*(c for c in rows.columns if c != "group"))).alias("anchors"))
        return blocks.join(asked, "group").repartition(width, "block", "group").select("rows", "planes", "depth", "anchors").mapInArrow(work, schema)

    def first(rows: DataFrame, keys: list[str], score: str, number: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), number))
        return rows.withColumn("rank", place).where(F.col("rank") <= most)

    near = first(meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    per_anchor = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    known = saved(anchors.join(per_anchor, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives", "group"))
    found = meet(known, _negatives(negatives, low, high), "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(nothing.columns)
