"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots: vectors that see the
pivots in a similar order are near each other. Every block of vectors keeps an
inverted file, a row for each pivot with the place it takes in each vector's order.
A query reads the files of its own nearest pivots only, which gives the footrule
distance of the two orders for all vectors of the block at once. The nearest part by
footrule is then ranked again by the exact inner product.

Queries and vectors meet block by block, so that no task holds more than one block of
each, and a block hands on no more than the wanted neighbours of a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, small_side

PIVOTS = 256  # vectors drawn by hash: a bounded sample
ORDER = 64  # how many nearest pivots represent a vector
SHARE = 0.3  # part of a block, nearest by footrule, that is ranked exactly
LEAST = 256  # vectors of a block that are ranked exactly in any case
BLOCK = 4096


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, order: int) -> np.ndarray:
    """Inverted files, one row a pivot: ``order`` less the pivot's place in each vector's order, 0 beyond it."""
    near = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :order]
    files = np.zeros((len(pivots), len(vectors)), np.uint8)
    np.put_along_axis(files.T, near, np.arange(order, 0, -1, dtype=np.uint8)[None, : near.shape[1]], 1)
    return files


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, order: int, share: float) -> list[tuple]:
    """For each query (ids, scores) of its ``k`` nearest in the block, the query's own row left out."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    files, asked = pivot_places(vectors, pivots, order), pivot_places(queries, pivots, order)
    take, found = min(len(ids), max(LEAST, 2 * k, int(share * len(ids)))), []
    for q in range(len(query_ids)):
        mine = np.flatnonzero(asked[:, q])
        # The footrule distance is a constant less twice this sum over pivots that both orders have.
        agree = np.minimum(files[mine], asked[mine, q, None]).sum(0, dtype=np.int64)
        # Of equal distances the smaller ids come first.
        rank = agree * len(ids) - np.arange(len(ids))
        best = np.argpartition(-rank, take - 1)[:take] if take < len(ids) else np.arange(len(ids))
        best = best[ids[best] != query_ids[q]]
        # Summed along each row in the same way, so equal vectors have equal scores.
        score = (vectors[best] * queries[q]).sum(1)
        top = np.lexsort((ids[best], -score))[:k]
        found.append((ids[best][top], score[top]))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    rows = pc.list_flatten(column)
    return np.asarray(pc.list_flatten(rows.field("vector")), dtype=float).reshape(len(rows), -1)


def _search(pivots: np.ndarray, k: int, order: int, share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, queries = batch.column("rows").slice(i, 1), batch.column("queries").slice(i, 1)
                ids, query_ids = (np.asarray(pc.list_flatten(c).field("id")) for c in (rows, queries))
                found = nearest(ids, _matrix(rows), query_ids, _matrix(queries), pivots, k, order, share)
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query_id", "vec_id", "score"],
                )

    return search


def permutation_search(
    vectors: DataFrame, is_query: F.Column, k: int = 20, pivots: int = PIVOTS, order: int = ORDER, share: float = SHARE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product with each row that ``is_query`` picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner
    product in double precision); ties go to the smaller id. A row isn't its own
    neighbour. The result is approximate above ``LEAST`` rows a block: ``share``
    trades recall for time, and 1 makes it exact.

    Left out are rows with a null id and vectors that are null, all zero, hold a null
    or a non-finite number, or have another length than most. Ids name vectors, so a
    repeated row may be returned twice. No vectors or no queries give no rows.
    """
    spark, v = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"), is_query.alias("asks")).where("id IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == lengths["n"])
    sample = good.select("vector", F.xxhash64("vector").alias("at")).distinct().orderBy("at").limit(pivots).collect()
    chosen = np.array([r["vector"] for r in sample])
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
        return (
            rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(count)))
            .groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias(name))
        )

    total, asking = good.agg(F.count("*"), F.count_if("asks")).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Rows of a block are dealt by hash: BLOCK on average, so none grows with the table.
    groups = -(-asking // BLOCK)
    queries = saved(blocks(good.where("asks"), "queries", groups).withColumnRenamed("block", "group"))
    data = blocks(good, "rows", -(-total // BLOCK)).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = data.repartition(width, "block", "group").join(small_side(queries, 16), "group").select("rows", "queries")
    found = pairs.mapInArrow(_search(chosen, k, order, share), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
