"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring; a document belongs to the next
one clockwise from the hash of its id. Shards hold equal numbers of rows: what a
full shard can't take goes on clockwise to the next virtual node with room. So
counts differ by one at most, while a change of the number of shards moves few
documents compared with dealing by remainder.

The ring has a fixed number of cells. Spark counts the rows of each cell, the
walk around the ring works on those counts alone, and each row finds its shard
by its rank in its cell.
"""

from __future__ import annotations

import bisect

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 160


def virtual_nodes(shards: int, each: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in ring order. A shard's nodes don't depend on the others."""
    return sorted((xxhash.xxh64_intdigest(f"{s}/{k}") % CELLS, s) for s in range(shards) for k in range(each))


def walk(counts: dict[int, int], shards: int, each: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of all cells: (cell, first rank, rank after the last, shard, slot of the first).

    First every shard takes rows of its own, in ring order, up to its room. What
    is left then moves on one virtual node at a time.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, nodes, placed = [0] * shards, virtual_nodes(shards, each), []
    cells = [c for c, _ in nodes]
    waiting = [(bisect.bisect_left(cells, c) % len(nodes), c, 0, n) for c, n in sorted(counts.items())]
    while waiting:
        left = []
        for node, cell, rank, n in waiting:
            shard = nodes[node][1]
            if took := min(n, room[shard] - filled[shard]):
                placed.append((cell, rank, rank + took, shard, filled[shard]))
                filled[shard] += took
            if took < n:
                after = (node + 1) % len(nodes)
                while room[nodes[after][1]] == filled[nodes[after][1]] and filled != room:
                    after = (after + 1) % len(nodes)
                left.append((after, cell, rank + took, n - took))
        waiting = left
    return placed


def ring_shards(rows: DataFrame, shards: int, key_cols: list[str], virtual: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in it, gapless from 0) to every row.

    Shard sizes differ by one row at most. ``key_cols`` place a row on the ring;
    the first column that isn't null counts. Rows that agree in it are ranked by
    the others, and may be split over shards where one is full. Works for any
    types that can be hashed; an empty table stays empty. Needs few columns:
    select what the caller has to keep, since all rows are shuffled once.
    """
    at = F.coalesce(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in key_cols], F.lit(0).cast("long"))
    placed_rows = rows.withColumn("_at", at).withColumn("_cell", F.shiftrightunsigned("_at", 64 - CELL_BITS).cast("int"))
    counts = {r["_cell"]: r["count"] for r in placed_rows.groupBy("_cell").count().collect()}  # one row a cell at most
    plan = rows.sparkSession.createDataFrame(
        walk(counts, shards, virtual), "_in int, _from long, _to long, shard int, _first long"
    )
    ranked = placed_rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_at", *key_cols)) - 1)
    on = (F.col("_cell") == F.col("_in")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(plan), on).select(*rows.columns, "shard", (F.col("_first") + F.col("_rank") - F.col("_from")).alias("slot"))
