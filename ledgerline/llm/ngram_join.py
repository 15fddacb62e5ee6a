"""Near-duplicate documents by a blocked sparse product of documents and n-grams.

Rows of the incidence matrix are documents, columns their distinct word
n-grams; the product of the matrix with its transpose counts the n-grams that
two documents share. Only entries that can reach the threshold are worked out:

* Documents with equal n-gram sets are one row, so copies cost nothing more.
* The columns are dealt into blocks by hash. Two sets of sizes a and b with a
  Jaccard similarity of at least t differ in at most (a + b)(1 - t)/(1 + t)
  columns, and each of these spoils one block. There are more blocks than that, so
  a row takes part only if all but that many of its blocks are found in other rows:
  a few common passages are not enough. This bound is exact: it loses no pair.
* Rows that equal blocks then connect form a tile. Within a tile overlaps are counted
  for one row with all others, over rows whose size allows the threshold; rows not
  connected by that meet those that share one of their rarest n-grams. Tiles with
  many n-grams are cut into pairs of smaller ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import components, saved, small_side
from ledgerline.llm.similar_sets import linked_groups
from ledgerline.llm.word_arrays import ODD_2, mix, shingle_sets, slices

# n-grams of one side of a tile: 16 MB of hashes.
TILE_NGRAMS = 2_000_000

# Sizes from one band to the next grow by this factor.
BAND_RATIO = 1.4
# Blocks beyond those that can differ, as a part of these.
MARGIN = 10


def size_bands(percent: int, longest: int) -> list[tuple[int, int]]:
    """(first size, column blocks) of bands that cover all set sizes up to ``longest``.

    The blocks outnumber the columns in which two linked sets of the band can
    differ, by a margin for blocks in which a small set has no column and for blocks
    that sets have in common by chance or with a passage.
    """
    bands, first = [], 1
    while first <= longest:
        after = max(first + 1, math.ceil(first * BAND_RATIO))
        differ = 2 * (after - 1) * (100 - percent) // (100 + percent)
        smallest = max(1, first * percent // 100)
        empty = (differ + 1) * math.exp(-smallest / (differ + 1))
        bands.append((first, differ + 1 + differ // MARGIN + math.ceil(empty + 4 * math.sqrt(empty)) if differ else 1))
        first = after
    return bands


def _band_limit(percent: int, first: int) -> int:
    return 2 * (max(first + 1, math.ceil(first * BAND_RATIO)) - 1) * (100 - percent) // (100 + percent)


def block_keys(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each column block of each set, for the bands in which it can meet a linked set.

    Returns the hashes, set after set and band after band, the number of bands of each set, and for
    each of these the number of hashes and how many of them any linked set of the band has, too.
    """
    bands = size_bands(percent, int(counts.max(initial=0)) * 100 // percent + 1)
    firsts = np.array([b[0] for b in bands])
    low = np.searchsorted(firsts, counts, "right") - 1
    high = np.searchsorted(firsts, counts * 100 // percent, "right") - 1
    ends = np.cumsum(counts)
    keys, owners, sizes_of, needed = [], [], [], []
    for band in range(int(low[counts > 0].min(initial=0)), len(bands)):
        rows = np.flatnonzero((counts > 0) & (low <= band) & (band <= high))
        if not len(rows):
            continue
        blocks = bands[band][1]
        sizes = counts[rows]
        at = np.repeat(ends[rows] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        cell = np.repeat(np.arange(len(rows)) * blocks, sizes) + (grams[at] % np.uint64(blocks)).astype(np.int64)
        total = np.zeros(len(rows) * blocks, np.uint64)
        np.add.at(total, cell, mix(grams[at], ODD_2))
        filled = np.zeros(len(total), bool)
        filled[cell] = True
        # An empty block only counts for sets with too few filled blocks for the bound.
        equal = filled.reshape(len(rows), blocks).sum(1) - _band_limit(percent, bands[band][0])
        few = equal <= 0
        filled |= np.repeat(few, blocks)
        salt = mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band * 1_000_003 + 1))
        keys.append(mix(total + np.tile(salt, len(rows)))[filled])
        owners.append(rows)
        sizes_of.append(filled.reshape(len(rows), blocks).sum(1))
        needed.append(np.maximum(equal, 1))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(len(counts), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner, many = np.concatenate(owners), np.concatenate(sizes_of)
    order = np.argsort(owner, kind="stable")
    by_set = np.argsort(np.repeat(owner, many), kind="stable")
    return np.concatenate(keys)[by_set].view(np.int64), np.bincount(owner, minlength=len(counts)), many[order], np.concatenate(needed)[order]


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))


def _signatures(n: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                grams, counts = shingle_sets(batch.column("text"), n)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                prints = np.zeros((2, len(counts)), np.uint64)
                if len(full):
                    prints[0, full] = np.add.reduceat(mix(grams), starts)
                    prints[1, full] = np.add.reduceat(mix(grams, ODD_2), starts)
                keys, bands, many, needed = block_keys(grams, counts, percent)
                blocks = pa.ListArray.from_arrays(_offsets(many), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(counts.astype(np.int64)),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.ListArray.from_arrays(_offsets(bands), pa.StructArray.from_arrays([pa.array(needed), blocks], ["needed", "blocks"])),
                    ],
                    ["id", "n_shingles", "print_1", "print_2", "bands"],
                )

    return sign


def _tiles(n: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def work(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            ids, tiles = table["id"].to_numpy(), table["tile"].to_numpy()
            sets = [shingle_sets(b.column("text"), n) for r in table.to_batches() for b in slices(r)]
            grams, counts = np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets])
            label = linked_groups(grams, counts, np.cumsum(np.concatenate([[0], tiles[1:] != tiles[:-1]])), percent)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], ["a", "b"])

        for batch in batches:
            for part in slices(batch):
                tiles = part.column("tile").to_numpy()
                # Rows arrive tile by tile: all but the last tile of a slice are complete.
                last = int(np.flatnonzero(tiles == tiles[-1])[0])
                if last or (held and held[-1].column("tile")[-1].as_py() != tiles[0]):
                    yield work([*held, *([part.slice(0, last)] if last else [])])
                    held = []
                held.append(part.slice(last))
        if held:
            yield work(held)

    return link


def ngram_join(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``percent``/100.

    Words are separated by ASCII white space; A-Z count as a-z. A text of fewer
    than ``n`` words has its whole sequence as its only n-gram. Returns one row
    per input row: the id, ``n_shingles`` (set size) and ``component_id``, the
    smallest id that links reach, the row's own included.

    Ids are integers and name documents: rows that repeat an id are copies of
    one document. Null texts and texts without words have size 0, link to
    nothing and keep their own id; a null id belongs to its copies' component or,
    without any, has a null component. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = saved(rows.mapInArrow(_signatures(n, percent), "id long, n_shingles long, print_1 long, print_2 long, bands array<struct<needed: long, blocks: array<long>>>"))
    same = ["n_shingles", "print_1", "print_2"]
    classes = saved(signed.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("first")))
    firsts = classes.where("first IS NOT NULL").select(F.col("first").alias("id"))

    bands = signed.where("n_shingles > 0").join(small_side(firsts), "id", "left_semi").select("id", F.posexplode("bands").alias("band", "of"))
    keys = bands.select("id", "band", "of.needed", F.explode("of.blocks").alias("block"))
    common = saved(keys.groupBy("block").count().where("count > 1").select("block"))
    found = keys.join(small_side(common), "block", "left_semi").groupBy("id", "band", "needed").agg(F.collect_list("block").alias("blocks"))
    met = saved(found.where(F.size("blocks") >= F.col("needed")).select("id", F.explode("blocks").alias("block")))
    shared = saved(met.groupBy("block").agg(F.min("id").alias("hub"), F.max("id").alias("other")).where("hub < other").select("block", "hub"))
    tiles = saved(components(met.join(small_side(shared), "block").where("id != hub").select("id", "hub")))

    sizes = signed.select("id", "n_shingles").join(small_side(tiles), F.col("id") == F.col("node")).groupBy("node", "component").agg(F.max("n_shingles").alias("size"))
    parts = sizes.groupBy("component").agg(F.ceil(F.sum("size") / TILE_NGRAMS).alias("parts"))
    placed = saved(
        sizes.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .select("node", "component", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .select("node", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )
    links = (
        rows.join(small_side(placed), F.col("id") == F.col("node"))
        .select("tile", "id", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(_tiles(n, percent), "a long, b long")
    )
    merged = components(links)
    return (
        signed.select("id", *same)
        .join(classes, same, "left")
        .join(merged, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
    )


def first_of_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``ngram_join`` links to one with a smaller id. Rows with a null id stay."""
    later = ngram_join(docs, n, percent, id_col, text_col).where(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("_id"))
    return docs.join(small_side(saved(later.distinct())), F.col(id_col) == F.col("_id"), "left_anti")
