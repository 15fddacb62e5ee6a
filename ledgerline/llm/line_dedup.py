"""Keeping one of every group of nearly equal lines in a corpus.

A line is compared by its shingles: the characters from each of its characters on.
MinHash signatures are cut into bands; lines that share a band are candidates, and the
exact Jaccard similarity of their shingles decides. Linked lines form components by
union-find over the cluster, of which the first line stays.

Lines that share a band are compared in one task, which settles near copies by meeting
one of them and other lines by their rarest shingles. A band with very many lines is cut
into parts, and tasks take pairs of parts. Signatures and comparisons are NumPy on Arrow
batches; everything else is SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import SPACES, components, saved, small_side, tiles
from ledgerline.llm.similar_sets import distinct, linked_groups
from ledgerline.llm.word_arrays import ODD_3, mix, slices

SHINGLE = 12  # characters
BANDS, ROWS = 8, 3  # a pair with a similarity of 0.8 shares a band in 99.7 % of cases
PART = 32_768  # lines of one band that a task holds on each side
SIGNED_BYTES = 250_000  # of lines signed at a time, to stay within a core's cache
_TURNS = np.random.default_rng(5).integers(0, 1 << 64, (BANDS, ROWS), np.uint64)


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` codes from each place on; zeros follow the last one."""
    ahead = lambda x, k: np.concatenate([x[k:], np.zeros(min(k, len(x)), np.uint64)])
    power = lambda k: np.uint64(pow(int(ODD_3), k, 1 << 64))
    total, part, done, width = np.zeros(len(codes), np.uint64), codes, 0, 1
    while width <= n:
        # ``part`` covers ``width`` codes; those that add up to n are joined.
        if n & width:
            total, done = total * power(width) + ahead(part, done), done + width
        part, width = part * power(width) + ahead(part, width), 2 * width
    return total


def line_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles at each character that isn't ASCII white space, line after line, and their numbers."""
    lengths = np.asarray(pc.utf8_length(lines)).astype(np.int64)
    text = "".join(f"{x}\n" + "\n" * (SHINGLE - 1) for x in lines.to_pylist())
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Lines hold no line ends: these are what parts them, and count as nothing.
    codes = np.where(codes == 10, np.uint64(0), codes + np.uint64(1))
    starts = (codes != 0) & (codes != 33) & ((codes < 10) | (codes > 14))
    ends = np.cumsum(lengths + SHINGLE)
    before = np.concatenate([[0], np.cumsum(starts)])
    return mix(window_hashes(codes, SHINGLE)[starts]), before[ends] - before[ends - lengths - SHINGLE]


def band_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for each band of each line's MinHash signature: lines x bands. No line is empty."""
    starts = np.cumsum(counts) - counts
    keys = np.zeros((len(counts), BANDS), np.uint64)
    for band, turns in enumerate(_TURNS):
        keys[:, band] = band + 1
        for turn in turns:
            # Turning bits over gives another order of the hashes.
            keys[:, band] = keys[:, band] * ODD_3 + np.minimum.reduceat(shingles ^ turn, starts)
    return mix(keys)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "line", SIGNED_BYTES):
            keys = band_keys(*line_shingles(batch.column("line")))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text_hash", "at", "h")), bands], ["id", "text_hash", "at", "h", "bands"])


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def work(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            h, tile = table["h"].to_numpy(), table["tile"].to_numpy()
            found = [distinct(*line_shingles(b.column("line"))) for r in table.to_batches() for b in slices(r, "line")]
            shingles, counts = (np.concatenate(x) for x in zip(*found))
            label = linked_groups(shingles, counts, np.cumsum(np.concatenate([[0], tile[1:] != tile[:-1]])), percent)
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(h[linked]), pa.array(h[label[linked]])], ["a", "b"])

        for whole in batches:
            for batch in slices(whole, "line"):
                tile = batch.column("tile").to_numpy()
                # Rows arrive tile by tile: all but the last tile of a slice are complete.
                last = int(np.searchsorted(tile, tile[-1]))
                if last or (held and held[-1].column("tile")[-1].as_py() != tile[0]):
                    yield work([*held, *([batch.slice(0, last)] if last else [])])
                    held = []
                held.append(batch.slice(last))
        if held:
            yield work(held)

    return compare


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that holds anything but white space: its document, place, trimmed lower-case form and that form's hash."""
    text = F.col(text_col).cast("string")
    each = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    plain = F.lower(F.btrim("line", F.lit(" " + SPACES)))
    return each.withColumn("line", plain).where("line != ''").withColumn("h", F.xxhash64("line"))


def similar_lines(lines: DataFrame, signed: DataFrame, percent: int = 80) -> DataFrame:
    """``node`` and ``component`` of lines (by their hash ``h``) that links of at least ``percent``/100 connect.

    ``signed`` has the ``bands`` of each line, so that only candidates are read again.
    """
    keyed = signed.select("h", F.explode("bands").alias("band"))
    shared = saved(keyed.groupBy("band").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a < b").select("band"))
    groups = saved(keyed.join(small_side(shared), "band", "left_semi").distinct())
    # Near copies share most of their bands: of bands with the same lines, one is enough.
    alike = groups.groupBy("band").agg(F.count("*").alias("n"), F.min("h").alias("first"), F.bit_xor("h").alias("all"))
    chosen = saved(alike.groupBy("n", "first", "all").agg(F.min("band").alias("band")).select("band"))
    met = groups.join(small_side(chosen), "band", "left_semi").select("h", F.col("band").alias("key"), F.lit(0).alias("level"))
    met = saved(tiles(met, ["h"], 0, PART).select("tile", "h"))
    texts = lines.select("h", "line").join(small_side(saved(met.select("h").distinct())), "h", "left_semi").dropDuplicates(["h"])
    links = texts.join(met, "h").repartition("tile").sortWithinPartitions("tile", "h").mapInArrow(_compare(percent), "a long, b long")
    return components(links)


def drop_similar_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without lines that nearly equal an earlier one, and ``n_removed``, the number of lines taken out.

    Of each group of lines that links of at least ``percent``/100 connect, exact
    copies included, the one in the smallest id stays, there the first. Case and white
    space around a line don't count. Blank lines always stay.

    Null texts stay null. A null id comes before all others. Rows that repeat id and
    text are one document, so they keep the same lines. Other columns pass unchanged.
    """
    lines = _lines(docs, id_col, text_col)
    fields = f"id {lines.schema['id'].dataType.simpleString()}, text_hash long, at int, h long"
    signed = saved(lines.select("id", "text_hash", "at", "h", "line").mapInArrow(_sign, f"{fields}, bands array<long>"))
    similar = saved(similar_lines(lines, signed, percent))
    place = F.struct("id", "text_hash", "at")
    placed = signed.select("id", "text_hash", "at", "h").join(small_side(similar), F.col("h") == F.col("node"), "left")
    placed = placed.select("id", "text_hash", "at", F.coalesce("component", "h").alias("of"))
    firsts = saved(placed.groupBy("of").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("of", "first"))
    removed = placed.join(small_side(firsts), "of").where(~place.eqNullSafe(F.col("first")))
    removed = saved(removed.groupBy("id", "text_hash").agg(F.collect_set("at").alias("_gone")).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "_gone"))
    text = F.col(text_col).cast("string")
    others = [c for c in docs.columns if c != "n_removed"]
    joined = docs.select(*others).join(small_side(removed, 500_000), (F.xxhash64(text) == F.col("_hash")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    return joined.select(
        *(F.when(F.col("_gone").isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(c) for c in others),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_removed"),
    )
