"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has a bit set where most of its word shingles' hashes have it
set, so documents with mostly equal shingles differ in few bits. Equal fingerprints are
one row from the start.

Fingerprints within ``radius`` bits of each other agree in at least one of ``radius`` + 1
stretches of bits, so only those that share a stretch meet. They are sorted by
population count and cut into tiles. Two tiles are compared as a whole by exclusive-or
and bit counts, unless their population counts lie further apart than the radius. Both
bounds are exact: no link is lost.

A stretch that very many fingerprints share is cut into parts by population count, and
tasks take pairs of parts, so none holds more than two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import components, saved, small_side, tiles
from ledgerline.llm.similar_sets import connect
from ledgerline.llm.word_arrays import slices

BITS = 64
SEED = 42
TILE = 1024  # fingerprints on each side of one comparison
PART = 32_768  # fingerprints of one stretch that a task holds on each side
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: bytes, n: int) -> int:
    """The SimHash of a text's ``n``-word shingles, repeats included; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    reach = min(n, len(found))
    firsts, lasts = (ends - lengths)[: len(found) - reach + 1], ends[reach - 1 :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(firsts), SHINGLES_AT_ONCE):
        spans = zip(firsts[k : k + SHINGLES_AT_ONCE].tolist(), lasts[k : k + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * counts > len(firsts)).tolist()))


def _fingerprints(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
                prints = np.fromiter((fingerprint(t.as_py(), n) for t in texts), np.uint64, len(texts))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return sign


def stretches(radius: int) -> list[int]:
    """Masks that cut a fingerprint into ``radius`` + 1 stretches of bits."""
    ends = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]


def near_pairs(prints: np.ndarray, radius: int, other: np.ndarray | None = None, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within ``radius`` bits, tile pair by tile pair.

    Both arrays are sorted by population count. Without ``other``, pairs of ``prints``
    with itself are meant, each once.
    """
    right = prints if other is None else other
    left_counts, right_counts = np.bitwise_count(prints).astype(np.int64), np.bitwise_count(right).astype(np.int64)
    for a in range(0, len(prints), tile):
        low, high = left_counts[a] - radius, left_counts[min(a + tile, len(prints)) - 1] + radius
        for b in range(a if other is None else 0, len(right), tile):
            last = min(b + tile, len(right)) - 1
            if right_counts[b] > high:
                break
            if right_counts[last] < low:
                continue
            apart = np.bitwise_count(prints[a : a + tile, None] ^ right[None, b : b + tile])
            x, y = np.nonzero(apart <= radius)
            x, y = x + a, y + b
            if other is None:
                x, y = x[x < y], y[x < y]
            if len(x):
                yield x, y


def _links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def work(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            tile, side = table["tile"].to_numpy(), table["side"].to_numpy()
            firsts, prints = table["first"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            label = np.arange(len(tile))
            for a, b in zip(cuts, cuts[1:]):
                # A pair of different parts has the first part's rows at side 0, then the second's at 1.
                middle = a + int(np.searchsorted(side[a:b], 1))
                pairs = near_pairs(prints[a:b], radius) if middle == b else near_pairs(prints[a:middle], radius, prints[middle:b])
                for x, y in pairs:
                    connect(label, x + a, y + (a if middle == b else middle))
            joined = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(firsts[joined]), pa.array(firsts[label[joined]])], ["a", "b"])

        for batch in batches:
            tile = batch.column("tile").to_numpy()
            if not len(tile):
                continue
            # Rows arrive tile by tile: all but the last tile of a batch are complete.
            last = int(np.searchsorted(tile, tile[-1]))
            if last or (held and held[-1].column("tile")[-1].as_py() != tile[0]):
                yield work([*held, *([batch.slice(0, last)] if last else [])])
                held = []
            held.append(batch.slice(last))
        if held:
            yield work(held)

    return link


def _tiles(classes: DataFrame, radius: int, part: int) -> DataFrame:
    """``tile``, ``side``, ``first``, ``print`` and ``level`` (population count): the fingerprints that each comparison takes."""
    masks = (m if m < 1 << 63 else m - (1 << 64) for m in stretches(radius))
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))
    keyed = classes.select("first", "print", F.bit_count("print").alias("level"), F.explode(keys).alias("key"))
    return tiles(keyed, ["first", "print"], radius, part)


def simhash_groups(docs: DataFrame, n: int = 4, radius: int = 4, part: int = PART, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Words are separated by ASCII white space; A-Z count as a-z. Shingles are ``n`` words
    joined by blanks, repeats included; a text of fewer words is one shingle. Returns one
    row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links reach, the row's own included.

    Null and blank texts have the fingerprint 0, which links like any other. Ids are
    integers and name documents: rows that repeat an id count as linked. A null id belongs
    to the component of its fingerprint's other documents; without any, it has a null
    component and links nothing. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = saved(rows.mapInArrow(_fingerprints(n), "id long, print long"))
    classes = saved(signed.groupBy("print").agg(F.min("id").alias("first")).where("first IS NOT NULL"))
    met = _tiles(classes, radius, part).repartition("tile").sortWithinPartitions("tile", "side", "level", "print")
    links = met.select("tile", "side", "first", "print").mapInArrow(_links(radius), "a long, b long")
    repeated = saved(signed.groupBy("id").count().where("id IS NOT NULL AND count > 1").select("id"))
    named = signed.join(small_side(repeated), "id").join(classes, "print").select("first", "id").distinct()
    merged = components(links.union(named))
    groups = classes.join(merged, F.col("first") == F.col("node"), "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return signed.join(groups, "print", "left").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
