"""Texts as NumPy arrays of word hashes, for work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text handled at a time, so that a task's memory does not depend on
# how long the documents of a batch are (one document is never cut).
SLICE_BYTES = 2_000_000

ODD_1, ODD_2, ODD_3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def slices(batch: pa.RecordBatch, column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, by default ``SLICE_BYTES``.

    When all are done, Arrow gives back the memory it has kept: Spark's worker processes live on after a task.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    part = np.cumsum(sizes, dtype=np.int64) // (size or SLICE_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray, by: np.uint64 = ODD_1) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * by
    x = (x ^ (x >> np.uint64(29))) * ODD_2
    return x ^ (x >> np.uint64(32))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and each text's number of words.

    Words are what ASCII white space separates; ``lower`` folds A-Z only. Null
    texts have none.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, owner = pc.list_flatten(parts), np.asarray(pc.list_parent_indices(parts))
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), np.bincount(owner[np.asarray(full)], minlength=len(texts))


def coded_hashes(coded: pa.DictionaryArray) -> np.ndarray:
    """A hash for every string of a dictionary-encoded array."""
    values = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return values[np.asarray(coded.indices)] if len(coded) else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``n``-word shingles of each text, sorted, text after text, and their numbers.

    A text of fewer words has its whole sequence as one shingle, one without
    words has none.
    """
    flat, counts = split_words(texts, lower=True)
    h = coded_hashes(flat.dictionary_encode())
    ends = np.cumsum(counts)
    starts = ends - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    mixed, reach = np.zeros(len(h), np.uint64), np.minimum(counts, n)[owner]
    for k in range(n):
        # A short text's only shingle takes the words there are.
        ahead = np.zeros(len(h), np.uint64)
        ahead[: len(h) - k] = h[k:]
        ahead[reach <= k] = 0
        mixed = mixed * ODD_3 + ahead
    place = np.arange(len(h)) - starts[owner]
    keep = place <= (counts - np.minimum(counts, n))[owner]
    mixed, owner = mix(mixed[keep]), owner[keep]
    order = np.lexsort((mixed, owner))
    mixed, owner = mixed[order], owner[order]
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1])
    return mixed[new], np.bincount(owner[new], minlength=len(counts))
