"""Packing examples into training sequences under several limits at once.

A sequence holds at most so many tokens, segments (examples or parts of them) and
tokens that bear loss. Examples are tokenised and cut to at most a sequence's
length; the parts are then packed by the dot-product heuristic for vector bin
packing: an open sequence takes, of the parts that fit, the one whose demands
weigh most along what is left of its limits.

Only numbers are shuffled, not tokens. Parts are dealt over tasks by hash and
packed in windows, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vocabularies import byte_bpe
from ledgerline.llm.word_arrays import slices

WINDOW = 32_768
END_ID = 1


def pack_window(demands: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Deal the rows of ``demands`` into bins; each bin's sums stay within ``limits``.

    Every row has to fit into an empty bin. Equal rows are one kind, so the work
    grows with the number of kinds.
    """
    kinds, kind_of, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    order = np.argsort(kind_of.ravel(), kind="stable")
    after = np.cumsum(left)
    weights = demands.sum(0) / (limits.astype(float) ** 2 * max(1, len(demands)))
    bins, room, here = [], limits.copy(), []
    for _ in range(len(demands)):
        while True:
            fits = (left > 0) & (kinds <= room).all(1)
            if fits.any():
                break
            bins.append(here)
            room, here = limits.copy(), []
        best = int(np.where(fits, kinds @ (weights * room), -1.0).argmax())
        left[best] -= 1
        here.append(int(order[after[best] - left[best] - 1]))
        room = room - kinds[best]
    return bins + [here] if here else bins


def _tokenise(tokens: int, loss: int, end_id: int | None, folder: str | None, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder).encode
        end = b"" if end_id is None else np.uint32(end_id).tobytes()

        for whole in batches:
            for batch in slices(whole):
                rows = []
                for row, (prompt, text) in enumerate(zip(batch.column("prompt"), batch.column("text"))):
                    prompt, text = (encode(t.as_py() or "").tobytes() for t in (prompt, text))
                    ids, free = prompt + text + end, len(prompt) // 4
                    total, start = len(ids) // 4, 0
                    while start < total:
                        # A part ends at the sequence's length or where it would bear too much loss.
                        stop = min(total, start + tokens, max(start, free) + loss)
                        part = ids[4 * start : 4 * stop]
                        rows.append((row, start, stop - start, stop - max(start, min(free, stop)), zlib.crc32(part), total, part if with_ids else None))
                        start = stop
                columns = list(zip(*rows)) or [()] * 7
                types = [pa.int64()] * 6 + [pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(arrays[0]), *arrays[1:]],
                    ["id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens", "ids"],
                )

    return cut


def _pack(limits: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def window(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequence
            table = pa.Table.from_batches(held).combine_chunks()
            length, loss = table["length"].to_numpy(), table["loss_tokens"].to_numpy()
            bins = pack_window(np.stack([length, np.ones_like(length), loss], 1), limits)
            # Sequences with room left get another chance with the next window.
            full = bins if last else [b for b in bins if length[b].sum() >= 0.99 * limits[0]]
            if len(full) * 2 < len(bins):
                full = bins
            rows = np.array([i for b in full for i in b], np.int64)
            sizes = np.array([len(b) for b in full], np.int64)
            ends = np.cumsum(length[rows])
            firsts = np.cumsum(sizes) - sizes
            offset = ends - length[rows] - np.repeat((ends - length[rows])[firsts], sizes)
            ids = sequence + np.repeat(np.arange(len(full)), sizes)
            sequence += len(full)
            out = table.take(pa.array(rows)).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))
            yield from out.combine_chunks().to_batches()
            rest = np.ones(len(length), bool)
            rest[rows] = False
            held = table.filter(pa.array(rest)).combine_chunks().to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= WINDOW:
                yield from window(False)
        if held:
            yield from window(True)

    return pack


def pack_examples(
    docs: DataFrame, tokens: int = 2048, segments: int = 64, loss_tokens: int | None = None, end_id: int | None = END_ID,
    tokenizer_dir: str | None = None, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
) -> DataFrame:
    """Pack all examples into sequences within the three limits.

    An example is its prompt, if ``prompt_col`` is given, then its text, then
    ``end_id``; the prompt's tokens bear no loss. Returns one row per part: the
    id, ``start`` (the example's tokens before it), ``length``, ``loss_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and, if asked for, the ``ids``.
    Every token lies in exactly one part; a sequence's parts follow without gaps.

    A null text counts as empty: its only token is ``end_id`` (without one, it has
    no row). Null and repeated ids are packed like others. Other columns are ignored.
    """
    loss = loss_tokens or tokens
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        (F.col(prompt_col) if prompt_col else F.lit(None)).cast("string").alias("prompt"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    part = f"id {kind}, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long, ids binary"
    key = ["id", "start", "ids_crc32"]
    parts = rows.mapInArrow(_tokenise(tokens, loss, end_id, tokenizer_dir, with_ids), part)
    packed = parts.repartition(*key).sortWithinPartitions(*key).mapInArrow(_pack(np.array([tokens, segments, loss])), part + ", sequence_id long, offset long")
    return (packed if with_ids else packed.drop("ids")).withColumnRenamed("id", id_col)
