"""Packed sequences hold every token once, within all limits."""

import os
import zlib

import numpy as np
import pytest

from ledgerline.llm.packing import pack_examples, pack_window

TEXTS = [
    None, "", " ", "a", " leading", "trailing ", "two  blanks", "tab\t and \n line\n\nbreak ", "<|endoftext|> is text", "don't 12345 !?",
    "é中文 नमस्ते   x y", "word " * 5000, "\n".join(f"Line {i} of a long text, it's here." for i in range(900)), "x" * 9000,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


def test_round_trip_and_limits(spark, tokenizer):
    rows = [(i, TEXTS[i % len(TEXTS)] if i < 60 else f"short text {i} " * (i % 37), "", i) for i in range(700)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, length long")
    got = pack_examples(df, 512, 8, with_ids=True).orderBy("doc_id", "start").collect()
    parts, sequences = {}, {}
    for r in got:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        assert r.start == len(parts.setdefault(r.doc_id, b"")) // 4
        parts[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, _, _ in rows:
        assert np.frombuffer(parts[i], np.uint32).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [sum(n for _, n in s[:k]) for k in range(len(s))]
        assert sum(n for _, n in s) <= 512 and len(s) <= 8
    assert sum(len(p) for p in parts.values()) / 4 / (512 * len(sequences)) > 0.9


def test_prompts_bear_no_loss(spark):
    # Made-up questions and answers.
    df = spark.createDataFrame([(i, "Why? " * (i % 60), "Because. " * (i % 90)) for i in range(300)], "id long, prompt string, answer string")
    rows = pack_examples(df, 256, 6, 100, id_col="id", text_col="answer", prompt_col="prompt").collect()
    by_sequence = {}
    for r in rows:
        t = by_sequence.setdefault(r.sequence_id, np.zeros(3, int))
        t += [r.length, 1, r.loss_tokens]
    assert max(t[0] for t in by_sequence.values()) <= 256 and max(t[1] for t in by_sequence.values()) <= 6
    assert max(t[2] for t in by_sequence.values()) <= 100
    assert sum(r.loss_tokens for r in rows) < sum(r.length for r in rows)


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "one"), (None, "one"), (7, None)], "doc_id long, text string")
    assert pack_examples(df).count() == 3
    assert pack_examples(df.limit(0)).count() == 0


def test_window_fills_bins_closely():
    sizes = np.random.default_rng(1).integers(1, 2048, 4000)
    bins = pack_window(np.stack([sizes, np.ones_like(sizes), sizes], 1), np.array([2048, 64, 2048]))
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert max(sizes[b].sum() for b in bins) <= 2048 and len(bins) <= 1.02 * sizes.sum() / 2048 + 1
