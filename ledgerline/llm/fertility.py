"""Quality rules from tokeniser fertility.

Prose that a public vocabulary was made for needs few tokens, hardly any bytes in
place of characters, and uses many different tokens. Texts that don't read as their
language (symbols stuck to words, all capitals, broken encodings, endless repeats)
stand out in at least one of these. What is usual differs between languages, so the
bands are found for each language, from all documents. A language of few texts is judged
by the band of its script, and a rare script by that of the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, small_side
from ledgerline.llm.vocabularies import byte_bpe, piece_bpe
from ledgerline.llm.word_arrays import ODD_3, mix, slices, split_words

SYMBOLS = b"#*$%&|<>"
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Hangul", "Thai"]

VOCABULARIES = ["piece", "bytes"]
ENTROPY_OF = "piece"
MEASURES = [f"{v}_{m}" for v in VOCABULARIES for m in ("chars_per_token", "tokens_per_word", "byte_share")] + ["entropy"]
# Texts of this length and more scatter alike; no band is narrower than this times its width.
STEADY_WORDS = 200
LEAST_SPREAD = 0.002
ENOUGH = 200  # different texts that a band is made of, at least; smaller groups use a wider group's
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, ``counts`` long each."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _sums(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values of a sorted array, and how often each occurs."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.concatenate([starts, [len(keys)]]))


def text_measures(texts: pa.Array, vocabularies: list) -> dict[str, np.ndarray]:
    """``COUNTS`` and, for each vocabulary, its ``MEASURES`` of every text."""
    texts = pc.fill_null(texts, "")
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    which = np.asarray(coded.indices).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)

    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    raw = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    lines = pc.split_pattern(texts, "\n")
    flat, line_owner = pc.list_flatten(lines), np.asarray(pc.list_parent_indices(lines)).astype(np.int64)
    worded = np.asarray(pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0))
    line_code = np.asarray(flat.dictionary_encode().indices).astype(np.int64)
    line_keys = np.sort((line_owner * (len(flat) + 1) + line_code)[worded])
    different = _sums(line_keys)[0] // (len(flat) + 1)

    repeated = np.zeros(len(which), bool)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(which) > 2 else np.zeros(0, np.int64)
    if len(at):
        scrambled = mix(np.arange(len(coded.dictionary), dtype=np.uint64) + np.uint64(1))[which]
        windows = ((scrambled[at] * ODD_3 + scrambled[at + 1]) * ODD_3 + scrambled[at + 2]) ^ mix(owner[at].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        again = at[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
        for k in range(3):
            repeated[again + k] = True
    word_chars = _by_text(np.asarray(pc.utf8_length(coded.dictionary))[which] if len(which) else which, counts)
    found = {
        "n_words": counts,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": _by_text(symbols[raw], np.asarray(pc.binary_length(texts))).astype(np.int64),
        "n_dup_lines": np.bincount(line_owner[worded], minlength=len(counts)) - np.bincount(different, minlength=len(counts)),
        "n_repeat_words": _by_text(repeated, counts).astype(np.int64),
    }
    for name, vocabulary in zip(VOCABULARIES, vocabularies):
        tokens, lengths = vocabulary.encode_words(coded.dictionary.to_pylist())
        ends = np.cumsum(lengths)
        partial = np.concatenate([[0], np.cumsum(vocabulary.partial[tokens])])
        sizes, parts = (x[which] if len(which) else which for x in (lengths, partial[ends] - partial[ends - lengths]))
        per_text = _by_text(sizes, counts).astype(np.int64)
        total = np.maximum(per_text, 1)
        found |= {
            f"{name}_chars_per_token": word_chars / total,
            f"{name}_tokens_per_word": per_text / np.maximum(counts, 1),
            f"{name}_byte_share": _by_text(parts, counts) / total,
        }
        if name == ENTROPY_OF:
            # Every word's tokens in order, then how often each text has each token.
            first = (ends - lengths)[which] if len(which) else which
            used = tokens[np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
            key, n = _sums(np.sort(np.repeat(np.arange(len(counts)) << 20, per_text) | used))
            found["entropy"] = np.log2(total) - (np.bincount(key >> 20, n * np.log2(n), len(counts)) if len(key) else 0) / total
    return found


def _measure(folder: str | None):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = [piece_bpe(folder), byte_bpe(folder)]
        for whole in batches:
            for batch in slices(whole):
                found = text_measures(batch.column("text"), vocabularies)
                keep = [c for c in batch.schema.names if c != "text"]
                types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), *(pa.array(found[c], t) for c, t in zip(COUNTS + MEASURES, types))], [*keep, *COUNTS, *MEASURES]
                )

    return measure


def script(text) -> F.Column:
    """The script of the text's first letter, a rough guess for texts without a language."""
    letter = F.regexp_extract(text, r"\p{L}", 0)
    found = F.lit("other")
    for name in reversed(SCRIPTS):
        found = F.when(letter.rlike(rf"\p{{Is{name}}}"), name).otherwise(found)
    return found


def measured(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", language_col: str | None = "lang") -> DataFrame:
    """Counts and fertility measures of every text, with its ``language`` (without one, its script) and ``script``."""
    text = F.col(text_col).cast("string")
    language = F.coalesce(F.col(language_col).cast("string"), script(text)) if language_col else script(text)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), language.alias("language"), script(text).alias("script"), text.alias("text"))
    fields = f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, language string, script string"
    fields += "".join(f", {c} long" for c in COUNTS) + "".join(f", {c} double" for c in MEASURES)
    return rows.mapInArrow(_measure(tokenizer_dir), fields)


def bands(measures: DataFrame, width: float = 7.0) -> DataFrame:
    """For each ``language`` and ``script``, the ``middle`` of every measure and how far below and above it is usual.

    Distances to the median are scaled by the root of the text's length up to
    ``STEADY_WORDS``, as short texts scatter more. A band reaches ``width`` times
    the distance of the nearer quartile on its side. Each text counts once for a
    language: many copies of one would otherwise draw the quartiles to the median.

    The band is that of the language, else of the script, else of all texts, whichever
    first has ``ENOUGH`` texts. Where none has, there is no row: nothing is unusual yet.
    """
    groups = F.array(F.concat(F.lit("language "), "language"), F.concat(F.lit("script "), "script"), F.lit("all"))
    prose = saved(measures.where(~F.col("base_failed")).select("language", "script", "text_hash", "n_words", *MEASURES).dropDuplicates(["language", "text_hash"]))
    each = prose.select(F.explode(groups).alias("of"), "n_words", *MEASURES)
    middles = each.groupBy("of").agg(F.count("*").alias("texts"), *(F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_middle") for m in MEASURES))
    middles = saved(middles.where(F.col("texts") >= ENOUGH).drop("texts"))
    quartiles = each.join(small_side(middles), "of").groupBy("of").agg(*(F.percentile_approx(_distance(m), [0.25, 0.75], 10_000).alias(m) for m in MEASURES))
    reach = lambda m, side, sign: F.greatest(sign * F.col(m)[side], F.lit(LEAST_SPREAD)) * width
    limits = middles.join(
        quartiles.select("of", *(reach(m, 0, -1).alias(f"{m}_below") for m in MEASURES), *(reach(m, 1, 1).alias(f"{m}_above") for m in MEASURES)), "of"
    )
    # The narrowest group with a band, for each combination that occurs.
    found = prose.select("language", "script", groups.alias("groups")).distinct().select("language", "script", F.posexplode("groups").alias("at", "of"))
    best = found.join(limits.select("of"), "of").groupBy("language", "script").agg(F.min_by("of", "at").alias("of"))
    return saved(best.join(limits, "of").withColumnsRenamed({"language": "of_language", "script": "of_script"}))


def _distance(measure: str) -> F.Column:
    return (F.col(measure) - F.col(f"{measure}_middle")) * F.sqrt(F.least(F.col("n_words") / STEADY_WORDS, F.lit(1.0)))


def judged(
    docs: DataFrame, width: float = 7.0, tokenizer_dir: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", language_col: str | None = "lang",
) -> DataFrame:
    """The verdict on every document: counts, measures, ``base_failed``, ``outside`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word
    runs that the text repeats. ``outside`` names the measures that lie outside the
    band that applies to the document; ``kept`` is true for documents that pass both.

    A document without a language is judged by its script, one of a language with few
    texts by a wider group. Null and blank texts have
    no words, so they fail. Repeated rows are judged alike. An empty table stays
    empty; other columns are ignored. ``text_hash`` tells the texts of an id apart.
    """
    found = measured(docs, tokenizer_dir, id_col, text_col, language_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = saved(found.withColumn("base_failed", failed))
    limits = bands(found, width)
    beyond = [F.when((_distance(m) < -F.col(f"{m}_below")) | (_distance(m) > F.col(f"{m}_above")), m) for m in MEASURES]
    same = (F.col("language") == F.col("of_language")) & (F.col("script") == F.col("of_script"))
    rows = found.join(small_side(limits), same, "left").withColumn("outside", F.array_compact(F.array(*beyond)))
    return rows.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("outside") == 0)).alias("kept"), "outside", "language", *MEASURES, "text_hash"
    )


def kept_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    rejected = saved(judged(docs, **options).where("NOT kept").select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    # A null text hashes like any other: its id and hash name the row.
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col].cast("string")) == F.col("_hash"))
    return docs.join(small_side(rejected), same, "left_anti")
