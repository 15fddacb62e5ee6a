"""Toxicity categories by a classifier chain.

Linear models predict the categories one after another. Each sees which words a text
has and the probabilities of the categories before it, so what is hard to tell from
words alone can follow from what is already known. While training, those
probabilities come from models that haven't seen the text (out-of-fold), as they would
for a new one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import coded_hashes, slices, split_words

TRAINING_ROWS = 12_000
FOLDS = 3
WORDS = 400  # words that a model may weigh: those whose texts differ most from the others in the label
LEAST_APART = 5.0  # by at least so many standard deviations
MARKS = ".,;:!?\"'()[]{}*#$%&|<>~_=+-/\\"


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different words of each text, text after text, and their numbers. Case and marks around a word don't count."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=MARKS)
    named = coded_hashes(pa.DictionaryArray.from_arrays(pa.array(np.arange(len(bare), dtype=np.int32)), bare))
    h, owner = named[np.asarray(coded.indices)] if len(words) else named, np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.concatenate([[True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])])[: len(h)]
    return h[new], np.bincount(owner[new], minlength=len(counts))


@dataclass
class Link:
    """One model of the chain: weights of words, of the earlier categories' probabilities, and the intercept."""

    words: np.ndarray  # hashes, sorted
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def predict(self, hashes: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = earlier @ self.earlier + self.intercept
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = self.words[at] == hashes
            total = total + np.bincount(owner[hit], self.weights[at[hit]], len(earlier))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_link(hashes: np.ndarray, owner: np.ndarray, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> Link:
    """A logistic model with a lasso penalty on the given rows, by accelerated proximal gradient steps."""
    y, inside = label[rows].astype(float), np.zeros(len(label), bool)
    inside[rows] = True
    share = y.mean() if len(y) else 0.5
    flat = Link(np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier.shape[1]), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if not 0 < share < 1:
        return flat
    entries = inside[owner]
    known, column = np.unique(hashes[entries], return_inverse=True)
    seen = np.bincount(column)
    hits = np.bincount(column, label[owner[entries]])
    apart = np.abs(hits - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    best = np.argsort(-apart, kind="stable")[:WORDS]
    best = np.sort(best[(apart[best] >= LEAST_APART) & (seen[best] >= 3)])
    x = np.zeros((len(rows), len(best) + earlier.shape[1] + 1), np.float32)
    place = np.full(len(known), -1)
    place[best] = np.arange(len(best))
    row = np.cumsum(inside) - 1
    used = place[column] >= 0
    x[row[owner[entries][used]], place[column[used]]] = 1
    x[:, len(best) : -1], x[:, -1] = earlier[inside], 1
    y = label[inside].astype(np.float32)
    # The largest curvature of the loss, by power iteration, sets the step.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = 4 * len(y) / (1.1 * float(np.linalg.norm(x @ v)) ** 2)
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = flat.intercept
    ahead, t = w, 1.0
    shrink = np.full(len(w), penalty * step, np.float32)
    shrink[-1] = 0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - step * (x.T @ (p - y)) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0)
        t, last = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (last - 1) / t * (new - w), new
    full = np.flatnonzero(w[: len(best)])
    return Link(known[best[full]], w[full].astype(float), w[len(best) : -1].astype(float), float(w[-1]))


def fit_chain(hashes: np.ndarray, counts: np.ndarray, labels: np.ndarray, texts: np.ndarray, folds: int = FOLDS) -> list[Link]:
    """Models for the columns of ``labels``, in order. ``texts`` has each text's hash, so that copies share a fold."""
    owner, n = np.repeat(np.arange(len(counts)), counts), len(counts)
    fold, everything = np.unique(texts, return_inverse=True)[1] % folds, np.arange(n)
    earlier, chain = np.zeros((n, 0)), []
    for k in range(labels.shape[1]):
        label = labels[:, k]
        chain.append(fit_link(hashes, owner, earlier, label, everything))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(n)
            for f in range(folds):
                link = fit_link(hashes, owner, earlier, label, np.flatnonzero(fold != f))
                unseen[fold == f] = link.predict(hashes, owner, earlier)[fold == f]
            earlier = np.column_stack([earlier, unseen])
    return chain


def _predict(chain: list[Link]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                hashes, counts = word_sets(batch.column("text"))
                owner, found = np.repeat(np.arange(len(counts)), counts), np.zeros((len(counts), 0))
                for link in chain:
                    found = np.column_stack([found, link.predict(hashes, owner, found)])
                values = pa.array(found.ravel())
                ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * len(chain))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, values)], ["id", "p"])

    return predict


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            hashes, counts = word_sets(batch.column("text"))
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("labels"), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))], ["at", "labels", "words"])


def train(labelled: DataFrame, categories: Sequence[str], text_col: str = "text", most: int = TRAINING_ROWS) -> list[Link]:
    """Fit the chain on about ``most`` of the labelled texts at most, picked by hash. Null labels count as 0."""
    labels = F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in categories))
    rows = labelled.select(F.xxhash64(text_col).alias("at"), labels.alias("labels"), F.col(text_col).cast("string").alias("text"))
    share = min(1.0, most / max(labelled.count(), 1))
    found = rows.where(F.pmod("at", F.lit(1_000_000)) < share * 1_000_000).mapInArrow(_sets, "at long, labels array<int>, words array<long>").toArrow().sort_by("at").combine_chunks()
    if not found.num_rows:
        return fit_chain(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, len(categories))), np.zeros(0, np.int64))
    sets = found["words"].combine_chunks()
    hashes = np.asarray(pc.list_flatten(sets)).view(np.uint64)
    return fit_chain(hashes, np.asarray(pc.list_value_length(sets)), np.asarray(pc.list_flatten(found["labels"])).reshape(found.num_rows, -1), np.asarray(found["at"]))


def score_toxicity(docs: DataFrame, chain: list[Link], categories: Sequence[str], threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of every category for every document, and ``toxic``: whether the last one's reaches ``threshold``.

    A null or blank text has no words and gets what the chain gives to such texts.
    Null and repeated ids are scored like others. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_predict(chain), f"id {rows.schema['id'].dataType.simpleString()}, p array<double>")
    each = [F.col("p")[k].alias(f"p_{c}") for k, c in enumerate(categories)]
    return found.select(F.col("id").alias(id_col), (F.col("p")[len(categories) - 1] >= threshold).alias("toxic"), *each)
