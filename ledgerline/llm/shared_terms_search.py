"""Ranking documents for many queries at once by sharing parts of their sums.

A document's score for a query is a sum over the query's terms, and queries have terms
in common. So the sums are planned together: pairs of terms that several queries hold
become a node, pairs of such nodes another one, and so on, until no pair is shared. For
each document every node is added up once, however many queries use it, and a query adds
what is left over of its own.

Documents are read twice: once to find which of the queries' terms they hold, and, when
it is known how rare each term is, once more (only those numbers) to add up the nodes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved
from ledgerline.llm.word_arrays import slices, split_words

QUERIES = 1024  # queries that are planned together; more are done in several turns
PAIRED = 64  # of a longer query, only the terms that most queries share are looked at for pairs
CELLS = 4_000_000  # partial sums held at a time: 32 MB

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z are folded.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in order, and each text's number of terms."""
    plain = [t.as_py().translate(_PLAIN) for t in pc.fill_null(texts, "").cast(pa.binary())]
    return split_words(pa.array(plain, pa.binary()).cast(pa.string()))


@dataclass
class SumPlan:
    """Sums of leaves, with common parts worked out once.

    The first nodes are ``leaves``: a term and how often a query holds it. Each level
    adds nodes that are sums of two earlier ones. ``rest`` has the nodes that make up
    each query.
    """

    leaves: list[tuple[int, int]]
    levels: list[tuple[np.ndarray, np.ndarray]]
    rest: list[list[int]]

    @property
    def size(self) -> int:
        return len(self.leaves) + sum(len(a) for a, _ in self.levels)


def shared_sums(queries: Sequence[dict[int, int]]) -> SumPlan:
    """Plan the sums of ``queries``, each a number of occurrences by term."""
    leaves = sorted({leaf for q in queries for leaf in q.items()})
    number = {leaf: i for i, leaf in enumerate(leaves)}
    holders = defaultdict(set)
    for k, q in enumerate(queries):
        for leaf in q.items():
            holders[number[leaf]].add(k)
    levels, nodes = [], len(leaves)
    while True:
        held = defaultdict(list)
        for node in sorted((n for n, h in holders.items() if len(h) > 1), key=lambda n: (-len(holders[n]), n)):
            for k in holders[node]:
                held[k].append(node)
        pairs = Counter(p for h in held.values() for p in combinations(sorted(h[:PAIRED]), 2))
        new = []
        for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
            if n < 2:
                break
            # Queries that a commoner pair has served already don't hold the nodes any more.
            both = holders[a] & holders[b]
            if len(both) > 1:
                holders[a] -= both
                holders[b] -= both
                holders[nodes + len(new)] = both
                new.append((a, b))
        if not new:
            break
        levels.append(tuple(np.array(side) for side in zip(*new)))
        nodes += len(new)
    rest = [[] for _ in queries]
    for node in sorted(holders):
        for k in holders[node]:
            rest[k].append(node)
    return SumPlan(leaves, levels, rest)


def add_up(plan: SumPlan, impacts: np.ndarray) -> np.ndarray:
    """Every query's sum for each column of ``impacts``, which has a row for each term."""
    values = np.empty((plan.size, impacts.shape[1]), np.int64)
    term, times = np.array(plan.leaves, np.int64).reshape(-1, 2).T
    values[: len(term)] = impacts[term] * times[:, None]
    done = len(term)
    for a, b in plan.levels:
        values[done : done + len(a)] = values[a] + values[b]
        done += len(a)
    return np.stack([values[nodes].sum(0) for nodes in plan.rest])


def _occurrences(vocabulary: list[str]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for whole in batches:
            for batch in slices(whole):
                flat, counts = terms(batch.column("text"))
                coded = flat.dictionary_encode()
                code = np.asarray(pc.fill_null(pc.index_in(coded.dictionary, value_set=known), -1)).astype(np.int64)
                code = code[np.asarray(coded.indices)] if len(coded) else np.zeros(0, np.int64)
                owner = np.repeat(np.arange(len(counts)), counts)
                cell, times = np.unique((owner * len(vocabulary) + code)[code >= 0], return_counts=True)
                ends = np.cumsum(np.bincount(cell // len(vocabulary), minlength=len(counts)))
                bounds = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                lists = (pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (cell % len(vocabulary), times))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts.astype(np.int64)), *lists], ["id", "n", "terms", "times"])

    return find


def _best(plan: SumPlan, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def prune(found: list[tuple[np.ndarray, ...]], least: np.ndarray) -> tuple[np.ndarray, ...]:
        query, ids, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        least[query[place == k - 1]] = score[place == k - 1]
        return query[place < k], ids[place < k], score[place < k]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(plan.rest), np.int64)  # what a document needs to be among a query's best so far
        found = [(np.zeros(0, np.int64),) * 3]
        step = max(1, CELLS // plan.size)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                held, ids = batch.column("terms"), batch.column("id").to_numpy()
                times, code = (np.asarray(pc.list_flatten(batch.column(c))).astype(np.int64) for c in ("times", "terms"))
                doc = np.asarray(pc.list_parent_indices(held)).astype(np.int64)
                length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
                impacts = np.zeros((len(weights), batch.num_rows), np.int64)
                impacts[code, doc] = weights[code] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                scores = add_up(plan, impacts)
                query, at = np.nonzero(scores >= least[:, None])
                found.append((query, ids[at], scores[query, at]))
                if sum(len(f[0]) for f in found) > 4 * k * len(plan.rest):
                    found = [prune(found, least)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in prune(found, least)], ["query", "id", "score"])

    return rank


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 20,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for the text of every item.

    Returns ``item_id``, ``rank`` from 1, the document's id and its ``score``, a whole
    number above 0; equal scores are ranked by id. A term counts for more the fewer
    documents hold it, the more often the document has it and the shorter the document
    is; each occurrence in the item's text counts.

    Null texts and texts without terms match nothing, and such documents don't count.
    Rows with a null id are left out, on both sides. Documents that repeat an id are
    ranked each for itself; the different texts of one item id are one item. Other
    columns are ignored. No documents or no items give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    asked = saved(asked.withColumn("turn", F.pmod(F.xxhash64("item"), F.lit(-(-asked.count() // QUERIES) or 1))))
    found = spark.createDataFrame([], "item long, id long, score long")
    for turn in sorted(r["turn"] for r in asked.select("turn").distinct().collect()):
        found = found.union(_answers(rows, asked.where(F.col("turn") == turn), k))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _answers(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item of one turn."""
    spark = rows.sparkSession
    queries: dict[int, Counter] = defaultdict(Counter)
    for item, text in asked.select("item", "text").collect():  # QUERIES items on average
        queries[item].update(terms(pa.array([text]))[0].to_pylist())
    names = sorted(q for q in queries if queries[q])
    vocabulary = sorted({t for q in names for t in queries[q]})
    if not names:
        return spark.createDataFrame([], "item long, id long, score long")

    held = saved(rows.mapInArrow(_occurrences(vocabulary), "id long, n long, terms array<int>, times array<int>").where("n > 0"))
    n_docs, n_terms = held.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return spark.createDataFrame([], "item long, id long, score long")
    holding = np.zeros(len(vocabulary), np.int64)
    for code, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the queries
        holding[code] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    code = {t: i for i, t in enumerate(vocabulary)}
    plan = shared_sums([{code[t]: n for t, n in queries[q].items()} for q in names])
    best = held.where(F.size("terms") > 0).mapInArrow(_best(plan, weights, n_docs, n_terms, k), "query long, id long, score long")
    return best.select(F.array(*map(F.lit, names))[F.col("query").cast("int")].alias("item"), "id", "score")
