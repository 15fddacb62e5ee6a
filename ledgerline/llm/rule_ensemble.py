"""A quality classifier made of a few readable rules.

Shallow trees are grown on statistics of the texts. Every path from a root down is
a rule: all its comparisons hold. A logistic model with a lasso penalty weighs the
rules and drops most of them; what is left becomes one Spark column, so scoring needs
no model files and runs inside the scan.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved, words

TRAINING_ROWS = 20_000
Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


def statistics(text) -> dict[str, F.Column]:
    """Statistics of a text; those of a null or empty text are 0."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    found, lines = words(text), F.split(text, "\n")
    n, chars = F.greatest(F.size(found), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "word_count": F.size(found).cast("double"),
        "word_length": F.length(text) / n,
        "distinct_words": F.size(F.array_distinct(found)) / n,
        "repeated_neighbours": F.regexp_count(text, F.lit(r"(?<![^ ])([^ ]++) \1(?![^ ])")) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "symbols": share(r"[#*$%&|<>~^_={}\[\]\\]++"),
        "capitals": share(r"\p{Lu}"),
        "exclamations": share(r"[!?]++"),
        "digits": share(r"[0-9]++"),
        "sentence_ends": share(r"[.!?](?![^ \n])"),
    }


@dataclass
class RuleModel:
    """Weighted rules. ``intercept`` alone scores a text that no rule covers."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> F.Column:
        """The probability of label 1, from columns named as the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> F.Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        out = out & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return out


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path of every tree in a model's ``toDebugString``, without duplicates."""
    rules, path = {}, []
    for line in description.splitlines():
        if "Tree " in line:
            path = []
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, threshold = found.groups()
            path = [p for p in path if p[0] < len(indent)] + [(len(indent), (names[int(feature)], sign, float(threshold)))]
            rules[tuple(sorted({c for _, c in path}))] = None
    return list(rules)


def fit_rules(texts: DataFrame, label_col: str, text_col: str = "text", trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 11) -> RuleModel:
    """Fit on all rows of ``texts`` whose label is 0 or 1; the caller bounds their number.

    Without rows of both labels the model is a constant: the one label there is, or
    a half.
    """
    stats = statistics(F.col(text_col))
    names = list(stats)
    label = F.col(label_col).cast("double")
    rows = saved(texts.where(label.isin(0.0, 1.0)).select(label.alias("label"), *(c.alias(n) for n, c in stats.items()))).coalesce(8)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(0.0 if not counts else math.copysign(6.0, next(iter(counts)) - 0.5), [])
    rows = rows.withColumn("features", array_to_vector(F.array(*names))).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    covered = rows.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features")).persist()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(covered)
    covered.unpersist()
    rows.unpersist()
    weights = zip(fitted.coefficients.toArray().tolist(), rules)
    return RuleModel(fitted.intercept, [(w, r) for w, r in weights if w])


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, id_col: str = "doc_id") -> DataFrame:
    """Labelled documents, about ``most`` of them at most, picked by a hash of the id."""
    total = labels.count()
    share = min(1.0, most / max(total, 1))
    picked = labels.where(F.pmod(F.xxhash64(F.lit(3), id_col), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(picked), id_col)


def score_documents(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` to every row, whatever its text; null counts as empty."""
    stats = statistics(F.col(text_col))
    kept = [F.col(c) for c in docs.columns if c not in (text_col, "score")]
    inner = docs.select(F.struct(*kept).alias("_row"), *(c.alias(n) for n, c in stats.items()))
    return inner.select("_row", model.score().alias("score")).select("_row.*", "score")
