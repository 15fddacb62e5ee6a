"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and its result is written before the next
one starts. A run with a name that stopped goes on after its last finished stage when it is
started again under that name.

All stages take null and empty texts, repeated rows, further columns and empty tables: the
quality rules drop texts without words, so later stages see them only when called alone, where
they pass unchanged and pack as empty texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.fertility import kept_documents
from ledgerline.llm.line_dedup import drop_similar_lines
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.ngram_join import first_of_groups
from ledgerline.llm.packing import pack_examples
from ledgerline.llm.shared import shared_folder
from ledgerline.sources.storage import is_complete, join
from ledgerline.sources.workspace import checkpoint_dir, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read as prose of their language."""
    return kept_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that others have, too; ``n_chars`` follows the text."""
    return with_lengths(drop_similar_lines(docs).drop("n_removed"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with a similarity of at least 0.8 of their five-word shingles."""
    return first_of_groups(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources to their target weights begins them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return pack_examples(docs)


def with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str, name: str = "") -> DataFrame:
    """All stages over the documents of a folder; each result is a table in the session's shared folder.

    ``name`` makes the run one that can be continued; it has to be used for one source only.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    base = join(checkpoint_dir(spark) or shared_folder(spark), f"corpus-{name or uuid.uuid4().hex}")
    for k, (stage_name, stage) in enumerate(STAGES, 1):
        path = f"{base}/{k}-{stage_name.replace(' ', '-')}"
        if not is_complete(spark, path):
            stage(spark, docs, source_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
