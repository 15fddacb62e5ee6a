"""The corpus operations, applied to the tables of a folder with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.fertility import judged
from ledgerline.llm.hash_ring import ring_shards
from ledgerline.llm.line_dedup import drop_similar_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import ngram_join
from ledgerline.llm.packing import pack_examples
from ledgerline.llm.permutation_index import permutation_search
from ledgerline.llm.rule_ensemble import fit_rules, score_documents, training_sample
from ledgerline.llm.shared_terms_search import ranked_documents
from ledgerline.llm.simhash_tiles import simhash_groups
from ledgerline.llm.surrogates import replace_entities
from ledgerline.sources.workspace import table_path

SHARDS = 40


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of at least 0.9 of their three-word shingles."""
    return ngram_join(documents(spark, source_dir), n=3, percent=90)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    return pack_examples(documents(spark, source_dir), tokens=2048, segments=64).select(columns)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts; ``grown_shard`` is null, as that law moves some rows between old shards."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, source_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = ring_shards(sized, SHARDS, ["doc_id", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of the sources to weights 1, 2, 3 in turn takes of each document."""
    return mix_sources(documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def fertility_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules on every document."""
    return judged(documents(spark, source_dir)).drop("text_hash")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    return permutation_search(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document by rules fitted to the labels of four fifths of the ids."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(source_dir, "labels")).where("quality IS NOT NULL").where(~held_out).select("doc_id", "quality")
    model = fit_rules(training_sample(docs.select("doc_id", "text"), labels), "quality")
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str = "") -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    ``key``, or else the session's setting ``ledgerline.surrogates.key``, has to be kept secret.
    Without either, a random key is drawn, so that another run gives other surrogates.
    """
    key = key or spark.conf.get("ledgerline.surrogates.key", "") or secrets.token_hex(32)
    return replace_entities(documents(spark, source_dir).select("doc_id", "text"), key)


def documents_without_similar_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with one line kept of every group of nearly equal lines in the corpus."""
    return drop_similar_lines(documents(spark, source_dir).select("doc_id", "text"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents grouped by fingerprints of four-word shingles that differ in at most four bits."""
    return simhash_groups(documents(spark, source_dir), n=4, radius=4)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents most like the text of each benchmark item, to look for leaked test questions."""
    return ranked_documents(documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "benchmark")), k=20)
