"""Runnable jobs: each takes (spark, folder) and works on the tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmeter.llm import (boilerplate, centroids, decontaminate, fingerprint, language, mixing, near_duplicates, personal_data, sharding,
                           token_counts, toxicity, urlfilter)
from newsmeter.session import configure

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Kinds of personal data whose spans are also reported on their own.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Tokens that fit the context of the model to be trained.
CONTEXT_TOKENS = 4096


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs = _read(spark, folder, "documents")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
    tagger = language.train_on_documents(docs, ~held_out(F.col("doc_id")))
    found = language.predict_languages(docs, tagger)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents, compared with edited copies and following documents."""
    return fingerprint.compare_with_edits(_read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), (F.size("spans") > 0).alias("has_personal_data"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), words_per_shingle=3, max_bits=3)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten sources carry regularly."""
    return boilerplate.remove_boilerplate(_read(spark, folder, "documents"), min_sites=10, min_letters=16)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontaminate.benchmark_hits(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that gives small sources more than their share."""
    docs = _read(spark, folder, "documents")
    return mixing.in_mixed_order(docs, mixing.source_weights(docs)).select("row.doc_id", "row.source", "block", "step", "position")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    placed = sharding.assign_shards(_read(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge_urls(_read(spark, folder, "pages"), rules)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities of every document, from models trained on the labelled ones."""
    docs = _read(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train_on_documents(docs, _read(spark, folder, "labels")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia and a digest of its centroid."""
    found = centroids.cluster_embeddings(_read(spark, folder, "embeddings"), clusters=40, rounds=5)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizers`` is the folder of the vocabulary, by default what TOKENIZER_DIR names."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(_read(spark, folder, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
