"""Turn raw documents into sharded training data.

Five stages follow each other.  Each takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read again as the next one's ``docs``:

1. ``toxicity``: drop documents that the trained toxicity chain rejects.
2. ``near_duplicates``: keep the document with the smallest id of each group.
3. ``decontamination``: drop documents with a passage of ten words from a benchmark.
4. ``mixing``: sort the documents so that small sources appear more often early on.
5. ``sharding``: place every document in one of 40 shards, whose files keep the
   order of the mix.

The first four return the columns they get.  Stages work on empty tables, null
texts, further columns, documents without an id and repeated rows, of which the
second stage keeps one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmeter.llm import decontaminate, mixing, near_duplicates, sharding, toxicity
from newsmeter.session import checkpoint_root, configure


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain accepts; it learns from the folder's labels."""
    labels = configure(spark).read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train_on_documents(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.one_of_each_group(docs, words_per_shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents in mixed order."""
    return mixing.mix(docs)


def _with_file_order(docs: DataFrame, place: str) -> DataFrame:
    """``docs`` with a column ``place``: file and row that a document comes from, or null if it comes from no file."""
    try:
        return docs.select("*", F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias(place))
    except AnalysisException:  # not read from Parquet files
        return docs.select("*", F.lit(None).cast("string").alias(place))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All columns of ``docs`` with shard and slot, sorted by shard and within it by the order of the files read."""
    place = sharding.free_name("place", tuple(docs.columns))
    ordered = _with_file_order(docs, place)
    placed = sharding.assign_shards(ordered, shards=40, keep=tuple(ordered.columns))
    _, _, shard_name, slot_name = placed.columns[-4:]
    return placed.orderBy(shard_name, place).select(*docs.columns, shard_name, slot_name)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written below the shared checkpoint folder."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    written = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
