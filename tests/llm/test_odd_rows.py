"""Every operator gives a defined result for empty tables, nulls, repeated rows and clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

from newsmeter.llm import (centroids, fingerprint, language, near_duplicates,
                            toxicity, urlfilter)

SCHEMA = "doc_id long, text string, lang string, source string, size long, step string, fingerprint int, line string"
LONG = "a rather long text of many words " * 4000
ROWS = [(1, "one two three four", "en", "a", 1, "x", 1, "y"), (1, "one two three four", "en", "a", 1, "x", 1, "y"),
        (2, None, None, None, None, None, None, None), (None, "no id here", "en", None, None, None, None, None),
        (None, None, None, None, None, None, None, None), (3, "", "en", "b", 1, "x", 1, "y"), (4, " \n\t", "de", "b", 1, "x", 1, "y"),
        (5, LONG, "de", "b", 1, "x", 1, "y"), (6, "\U0001f600 ß é\nİ", "de", "b", 1, "x", 1, "y")]


def _languages(docs):
    return language.predict_languages(docs, language.train([b"the thing", b"der das"], ["en", "de"], steps=2))


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return toxicity.score_documents(docs, toxicity.train_on_documents(docs, labels))


def test_url_rules_on_odd_pages(spark):
    rules = spark.createDataFrame([("org", "/", "block"), ("a.org", None, "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "nothing", 0), (None, "http://A.org/x", 0)],
                                  "page_id long, url string, host int")
    got = sorted(map(str, (tuple(r) for r in urlfilter.judge_urls(pages, rules).collect())))
    assert got == sorted(map(str, [(1, "", "", None, "allow")] * 2 + [(2, "", "", None, "allow"), (None, "a.org", "/x", "org/", "block")]))
    assert urlfilter.judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in urlfilter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_clusters_of_odd_embeddings(spark):
    inf, nan = float("inf"), float("nan")
    usable = [(7, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [-3.5, 1e30]), (None, [0.0, 0.0])]
    others = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [1.0, -inf])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in usable + others], "vec_id long, embedding array<float>, cluster string")
    found = centroids.cluster_embeddings(rows, clusters=40, components=2)
    assert sorted(str(r.vec_id) for r in found.collect()) == ["7", "7", "8", "None"]
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert centroids.cluster_embeddings(rows.where("vec_id < 7"), components=2).collect() == []
