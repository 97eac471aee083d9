"""Clusters, token counts and repeated stretches against plain versions of the same."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from newsmeter.llm import centroids, repetition, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("spread", [1, 40, 3000])
def test_nearest_centroid_equals_full_comparison(spread):
    draw = np.random.default_rng(spread)
    middles = np.repeat(draw.integers(-spread, spread, (20, 8)), 2, axis=0)  # every centroid twice: the smaller number wins
    vectors = draw.integers(-spread, spread, (500, 8)) + draw.integers(-50, 50, (500, 1))
    cluster, distance = centroids.SortedCentroids(middles).nearest(vectors.astype(float))
    every = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 7, 0.3) for _ in range(4)]) for i in range(300)]
    found = centroids.cluster_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5),
                                         clusters=9, rounds=3, components=4).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    middles = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]]
    distance = lambda v, m: sum((a - b) ** 2 for a, b in zip(v, m))
    nearest = lambda v: min((distance(v, m), c) for c, m in enumerate(middles))
    for _ in range(3):
        members = {c: [v for v in whole.values() if nearest(v)[1] == c] for c in range(9)}
        middles = [[sum(x) // len(members[c]) for x in zip(*members[c])] if members[c] else middles[c] for c in range(9)]
    assert {(r.vec_id, r.distance, r.cluster, r.centroid) for r in found} == {
        (i, *nearest(v), ",".join(map(str, middles[nearest(v)[1]]))) for i, v in whole.items()}
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(s.distance for s in found if s.cluster == r.cluster) for r in found)


@pytest.fixture(scope="module")
def tokenizer():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return model, token_counts.whole_tokens(model)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("  \n\ta▁bethinos.ßЖ<s>　\0漢é")), max_size=4))
def test_token_counts_equal_the_library(tokenizer, texts):
    model, whole = tokenizer
    assert token_counts.count_batch(texts, model, whole) == [len(model.encode(text)) for text in texts]


def test_token_counts_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = {r.doc_id: (len(r.text.encode()), len(model.encode(r.text))) for r in docs.collect()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, MODEL).collect()} == want


def _plain_runs(words, least):
    """Every run by its definition: compare words at each distance, then keep smallest periods."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                runs.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@settings(max_examples=500, deadline=None)
@given(parts=st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7), st.integers(1, 6)), max_size=5),
       least=st.sampled_from([1, 2, 5, 12]))
def test_runs_equal_their_definition(parts, least):
    words = [word for part, times in parts for word in part * times]
    assert sorted(repetition.find_runs(words, least)) == _plain_runs(words, least)


def test_repeated_parts_stay_once(spark):
    # A looping text, as a generator that got stuck would write it; made up for the test.
    loop = "so\nit goes on "
    rows = [(1, "first " + loop * 5 + "end"), (2, "no loop here"), (3, "x " * 11), (4, "x " * 12)]
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.text)
             for r in repetition.collapse_repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ([(1, 20, 4)], "first so it goes on end"), 2: ([], "no loop here"),
                     3: ([], " ".join("x" * 11)), 4: ([(0, 12, 1)], "x")}
