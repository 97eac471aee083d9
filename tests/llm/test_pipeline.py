"""The corpus pipeline on a small folder that the test writes."""

import corpus_pipeline


def test_stages_drop_toxic_copied_and_leaked_documents(spark, tmp_path):
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    leak = "this exact benchmark passage has more than ten words in it for sure"
    # Abusive words are made up for the test.
    docs = [(i, body(i) + (" grumblo snarfle zonk" * 2 if i % 5 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(200)]
    docs += [(1001, body(1), "en", "s1", 0), (1002, f"{body(900)} {leak}", "en", None, 0), (1003, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in result.collect()) == [i for i in range(200) if i % 5] + [1003]
    assert set(result.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"}


def test_stages_accept_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name


def test_sharding_keeps_columns_with_clashing_names(spark, tmp_path):
    names = ["doc_id", "text", "size", "text_crc32", "Shard", "slot", "place", "_file", "_line", "_kept", "_hash"]
    spark.createDataFrame([(i, f"text {i}", *[f"{n}{i}" for n in names[2:]]) for i in range(50)], names).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result = corpus_pipeline.shard(spark, docs, str(tmp_path))
    assert result.columns == [*names, "shard_2", "slot_2"]
    assert sorted(result.select(*names).collect()) == sorted(docs.collect())


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, tmp_path):
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(40))
    leak = "this exact benchmark passage has more than ten words in it for sure"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, body(1), "a"), (1, body(1), "b"), (2, body(1), "c"), (2, body(2), "d"), (2, f"{body(3)} {leak}", "e"),
            (None, body(2), "f"), (None, body(4), "g"), (None, body(4), "g"), (None, f"{body(5)} {leak}", "h"), (0, body(6), "i"), (3, None, "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert unique.columns == docs.columns
    assert sorted(r.kept.replace("b", "a") for r in unique.collect()) == ["a", "d", "e", "g", "h", "i", "j"]
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.kept for r in clean.collect()) == ["a", "b", "c", "d", "f", "g", "g", "i", "j"]
