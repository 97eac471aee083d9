"""Quality and rule reports, and tagger errors, on small rows worked by hand."""

import datetime as dt

from pyspark.sql import functions as F

from newsmeter.operators import core, marts, model, quality, rules
from newsmeter.operators.staging import SnapshotBatch
from newsmeter.sources.tables import SCHEMAS

DAY = dt.date(2026, 7, 6)
NOON = dt.datetime(2026, 7, 6, 12)


def test_chains_list_the_shortest_way(spark):
    pairs = [("a", "B"), ("b", "C"), ("C", "d"), ("d", "D")]
    found = rules.synonym_chains(spark.createDataFrame([(x, y, NOON) for x, y in pairs], SCHEMAS["synonym_rules"]))
    assert sorted(tuple(r) for r in found.collect()) == [("A", "C", 2, False), ("A", "D", 3, True), ("B", "D", 2, True)]


def test_latest_staging_prefers_unknown_times(spark):
    rows = [(NOON, "AAA", "u1", "N", "PER", NOON), (NOON + dt.timedelta(hours=1), "BBB", "u1", "N", "PER", NOON),
            (NOON, "AAA", "u2", "N", "PER", NOON), (None, "BBB", "u2", "N", "PER", NOON), (NOON, "AAA", "u2", "N", "ORG", NOON)]
    found = core.latest_staging(spark.createDataFrame(rows, SCHEMAS["stg_news"]))
    assert sorted((r.news_uid, r.entity_type, r.news_src) for r in found.collect()) == [
        ("u1", "PER", "BBB"), ("u2", "ORG", "AAA"), ("u2", "PER", "BBB")]


def test_invariants_name_what_is_wrong_with_a_mart(spark):
    daily = spark.createDataFrame([(DAY, "AAA", 1, "PER", 5), (DAY, "AAA", 2, "PER", 3), (DAY, "AAA", 3, "PER", 1)],
                                  "news_date date, news_src_id string, entity_id long, entity_type_id string, mention_qnt long")
    sound = marts.mention_stats(daily, DAY, DAY)
    assert quality.mart_invariants(daily, sound).collect() == []
    broken = (sound.where("entity_id != 3").withColumn("weekly_qnt", F.when(F.col("entity_id") == 1, 99).otherwise(F.col("weekly_qnt")))
              .withColumn("daily_qnt", F.when(F.col("entity_id") == 2, 2).otherwise(F.col("daily_qnt"))))
    found = {(r.check, r.entity_id) for r in quality.mart_invariants(daily, broken).collect()}
    assert found == {("order", 1), ("daily_mismatch", 2), ("missing_stat", 3)}


def test_constraint_violations(spark):
    table = lambda name, *rows: spark.createDataFrame(list(rows), SCHEMAS[name])
    news = table("news", (1, DAY, NOON, "AAA", "u1"), (1, DAY, NOON, "AAA", "u2"), (2, None, NOON, "ZZZ", "u3"))
    entity = table("entity", (1, "N", NOON, "PER"), (2, "N", NOON, "PER"), (3, "X" * 51, NOON, "XXX"))
    links = table("news_x_entity", (1, 1, NOON), (1, 1, NOON), (9, 1, NOON), (1, 9, NOON))
    found = quality.constraint_violations(news, entity, links, table("news_sources", ("AAA", "A")), table("entity_types", ("PER", "P")))
    assert {(r.table_name, r.rule, r.row_key) for r in found.collect()} == {
        ("news", "duplicate_id", "1"), ("news", "null_date", "2"), ("news", "unknown_source", "2"),
        ("entity", "duplicate_entity_key", "N|PER"), ("entity", "name_too_long", "3"), ("entity", "unknown_type", "3"),
        ("news_x_entity", "duplicate_link", "1:1"), ("news_x_entity", "orphan_news", "9:1"), ("news_x_entity", "orphan_entity", "1:9")}


def test_texts_that_a_tagger_fails_on_are_rejected_with_the_error(spark):
    def factory():
        def tag(text):
            if "bad" in text:
                raise ValueError("no model for this")
            return [("Name", "PER"), ("Name", "PER")]
        return tag

    # The feed is made up for the test.
    item = "<item><guid>{0}</guid><pubDate>Mon, 06 Jul 2026 10:00:00 GMT</pubDate><description>{0} text</description></item>"
    body = f"<rss><channel>{item.format('good')}{item.format('bad')}</channel></rss>".encode()
    files = spark.createDataFrame([("1608508800_AAA.xml", bytearray(body), NOON)], "file_name string, body binary, modified_at timestamp")
    batch = SnapshotBatch(files, spark.createDataFrame([("AAA", "A")], SCHEMAS["news_sources"]),
                          extractor=lambda texts: model.tagged_texts(texts, factory))
    assert [(r.news_uid, r.entity_nm) for r in batch.staged.collect()] == [("good", "Name")]
    assert [(r.guid, r.reason) for r in batch.failed.collect()] == [("bad", "extractor: ValueError: no model for this")]
    assert [r.entity_nm for r in model.model_entities(batch.texts, factory).collect()] == ["Name"]


def test_long_quoted_names_are_found_whole():
    name = "«" + "Очень длинное название " * 5 + "»"
    assert (name, "ORG") in list(model.CapitalisedSpanTagger()(f"Компания {name}"))


def test_duplicate_uids_spread_only_repeated_rows(spark, capsys):
    later = DAY + dt.timedelta(days=1)
    rows = [(1, DAY, NOON, "AAA", "u1"), (2, later, NOON, "AAA", "u1"), (3, DAY, NOON, "AAA", "u2"),
            (4, DAY, NOON, "AAA", None), (5, DAY, NOON, "BBB", None)]
    found = quality.duplicate_uids(spark.createDataFrame(rows, SCHEMAS["news"]))
    assert {tuple(r) for r in found.collect()} == {("u1", 2, 2, 1, DAY, later), (None, 2, 1, 2, DAY, DAY)}
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Expand") < plan.index("LeftSemi")   # steps are listed from the last to the first
