"""Links corrected after a dictionary change, files that land late, and loads that leave stored tables in place."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsmeter.operators import core
from newsmeter.plans import warehouse as W
from newsmeter.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 7, 1)


def _feed(*items):
    """A snapshot body made up for the test; items are (guid, day of July, text)."""
    rows = "".join(f"<item><guid>{g}</guid><pubDate>{dt.date(2026, 7, d):%d %b %Y} 10:00:00 GMT</pubDate><description>{t}</description></item>"
                   for g, d, t in items)
    return bytearray(f"<rss><channel>{rows}</channel></rss>".encode())


def _store(spark, wh, **tables):
    tables = {"news_sources": [("AAA", "A")], "entity_types": [("PER", "P"), ("LOC", "L")], "synonym_rules": [], "exclusion_rules": [], **tables}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(wh.root, name))


def _core(spark, label):
    """Three articles whose links an older dictionary found."""
    wh = W.new_warehouse(spark, label)
    seed = W.Warehouse(spark, f"{wh.root}/seed")
    _store(spark, seed, name_forms=[("Anna", "Anna", "PER"), ("Oslo", "Oslo", "LOC"), ("Olso", "Oslo", "LOC"), ("Bo", "Bob", "PER")],
           synonym_rules=[("BOB", "ROBERT", T0)],
           news=[(1, T0, T0, "AAA", "u1"), (2, T0, T0, "AAA", "u2"), (3, T0, T0, "AAA", "u3"), (4, T0, T0, "AAA", "u1")],
           entity=[(10, "ANNA", T0, "PER"), (11, "ANNA", T0, "LOC"), (12, "ROBERT", T0, "PER"), (13, None, T0, None), (14, "ANNA", T0, "PER")],
           news_x_entity=[(1, 10, T0), (1, 11, T0), (1, 13, T0), (1, 99, T0), (2, 12, T0), (3, 11, T0), (4, 10, T0), (4, 14, T0)])
    archive = spark.createDataFrame(
        [("1782900000_AAA.xml", _feed(("u1", 1, "Anna in Oslo"), ("u9", 1, "Anna")), T0), ("1782900001_AAA.xml", _feed(("u1", 1, "Bo"), ("u2", 1, "nobody")), T0)],
        SCHEMAS["rss_snapshots"])
    return W.Warehouse(spark, f"{wh.root}/own", seed=f"{wh.root}/seed"), archive


CHANGES = {(1, "ANNA", "LOC", "removed"), (1, None, None, "removed"), (1, "OSLO", "LOC", "added"), (1, "ROBERT", "PER", "added"),
           (2, "ROBERT", "PER", "removed"), (4, "OSLO", "LOC", "added"), (4, "ROBERT", "PER", "added")}


def _links(wh):
    names = wh.core("entity").select("entity_id", "entity_name")
    return sorted((r.news_id, r.entity_name or "") for r in wh.core("news_x_entity").join(names, "entity_id", "left").collect())


AFTER = sorted([(1, "ANNA"), (1, "ANNA"), (1, "OSLO"), (1, "ROBERT"), (3, "ANNA"), (4, "ANNA"), (4, "ANNA"), (4, "OSLO"), (4, "ROBERT")])


def test_links_become_what_the_dictionary_finds_now(spark):
    wh, archive = _core(spark, "test-reextract")
    assert {tuple(r) for r in W.reextract_articles(wh, archive).collect()} == CHANGES
    assert _links(wh) == AFTER
    assert wh.core("news").count() == 4
    assert W.reextract_articles(wh, archive).collect() == []
    assert _links(wh) == AFTER


@pytest.mark.parametrize("stop_at", ["planned_loads", "withdrawn_links", "finished_loads"])
def test_a_stopped_correction_ends_like_an_uninterrupted_one(spark, monkeypatch, stop_at):
    wh, archive = _core(spark, f"test-stop-{stop_at}")
    append = W.Warehouse.append

    def stop(self, name, *args, **kwargs):
        if name == stop_at:
            raise KeyboardInterrupt
        append(self, name, *args, **kwargs)

    monkeypatch.setattr(W.Warehouse, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        W.reextract_articles(wh, archive)
    monkeypatch.setattr(W.Warehouse, "append", append)
    again = W.reextract_articles(wh, archive).count()
    assert again == (len(CHANGES) if stop_at == "planned_loads" else 0)
    assert _links(wh) == AFTER
    assert {tuple(r)[:4] for r in wh.ledger("corrected_links").collect()} == CHANGES


def _moved_tables(plan, moved=False):
    """Scans of files below an exchange, without those that a semi join with the batch thins out before it."""
    name, children = plan.nodeName(), plan.children()
    if "Scan parquet" in name and moved:
        yield name
    thinned = "BroadcastHashJoin" in name and "LeftSemi" in plan.simpleString(100)
    for i in range(children.size()):
        yield from _moved_tables(children.apply(i), (moved or name.startswith("Exchange")) and not thinned)


def test_small_loads_do_not_move_stored_tables(spark, tmp_path):
    stored = {"news": spark.range(1000).select(F.col("id").alias("news_id"), F.lit(T0).cast("date").alias("news_date"), F.lit(T0).cast("timestamp_ntz").alias("load_time"),
                                               F.lit("AAA").alias("news_src_id"), F.concat(F.lit("u"), "id").alias("news_external_uid")),
              "entity": spark.range(1000).select(F.col("id").alias("entity_id"), F.concat(F.lit("NAME"), "id").alias("entity_name"),
                                                 F.lit(T0).cast("timestamp_ntz").alias("load_time"), F.lit("PER").alias("entity_type_id")),
              "news_x_entity": spark.range(1000).select(F.col("id").alias("news_id"), F.col("id").alias("entity_id"), F.lit(T0).cast("timestamp_ntz").alias("load_time"))}
    for name, rows in stored.items():
        rows.write.parquet(f"{tmp_path}/stored-{name}")
    news, entity, links = (spark.read.parquet(f"{tmp_path}/stored-{name}") for name in stored)
    staged = spark.createDataFrame([(T0, "AAA", f"u{i}", f"Name{i + i % 2}", "PER", None) for i in range(995, 1005)], SCHEMAS["stg_news"])
    rules = [spark.createDataFrame([], SCHEMAS[name]) for name in ("synonym_rules", "exclusion_rules")]
    types, sources = spark.createDataFrame([("PER", "")], SCHEMAS["entity_types"]), spark.createDataFrame([("AAA", "")], SCHEMAS["news_sources"])
    results = {}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for few in (True, False):  # only the stored tables are read from files
            loads = [core.load_entities(staged, entity, types, rules[1], rules[0], few), core.load_news(staged, news, sources, few=few),
                     core.link_mentions(staged, news, entity, links, *rules, few)]
            results[few] = [sorted(tuple(r) for r in load.collect()) for load in loads]
            moved = [scan for load in loads for scan in _moved_tables(load._jdf.queryExecution().executedPlan())]
            assert bool(moved) != few
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[True] == results[False] and [len(r) for r in results[True]] == [3, 5, 2]
