"""Stored runs: repeated runs change nothing, emptied dates disappear."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsmeter.operators import marts
from newsmeter.plans import warehouse as W
from newsmeter.sources.tables import SCHEMAS, Tables, table_path


def _snapshot(wh):
    out = {}
    for t in ("news", "entity", "news_x_entity"):
        out[t] = wh.core(t).drop("load_time").count()
    for t in W.LEDGERS:
        out[t] = wh.ledger(t).count()
    out["daily"] = sorted(tuple(r) for r in wh.mart("dm_mentions").drop("load_time").collect())
    return out


def test_refresh_twice_is_a_no_op(spark, data_dir):
    seed = os.path.join(data_dir, "sf0.001")
    wh = W.new_warehouse(spark, "test-refresh", seed=seed)
    W.refresh(wh, Tables(spark, seed).rss_snapshots)
    first = _snapshot(wh)
    assert wh.staging().count() == 0
    W.refresh(wh, Tables(spark, seed).rss_snapshots)
    assert _snapshot(wh) == first


def test_range_replace_drops_emptied_dates(spark, data_dir):
    seed = os.path.join(data_dir, "sf0.001")
    wh = W.new_warehouse(spark, "test-replace", seed=seed)
    lo, hi = W.article_dates(wh)
    W.recount_daily(wh, lo, hi)
    day = wh.mart("dm_mentions").agg(F.min("news_date")).first()[0]
    assert wh.mart("dm_mentions").where(F.col("news_date") == day).count() > 0
    empty = spark.createDataFrame([], wh.mart("dm_mentions").drop("load_time").schema)
    wh.replace_dates("dm_mentions", "news_date", day, day, empty)
    assert wh.mart("dm_mentions").where(F.col("news_date") == day).count() == 0
    # a reversed range changes nothing
    before = wh.mart("dm_mentions").count()
    wh.replace_dates("dm_mentions", "news_date", day + dt.timedelta(days=1), day, empty)
    assert wh.mart("dm_mentions").count() == before


@pytest.mark.parametrize("stop_at", ["entity", "news", "news_x_entity", "staging_consumed"])
def test_a_stopped_load_ends_like_an_uninterrupted_one(spark, monkeypatch, stop_at):
    wh = W.new_warehouse(spark, "test-stop")
    time = dt.datetime(2026, 7, 6, 10)
    tables = {"news_sources": [("AAA", "A")], "entity_types": [("PER", "P")], "synonym_rules": [("ALIAS", "NAME", time)], "exclusion_rules": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(wh.root, name))
    # The alias comes one window before the name it stands for, so it makes no link.
    staged = [(time, "AAA", "u1", "Alias", "PER", time, 1, False, "b-1"), (time, "AAA", "u2", "Name", "PER", time, 2, False, "b-2"),
              (time, "AAA", "u3", "Name", "PER", time, 9, False, "b-9")]
    wh.replace_batch("stg_news", "b", spark.createDataFrame(staged, W.STAGING_SCHEMA))
    append = W.Warehouse.append

    def stop(self, name, *args, **kwargs):
        if name == stop_at:
            raise KeyboardInterrupt
        append(self, name, *args, **kwargs)

    monkeypatch.setattr(W.Warehouse, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        W.load_staging(wh, open_window=9)
    monkeypatch.setattr(W.Warehouse, "append", append)
    W.load_staging(wh, open_window=9)
    assert [wh.core(t).count() for t in ("entity", "news", "news_x_entity")] == [1, 2, 1]
    assert [r.batch_id for r in wh.staging().collect()] == ["b-9"]


def test_recounting_changed_dates_equals_a_full_recount(spark, capsys):
    wh = W.new_warehouse(spark, "test-changed")
    day = lambda n: dt.datetime(2026, 7, n, 10)
    rules = {"news_sources": [("AAA", "A")], "entity_types": [("PER", "P")], "synonym_rules": [], "exclusion_rules": []}
    for name, rows in rules.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(wh.root, name))

    def load(batch, *names):
        staged = [(day(n), "AAA", f"{batch}{name}{n}", name, "PER", day(n), 1, False, batch) for n, name in names]
        wh.replace_batch("stg_news", batch, spark.createDataFrame(staged, W.STAGING_SCHEMA))
        W.load_staging(wh)

    def marts():
        return [sorted(tuple(r) for r in wh.mart(t).drop("load_time").collect()) for t in ("dm_mentions", "dm_mentions_stat")]

    def recounted():
        dates = W.recount_changed(wh)
        changed = marts()
        W.backfill_marts(wh, *W.article_dates(wh))
        assert changed == marts() and changed[0]
        return dates and tuple(d.day for d in dates)

    load("a", (1, "Old"), (2, "Old"), (9, "Other"))
    assert recounted() == (1, 9)
    # A synonym takes effect once both of its names are stored, and then moves older counts.
    spark.createDataFrame([("OLD", "NEW", day(3))], SCHEMAS["synonym_rules"]).write.mode("append").parquet(table_path(wh.root, "synonym_rules"))
    load("b", (5, "Other"))
    assert recounted() == (5, 5)
    load("c", (8, "New"))
    assert recounted() == (1, 9)
    load("d", (4, "New"), (6, "Other"))
    assert recounted() == (4, 6)
    assert recounted() is None

    wh.links_of_dates(day(4).date(), day(6).date()).explain()
    assert "PartitionFilters: [isnotnull(news_date" in capsys.readouterr().out


def test_news_jobs_run_in_small_tasks(spark):
    W.new_warehouse(spark, "test-tasks")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_rolling_totals_run_in_smaller_tasks(spark):
    wh = W.new_warehouse(spark, "test-window-tasks")
    marts.rolling_totals(wh.mart("dm_mentions"), "2026-07-01", "2026-07-09")
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "2m"
