"""The archive of article texts against a plain walk through all sightings."""

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from newsmeter.operators.staging import SnapshotBatch
from newsmeter.plans import archive, jobs
from newsmeter.plans import warehouse as W
from newsmeter.sources.tables import SCHEMAS, Tables, table_path

DAY = 86400
T0 = 1782900000   # 2026-07-01 10:00:00 UTC


def _walk(items):
    """Versions by definition, from (source, guid, poll time, file, position, text)."""
    rows = []
    for (source, guid), seen in groupby(sorted(items), key=lambda i: i[:2]):
        runs = [(text, list(run)) for text, run in groupby(seen, key=lambda i: i[5])]
        starts = [run[0][2] for _, run in runs] + [None]
        rows += [(source, guid, n + 1, text, starts[n], starts[n + 1], len(run)) for n, (text, run) in enumerate(runs)]
    return sorted(rows, key=lambda r: r[:3])


def _stored(versions):
    return sorted((tuple(r) for r in versions.collect()), key=lambda r: r[:3])


def test_versions_of_all_snapshots(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    items = SnapshotBatch(t.rss_snapshots.unionByName(t.late_snapshots), t.news_sources).valid
    seen = items.where("guid != '' and poll_time is not null").select("news_src", "guid", "poll_time", "file_name", "item_pos", "description")
    expected = _walk({tuple(r) for r in seen.collect()})
    assert _stored(jobs.article_versions(spark, folder)) == expected
    assert any(r[2] > 1 for r in expected)


def _file(seconds, *texts, guid="a"):
    """A snapshot made up for the test, with one item per text."""
    items = "".join(f"<item><guid>{guid}</guid><pubDate>01 Jul 2026 10:00:00 GMT</pubDate><description>{t}</description></item>" for t in texts)
    return f"{T0 + seconds}_AAA.xml", bytearray(f"<rss><channel>{items}</channel></rss>".encode()), dt.datetime(2026, 7, 1)


@pytest.fixture
def wh(spark):
    wh = W.new_warehouse(spark, "test-archive")
    spark.createDataFrame([("AAA", "A")], SCHEMAS["news_sources"]).write.parquet(table_path(wh.root, "news_sources"))
    return wh


def _archive(wh, *files):
    archive.archive_articles(wh, wh.spark.createDataFrame(list(files), SCHEMAS["rss_snapshots"]))


def _texts(wh, guid="a"):
    found = archive.article_versions(wh).where(F.col("guid") == guid).orderBy("version_no")
    seconds = lambda c: (F.unix_seconds(c) - T0).alias(c)
    return [tuple(r) for r in found.select("version_no", "description", seconds("valid_from"), seconds("valid_to"), "sightings").collect()]


def test_late_files_split_versions_and_move_their_start(wh):
    _archive(wh, _file(DAY, "x"), _file(3 * DAY, "x"), _file(4 * DAY, "x "), _file(5 * DAY, "other", guid="b"))
    assert _texts(wh) == [(1, "x", DAY, 4 * DAY, 2), (2, "x ", 4 * DAY, None, 1)]
    _archive(wh, _file(2 * DAY, "y", "x"), _file(0, "x"))
    # The first version now starts a day earlier, and the day it started on before has none left.
    assert _texts(wh) == [(1, "x", 0, 2 * DAY, 2), (2, "y", 2 * DAY, 2 * DAY, 1), (3, "x", 2 * DAY, 4 * DAY, 2), (4, "x ", 4 * DAY, None, 1)]
    assert _texts(wh, "b") == [(1, "other", 5 * DAY, None, 1)]


def test_archived_files_count_once_and_stopped_runs_are_repeated(wh, monkeypatch):
    files = [_file(0, "x"), _file(60, "y"), _file(120, "y")]
    _archive(wh, files[0])
    for step in ("_replace_versions", None):
        with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
            def stop(*args, **kwargs):
                raise InterruptedError
            if step:
                stopped.setattr(archive, step, stop)
            else:   # the versions are written, their files not listed yet
                append = wh.append
                stopped.setattr(wh, "append", lambda name, *a, **k: stop() if name == "archived_files" else append(name, *a, **k))
            _archive(wh, *files)
    _archive(wh, *files)
    _archive(wh, *files)
    assert _texts(wh) == [(1, "x", 0, 60, 1), (2, "y", 60, None, 2)]


def test_no_files(wh):
    _archive(wh)
    assert _texts(wh) == []
