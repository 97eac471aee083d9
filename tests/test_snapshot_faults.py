"""Snapshot files with unusual but valid XML, charsets and names, and broken ones."""

import datetime as dt

import pytest

from newsmeter.operators.staging import SnapshotBatch

# The feeds are made up for the test.
ITEM = "<item><guid>{}</guid><pubDate>Mon, 06 Jul 2026 10:00:00 GMT</pubDate><description>Текст</description></item>"
BODY = "<rss><channel>" + ITEM.format("a") + "</channel></rss>"


def _xml(charset, body=BODY, codec=None):
    return f'<?xml version="1.0" encoding="{charset}"?>{body}'.encode(codec or charset)


FILES = {
    "1608508800_AAA.xml": (_xml("utf-8", f"<rss><channel>{ITEM.format('a')}</channel><channel/><channel>{ITEM.format('b')}</channel></rss>"), "ab"),
    "1608508801_AAA.xml": (_xml("utf-8", '<!DOCTYPE rss [<!ELEMENT rss ANY>]><!-- a > b -->' + BODY), "a"),
    "1608508802_AAA.xml": (_xml("utf-8", BODY + "<oops>"), "malformed_xml"),
    "1608508803_AAA.xml": (_xml("utf-8", BODY + "\n<!-- end -->\n"), "a"),
    "1608508804_AAA.xml": (_xml("windows-1250", BODY.replace("Текст", "Łódź")), "a"),
    "1608508805_AAA.xml": (_xml("utf-16"), "a"),
    "1608508806_AAA.xml": (_xml("utf-16", codec="utf-16-be"), "a"),
    "1608508807_AAA.xml": (_xml("klingon-8", codec="utf-8"), "bad_charset"),
    "1608508808_AAA.xml": (b'<?xml version="1.0"' + b" " * 600 + b'encoding="windows-1251"?>' + BODY.encode("cp1251"), "a"),
    "1608508809_AAA.xml": (_xml("utf-8", "<feed/>"), ""),
    "1608508810_AAA.xml": (_xml("utf-8", BODY + "<oops/>"), "malformed_xml"),
    "1608508811_ZZZ.xml": (_xml("utf-8"), "unknown_source"),
}


@pytest.fixture(scope="module")
def batch(spark):
    files = spark.createDataFrame([(n, bytearray(b), dt.datetime(2026, 7, 6)) for n, (b, _) in FILES.items()],
                                  "file_name string, body binary, modified_at timestamp")
    return SnapshotBatch(files, spark.createDataFrame([("AAA", "A")], "news_src_id string, news_src_name string"))


def test_items_and_quarantine(batch):
    found = {name: "" for name in FILES}
    for row in batch.items.orderBy("file_name", "item_pos").collect():
        found[row.file_name] += row.guid
    found |= {r.file_name: r.reason for r in batch.quarantined.collect()}
    assert found == {name: expected for name, (_, expected) in FILES.items()}


def test_files_are_parsed_once(batch):
    assert "from_xml" not in batch.rejected._jdf.queryExecution().toString()


def test_long_poll_times(spark):
    from newsmeter.sources.snapshots import poll_time
    names = spark.createDataFrame([("1608508800000_LNT.xml",), ("99999999999999999999999_LNT.xml",), ("x_LNT.xml",)], "n string")
    assert [r[0] for r in names.select(poll_time(names.n).cast("bigint")).collect()] == [1608508800000, None, None]
