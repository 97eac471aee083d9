"""RSS snapshots: parsing, rejection, quarantine and staging of a hand-made feed."""

import datetime as dt

from newsmeter.operators.staging import SnapshotBatch
from newsmeter.sources.tables import SCHEMAS, seed_lookups

FEED = """<?xml version="1.0" encoding="utf-8"?>
<rss version="2.0"><channel>
  <item><guid isPermaLink="false">g1</guid><pubDate>Mon, 21 Dec 2020 01:30:00 +0300</pubDate>
    <description><![CDATA[ Газпром открыл офис в Москве. Москва растёт. ]]></description></item>
  <item><guid>g2</guid><title>Газпром</title><pubDate>Mon, 21 Dec 2020 09:00:00 GMT</pubDate>
    <description>погода без перемен</description></item>
  <item><guid>g3</guid><pubDate>junk</pubDate><description>Москва</description></item>
  <item><guid>g4</guid><pubDate>Mon, 21 Dec 2020 09:00:00 GMT</pubDate><description/></item>
  <item><guid>g5</guid><pubDate>Mon, 21 Dec 2020 09:00:00 GMT</pubDate></item>
  <item><pubDate>Mon, 21 Dec 2020 09:00:00 GMT</pubDate><description>Москва</description></item>
  <item><guid/><pubDate>Mon, 21 Dec 2020 09:00:00 GMT</pubDate><description>Москва</description></item>
</channel></rss>"""

CP1251 = ('<?xml version="1.0" encoding="windows-1251"?><rss><channel><item><guid>w1</guid>'
          '<pubDate>2020-12-21T10:00:00Z</pubDate><description>Газпром</description></item></channel></rss>')
ATOM = '<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>t</title></feed>'


def _batch(spark, files):
    rows = [(n, bytearray(b), dt.datetime(2020, 12, 21)) for n, b in files]
    snaps = spark.createDataFrame(rows, SCHEMAS["rss_snapshots"])
    _, sources = seed_lookups(spark)
    forms = spark.createDataFrame([("Москва", "Москва", "LOC"), ("Москве", "Москва", "LOC"),
                                   ("Газпром", "Газпром", "ORG")], SCHEMAS["name_forms"])
    return SnapshotBatch(snaps, sources, forms)


def test_feed_items_rejects_and_staging(spark):
    b = _batch(spark, [("1608508800_LNT.xml", FEED.encode("utf-8"))])
    assert b.items.count() == 7
    rejected = {(r.item_pos, r.reason) for r in b.rejected.collect()}
    assert rejected == {(3, "bad_pub_date"), (4, "empty_description"), (5, "no_description"), (6, "no_guid")}
    staged = sorted((r.news_datetime, r.news_src, r.news_uid or "", r.entity_nm, r.entity_type)
                    for r in b.stage_mentions().collect())
    assert staged == sorted([
        (dt.datetime(2020, 12, 20, 22, 30), "LNT", "g1", "Газпром", "ORG"),
        (dt.datetime(2020, 12, 20, 22, 30), "LNT", "g1", "Москва", "LOC"),
        (dt.datetime(2020, 12, 21, 9, 0), "LNT", "", "Москва", "LOC"),
    ])


def test_quarantine_charset_and_atom(spark):
    files = [("1608508800_LNT.xml", FEED.encode("utf-8")[:300]),       # truncated body
             ("1608508801_RIA.xml", CP1251.encode("cp1251")),
             ("1608508802_RBK.xml", ATOM.encode("utf-8")),
             ("1608508803_QQX.xml", FEED.encode("utf-8")),             # unregistered code
             ("1608508804_EHO.xml", CP1251.replace("windows-1251", "x-unknown").encode("cp1251")),
             ("1608508805_YPL.xml", FEED.encode("utf-8").replace("Газпром".encode(), b"\xff\xfe"))]
    b = _batch(spark, files)
    reasons = {r.file_name: r.reason for r in b.quarantined.collect()}
    assert reasons == {"1608508800_LNT.xml": "malformed_xml", "1608508803_QQX.xml": "unknown_source",
                       "1608508804_EHO.xml": "bad_charset", "1608508805_YPL.xml": "bad_charset"}
    staged = [(r.news_uid, r.entity_nm) for r in b.stage_mentions().collect()]
    assert staged == [("w1", "Газпром")]
    counts = {r.file_name: (r.items, r.rejected, r.staged_rows) for r in b.ingest_counts().collect()}
    assert counts == {"1608508801_RIA.xml": (1, 0, 1), "1608508802_RBK.xml": (0, 0, 0)}


def test_pub_date_forms(spark):
    from pyspark.sql import functions as F

    from newsmeter.functions.pubdates import parse_pub_date
    cases = {"Mon, 21 Dec 2020 01:30:00 +0300": dt.datetime(2020, 12, 20, 22, 30),
             "21 Dec 20 09:00 MSK": dt.datetime(2020, 12, 21, 6, 0),
             "2026-09-01T10:00:00.5+03:00": dt.datetime(2026, 9, 1, 7, 0, 0, 500000),
             " Tue, 1 Sep 2026 07:05 UT ": dt.datetime(2026, 9, 1, 7, 5),
             "30 Feb 2026 10:00:00 GMT": None, "junk": None, "2026-09-01 10:00:00Z": None}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.t for r in df.select("p", parse_pub_date(F.col("p")).alias("t")).collect()}
    assert got == cases
