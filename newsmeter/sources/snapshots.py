"""Feed snapshots: file metadata, decoding, quarantine and RSS items.

A snapshot is one fetched feed body stored as ``<epoch seconds>_<code>.xml``.
Everything here is column expressions over a DataFrame of snapshots
``(file_name, body, ...)``, so the same code serves a Parquet table, a
``binaryFile`` folder scan and a file stream.

Bodies are decoded by the charset their XML declaration names, on the JVM
(``decode`` with a per-row charset).  A charset the JVM does not know, or
bytes that do not survive a decode/encode round trip, quarantine the file;
so does a body that is not well-formed XML.  Items are read with an explicit
schema that keeps each field as an array, so the first occurrence wins, and
with surrounding white space kept.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmeter.functions.names import MAX_UID_LENGTH
from newsmeter.functions.pubdates import parse_pub_date

DEFAULT_CHARSET = "utf-8"

_ITEM = T.StructType([T.StructField(n, T.ArrayType(T.StringType()), True)
                      for n in ("guid", "pubDate", "description")])
_ITEMS = T.ArrayType(_ITEM)
RSS_SCHEMA = T.StructType([
    T.StructField("channel", T.ArrayType(T.StructType([T.StructField("item", T.ArrayType(_ITEM), True)])), True),
    T.StructField("_corrupt_record", T.StringType(), True),
])
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record"}

_DECLARED = r"^(?:\xEF\xBB\xBF|\xFF\xFE|\xFE\xFF)?\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']"
_MISC = r"\s*(?:(?:<!--.*?-->|<\?.*?\?>)\s*)*"
_PROLOG = rf"(?s)^{_MISC}(?:<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)?{_MISC}"
_ROOT = rf"{_PROLOG}<([A-Za-z_][\w.:-]*)"
_EMPTY_ROOT = rf"{_PROLOG}<[^<>]*/>{_MISC}$"
# The last tag, if only comments and instructions follow it.
_LAST_END = rf"(?s)</([A-Za-z_][\w.:-]*)\s*>{_MISC}$"


def source_code(file_name: Column) -> Column:
    """The 3 characters before the last 4 of the file name (Python ``[-7:-4]``)."""
    n = F.length(file_name)
    start = F.greatest(n - 7, F.lit(0))
    stop = F.greatest(n - 4, F.lit(0))
    return F.substring(file_name, start + 1, F.greatest(stop - start, F.lit(0)))


def poll_time(file_name: Column) -> Column:
    """Leading digits of the name before its first '_' read as Unix seconds."""
    return _seconds(F.regexp_extract(F.substring_index(file_name, "_", 1), r"^([0-9]+)", 1))


def _seconds(digits: Column) -> Column:
    # The largest instant a timestamp can hold; later ones have no value.
    seconds = digits.try_cast("bigint")
    return F.when(seconds <= (1 << 63) // 1_000_000, F.timestamp_seconds(seconds))


def declared_charset(body: Column) -> Column:
    """Charset named by the XML declaration, lower-cased; utf-8 if none."""
    head = F.substring_index(F.decode(body, "ISO-8859-1"), ">", 1)
    name = F.regexp_extract(F.concat(F.translate(head, "\0", ""), F.lit(">")), _DECLARED, 1)
    return F.when(name == "", F.lit(DEFAULT_CHARSET)).otherwise(F.lower(name))


@cache
def jvm_charsets(spark: SparkSession) -> str:
    """Every charset name and alias that the JVM knows, lower-cased and separated by commas."""
    known = spark.sparkContext._jvm.java.nio.charset.Charset.availableCharsets().values()
    # A set is read as text, "[a, b]": every call to the JVM takes its time.
    names = [name for charset in known for name in [charset.name(), *charset.aliases().toString()[1:-1].split(", ")]]
    return ",".join(sorted({name.lower() for name in names if name}))


def byte_order(body: Column, charset: Column) -> Column:
    """The charset to decode with: UTF-16 by the order its first two bytes show, big-endian without them."""
    little = F.substring(body, 1, 2) == F.lit(b"\xff\xfe")
    return (F.when(charset.isin("utf-16", "utf16", "utf_16") & little, F.lit("utf-16le"))
            .when(charset.isin("utf-16", "utf16", "utf_16"), F.lit("utf-16be")).otherwise(charset))


def snapshot_files(snapshots: DataFrame, news_sources: DataFrame) -> DataFrame:
    """One row per snapshot with its code, poll time, charset and size."""
    codes = news_sources.select(F.col("news_src_id").alias("_code")).distinct()
    files = snapshots.select(
        "file_name", source_code(F.col("file_name")).alias("news_src"),
        poll_time(F.col("file_name")).alias("poll_time"),
        declared_charset(F.col("body")).alias("charset"),
        F.octet_length("body").cast("bigint").alias("n_bytes"))
    return (files.join(codes, files.news_src == codes._code, "left")
            .select("file_name", "news_src", "poll_time", F.col("_code").isNotNull().alias("known_source"),
                    "charset", "n_bytes"))


def parsed_snapshots(snapshots: DataFrame, news_sources: DataFrame) -> DataFrame:
    """Snapshots with their decoded text, parsed items and quarantine reason.

    Columns: file_name, news_src, poll_time, known_source, charset, reason
    (NULL for a usable file) and items (array of item structs, NULL when the
    root is not ``rss``).
    """
    codes = news_sources.select(F.col("news_src_id").alias("_code")).distinct()
    base = snapshots.select(
        "file_name", "body", source_code(F.col("file_name")).alias("news_src"),
        poll_time(F.col("file_name")).alias("poll_time"),
        declared_charset(F.col("body")).alias("charset"))
    base = (base.join(codes, base.news_src == codes._code, "left")
            .withColumn("known_source", F.col("_code").isNotNull()).drop("_code"))
    supported = F.array_contains(F.split(F.lit(jvm_charsets(snapshots.sparkSession)), ","), F.col("charset"))
    base = base.withColumn("_codec", byte_order(F.col("body"), F.col("charset")))
    text = F.when(F.col("known_source") & supported, F.call_function("decode", F.col("body"), F.col("_codec")))
    clean = F.call_function("encode", F.col("_text"), F.col("_codec")) == F.col("body")
    decoded = (base.withColumn("_text", text).withColumn("_clean", F.coalesce(clean, F.lit(False)))
               .withColumn("text", F.regexp_replace("_text", "^\uFEFF", "")))
    root = F.regexp_extract("text", _ROOT, 1)
    closed = (F.regexp_extract("text", _LAST_END, 1) == root) | F.col("text").rlike(_EMPTY_ROOT)
    parsed = decoded.withColumn("xml", F.when(F.col("_clean"), F.from_xml(F.col("text"), RSS_SCHEMA, XML_OPTIONS)))
    reason = (F.when(~F.col("known_source"), F.lit("unknown_source"))
              .when(~supported | ~F.col("_clean"), F.lit("bad_charset"))
              .when(F.col("xml._corrupt_record").isNotNull() | F.col("xml").isNull() | ~closed, F.lit("malformed_xml")))
    items = F.flatten(F.transform("xml.channel", lambda channel: F.coalesce(channel["item"], F.array().cast(_ITEMS))))
    return parsed.select("file_name", "news_src", "poll_time", "known_source", "charset",
                         reason.alias("reason"), F.when(root == "rss", items).alias("items"))


def quarantined_snapshots(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "reason")


def rss_items(parsed: DataFrame) -> DataFrame:
    """One row per channel item of a usable file, in document order."""
    usable = parsed.where(F.col("reason").isNull())
    items = usable.select("file_name", "news_src", "poll_time", F.posexplode("items").alias("_pos", "_it"))
    return items.select("file_name", (F.col("_pos") + 1).cast("int").alias("item_pos"), "news_src",
                        F.get("_it.guid", 0).alias("guid"), F.get("_it.pubDate", 0).alias("pub_date"),
                        F.get("_it.description", 0).alias("description"), "poll_time")


def with_checks(items: DataFrame) -> DataFrame:
    """Items with their parsed publication time and first rejection reason."""
    t = items.withColumn("pub_time", parse_pub_date(F.col("pub_date")))
    reason = (F.when(F.col("guid").isNull(), F.lit("no_guid"))
              .when(F.length("guid") > MAX_UID_LENGTH, F.lit("long_guid"))
              .when(F.col("description").isNull(), F.lit("no_description"))
              .when(~F.col("description").rlike(r"(?U)\S"), F.lit("empty_description"))
              .when(F.col("pub_date").isNull() | (F.col("pub_date") == ""), F.lit("no_pub_date"))
              .when(F.col("pub_time").isNull(), F.lit("bad_pub_date")))
    return t.withColumn("reject_reason", reason)


def item_pub_times(items: DataFrame) -> DataFrame:
    return (items.where(F.col("pub_date").isNotNull())
            .select("file_name", "item_pos", "pub_date", parse_pub_date(F.col("pub_date")).alias("pub_time")))


def rejected_items(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reject_reason").isNotNull())
            .select("file_name", "item_pos", "guid", F.col("reject_reason").alias("reason")))


def valid_items(checked: DataFrame) -> DataFrame:
    """Items staging keeps: uid is the guid as written, NULL when empty."""
    return (checked.where(F.col("reject_reason").isNull())
            .select("file_name", "item_pos", "news_src", "guid",
                    F.when(F.col("guid") != "", F.col("guid")).alias("news_uid"),
                    F.col("pub_time").alias("news_datetime"), "poll_time", "description"))
