"""Feed registry: fetching feeds into snapshots, and poll schedules.

Fetching runs on the executors with ``mapInPandas``: each task downloads the
feeds of its partition with a timeout and records failures as rows instead
of failing the job.  Bodies are kept as raw bytes, so the charset their XML
declares still applies when they are parsed.  The result should be written
before it is used: a lazy plan would fetch again on every action.

Poll schedules are 5-field cron lines evaluated in UTC.  The number of fire
times on a date is (minutes) x (hours) when the date matches the day fields,
so a schedule is expanded into value sets once per feed and joined to a
calendar of dates; nothing is expanded per minute.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmeter.session import checkpoint_root
from newsmeter.sources.landing import with_file_names

FETCH_SCHEMA = "feed_url string, news_src string, fetched_at timestamp, body binary, error string"


def _fetch_partition(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for url, src in zip(pdf["feed_url"], pdf["news_src"]):
                now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
                body, error = None, None
                try:
                    with urllib.request.urlopen(str(url).strip(), timeout=timeout) as resp:
                        status = getattr(resp, "status", 200)
                        data = resp.read()
                    if status and int(status) >= 400:
                        error = f"http status {status}"
                    else:
                        body = data
                except Exception as exc:
                    # a failed feed becomes a row with its error, not a failed job
                    error = f"{type(exc).__name__}: {exc}"
                rows.append((url, src, now, body, error))
            yield pd.DataFrame(rows, columns=["feed_url", "news_src", "fetched_at", "body", "error"])
    return fetch


def fetch_snapshots(rss_feeds: DataFrame, timeout: float = 30.0) -> DataFrame:
    """Download every registered feed once; one row per feed with its body or error."""
    feeds = rss_feeds.select("feed_url", "news_src").where(F.col("feed_url").isNotNull())
    fetched = feeds.repartition("feed_url").mapInPandas(_fetch_partition(timeout), FETCH_SCHEMA)
    # The names depend on all responses of a source, so they are given to one download.
    checkpoint_root(rss_feeds.sparkSession)
    return with_file_names(fetched.checkpoint(), order="feed_url").select(
        "feed_url", "news_src", "fetched_at", "file_name", "body", "error")


# ---------------------------------------------------------------- cron schedules

_FIELD = r"^(\*|\d+(-\d+)?)(/\d+)?(,(\*|\d+(-\d+)?)(/\d+)?)*$"
_BOUNDS = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 6)]


def _field_values(field: Column, lo: int, hi: int) -> Column:
    """Allowed values of one cron field as an array; NULL when out of range.

    Each comma item is '*', 'a' or 'a-b', optionally with '/step'.
    """
    def item(x):
        base = F.split(x, "/").getItem(0)
        step = F.coalesce(F.try_element_at(F.split(x, "/"), F.lit(2)).cast("int"), F.lit(1))
        is_star = base == "*"
        has_range = base.contains("-")
        a = F.when(is_star, F.lit(lo)).otherwise(F.split(base, "-").getItem(0).cast("int"))
        b = (F.when(is_star, F.lit(hi))
             .when(has_range, F.split(base, "-").getItem(1).cast("int"))
             .when(x.contains("/"), F.lit(hi))
             .otherwise(a))
        ok = (a >= lo) & (b <= hi) & (a <= b) & (step >= 1)
        return F.when(ok, F.sequence(a, b, step))

    items = F.transform(F.split(field, ","), item)
    return F.when(F.forall(items, lambda s: s.isNotNull()), F.array_distinct(F.flatten(items)))


def parsed_schedules(rss_feeds: DataFrame) -> DataFrame:
    """One row per feed with value sets of its cron fields, or NULL sets when
    the schedule is missing or cannot be read."""
    parts = F.split(F.trim(F.col("poll_cron")), r"\s+")
    ok = (F.size(parts) == 5) & F.forall(parts, lambda p: p.rlike(_FIELD))
    cols = []
    for i, (name, (lo, hi)) in enumerate(zip(["mins", "hours", "doms", "months", "dows"], _BOUNDS)):
        cols.append(F.when(ok, _field_values(parts.getItem(i), lo, hi)).alias(name))
    star = [F.when(ok, (parts.getItem(i) == "*")).alias(n) for i, n in ((2, "dom_any"), (4, "dow_any"))]
    out = rss_feeds.select("news_src", "feed_url", *cols, *star)
    valid = (F.col("mins").isNotNull() & F.col("hours").isNotNull() & F.col("doms").isNotNull()
             & F.col("months").isNotNull() & F.col("dows").isNotNull())
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def fires_on(day: Column) -> Column:
    """Fire times of a parsed schedule on calendar date ``day`` (UTC)."""
    dow = F.dayofweek(day) - 1                                     # 0 = Sunday
    in_dom = F.array_contains("doms", F.dayofmonth(day))
    in_dow = F.array_contains("dows", dow)
    day_ok = (F.when(~F.col("dom_any") & ~F.col("dow_any"), in_dom | in_dow)
              .when(~F.col("dom_any"), in_dom)
              .when(~F.col("dow_any"), in_dow)
              .otherwise(F.lit(True)))
    ok = F.col("valid") & F.array_contains("months", F.month(day)) & day_ok
    return F.when(ok, F.size("mins") * F.size("hours")).otherwise(F.lit(0))


def missed_polls(rss_feeds: DataFrame, snapshot_files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Expected polls per source and date against snapshot files landed."""
    sched = parsed_schedules(rss_feeds)
    # Each feed row is expanded to the dates of the range by a generator.
    expected = (sched.withColumn("poll_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
                .groupBy("news_src", "poll_date").agg(F.sum(fires_on(F.col("poll_date"))).alias("expected")))
    landed = (snapshot_files.where(F.col("poll_time").isNotNull())
              .select("news_src", F.to_date("poll_time").alias("poll_date"))
              .where(F.col("poll_date").between(F.lit(start), F.lit(end)))
              .groupBy("news_src", "poll_date").agg(F.count(F.lit(1)).alias("landed")))
    out = expected.join(landed, ["news_src", "poll_date"], "left")
    exp = F.col("expected").cast("bigint")
    got = F.coalesce("landed", F.lit(0)).cast("bigint")
    return out.select("news_src", "poll_date", exp.alias("expected"), got.alias("landed"),
                      F.greatest(exp - got, F.lit(0)).cast("bigint").alias("missing"))
