"""The archive of article texts, stored in a warehouse and corrected when late files land.

``text_sightings`` lists, without texts and by day, where each text was seen.
``article_versions`` holds every version with its text, by the day it began.  New
files change only the articles they show: the versions of those are formed again from
their sightings, and the days concerned are written anew.

Files are listed in ``archived_files`` last.  A stopped run is repeated from the
files it had not listed, and what it wrote already counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmeter.operators import core, versions
from newsmeter.operators.staging import SnapshotBatch
from newsmeter.operators.versions import ARTICLE
from newsmeter.plans.warehouse import Warehouse
from newsmeter.sources.tables import table_path

VERSION_COLUMNS = [*ARTICLE, "version_no", "description", "valid_from", "valid_to", "sightings"]


def archive_articles(wh: Warehouse, snapshots: DataFrame) -> None:
    """Bring the stored versions up to date with the snapshot files not archived before, however late they are."""
    archived = wh.ledger("archived_files").select("file_name")
    pending = snapshots.join(archived, "file_name", "left_anti").repartition("file_name")
    found = versions.sightings(SnapshotBatch(pending, wh.lookup("news_sources")).valid)
    new = wh._stable(found.drop("description"))
    wh.append("text_sightings", new, "poll_day", stable=True)
    if not new.isEmpty():
        _replace_versions(wh, new, found, archived)
    wh.append("archived_files", pending.select("file_name").distinct())


def _replace_versions(wh: Warehouse, new: DataFrame, found: DataFrame, archived: DataFrame) -> None:
    """Form the versions of all articles in ``new`` again; ``found`` has the same sightings with their texts."""
    articles = new.select(*ARTICLE).distinct()
    if core.is_few(new):   # stored tables stay where they are
        articles = F.broadcast(articles)
    stored = wh.ledger("article_versions").where(F.col("guid").isNotNull())
    old = wh._stable(stored.join(articles, ARTICLE, "left_semi"))
    # No sighting of these articles is older than their first version or the new files.
    first_day = min(day for rows, column in ((new, "poll_day"), (old, "from_day"))
                    if (day := rows.agg(F.min(column)).first()[0]) is not None)
    earlier = (wh.ledger("text_sightings").where(F.col("poll_day") >= first_day)
               .join(articles, ARTICLE, "left_semi").join(archived, "file_name", "left_semi"))
    text = [*ARTICLE, "digest"]
    texts = (found.select(*text, "description").unionByName(old.select(*text, "description"))
             .groupBy(*text).agg(F.any_value("description").alias("description")))
    now = wh._stable(versions.text_versions(earlier.unionByName(new)).join(texts, text)
                     .select(*VERSION_COLUMNS, "digest", F.unix_date(F.to_date("valid_from")).alias("from_day")))
    # One row per day, as many as the archive has days at most.
    days = [r[0] for r in old.select("from_day").union(now.select("from_day")).distinct().collect()]
    others = stored.where(F.col("from_day").isin(days)).join(articles, ARTICLE, "left_anti")
    # A row without an article makes a day be written that lost all its versions.
    markers = wh.spark.createDataFrame([(day,) for day in days], "from_day int")
    rows = wh._stable(now.unionByName(others).unionByName(markers, allowMissingColumns=True))
    (rows.hint("rebalance", "from_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("from_day").parquet(table_path(wh.root, "article_versions")))


def article_versions(wh: Warehouse) -> DataFrame:
    """The stored versions: article, number, text, validity and number of sightings."""
    return wh.ledger("article_versions").where(F.col("guid").isNotNull()).select(*VERSION_COLUMNS)
