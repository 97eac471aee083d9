"""Every text that an article has had, as the polls of its feeds saw it.

A version is a longest run of successive sightings with the same text.  Runs are
found within each day first and then joined over days, so that an article that
stays in its feed for years is never sorted as a whole.  Texts are compared by
their SHA-256, and stay where they are while runs are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARTICLE = ["news_src", "guid"]
#: Order of an article's sightings, whenever their files landed.
PLACE = ["poll_time", "file_name", "item_pos"]


def sightings(items: DataFrame) -> DataFrame:
    """One row per valid item with a guid, in a file with a poll time: article, place, poll day, digest and text."""
    return (items.where(F.col("news_uid").isNotNull() & F.col("poll_time").isNotNull())
            .select(F.col("news_src"), F.col("news_uid").alias("guid"), *PLACE, F.unix_date(F.to_date("poll_time")).alias("poll_day"),
                    F.sha2("description", 256).alias("digest"), "description"))


def _text_runs(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive ``parts`` (place, digest, sightings) with equal digests; ``run`` numbers the results from 1."""
    line = Window.partitionBy(*keys).orderBy("place")
    begins = ~F.lag("digest").over(line).eqNullSafe(F.col("digest"))
    return (parts.withColumn("_begins", begins.cast("int")).withColumn("run", F.sum("_begins").over(line).cast("int"))
            .groupBy(*keys, "run").agg(F.min("place").alias("place"), F.min("digest").alias("digest"), F.sum("sightings").alias("sightings")))


def text_versions(seen: DataFrame) -> DataFrame:
    """Versions of every article in ``seen``: number, digest of the text, validity and number of sightings.

    A row that repeats a sighting counts once.  The last version has no ``valid_to``.
    """
    once = seen.dropDuplicates([*ARTICLE, *PLACE]).select(*ARTICLE, "poll_day", "digest", F.struct(*PLACE).alias("place"),
                                                          F.lit(1).cast("bigint").alias("sightings"))
    runs = _text_runs(_text_runs(once, [*ARTICLE, "poll_day"]), ARTICLE)
    valid_from = F.col("place.poll_time")
    return runs.select(*ARTICLE, F.col("run").alias("version_no"), "digest", valid_from.alias("valid_from"),
                       F.lead(valid_from).over(Window.partitionBy(*ARTICLE).orderBy("run")).alias("valid_to"), "sightings")
