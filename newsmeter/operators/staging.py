"""From snapshot files to staged mention rows, with the ingest reports.

:class:`SnapshotBatch` derives, once, every intermediate DataFrame of one set
of snapshot files: parsed files, items, checked items, texts, tokens, spans
and entities.  The staged rows, quarantine lists and per-file reports are
views of those, so a job that writes several of them plans each step once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmeter.operators import extract
from newsmeter.session import checkpoint_root, configure_news
from newsmeter.sources import snapshots as snap

STAGED_COLUMNS = ["news_datetime", "news_src", "news_uid", "entity_nm", "entity_type"]


class SnapshotBatch:
    """Derived tables of one set of snapshot files.

    ``extractor`` maps the kept items ``(file_name, item_pos, text)`` to
    ``(file_name, item_pos, entity_nm, entity_type, mentions)``; the default
    is the dictionary matcher over ``name_forms``.  Rows with a further column
    ``error`` that is not null stand for items that the extractor failed on.
    """

    def __init__(self, snapshots: DataFrame, news_sources: DataFrame, name_forms: DataFrame | None = None,
                 extractor=None):
        configure_news(snapshots.sparkSession)   # charset decoding needs the job settings
        self.snapshots = snapshots
        self.news_sources = news_sources
        self.name_forms = name_forms
        self.extractor = extractor

    @cached_property
    def files(self) -> DataFrame:
        return snap.snapshot_files(self.snapshots, self.news_sources)

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed files, checkpointed so that everything derived from them reads one parse."""
        checkpoint_root(self.snapshots.sparkSession)
        return snap.parsed_snapshots(self.snapshots, self.news_sources).checkpoint()

    @cached_property
    def quarantined(self) -> DataFrame:
        return snap.quarantined_snapshots(self.parsed)

    @cached_property
    def items(self) -> DataFrame:
        return snap.rss_items(self.parsed)

    @cached_property
    def checked(self) -> DataFrame:
        return snap.with_checks(self.items)

    @cached_property
    def rejected(self) -> DataFrame:
        return snap.rejected_items(self.checked)

    @cached_property
    def valid(self) -> DataFrame:
        return snap.valid_items(self.checked)

    @cached_property
    def texts(self) -> DataFrame:
        return extract.item_texts(self.valid)

    @cached_property
    def tokens(self) -> DataFrame:
        return extract._tokens(self.texts)

    def text_tokens(self) -> DataFrame:
        return self.tokens.drop("next_token")

    @cached_property
    def spans(self) -> DataFrame:
        return extract.entity_spans(self.texts, self.tokens, self.name_forms)

    @cached_property
    def normalized(self) -> DataFrame:
        return extract.normalized_entities(self.spans, self.name_forms)

    @cached_property
    def extracted(self) -> DataFrame:
        """What the caller's extractor returns, checkpointed so that it runs once for names and errors."""
        rows = self.extractor(self.texts)
        return rows.checkpoint() if "error" in rows.columns else rows.withColumn("error", F.lit(None).cast("string"))

    @cached_property
    def entities(self) -> DataFrame:
        if self.extractor is not None:
            return self.extracted.where(F.col("error").isNull()).drop("error")
        return extract.item_entities(self.normalized)

    @cached_property
    def failed(self) -> DataFrame:
        """Valid items that the extractor failed on, in the columns of ``rejected``."""
        if self.extractor is None:
            return self.rejected.limit(0)
        errors = self.extracted.where(F.col("error").isNotNull()).select("file_name", "item_pos", "error")
        return (self.valid.join(errors, ["file_name", "item_pos"])
                .select("file_name", "item_pos", "guid", F.concat(F.lit("extractor: "), "error").alias("reason")))

    @cached_property
    def staged(self) -> DataFrame:
        """One row per kept item occurrence and distinct typed name."""
        return (self.valid.join(self.entities, ["file_name", "item_pos"])
                .select("news_datetime", "news_src", "news_uid", "entity_nm", "entity_type", "file_name"))

    def stage_mentions(self) -> DataFrame:
        return self.staged.select(*STAGED_COLUMNS)

    def usable_files(self) -> DataFrame:
        return self.parsed.where(F.col("reason").isNull()).select("file_name", "news_src", "poll_time")

    def ingest_counts(self) -> DataFrame:
        """Items read, rejected and staged rows per usable file."""
        items = self.items.groupBy("file_name").agg(F.count(F.lit(1)).alias("items"))
        rejected = self.rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
        staged = self.staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("staged_rows"))
        out = (self.usable_files().join(items, "file_name", "left").join(rejected, "file_name", "left")
               .join(staged, "file_name", "left"))
        return out.select("file_name", "news_src",
                          *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("items", "rejected", "staged_rows")])

    def new_items(self) -> DataFrame:
        """Per usable file: items with a guid, and how many are new to the source.

        The first occurrence of each (source, guid) is the minimum of
        (poll time, file name, position), found by one aggregation.
        """
        with_guid = self.items.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
        first = (with_guid.groupBy("news_src", "guid")
                 .agg(F.min(F.struct("poll_time", "file_name", "item_pos")).alias("f"))
                 .groupBy(F.col("f.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("new_items")))
        items = with_guid.groupBy("file_name").agg(F.count(F.lit(1)).alias("items"))
        out = self.usable_files().join(items, "file_name", "left").join(first, "file_name", "left")
        items_c = F.coalesce("items", F.lit(0)).cast("bigint")
        new_c = F.coalesce("new_items", F.lit(0)).cast("bigint")
        return out.select("file_name", "news_src", items_c.alias("items"), new_c.alias("new_items"),
                          (items_c - new_c).alias("repeated"))

    def feed_health(self) -> DataFrame:
        """Daily ingest health per source code over all files with a poll time."""
        files = self.parsed.where(F.col("poll_time").isNotNull()).select(
            "file_name", "news_src", F.to_date("poll_time").alias("poll_date"),
            F.col("reason").isNotNull().alias("q"))
        per_file_items = self.checked.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
        guids = (self.items.where(F.col("guid").isNotNull() & (F.col("guid") != ""))
                 .join(files.select("file_name", "news_src", "poll_date"), ["file_name", "news_src"])
                 .groupBy("news_src", "poll_date").agg(F.countDistinct("guid").alias("distinct_guids")))
        day = (files.join(per_file_items, "file_name", "left")
               .groupBy("news_src", "poll_date")
               .agg(F.count(F.lit(1)).alias("files"), F.count_if("q").alias("quarantined"),
                    F.sum(F.coalesce("items", F.lit(0))).alias("items"),
                    F.sum(F.coalesce("rejected", F.lit(0))).alias("rejected")))
        return (day.join(guids, ["news_src", "poll_date"], "left")
                .select("news_src", "poll_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                   for c in ("files", "quarantined", "items", "rejected",
                                                             "distinct_guids")]))

    def late_items(self, lookback_days: int = 2) -> DataFrame:
        """Kept items published before their poll date minus ``lookback_days``."""
        v = self.valid.where(F.col("poll_time").isNotNull())
        lag = F.datediff(F.to_date("poll_time"), F.to_date("news_datetime"))
        return (v.where(lag > lookback_days)
                .select("file_name", "item_pos", "guid", F.col("news_datetime").alias("pub_time"),
                        "poll_time", lag.cast("int").alias("lag_days")))
