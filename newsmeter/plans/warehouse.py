"""Stored tables and the jobs that change them.

A :class:`Warehouse` is a folder of Parquet tables, optionally on top of a
read-only *seed* folder holding tables loaded earlier (for example an export
of the existing core).  Every change is an append or a partition overwrite;
nothing is deleted:

* ``news``, ``entity`` and ``news_x_entity`` are insert-only: reading gives
  seed rows plus appended rows, and a load appends only rows not yet there.
  Links that a later extraction no longer finds are listed in ``withdrawn_links``
  with the load time of the row that is withdrawn; reading leaves those rows out.
  Articles that turned out to be duplicates are listed in ``merged_articles``.
  Articles and links are partitioned by the article's date, so that a recount of
  a few days reads little else.
* ``stg_news`` is appended in batches, each under its own ``batch_id``
  partition.  Clearing staging records the loaded batch ids in
  ``staging_consumed``; reading staging skips them.
* the marts are partitioned by date.  Replacing a date range overwrites the
  partitions of every date in the range (dynamic partition overwrite), and
  each date also gets one marker row with NULL keys, so a date whose rows
  all disappear is overwritten too instead of keeping stale rows.  Readers
  drop the marker rows.
* snapshot files already staged are listed in ``consumed_snapshots`` and
  are skipped by later runs; quarantined files, with their bytes, go to
  ``quarantined_snapshots``, rejected items to ``rejected_items``.

Every step can be repeated after a crash: a load writes down what it will add
before it appends anything, the next run appends what a stopped load left out,
and overwrites replace whole partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmeter.operators import core, marts, relations
from newsmeter.operators.staging import STAGED_COLUMNS, SnapshotBatch
from newsmeter.plans import windowed
from newsmeter.plans.windowed import window_index
from newsmeter.session import checkpoint_root, configure_news, work_folder
from newsmeter.sources.tables import SCHEMAS, _exists, read_table, table_path

LOOKBACK_DAYS = 2          # the scheduled refresh recounts [today-2, today]
CORE = ("news", "entity", "news_x_entity")
LEDGERS = {
    "planned_loads": "load_id string",
    "finished_loads": "load_id string",
    "counted_loads": "load_id string, rules string, counted_at timestamp",
    "staging_consumed": "batch_id string, consumed_at timestamp",
    "consumed_snapshots": "file_name string, batch_id string, consumed_at timestamp, win bigint, late boolean",
    "landed_snapshots": "file_name string, body binary, modified_at timestamp, batch_id string",
    "handled_landings": "batch_id string",
    "quarantined_snapshots": "file_name string, reason string, body binary, batch_id string",
    "rejected_items": "file_name string, item_pos int, guid string, reason string, batch_id string",
    "article_sightings": ("news_uid string, epoch bigint, file_name string, item_pos int, news_src string, "
                          "news_datetime timestamp, batch_id string"),
    "quarantined_staging": ("news_datetime timestamp, news_src string, news_uid string, entity_nm string, "
                            "entity_type string, load_date timestamp_ntz, batch_id string"),
    "withdrawn_links": "news_id bigint, entity_id bigint, load_time timestamp_ntz, news_date date",
    "merged_articles": "news_id bigint, kept_id bigint, news_date date, kept_date date",
    "late_links": "news_id bigint, entity_id bigint, news_date date, win bigint",
    "first_sightings": "entity_id bigint, news_date date, load_time timestamp_ntz, news_src_id string, basis string",
    "sighted_loads": "load_id string, basis string, sighted_at timestamp",
    "corrected_links": "news_id bigint, entity_name string, entity_type_id string, change string, load_id string",
    "archived_files": "file_name string",
    "text_sightings": "news_src string, guid string, poll_time timestamp, file_name string, item_pos int, digest string, poll_day int",
    "article_versions": ("news_src string, guid string, version_no int, description string, valid_from timestamp, valid_to timestamp, "
                         "sightings bigint, digest string, from_day int"),
}
# What a load appends, in order, and the columns by which a row is known again.
LOADED = {"quarantined_staging": ["batch_id"], "entity": ["entity_id"], "news": ["news_id"],
          "news_x_entity": ["news_id", "entity_id", "load_time"], "withdrawn_links": ["news_id", "entity_id", "load_time"],
          "merged_articles": ["news_id"],
          "late_links": ["news_id", "entity_id", "win"], "corrected_links": ["load_id", "news_id", "entity_name", "entity_type_id"], "staging_consumed": ["batch_id"]}
# Articles and links lie in partitions of this column.
DATED = {"news": "news_date", "news_x_entity": "news_date"}
STAGING_SCHEMA = T.StructType(list(SCHEMAS["stg_news"].fields) + [
    T.StructField("win", T.LongType(), True), T.StructField("late", T.BooleanType(), True),
    T.StructField("batch_id", T.StringType(), True)])
SEED_BATCH = "seed"


class Warehouse:
    """The stored tables of one deployment, in ``root`` over optional ``seed``.

    ``run_time`` (UTC, without a zone) stands for the clock where it is given.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, run_time: dt.datetime | None = None):
        self.spark = configure_news(spark)
        self.root = root.rstrip("/")
        self.seed = seed
        self.run_time = run_time

    def now(self) -> dt.datetime:
        return self.run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    # ------------------------------------------------------------ reading
    def _own(self, name: str) -> DataFrame | None:
        path = table_path(self.root, name)
        if not _exists(self.spark, path):
            return None
        if name == "stg_news":
            schema = STAGING_SCHEMA
        elif name in LEDGERS:
            schema = LEDGERS[name]
        elif name == "news_x_entity":
            schema = T.StructType([*SCHEMAS[name].fields, T.StructField("news_date", T.DateType(), True)])
        else:
            schema = SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(path)

    def lookup(self, name: str) -> DataFrame:
        """A rule or lookup table: the warehouse's own copy, else the seed's."""
        own = self._own(name)
        if own is not None:
            return own.select(*SCHEMAS[name].fieldNames())
        return read_table(self.spark, self.seed, name) if self.seed else self.spark.createDataFrame([], SCHEMAS[name])

    def core(self, name: str) -> DataFrame:
        """An insert-only core table: seed rows plus appended rows."""
        return self._core(name, F.lit(True))

    def links_of_dates(self, start: dt.date, end: dt.date) -> DataFrame:
        """Links of the articles dated in [start, end], and all seed links, which carry no date."""
        return self._core("news_x_entity", F.col("news_date").between(F.lit(start), F.lit(end)))

    def _core(self, name: str, appended: Column) -> DataFrame:
        cols = SCHEMAS[name].fieldNames()
        parts = []
        if self.seed:
            parts.append(read_table(self.spark, self.seed, name))
        own = self._own(name)
        if own is not None:
            parts.append(own.where(appended).select(*cols))
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        merged = self._own("merged_articles") if name == "news" else None
        if merged is not None:
            out = out.join(merged.select("news_id"), "news_id", "left_anti")
        withdrawn = self._own("withdrawn_links") if name == "news_x_entity" else None
        if withdrawn is not None:
            gone = withdrawn.select(*[F.col(c).alias(f"_{c}") for c in cols])
            out = out.join(gone, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]), "left_anti")
        return out

    def ledger(self, name: str) -> DataFrame:
        own = self._own(name)
        return own if own is not None else self.spark.createDataFrame([], LEDGERS[name])

    def staging(self) -> DataFrame:
        """Staged rows of batches not yet loaded, with their batch id."""
        parts = []
        if self.seed:
            parts.append(read_table(self.spark, self.seed, "stg_news")
                         .select("*", F.lit(None).cast("bigint").alias("win"), F.lit(False).alias("late"), F.lit(SEED_BATCH).alias("batch_id")))
        own = self._own("stg_news")
        if own is not None:
            parts.append(own.select(*STAGING_SCHEMA.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        # Few batches are pending at a time; naming them prunes the partitions of all others.
        pending = rows.select("batch_id").distinct().join(self.ledger("staging_consumed"), "batch_id", "left_anti")
        return rows.where(F.col("batch_id").isin([r[0] for r in pending.collect()]))

    def mart(self, name: str) -> DataFrame:
        own = self._own(name)
        cols = SCHEMAS[name].fieldNames()
        if own is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return own.where(F.col("entity_id").isNotNull()).select(*cols)

    # ------------------------------------------------------------ writing
    def _stable(self, df: DataFrame) -> DataFrame:
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None, stable: bool = False) -> None:
        """Append rows.  Unless ``stable`` (already materialised), the rows are
        checkpointed first, so the write does not re-run a plan that reads
        the table being appended to."""
        rows = df if stable else self._stable(df)
        if partition_by:
            rows = rows.hint("rebalance", partition_by)
        w = rows.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(table_path(self.root, name))

    def replace_batch(self, name: str, batch_id: str, df: DataFrame) -> int:
        """Write the rows of one batch under ``batch_id``, replacing what an
        earlier attempt of the same batch wrote."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path(self.root, name)))

    def replace_dates(self, name: str, date_col: str, start: dt.date, end: dt.date, rows: DataFrame) -> None:
        """Replace the mart rows of every date in [start, end] with ``rows``.

        A reversed range changes nothing.  Each date of the range gets a
        marker row with NULL keys, so dates left without rows are
        overwritten as well.
        """
        if start > end:
            return
        schema = SCHEMAS[name]
        cols = schema.fieldNames()
        stamped = rows.withColumn("load_time", F.lit(self.now()).cast("timestamp_ntz"))
        markers = self.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(date_col))
        for c in cols:
            if c != date_col:
                markers = markers.withColumn(c, F.lit(None).cast(schema[c].dataType))
        out = stamped.select(*cols).unionByName(markers.select(*cols))
        sort_cols = [date_col] + (["monthly_rank"] if "monthly_rank" in cols else [])
        # Adaptive execution splits a date with many rows over several tasks.
        (out.hint("rebalance", date_col).sortWithinPartitions(*sort_cols)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(date_col).parquet(table_path(self.root, name)))


# ---------------------------------------------------------------- jobs

def stage_snapshots(wh: Warehouse, snapshots: DataFrame, batch_id: str, extractor=None,
                    windows: str | None = None) -> None:
    """Stage the snapshot files not consumed before; record quarantine and rejects.

    Staged rows go to ``stg_news`` under ``batch_id`` (overwriting that batch,
    so a repeated batch stages once); the usable files are then listed as
    consumed so that the next run skips them.  Each row can carry a processing
    window: with ``windows="polled"`` that of its file's poll time, with
    ``"landed"`` that of its file's modification time.  A file that landed in a later
    window than it was polled in is late.
    """
    done = wh.ledger("consumed_snapshots").select("file_name").distinct()
    pending = snapshots.join(done, "file_name", "left_anti").repartition("file_name")
    batch = SnapshotBatch(pending, wh.lookup("news_sources"), wh.lookup("name_forms"), extractor)
    now = F.lit(wh.now())
    tag = F.lit(batch_id).alias("batch_id")
    # Quarantined files keep their bytes here for inspection, wherever the
    # landed file itself goes.
    # A file that an earlier run quarantined for the same reason is there already.
    known = wh.ledger("quarantined_snapshots").where(F.col("batch_id") != batch_id).select("file_name", "reason")
    kept = (batch.quarantined.join(known, ["file_name", "reason"], "left_anti")
            .join(pending.select("file_name", "body"), "file_name"))
    wh.replace_batch("quarantined_snapshots", batch_id, wh._stable(kept.select("file_name", "reason", "body", tag)))
    wh.replace_batch("rejected_items", batch_id, batch.rejected.unionByName(batch.failed).select("*", tag))
    polled, files = window_index(F.unix_seconds("poll_time")), batch.usable_files()
    if windows == "landed":
        files = files.join(pending.select("file_name", "modified_at"), "file_name")
        files = files.withColumn("win", window_index(F.unix_seconds("modified_at"))).withColumn("late", F.coalesce(polled < F.col("win"), F.lit(False)))
    else:
        files = files.select("*", (polled if windows else F.lit(None).cast("bigint")).alias("win"), F.lit(False).alias("late"))
    # Each window is a batch of its own, so that it can wait until it is over.
    staged_tag = F.concat_ws("-", F.lit(batch_id), F.col("win").cast("string")).alias("batch_id")
    staged = (batch.staged.join(files.select("file_name", "win", "late"), "file_name")
              .select(*STAGED_COLUMNS, now.cast("timestamp_ntz").alias("load_date"), "win", "late", staged_tag))
    wh.replace_batch("stg_news", batch_id, staged)
    wh.replace_batch("consumed_snapshots", batch_id, files.select(
        "file_name", tag, now.cast("timestamp").alias("consumed_at"), "win", "late"))


def load_staging(wh: Warehouse, tz: str = "UTC", open_window: int | None = None) -> None:
    """Load every pending staged batch into the core, then clear staging.

    Batches of the processing window ``open_window`` keep waiting: more files may come.
    Windows in the future, which wrong file names give, don't wait.

    Rows without a processing window (the staged table loaded as one batch)
    join the first window.  What the load adds is written down before anything is
    appended.  A load that was stopped is finished from there, so that it does not
    take its own first rows for those of an earlier load.
    """
    finish_load(wh)
    pending = wh.staging()
    if open_window is not None:
        pending = pending.where(F.col("win").isNull() | (F.col("win") != open_window))
    stg = wh._stable(pending)
    if stg.isEmpty():
        return
    first = stg.agg(F.min("win")).first()[0]
    stg = stg.withColumn("win", F.coalesce("win", F.lit(first if first is not None else 0).cast("bigint")))
    syn, exc = wh.lookup("synonym_rules"), wh.lookup("exclusion_rules")
    types, sources = wh.lookup("entity_types"), wh.lookup("news_sources")
    stamp = F.lit(wh.now()).cast("timestamp_ntz").alias("load_time")
    news0, entity0, links0 = wh.core("news"), wh.core("entity"), wh.core("news_x_entity")
    few = core.is_few(stg)
    ents = wh._stable(windowed.new_entities(stg, entity0, types, exc, syn, few))
    arts = wh._stable(windowed.new_articles(stg, news0, sources, tz, few))
    links = wh._stable(windowed.new_links(stg, news0, entity0, links0, arts, ents, syn, exc, few))
    apply_load(wh, {
        "quarantined_staging": core.unknown_source_rows(stg, sources).drop("win", "late"),
        "entity": ents.select("entity_id", "entity_name", stamp, "entity_type_id"),
        "news": arts.select("news_id", "news_date", stamp, "news_src_id", "news_external_uid"),
        "news_x_entity": links.select("news_id", "entity_id", stamp, "news_date"),
        "late_links": links.where("late").select("news_id", "entity_id", "news_date", "win"),
        "staging_consumed": stg.select("batch_id").distinct().select("batch_id", F.lit(wh.now()).cast("timestamp").alias("consumed_at")),
    })


def apply_load(wh: Warehouse, planned: dict[str, DataFrame], load: str | None = None) -> None:
    """Write down the rows that a load adds to each table, then append them."""
    load = load or uuid.uuid4().hex
    for name, rows in planned.items():
        rows.write.parquet(f"{wh.root}/loads/{load}/{name}")
    wh.append("planned_loads", wh.spark.createDataFrame([(load,)], LEDGERS["planned_loads"]), stable=True)
    _append_load(wh, load)


def finish_load(wh: Warehouse) -> None:
    """Append what stopped loads have not appended yet."""
    for (load,) in wh.ledger("planned_loads").join(wh.ledger("finished_loads"), "load_id", "left_anti").collect():
        _append_load(wh, load, resumed=True)


def _append_load(wh: Warehouse, load: str, resumed: bool = False) -> None:
    """Append the rows of a load, links last and then the cleared batches; a resumed load may have appended some."""
    for name, keys in LOADED.items():
        folder = f"{wh.root}/loads/{load}/{name}"
        if not _exists(wh.spark, folder):
            continue
        rows, own = wh.spark.read.parquet(folder), wh._own(name) if resumed else None
        if own is None:
            wh.append(name, rows, DATED.get(name), stable=True)
        else:
            present = own.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            wh.append(name, rows.join(present, same, "left_anti"), DATED.get(name))
    wh.append("finished_loads", wh.spark.createDataFrame([(load,)], LEDGERS["finished_loads"]), stable=True)


def reextract_articles(wh: Warehouse, snapshots: DataFrame, extractor=None) -> DataFrame:
    """Extract archived snapshots again and correct the links of the stored articles that they hold.

    The links of such an article become those that a load would make from the names
    that today's dictionary finds, from all copies of the article; entities that are new
    are stored first.  Articles that no snapshot holds keep their links, and no article is
    added.  Returns one row per article and entity whose link was ``added`` or ``removed``;
    a second run finds nothing to change.
    """
    finish_load(wh)
    batch = SnapshotBatch(snapshots.repartition("file_name"), wh.lookup("news_sources"), wh.lookup("name_forms"), extractor)
    syn, exc = wh.lookup("synonym_rules"), wh.lookup("exclusion_rules")
    guids = batch.valid.where(F.col("news_uid").isNotNull()).select(F.col("news_uid").alias("news_external_uid")).distinct()
    held = wh._stable(wh.core("news").join(guids, "news_external_uid", "left_semi").select("news_id", "news_date", "news_external_uid"))
    stg = wh._stable(batch.staged.join(held.select(F.col("news_external_uid").alias("news_uid")).distinct(), "news_uid", "left_semi"))
    few = core.is_few(stg)
    entity0 = wh.core("entity").select("entity_id", "entity_name", "entity_type_id")
    ents = wh._stable(core.load_entities(stg, entity0, wh.lookup("entity_types"), exc, syn, few))
    entity = entity0.unionByName(ents)
    link = ["news_id", "entity_id"]
    wanted = wh._stable(core.candidate_links(stg, held, entity, syn, exc, few).select(*link).distinct())
    stored = wh._stable(wh.core("news_x_entity").join(held.select("news_id", "news_date"), "news_id"))
    added, withdrawn = wanted.join(stored, link, "left_anti"), stored.join(wanted, link, "left_anti")

    # Links are reported by name and type, which several entity rows may share.
    named = (added.select(*link, F.lit("added").alias("side")).unionByName(withdrawn.select(*link, F.lit("removed").alias("side")))
             .unionByName(wanted.join(stored, link, "left_semi").select(*link, F.lit("kept").alias("side"))).join(entity, "entity_id"))
    changes = (named.groupBy("news_id", "entity_name", "entity_type_id").agg(F.collect_set("side").alias("sides"))
               .where(F.size("sides") == 1).select("news_id", "entity_name", "entity_type_id", F.get("sides", 0).alias("change"))
               .where("change != 'kept'"))
    stamp, load = F.lit(wh.now()).cast("timestamp_ntz").alias("load_time"), uuid.uuid4().hex
    apply_load(wh, {
        "entity": ents.select("entity_id", "entity_name", stamp, "entity_type_id"),
        "news_x_entity": added.join(held, "news_id").select(*link, stamp, "news_date"),
        "withdrawn_links": withdrawn.select(*link, "load_time", "news_date"),
        "corrected_links": changes.withColumn("load_id", F.lit(load)),
    }, load)
    return wh.ledger("corrected_links").where(F.col("load_id") == load).drop("load_id")


def merge_duplicate_articles(wh: Warehouse) -> DataFrame:
    """Keep one article per uid and give it the links of its duplicates.

    Returns the dates on which articles or links changed, whose marts need a backfill
    (``recount_changed`` does it).  A second run finds nothing to change.
    """
    finish_load(wh)
    duplicates = wh._stable(core.duplicate_articles(wh.core("news")))
    dates = (duplicates.select("news_id", "news_date").unionByName(duplicates.select(F.col("kept_id").alias("news_id"), F.col("kept_date").alias("news_date")))
             .distinct())
    if not duplicates.isEmpty():
        stored = wh._stable(wh.core("news_x_entity").join(dates, "news_id"))
        merged = core.merged_links(stored, duplicates)
        row = ["news_id", "entity_id", "load_time"]
        apply_load(wh, {
            "news_x_entity": merged.join(stored.select(*row), row, "left_anti").join(dates, "news_id").select(*row, "news_date"),
            "withdrawn_links": stored.join(merged, row, "left_anti").select(*row, "news_date"),
            "merged_articles": duplicates,
        })
    return dates.select("news_date").distinct()


def late_window_report(wh: Warehouse) -> DataFrame:
    """What files that landed after their processing window added, and the dates to backfill for it.

    One row per window with such files.  The scheduled refresh at the window's end
    recounts ``LOOKBACK_DAYS`` days back; links of older articles are missed by it.
    """
    files = (wh.ledger("consumed_snapshots").where("late").groupBy("win").agg(F.countDistinct("file_name").alias("late_files")))
    recounted = F.date_sub(F.to_date(windowed.window_start(F.col("win") + 1)), LOOKBACK_DAYS)
    missed = F.col("news_date") < recounted
    links = wh.ledger("late_links").groupBy("win").agg(
        F.count(F.lit(1)).alias("new_links"), F.count_if(missed).alias("missed_links"),
        F.min(F.when(missed, F.col("news_date"))).alias("backfill_start"), F.max(F.when(missed, F.col("news_date"))).alias("backfill_end"))
    return files.join(links, "win", "left").select(
        windowed.window_start(F.col("win")).alias("window_start"), "late_files", F.coalesce("new_links", F.lit(0)).alias("new_links"),
        F.coalesce("missed_links", F.lit(0)).alias("missed_links"), "backfill_start", "backfill_end")


def article_dates(wh: Warehouse) -> tuple[dt.date | None, dt.date | None]:
    row = wh.core("news").agg(F.min("news_date").alias("lo"), F.max("news_date").alias("hi")).first()
    return row["lo"], row["hi"]


def recount_daily(wh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Replace the daily mart for [start, end] under today's rules."""
    if start > end:
        return
    daily = marts.daily_mentions(wh.core("news"), wh.links_of_dates(start, end), wh.core("entity"),
                                 wh.lookup("synonym_rules"), wh.lookup("exclusion_rules"), start, end)
    wh.replace_dates("dm_mentions", "news_date", start, end, daily)


def rerank(wh: Warehouse, start: dt.date, end: dt.date) -> None:
    """Replace the statistics mart for [start, end] from the stored daily mart."""
    if start > end:
        return
    daily = wh.mart("dm_mentions").select(*marts.DAILY_KEY, "mention_qnt")
    stats = marts.mention_stats(daily, start, end)
    wh.replace_dates("dm_mentions_stat", "actual_date", start, end, stats)


def backfill_marts(wh: Warehouse, start, end) -> tuple[dt.date, dt.date]:
    """Recount [start, end], then re-rank every as-of date it can reach,
    [start, min(end + 30, latest article date)]."""
    s, e = marts.as_date(start), marts.as_date(end)
    _, latest = article_dates(wh)
    recount_daily(wh, s, e)
    stat_end = min(e + dt.timedelta(days=marts.MONTH_LOOKBACK), latest) if latest else e
    rerank(wh, s, stat_end)
    return s, stat_end


def rules_in_effect(wh: Warehouse) -> str:
    """A mark that changes when synonyms or exclusions concern other stored entities than before."""
    entity = wh.core("entity")
    moved = marts.synonym_id_map(wh.lookup("synonym_rules"), entity).select(F.xxhash64("alias_id", "canonical_id").alias("mark"))
    dropped = marts.excluded_entity_ids(wh.lookup("exclusion_rules"), entity).select(F.xxhash64(F.lit("dropped"), "entity_id").alias("mark"))
    return str(moved.unionAll(dropped).agg(F.sum(F.col("mark").cast("decimal(38,0)"))).first()[0])


def recount_changed(wh: Warehouse) -> tuple[dt.date, dt.date] | None:
    """Bring both marts up to date with the loads since the last call; returns the dates counted again.

    These are the dates from the first to the last new link, or all dates when the
    rules take effect on other entities than before.  Loads are ticked off last, so
    the next call makes up for one that was stopped.
    """
    rules, counted = rules_in_effect(wh), wh.ledger("counted_loads")
    loads = [r[0] for r in wh.ledger("finished_loads").join(counted, "load_id", "left_anti").distinct().collect()]
    start, end = article_dates(wh)
    if counted.agg(F.max_by("rules", "counted_at")).first()[0] == rules:
        if not loads:
            return None
        changed = [f"{wh.root}/loads/{load}/{name}" for load in loads for name in ("news_x_entity", "withdrawn_links")]
        links = wh.spark.read.schema("news_date date").parquet(*[path for path in changed if _exists(wh.spark, path)])
        start, end = links.agg(F.min("news_date"), F.max("news_date")).first()
    if start is not None:
        backfill_marts(wh, start, end)
    ticks = [(load, rules, wh.now()) for load in loads or [None]]
    wh.append("counted_loads", wh.spark.createDataFrame(ticks, LEDGERS["counted_loads"]), stable=True)
    return (start, end) if start is not None else None


def update_first_seen(wh: Warehouse) -> None:
    """Bring the stored first sightings of entities up to date with the loads since the last call.

    Only links of new loads are looked at, and only dates that move back are stored.
    When rules take effect on other entities than before, or links were withdrawn, the
    old sightings no longer hold and all links are looked at again.  Loads are ticked off
    last; a repeated update stores the same sightings again, which changes no minimum.
    """
    withdrawn = wh.ledger("withdrawn_links").count()
    basis = f"{rules_in_effect(wh)}/{withdrawn}"
    sighted = wh.ledger("sighted_loads").where(F.col("basis") == basis)
    loads = [r[0] for r in wh.ledger("finished_loads").join(sighted, "load_id", "left_anti").distinct().collect()]
    known = not sighted.isEmpty()
    if known and not loads:
        return
    news, links = wh.core("news"), wh.core("news_x_entity")
    if known:
        added = [f"{wh.root}/loads/{load}/news_x_entity" for load in loads]
        links = wh.spark.read.schema(SCHEMAS["news_x_entity"]).parquet(*[path for path in added if _exists(wh.spark, path)])
        news = core.of_batch(news, links.select("news_id"), core.is_few(links))
    facts = relations.article_entities(news, links, wh.core("entity"), wh.lookup("synonym_rules"), wh.lookup("exclusion_rules"))
    first = relations.first_sightings(facts)
    if known:
        stored = _first_sightings(wh, basis).select("entity_id", F.col("first").alias("stored"))
        first = first.join(stored, "entity_id", "left").where(F.col("stored").isNull() | (F.col("first") < F.col("stored")))
    wh.append("first_sightings", first.select("entity_id", "first.*", F.lit(basis).alias("basis")))
    wh.append("sighted_loads", wh.spark.createDataFrame([(load, basis, wh.now()) for load in loads or [None]], LEDGERS["sighted_loads"]), stable=True)


def _first_sightings(wh: Warehouse, basis: str) -> DataFrame:
    return relations.first_sightings(wh.ledger("first_sightings").where(F.col("basis") == basis))


def entity_first_seen(wh: Warehouse) -> DataFrame:
    """Every entity with its first article date and source, as of the last :func:`update_first_seen`."""
    latest = wh.ledger("sighted_loads").agg(F.max_by("basis", "sighted_at")).first()[0]
    return relations.entity_first_seen(_first_sightings(wh, latest or ""), wh.core("entity"))


def lookback_refresh(wh: Warehouse, today, days: int = LOOKBACK_DAYS) -> tuple[dt.date, dt.date]:
    """The scheduled recount: both marts for [today - days, today] only."""
    end = marts.as_date(today)
    start = end - dt.timedelta(days=days)
    recount_daily(wh, start, end)
    rerank(wh, start, end)
    return start, end


def refresh(wh: Warehouse, snapshots: DataFrame | None = None, start=None, end=None,
            extractor=None, tz: str = "UTC") -> None:
    """One incremental run: stage pending snapshots, load the core, clear
    staging, and recompute both marts over [start, end] (default: every
    article date)."""
    if snapshots is not None:
        stage_snapshots(wh, snapshots, uuid.uuid4().hex, extractor)
    load_staging(wh, tz)
    lo, hi = article_dates(wh)
    if lo is None:
        return
    s = marts.as_date(start) if start is not None else lo
    e = marts.as_date(end) if end is not None else hi
    recount_daily(wh, s, e)
    rerank(wh, s, e)


def daily_with_names(wh: Warehouse) -> DataFrame:
    """The daily mart with the name and type that the resolved entity is stored with."""
    return (wh.mart("dm_mentions").drop("entity_type_id")
            .join(wh.core("entity").select("entity_id", "entity_name", "entity_type_id"), "entity_id", "left")
            .groupBy("news_date", "news_src_id", "entity_id", "entity_name", "entity_type_id")
            .agg(F.sum("mention_qnt").alias("mention_qnt")).drop("entity_id"))


def new_warehouse(spark: SparkSession, label: str, seed: str | None = None) -> Warehouse:
    """A warehouse in a new folder under the shared checkpoint root."""
    return Warehouse(spark, work_folder(spark, label), seed)
