"""Reports and marts computed straight from a folder of tables.

Every function takes ``(spark, folder)``: ``folder`` holds the input tables
as ``<name>.parquet``.  Nothing is written; the warehouse jobs in
``plans.warehouse`` add the writes.  Where a job takes a date range and none
is given, the full range of article dates is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmeter.operators import core, marts
from newsmeter.session import checkpoint_root, configure_news, work_folder
from newsmeter.sources.tables import SCHEMAS, Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure_news(spark)
    return Tables(spark, folder)


def article_date_range(news: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest article date (one small aggregate)."""
    row = news.agg(F.min("news_date").alias("lo"), F.max("news_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _range(t: Tables, start, end):
    if start is None or end is None:
        lo, hi = article_date_range(t.news)
        start = lo if start is None else start
        end = hi if end is None else end
    if start is None or end is None:      # no articles at all
        return dt.date(1, 1, 2), dt.date(1, 1, 1)
    return marts.as_date(start), marts.as_date(end)


def _daily(t: Tables, start, end) -> DataFrame:
    return marts.daily_mentions(t.news, t.news_x_entity, t.entity, t.synonym_rules,
                                t.exclusion_rules, start, end)


def daily_mentions(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, start, end)
    return _daily(t, s, e)


def mention_stats(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, start, end)
    return marts.mention_stats(_daily(t, s - dt.timedelta(days=marts.MONTH_LOOKBACK), e), s, e)


def rolling_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    return marts.rolling_totals(_daily(t, s - dt.timedelta(days=marts.MONTH_LOOKBACK), e), s, e)


def daily_ranks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    return marts.daily_ranks(_daily(t, s, e))


def weekly_ranks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    return marts.window_ranks(_daily(t, s - dt.timedelta(days=marts.MONTH_LOOKBACK), e), s, e,
                              "weekly_qnt", "weekly_rank")


def monthly_ranks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    return marts.window_ranks(_daily(t, s - dt.timedelta(days=marts.MONTH_LOOKBACK), e), s, e,
                              "monthly_qnt", "monthly_rank")


def mentions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with display names, also published as the view ``vw_mentions``."""
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    view = marts.mentions_view(_daily(t, s, e), t.entity, t.entity_types, t.news_sources)
    view.createOrReplaceTempView("vw_mentions")
    return view


def latest_board(daily: DataFrame, entity: DataFrame, entity_types: DataFrame,
                 news_sources: DataFrame) -> DataFrame:
    """The published leaderboard from daily mart rows.

    Statistics rows exist only where there is a daily count, so the latest
    as-of date is the latest daily date; only the day before it is ranked,
    from the daily rows of its month window, instead of ranking every date.
    """
    latest = daily.agg(F.max("news_date")).first()[0]
    if latest is None:
        return marts.named_stats(marts.mention_stats(daily, dt.date(1, 1, 2), dt.date(1, 1, 1)),
                                 entity, entity_types, news_sources)
    day = latest - dt.timedelta(days=1)
    stats = marts.mention_stats(daily, day, day)
    return marts.named_stats(stats, entity, entity_types, news_sources)


def _latest_daily(t: Tables) -> DataFrame:
    """Daily counts of the newest dates: as many as the board of the latest counted date needs.

    Only the last month of articles is counted, unless its newest dates have no counts.
    """
    first, last = _range(t, None, None)
    checkpoint_root(t.spark)
    needed = dt.timedelta(days=marts.MONTH_LOOKBACK + 1)
    start = last - needed if last - first > needed else first
    while True:
        # Read twice, for the latest date and for the ranking, so the counts are materialised once.
        daily = _daily(t, start, last).checkpoint(eager=True)
        latest = daily.agg(F.max("news_date")).first()[0]
        if start == first or (latest and latest - needed >= start):
            return daily
        start = max(first, latest - needed if latest else last - 2 * (last - start))


def leaderboard_view(spark: SparkSession, folder: str) -> DataFrame:
    """The published leaderboard, also available as the view ``vw_mentions_stat``."""
    t = _tables(spark, folder)
    board = latest_board(_latest_daily(t), t.entity, t.entity_types, t.news_sources)
    board.createOrReplaceTempView("vw_mentions_stat")
    return board


def leaderboard_on_date(spark: SparkSession, folder: str, day="2026-09-15") -> DataFrame:
    t = _tables(spark, folder)
    stats = mention_stats(spark, folder, day, day)
    return marts.named_stats(stats, t.entity, t.entity_types, t.news_sources)


def entity_trend(spark: SparkSession, folder: str, name: str = "валдория") -> DataFrame:
    t = _tables(spark, folder)
    # The entities of one name and its aliases are few, so their links are picked out before anything is counted.
    links = core.of_batch(t.news_x_entity, marts.counted_as(name, t.synonym_rules, t.entity), few=True)
    daily = marts.daily_mentions(t.news, links, t.entity, t.synonym_rules, t.exclusion_rules, None, None)
    return marts.entity_trend(daily, t.entity, name)


def mention_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mention_facts(t.news, t.news_x_entity, t.entity)


def synonym_id_map(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.synonym_id_map(t.synonym_rules, t.entity)


def excluded_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.excluded_entity_ids(t.exclusion_rules, t.entity)


def late_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.late_synonyms(t.news, t.news_x_entity, t.entity, t.synonym_rules)


def late_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.late_exclusions(t.news, t.news_x_entity, t.entity, t.synonym_rules, t.exclusion_rules)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.rule_change_impact(t.news, t.news_x_entity, t.entity, t.synonym_rules, t.exclusion_rules)


# ---------------------------------------------------------------- loads, as pure plans

def load_entities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return core.load_entities(t.stg_news, t.entity, t.entity_types, t.exclusion_rules, t.synonym_rules, core.is_few(t.stg_news))


def load_news(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    t = _tables(spark, folder)
    return core.load_news(t.stg_news, t.news, t.news_sources, tz, core.is_few(t.stg_news))


def link_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """New links of the staged batch, against the core extended by the batch's
    new articles and entities (as a load would leave it)."""
    t = _tables(spark, folder)
    few = core.is_few(t.stg_news)
    new_e = core.load_entities(t.stg_news, t.entity, t.entity_types, t.exclusion_rules, t.synonym_rules, few)
    new_n = core.load_news(t.stg_news, t.news, t.news_sources, few=few)
    entity = t.entity.select("entity_id", "entity_name", "entity_type_id").unionByName(new_e)
    news = t.news.select("news_id", "news_date", "news_src_id", "news_external_uid").unionByName(new_n)
    return core.link_mentions(t.stg_news, news, entity, t.news_x_entity, t.synonym_rules, t.exclusion_rules, few)


def latest_staging(spark: SparkSession, folder: str) -> DataFrame:
    return core.latest_staging(_tables(spark, folder).stg_news)


def entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    return core.entity_keys(_tables(spark, folder).stg_news)


# ---------------------------------------------------------------- snapshots and staging

def snapshot_batch(spark: SparkSession, folder: str, extractor=None):
    """The staging plan of every snapshot in ``folder``.

    Snapshot rows are spread over tasks by file name first: one Parquet file
    can hold thousands of bodies, and parsing and extraction are per file and
    per item, so every later per-item window and grouping reuses this
    clustering without another shuffle.
    """
    from newsmeter.operators.staging import SnapshotBatch
    t = _tables(spark, folder)
    snaps = t.rss_snapshots.repartition("file_name")
    return SnapshotBatch(snaps, t.news_sources, t.name_forms, extractor)


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).files


def quarantined_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).quarantined


def rss_items(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).items.drop("poll_time")


def item_pub_times(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.sources.snapshots import item_pub_times as pub_times
    return pub_times(snapshot_batch(spark, folder).items)


def rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).rejected


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).text_tokens()


def entity_spans(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).spans


def normalized_entities(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).normalized


def item_entities(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).entities


def stage_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).stage_mentions()


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).ingest_counts()


def new_items(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).new_items()


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).feed_health()


def late_items(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_batch(spark, folder).late_items()


# ---------------------------------------------------------------- rules and quality

def typed_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    t = _tables(spark, folder)
    return rules.typed_exclusions(t.stg_news, t.exclusion_rules)


def alias_mentions(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    t = _tables(spark, folder)
    return rules.alias_mentions(t.stg_news, t.synonym_rules)


def resolve_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    t = _tables(spark, folder)
    return rules.resolve_synonyms(t.stg_news, t.synonym_rules)


def synonym_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    t = _tables(spark, folder)
    return rules.synonym_rule_audit(t.synonym_rules, t.entity)


def exclusion_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    t = _tables(spark, folder)
    return rules.exclusion_rule_audit(t.exclusion_rules, t.entity)


def synonym_chains(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import rules
    return rules.synonym_chains(_tables(spark, folder).synonym_rules)


def overlong_names(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    return quality.overlong_names(_tables(spark, folder).stg_news)


def unknown_type_mentions(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    return quality.unknown_type_mentions(t.stg_news, t.entity_types)


def name_form_audit(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    return quality.name_form_audit(_tables(spark, folder).name_forms)


def duplicate_uids(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    return quality.duplicate_uids(_tables(spark, folder).news)


def unlinked_articles(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    return quality.unlinked_articles(t.news, t.news_x_entity)


def late_articles(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    return quality.late_articles(_tables(spark, folder).news)


def replayed_articles(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    return quality.replayed_articles(t.stg_news, t.news)


def article_dates_by_zone(spark: SparkSession, folder: str, tz: str = "Europe/Moscow") -> DataFrame:
    from newsmeter.operators import quality
    return quality.article_dates_by_zone(_tables(spark, folder).stg_news, tz)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared rules, written to a new quality table and read from it."""
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    found = quality.constraint_violations(t.news, t.entity, t.news_x_entity, t.news_sources, t.entity_types)
    table = f"{work_folder(spark, 'quality')}/constraint_violations.parquet"
    found.write.parquet(table)
    return spark.read.parquet(table)


def mart_invariants(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    s, e = _range(t, None, None)
    return quality.mart_invariants(_daily(t, s, e), mention_stats(spark, folder, s, e).checkpoint())


def lost_mentions(spark: SparkSession, folder: str) -> DataFrame:
    from newsmeter.operators import quality
    t = _tables(spark, folder)
    return quality.lost_mentions(t.stg_news, t.news, t.entity, t.entity_types, t.news_sources,
                                 t.synonym_rules, t.exclusion_rules)


def approx_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entities per article date and source, by HyperLogLog++."""
    t = _tables(spark, folder)
    facts = marts.mention_facts(t.news, t.news_x_entity, t.entity)
    return (facts.groupBy("news_date", "news_src_id")
            .agg(F.approx_count_distinct("entity_id", 0.01).cast("bigint").alias("est_entities")))


def approx_top_entities(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Entities holding at least ``share`` of a source's links.

    Counts come from one partially aggregated group-by, which is as cheap as
    a sketch here and exact; the per-source total is a second small
    aggregate joined back on the source code.
    """
    t = _tables(spark, folder)
    facts = marts.mention_facts(t.news, t.news_x_entity, t.entity)
    per = facts.groupBy("news_src_id", "entity_id").agg(F.count(F.lit(1)).alias("est_qnt"))
    totals = per.groupBy("news_src_id").agg(F.sum("est_qnt").alias("total"))
    return (per.join(totals, "news_src_id")
            .where(F.col("est_qnt") >= F.lit(share) * F.col("total"))
            .select("news_src_id", "entity_id", F.col("est_qnt").cast("bigint")))


def missed_polls(spark: SparkSession, folder: str, start: str = "2026-07-01", end: str = "2026-09-30") -> DataFrame:
    from newsmeter.sources import feeds
    t = _tables(spark, folder)
    files = snapshot_batch(spark, folder).files
    return feeds.missed_polls(t.rss_feeds, files, marts.as_date(start), marts.as_date(end))


def fetch_snapshots(spark: SparkSession, folder: str, timeout: float = 10.0) -> DataFrame:
    """Fetch every registered feed once and land each body as a file in a new folder; rows carry the body or the error."""
    from newsmeter.sources import feeds, landing
    fetched = feeds.fetch_snapshots(_tables(spark, folder).rss_feeds, timeout)
    target = work_folder(spark, "landing")
    landing.write_files(fetched.where(F.col("body").isNotNull()), target if ":" in target else f"file://{target}")
    return fetched


# ---------------------------------------------------------------- one load of a batch, in memory

def load_batch(stg_news: DataFrame, news: DataFrame, entity: DataFrame, news_x_entity: DataFrame,
               entity_types: DataFrame, news_sources: DataFrame, synonym_rules: DataFrame,
               exclusion_rules: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three core tables after loading ``stg_news``: (news, entity, links).

    Entities and articles come first; links are made against the tables
    extended by them.  Only ids and natural keys are carried.
    """
    few = core.is_few(stg_news)
    new_e = core.load_entities(stg_news, entity, entity_types, exclusion_rules, synonym_rules, few)
    new_n = core.load_news(stg_news, news, news_sources, tz, few)
    ent = entity.select("entity_id", "entity_name", "entity_type_id").unionByName(new_e)
    art = news.select("news_id", "news_date", "news_src_id", "news_external_uid").unionByName(new_n)
    links = news_x_entity.select("news_id", "entity_id")
    new_l = core.link_mentions(stg_news, art, ent, links, synonym_rules, exclusion_rules, few)
    return art, ent, links.unionByName(new_l)


def links_with_keys(news: DataFrame, entity: DataFrame, links: DataFrame) -> DataFrame:
    """Every link with the natural keys of its article and entity."""
    return (links.join(news, "news_id", "left").join(entity, "entity_id", "left")
            .select("news_date", "news_src_id", "news_external_uid", "entity_name", "entity_type_id"))


def load_core(spark: SparkSession, folder: str) -> DataFrame:
    """All links after one load of the staged batch, old and new, by natural key."""
    t = _tables(spark, folder)
    art, ent, links = load_batch(t.stg_news, t.news, t.entity, t.news_x_entity, t.entity_types,
                                 t.news_sources, t.synonym_rules, t.exclusion_rules)
    return links_with_keys(art, ent, links)


def leaderboard_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """From the staged batch alone, with empty history: the leaderboard.

    Loads the batch into empty core tables in memory, counts and ranks every
    date of the loaded articles, and returns the day before the latest.
    """
    from newsmeter.sources.tables import empty
    t = _tables(spark, folder)
    art, ent, links = load_batch(t.stg_news, empty(spark, "news"), empty(spark, "entity"),
                                 empty(spark, "news_x_entity"), t.entity_types, t.news_sources,
                                 t.synonym_rules, t.exclusion_rules)
    daily = marts.daily_mentions(art, links, ent, t.synonym_rules, t.exclusion_rules, None, None)
    # The loaded batch is materialised once: the board reads it twice.
    checkpoint_root(spark)
    daily = daily.checkpoint(eager=True)
    ent = ent.checkpoint(eager=True)
    return latest_board(daily, ent, t.entity_types, t.news_sources)


# ---------------------------------------------------------------- stored runs

def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One full incremental run into a new warehouse seeded with ``folder``'s
    tables; returns the daily mart with entity names."""
    from newsmeter.plans import warehouse as W
    wh = W.new_warehouse(spark, "refresh", seed=folder)
    W.refresh(wh, Tables(spark, folder).rss_snapshots)
    return W.daily_with_names(wh)


def reextract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all snapshots again and correct the links of their articles, in a
    new warehouse over ``folder``; returns the links that changed."""
    from newsmeter.plans import warehouse as W
    return W.reextract_articles(W.new_warehouse(spark, "reextract", seed=folder), Tables(spark, folder).rss_snapshots)


def article_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every text that each article has had, archived in a new warehouse: first from
    the files that landed in time, then corrected by the late ones."""
    from newsmeter.plans import archive
    from newsmeter.plans import warehouse as W
    wh, t = W.new_warehouse(spark, "archive", seed=folder), Tables(spark, folder)
    archive.archive_articles(wh, t.rss_snapshots)
    archive.archive_articles(wh, t.late_snapshots)
    return archive.article_versions(wh)


def merge_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """All links after duplicate articles were merged in a new warehouse over ``folder``."""
    from newsmeter.plans import warehouse as W
    wh = W.new_warehouse(spark, "merge", seed=folder)
    W.merge_duplicate_articles(wh)
    return wh.core("news_x_entity").select("news_id", "entity_id", "load_time")


def backfill_marts(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Backfill both marts over ``[start, end]`` (default every article date)
    in a new warehouse over ``folder``; returns the re-ranked rows."""
    from newsmeter.plans import warehouse as W
    wh = W.new_warehouse(spark, "backfill", seed=folder)
    lo, hi = W.article_dates(wh)
    if lo is None:
        return spark.createDataFrame([], SCHEMAS["dm_mentions_stat"]).select(*marts.STAT_COLUMNS)
    # The new warehouse has no daily mart yet; totals need the days before and after the range too.
    W.recount_daily(wh, lo, hi)
    s, e = W.backfill_marts(wh, start or lo, end or hi)
    return (wh.mart("dm_mentions_stat").where(F.col("actual_date").between(F.lit(s), F.lit(e)))
            .select(*marts.STAT_COLUMNS))


def lookback_refresh(spark: SparkSession, folder: str, today: str = "2026-09-30") -> DataFrame:
    """The scheduled three-day recount in a new warehouse over ``folder``."""
    from newsmeter.plans import warehouse as W
    wh = W.new_warehouse(spark, "lookback", seed=folder)
    s, e = W.lookback_refresh(wh, today)
    return (wh.mart("dm_mentions").where(F.col("news_date").between(F.lit(s), F.lit(e)))
            .select("news_date", "news_src_id", "entity_id", "entity_type_id", "mention_qnt"))


def model_entities(spark: SparkSession, folder: str, tagger_factory=None) -> DataFrame:
    """Typed names of every kept item from a tagger; without one, a tagger is trained on the folder's dictionary."""
    from newsmeter.operators import model
    batch = snapshot_batch(spark, folder)
    return model.model_entities(batch.texts, tagger_factory or trained_tagger(batch.texts, batch.name_forms))


def trained_tagger(texts: DataFrame, name_forms: DataFrame):
    """Train a name tagger, save it in a new folder, and return a factory that applies the saved one."""
    from newsmeter.operators import tagger
    saved = f"{work_folder(texts.sparkSession, 'tagger')}/name_endings.parquet"
    tagger.save(tagger.train(texts, name_forms), saved)
    return tagger.load(texts.sparkSession, saved)


def propose_name_forms(snapshots: DataFrame, news_sources: DataFrame, name_forms: DataFrame) -> DataFrame:
    """Dictionary lines for names in the news that ``name_forms`` lacks."""
    from newsmeter.operators import tagger
    from newsmeter.operators.staging import SnapshotBatch
    texts = SnapshotBatch(snapshots.repartition("file_name"), news_sources).texts
    return tagger.propose_name_forms(texts, name_forms, trained_tagger(texts, name_forms))


# ---------------------------------------------------------------- relations between entities

def _article_entities(t: Tables) -> DataFrame:
    from newsmeter.operators import relations
    return relations.article_entities(t.news, t.news_x_entity, t.entity, t.synonym_rules, t.exclusion_rules)


def entity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Entities named together in the same articles, for a relation graph."""
    from newsmeter.operators import relations
    return relations.entity_pairs(_article_entities(_tables(spark, folder)))


def entity_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First article date and source of every entity."""
    from newsmeter.operators import relations
    t = _tables(spark, folder)
    return relations.entity_first_seen(relations.first_sightings(_article_entities(t)), t.entity)


def synonym_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Names that may stand for one entity, to suggest synonym rules."""
    from newsmeter.operators import relations
    t = _tables(spark, folder)
    return relations.synonym_candidates(t.entity, t.news_x_entity, t.synonym_rules)


def stories(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of all sources that report the same event."""
    from newsmeter.operators import stories as found
    return found.stories(_article_entities(_tables(spark, folder)))


def surging_entities(spark: SparkSession, folder: str, max_chance: float = 0.001) -> DataFrame:
    """Entities in the news far more than their past month explains, by date."""
    from newsmeter.operators import surges
    t = _tables(spark, folder)
    return surges.surging_entities(_daily(t, None, None), t.entity, max_chance)


def outdated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published daily counts that a backfill would change."""
    from newsmeter.operators import outdated
    t = _tables(spark, folder)
    return outdated.outdated_counts(t.news, t.news_x_entity, t.entity, t.synonym_rules, t.exclusion_rules)
