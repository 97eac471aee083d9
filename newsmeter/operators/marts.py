"""Daily mention counts, rolling 8- and 31-day totals, ranks and the views.

Counting applies today's rules to links made under older ones: an alias
entity's facts move to every canonical entity of that name (types ignored,
one fact per rule and entity pair), then every entity an exclusion names is
dropped, whatever the rule's type.

Links are first counted per (date, source, entity): the hot entity collapses
to one row per date and source before it meets the entity table, so no join
below the first aggregation is skewed.  The rule-derived id maps are bounded
by the rule tables (a few dozen rules, at most one entity per type and name),
and adaptive execution broadcasts them while they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmeter.functions.names import fold
from newsmeter.session import WINDOW_CONF, checkpoint_root, configure

WEEK_LOOKBACK = 7     # weekly window is [d-7, d]: 8 calendar days
MONTH_LOOKBACK = 30   # monthly window is [d-30, d]: 31 calendar days
DAILY_KEY = ["news_date", "news_src_id", "entity_id", "entity_type_id"]
STAT_KEY = ["actual_date", "news_src_id", "entity_type_id", "entity_id"]
STAT_COLUMNS = STAT_KEY + ["daily_qnt", "daily_rank", "weekly_qnt", "weekly_rank",
                           "monthly_qnt", "monthly_rank"]


def _d(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# ---------------------------------------------------------------- facts

def mention_facts(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame) -> DataFrame:
    """One row per link with its article's date and source and its entity's
    name and type; links missing either side are dropped."""
    return (news_x_entity.select("news_id", "entity_id")
            .join(news.select("news_id", "news_date", "news_src_id"), "news_id")
            .join(entity.select("entity_id", "entity_name", "entity_type_id"), "entity_id")
            .select("news_id", "entity_id", "news_date", "news_src_id", "entity_name", "entity_type_id"))


def daily_link_counts(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame,
                      start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Links counted per (date, source, entity id, entity type), no rules applied.

    The date range is applied to the article table before the join; counting
    before the entity join collapses the hot entity early.
    """
    arts = news.select("news_id", "news_date", "news_src_id")
    if start is not None:
        arts = arts.where(F.col("news_date") >= _d(start))
    if end is not None:
        arts = arts.where(F.col("news_date") <= _d(end))
    per_entity = (news_x_entity.select("news_id", "entity_id").join(arts, "news_id")
                  .groupBy("news_date", "news_src_id", "entity_id").agg(F.count(F.lit(1)).alias("qnt")))
    return per_entity.join(entity.select("entity_id", "entity_type_id"), "entity_id")


def synonym_id_map(synonym_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """(canonical_id, alias_id, alias_type, canonical_type) for every rule and
    every pair of entities carrying the rule's folded names; types ignored."""
    rules = synonym_rules.select(fold("synonim_entity_nm").alias("a_name"), fold("entity_nm").alias("c_name"))
    canon = entity.select(F.col("entity_name").alias("c_name"), F.col("entity_id").alias("canonical_id"),
                          F.col("entity_type_id").alias("canonical_type"))
    alias = entity.select(F.col("entity_name").alias("a_name"), F.col("entity_id").alias("alias_id"),
                          F.col("entity_type_id").alias("alias_type"))
    return (rules.join(canon, "c_name").join(alias, "a_name")
            .select("canonical_id", "alias_id", "alias_type", "canonical_type"))


def excluded_entity_ids(exclusion_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """Entities whose name an exclusion rule names, the rule's type ignored."""
    names = exclusion_rules.select(fold("entity_name").alias("entity_name")).distinct()
    return entity.join(names, "entity_name", "left_semi").select("entity_id", "entity_name", "entity_type_id")


def resolved_daily_counts(counts: DataFrame, synonym_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """Move alias counts to their canonical ids (one copy per map row); the
    entity type stays the counted entity's type.  Exclusions not applied."""
    id_map = synonym_id_map(synonym_rules, entity).select(
        F.col("alias_id").alias("entity_id"), "canonical_id")
    moved = counts.join(id_map, "entity_id", "left")
    return (moved.select("news_date", "news_src_id",
                         F.coalesce("canonical_id", "entity_id").alias("entity_id"),
                         "entity_type_id", "qnt")
            .groupBy(*DAILY_KEY).agg(F.sum("qnt").alias("mention_qnt")))


def daily_mentions(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame,
                   synonym_rules: DataFrame, exclusion_rules: DataFrame,
                   start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Daily mention counts per (date, source, resolved entity, type) in [start, end]
    (an open end when None)."""
    counts = daily_link_counts(news, news_x_entity, entity, start, end)
    resolved = resolved_daily_counts(counts, synonym_rules, entity)
    dropped = excluded_entity_ids(exclusion_rules, entity).select("entity_id")
    return (resolved.join(dropped, "entity_id", "left_anti")
            .select(*DAILY_KEY, F.col("mention_qnt").cast("bigint")))


def late_synonyms(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame,
                  synonym_rules: DataFrame) -> DataFrame:
    """Facts that synonyms move at count time, per alias and canonical entity."""
    counts = daily_link_counts(news, news_x_entity, entity)
    id_map = synonym_id_map(synonym_rules, entity).select(
        F.col("alias_id").alias("entity_id"), "canonical_id")
    return (counts.join(id_map, "entity_id")
            .groupBy("news_date", "news_src_id", F.col("entity_id").alias("alias_id"), "canonical_id",
                     "entity_type_id")
            .agg(F.sum("qnt").cast("bigint").alias("moved_qnt")))


def late_exclusions(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame,
                    synonym_rules: DataFrame, exclusion_rules: DataFrame) -> DataFrame:
    """Resolved daily counts that exclusions remove at count time."""
    resolved = resolved_daily_counts(daily_link_counts(news, news_x_entity, entity), synonym_rules, entity)
    dropped = excluded_entity_ids(exclusion_rules, entity).select("entity_id")
    return (resolved.join(dropped, "entity_id", "left_semi")
            .select(*DAILY_KEY, F.col("mention_qnt").cast("bigint").alias("removed_qnt")))


def rule_change_impact(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame,
                       synonym_rules: DataFrame, exclusion_rules: DataFrame) -> DataFrame:
    """Daily counts that today's rules change against the links as loaded."""
    before = (daily_link_counts(news, news_x_entity, entity)
              .select(*DAILY_KEY, F.col("qnt").alias("qnt_before")))
    after = (daily_mentions(news, news_x_entity, entity, synonym_rules, exclusion_rules, None, None)
             .withColumnRenamed("mention_qnt", "qnt_after"))
    both = before.join(after, DAILY_KEY, "full")
    both = both.select(*DAILY_KEY, F.coalesce("qnt_before", F.lit(0)).cast("bigint").alias("qnt_before"),
                       F.coalesce("qnt_after", F.lit(0)).cast("bigint").alias("qnt_after"))
    return (both.where(F.col("qnt_before") != F.col("qnt_after"))
            .withColumn("delta", F.col("qnt_after") - F.col("qnt_before")))


# ---------------------------------------------------------------- rolling windows

def steady_totals(daily: DataFrame, start: dt.date | str, end: dt.date | str,
                  week: int = WEEK_LOOKBACK, month: int = MONTH_LOOKBACK) -> DataFrame:
    """Trailing 1-, 8- and 31-day totals of every key, one row per span of as-of dates
    [``since``, ``until``] in [start, end] over which none of them changes.

    A daily count enters all three windows on its date and leaves each once; running
    sums over these changes are the totals.  Rows are shuffled once, by key, before
    they turn into changes, and a key has at most four changes per date with a count.
    A total is NULL when its window is empty; counts are positive.
    """
    configure(daily.sparkSession, WINDOW_CONF)
    s, e = as_date(start), as_date(end)
    key, totals = ["news_src_id", "entity_type_id", "entity_id"], ["daily_qnt", "weekly_qnt", "monthly_qnt"]
    count, none = F.col("mention_qnt"), F.lit(0).cast("bigint")
    change = lambda days, *parts: F.struct(F.greatest(F.date_add("news_date", days), _d(s)).alias("since"),
                                           *[part.cast("bigint").alias(name) for name, part in zip(totals, parts)])
    changes = (daily.where(F.col("news_date").between(_d(s - dt.timedelta(days=month)), _d(e))).repartition(*key)
               .select(*key, F.inline(F.array(change(0, count, count, count), change(1, -count, none, none),
                                              change(week + 1, none, -count, none), change(month + 1, none, none, -count))))
               .where(F.col("since") <= _d(e)).groupBy(*key, "since").agg(*[F.sum(name).alias(name) for name in totals]))
    line = Window.partitionBy(*key).orderBy("since")
    return (changes.select(*key, "since", F.coalesce(F.date_sub(F.lead("since").over(line), 1), _d(e)).alias("until"),
                           *[F.nullif(F.sum(name).over(line), none).alias(name) for name in totals])
            .where(F.col("monthly_qnt").isNotNull()))


def on_each_date(steady: DataFrame) -> DataFrame:
    """One row per as-of date of every span of :func:`steady_totals`."""
    return steady.select(F.explode(F.sequence("since", "until")).alias("actual_date"), "news_src_id", "entity_type_id",
                         "entity_id", "daily_qnt", "weekly_qnt", "monthly_qnt")


def rolling_totals(daily: DataFrame, start: dt.date | str, end: dt.date | str,
                   week: int = WEEK_LOOKBACK, month: int = MONTH_LOOKBACK) -> DataFrame:
    """Trailing 1-, 8- and 31-day totals per as-of date in [start, end].

    A key appears for an as-of date when it has a count in the month window; a
    total is NULL when its window is empty.  A reversed range gives no rows.
    """
    return on_each_date(steady_totals(daily, start, end, week, month))


def value_ranks(totals: DataFrame, value: str, rank: str,
                group: tuple[str, ...] = ("actual_date", "news_src_id", "entity_type_id")) -> DataFrame:
    """Dense rank, largest first, of each distinct ``value`` within ``group``.

    Ranking the distinct totals instead of the keys keeps every window
    partition as small as the number of distinct totals, however many
    long-tail entities share a source and type; the ranks are joined back on
    the value.
    """
    vals = totals.where(F.col(value).isNotNull()).select(*group, value).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return vals.withColumn(rank, F.dense_rank().over(w).cast("bigint"))


def mention_stats(daily: DataFrame, start: dt.date | str, end: dt.date | str,
                  week: int = WEEK_LOOKBACK, month: int = MONTH_LOOKBACK) -> DataFrame:
    """Per as-of date: daily, weekly and monthly totals and their dense ranks.

    Ranks count every key with a total in the window, but only keys with a
    count on the as-of date are output, so weekly and monthly ranks may skip
    values.  ``daily`` holds daily mart rows covering [start - month, end].
    """
    checkpoint_root(daily.sparkSession)
    totals = on_each_date(steady_totals(daily, start, end, week, month).checkpoint())  # read by each rank
    key = ["actual_date", "news_src_id", "entity_type_id"]
    out = totals.where(F.col("daily_qnt").isNotNull())
    for value, rank in (("daily_qnt", "daily_rank"), ("weekly_qnt", "weekly_rank"),
                        ("monthly_qnt", "monthly_rank")):
        out = out.join(value_ranks(totals, value, rank), key + [value])
    return out.select(*STAT_COLUMNS)


def daily_ranks(daily: DataFrame) -> DataFrame:
    """Dense rank of each daily count within its date, source and type."""
    ranks = value_ranks(daily, "mention_qnt", "daily_rank", ("news_date", "news_src_id", "entity_type_id"))
    return (daily.join(ranks, ["news_date", "news_src_id", "entity_type_id", "mention_qnt"])
            .select("news_date", "news_src_id", "entity_type_id", "entity_id", "mention_qnt", "daily_rank"))


def window_ranks(daily: DataFrame, start: dt.date | str, end: dt.date | str,
                 value: str, rank: str) -> DataFrame:
    """Rank of every key active in a trailing window (weekly or monthly)."""
    totals = rolling_totals(daily, start, end).where(F.col(value).isNotNull())
    key = ["actual_date", "news_src_id", "entity_type_id"]
    return (totals.join(value_ranks(totals, value, rank), key + [value])
            .select(*STAT_KEY, value, rank))


# ---------------------------------------------------------------- views

def mentions_view(daily: DataFrame, entity: DataFrame, entity_types: DataFrame,
                  news_sources: DataFrame) -> DataFrame:
    """Daily counts with the display names of source, type and entity."""
    return (daily.join(entity.select("entity_id", "entity_name"), "entity_id")
            .join(entity_types, "entity_type_id")
            .join(news_sources, "news_src_id")
            .select("news_date", "news_src_name", "entity_type_name", "entity_name", "mention_qnt"))


def named_stats(stats: DataFrame, entity: DataFrame, entity_types: DataFrame,
                news_sources: DataFrame) -> DataFrame:
    return (stats.join(entity.select("entity_id", "entity_name"), "entity_id")
            .join(entity_types, "entity_type_id")
            .join(news_sources, "news_src_id")
            .select("actual_date", "entity_type_name", "news_src_name", "entity_name",
                    "daily_qnt", "daily_rank", "weekly_qnt", "weekly_rank", "monthly_qnt", "monthly_rank"))


def leaderboard_view(stats: DataFrame, entity: DataFrame, entity_types: DataFrame,
                     news_sources: DataFrame) -> DataFrame:
    """Statistics rows of the day before the latest as-of date, with names.

    The latest date is a one-row aggregate joined on equality, so the
    selection stays one distributed plan.
    """
    target = stats.agg(F.date_sub(F.max("actual_date"), 1).alias("actual_date"))
    day = stats.join(F.broadcast(target), "actual_date")
    return named_stats(day, entity, entity_types, news_sources)


def counted_as(name: str, synonym_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """``entity_id`` of every entity whose mentions can count for a name: its own entities and their aliases."""
    ids = entity.where(F.col("entity_name") == F.upper(F.lit(name))).select("entity_id")
    aliases = (synonym_id_map(synonym_rules, entity).join(ids.withColumnRenamed("entity_id", "canonical_id"), "canonical_id", "left_semi")
               .select(F.col("alias_id").alias("entity_id")))
    return ids.unionByName(aliases)


def entity_trend(daily: DataFrame, entity: DataFrame, name: str) -> DataFrame:
    """Daily series of one entity name across sources (case-insensitive)."""
    ids = entity.where(F.col("entity_name") == F.upper(F.lit(name))).select("entity_id")
    return (daily.join(ids, "entity_id", "left_semi")
            .groupBy("news_date", "entity_type_id")
            .agg(F.sum("mention_qnt").cast("bigint").alias("mention_qnt"),
                 F.countDistinct("news_src_id").alias("sources")))
