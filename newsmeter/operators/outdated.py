"""Daily counts that were published before all of their articles, links or rules had arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmeter.functions.names import fold
from newsmeter.operators.marts import DAILY_KEY, daily_mentions

#: A date is counted for the last time so many days later, after that day's loads.
LAST_RECOUNT = 2


def _loaded(*times: str) -> Column:
    """The day on which the last of several rows was loaded."""
    return F.to_date(F.greatest(*times) if len(times) > 1 else F.col(times[0]))


def published_mentions(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame, synonym_rules: DataFrame,
                       exclusion_rules: DataFrame) -> DataFrame:
    """Daily counts as the last scheduled recount of each date saw them.

    A link counts if it, its article and its entity were loaded by then.  A synonym moves
    counts if its rule and both entities were, and an exclusion drops them if its rule was.
    """
    names = lambda name, time: entity.select(F.col("entity_name").alias(name), F.col("entity_id").alias(f"{name}_id"), F.col("load_time").alias(time))
    moved = (synonym_rules.select(fold("entity_nm").alias("canonical"), fold("synonim_entity_nm").alias("alias"), "load_time")
             .join(names("canonical", "_canonical"), "canonical").join(names("alias", "_alias"), "alias")
             .select("canonical_id", "alias_id", _loaded("load_time", "_canonical", "_alias").alias("_moves_from")))
    dropped = (exclusion_rules.select(fold("entity_name").alias("canonical"), "load_time").join(names("canonical", "_canonical"), "canonical")
               .select(F.col("canonical_id").alias("_dropped_id"), _loaded("load_time").alias("_drops_from")))
    recount = F.date_add("news_date", LAST_RECOUNT)
    counts = (news_x_entity.select("news_id", "entity_id", F.col("load_time").alias("_link"))
              .join(news.select("news_id", "news_date", "news_src_id", F.col("load_time").alias("_article")), "news_id")
              .where(_loaded("_link", "_article") <= recount)
              .groupBy("news_date", "news_src_id", "entity_id").agg(F.count(F.lit(1)).alias("qnt"))
              .join(entity.select("entity_id", "entity_type_id", F.col("load_time").alias("_entity")), "entity_id")
              .where(_loaded("_entity") <= recount))
    resolved = (counts.join(moved, (F.col("entity_id") == F.col("alias_id")) & (F.col("_moves_from") <= recount), "left")
                .withColumn("entity_id", F.coalesce("canonical_id", "entity_id")))
    return (resolved.join(dropped, (F.col("entity_id") == F.col("_dropped_id")) & (F.col("_drops_from") <= recount), "left_anti")
            .groupBy(*DAILY_KEY).agg(F.sum("qnt").alias("mention_qnt")))


def outdated_counts(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame, synonym_rules: DataFrame,
                    exclusion_rules: DataFrame) -> DataFrame:
    """Daily counts whose published value differs from today's; a missing count is 0."""
    tables = (news, news_x_entity, entity, synonym_rules, exclusion_rules)
    zero = F.lit(0).cast("bigint")
    published = published_mentions(*tables).select(*DAILY_KEY, F.col("mention_qnt").alias("published_qnt"), zero.alias("current_qnt"))
    current = daily_mentions(*tables, None, None).select(*DAILY_KEY, zero.alias("published_qnt"), F.col("mention_qnt").alias("current_qnt"))
    return (published.unionByName(current).groupBy(*DAILY_KEY)
            .agg(F.sum("published_qnt").alias("published_qnt"), F.sum("current_qnt").alias("current_qnt"))
            .where(F.col("published_qnt") != F.col("current_qnt")))
