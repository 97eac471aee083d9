"""Insert-only loads of a staged batch into the article, entity and link tables.

Each function is a pure plan: it takes the staged batch and the current
tables and returns the rows that are new.  ``plans.warehouse`` appends them.
Adaptive execution broadcasts the rule and lookup tables while they are small,
and splits the hot entity's partition where large tables are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmeter.functions.names import (
    MAX_NAME_LENGTH, article_key_id, entity_key_id, fold, local_date,
)


#: A batch of at most this many staged rows is sent to every executor; of a larger one, the stored tables are shuffled.
FEW_ROWS = 100_000


def is_few(batch: DataFrame) -> bool:
    """Whether a staged batch is small enough to leave the stored tables where they are."""
    return batch.count() <= FEW_ROWS


def of_batch(stored: DataFrame, keys: DataFrame, few: bool) -> DataFrame:
    """The rows of a stored table that a join with ``keys`` can need.

    With ``few`` keys they go to every executor and pick out those rows, so that the join
    that follows moves no others.  Without, this is the whole table.
    """
    return stored.join(F.broadcast(keys.distinct()), keys.columns, "left_semi") if few else stored


def typed_exclusion_keys(exclusion_rules: DataFrame) -> DataFrame:
    """(name, type) pairs that the load drops; an untyped rule matches nothing."""
    return (exclusion_rules.where(F.col("entity_type_id").isNotNull())
            .select(fold("entity_name").alias("x_name"), F.col("entity_type_id").alias("x_type"))
            .distinct())


def alias_names(synonym_rules: DataFrame) -> DataFrame:
    return synonym_rules.select(fold("synonim_entity_nm").alias("alias_name")).distinct()


def one_hop_synonyms(synonym_rules: DataFrame) -> DataFrame:
    """Folded alias -> folded canonical pairs, one hop, as a set."""
    return (synonym_rules
            .select(fold("synonim_entity_nm").alias("alias_name"),
                    fold("entity_nm").alias("canonical_name"))
            .distinct())


def _drop_typed_exclusions(rows: DataFrame, name: str, type_col: str,
                           exclusion_rules: DataFrame) -> DataFrame:
    ex = typed_exclusion_keys(exclusion_rules)
    return rows.join(ex, (F.col(name) == ex.x_name) & (F.col(type_col) == ex.x_type), "left_anti")


def latest_staging(stg_news: DataFrame) -> DataFrame:
    """One staged row per (uid, raw name, type): the most recently published copy.

    A NULL publication time counts as the latest.  Spark plans the
    ``row_number() == 1`` filter as a group limit, so each task keeps one row
    per key before the shuffle.
    """
    w = Window.partitionBy("news_uid", "entity_nm", "entity_type").orderBy(
        F.col("news_datetime").desc_nulls_first())
    return (stg_news.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("news_uid", "entity_nm", "entity_type", "news_datetime", "news_src", "load_date"))


def qualified_names(stg_news: DataFrame, entity_types: DataFrame, exclusion_rules: DataFrame,
                    synonym_rules: DataFrame) -> DataFrame:
    """Staged rows that may become entities, as (folded name, type) plus any
    other staged columns; at most 50 characters, a registered type, no typed
    exclusion and not an alias."""
    rows = (stg_news.where(F.length("entity_nm") <= MAX_NAME_LENGTH)
            .withColumn("entity_name", fold("entity_nm"))
            .withColumn("entity_type_id", F.col("entity_type")))
    rows = rows.join(entity_types.select("entity_type_id").distinct(),
                     "entity_type_id", "left_semi")
    rows = _drop_typed_exclusions(rows, "entity_name", "entity_type_id", exclusion_rules)
    aliases = alias_names(synonym_rules)
    return rows.join(aliases, rows.entity_name == aliases.alias_name, "left_anti")


def entity_candidates(stg_news: DataFrame, entity_types: DataFrame,
                      exclusion_rules: DataFrame, synonym_rules: DataFrame) -> DataFrame:
    """Distinct (folded name, type) of the batch that may become entities."""
    names = stg_news.select("entity_nm", "entity_type").distinct()
    return (qualified_names(names, entity_types, exclusion_rules, synonym_rules)
            .select("entity_name", "entity_type_id").distinct())


def load_entities(stg_news: DataFrame, entity: DataFrame, entity_types: DataFrame,
                  exclusion_rules: DataFrame, synonym_rules: DataFrame, few: bool = False) -> DataFrame:
    """New entities of the batch: candidates with no entity of equal name and type."""
    cand = entity_candidates(stg_news, entity_types, exclusion_rules, synonym_rules)
    known = of_batch(entity.select(fold("entity_name").alias("entity_name"), "entity_type_id"),
                     cand.select("entity_name", "entity_type_id"), few)
    new = cand.join(known, ["entity_name", "entity_type_id"], "left_anti")
    return new.select(entity_key_id(F.col("entity_name"), F.col("entity_type_id")).alias("entity_id"),
                      "entity_name", "entity_type_id")


def article_candidates(stg_news: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct (local date, source, uid) of the batch; NULL uids compare equal."""
    return (stg_news.select(local_date(F.col("news_datetime"), tz).alias("news_date"),
                            F.col("news_src").alias("news_src_id"),
                            F.col("news_uid").alias("news_external_uid"))
            .distinct())


def unknown_source_rows(stg_news: DataFrame, news_sources: DataFrame) -> DataFrame:
    """Staged rows whose source code is not registered; they are quarantined."""
    src = news_sources.select(F.col("news_src_id").alias("news_src")).distinct()
    return stg_news.join(src, "news_src", "left_anti")


def load_news(stg_news: DataFrame, news: DataFrame, news_sources: DataFrame,
              tz: str = "UTC", few: bool = False) -> DataFrame:
    """New articles of the batch: uids never stored before, on any date or source.

    One uid with two dates or sources in the batch gives two articles.  A NULL
    uid never matches history, so such an article is always new.
    """
    cand = article_candidates(stg_news, tz)
    cand = cand.join(news_sources.select("news_src_id").distinct(), "news_src_id", "left_semi")
    stored = of_batch(news.select(F.col("news_external_uid").alias("_uid")).where(F.col("_uid").isNotNull()),
                      cand.select(F.col("news_external_uid").alias("_uid")), few).distinct()
    cand = cand.join(stored, cand.news_external_uid == stored._uid, "left_anti")
    return cand.select(article_key_id(F.col("news_date"), F.col("news_src_id"),
                                      F.col("news_external_uid")).alias("news_id"),
                       "news_date", "news_src_id", "news_external_uid")


def resolved_mentions(stg_news: DataFrame, synonym_rules: DataFrame,
                      exclusion_rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (uid, raw name, type, resolved name) of staged rows that survive
    the typed exclusions; every one-hop canonical of an alias is a resolved name."""
    rows = (stg_news.where(F.col("news_uid").isNotNull() & F.col("entity_nm").isNotNull())
            .select("news_uid", "entity_nm", "entity_type", fold("entity_nm").alias("n"), *keep)
            .distinct())
    rows = _drop_typed_exclusions(rows, "n", "entity_type", exclusion_rules)
    syn = one_hop_synonyms(synonym_rules)
    rows = rows.join(syn, rows.n == syn.alias_name, "left")
    return rows.select("news_uid", "entity_nm", "entity_type",
                       F.coalesce("canonical_name", "n").alias("resolved_name"), *keep)


def candidate_links(stg_news: DataFrame, news: DataFrame, entity: DataFrame,
                    synonym_rules: DataFrame, exclusion_rules: DataFrame, few: bool = False) -> DataFrame:
    """Every (news_id, entity_id) the batch names, with the staged name kept."""
    res = resolved_mentions(stg_news, synonym_rules, exclusion_rules)
    uid_ids = (news.where(F.col("news_external_uid").isNotNull())
               .select(F.col("news_external_uid").alias("news_uid"), "news_id"))
    ents = entity.select(F.col("entity_name").alias("resolved_name"),
                         F.col("entity_type_id").alias("entity_type"), "entity_id")
    return (res.join(of_batch(uid_ids, res.select("news_uid"), few), "news_uid")
            .join(of_batch(ents, res.select("resolved_name", "entity_type"), few), ["resolved_name", "entity_type"]))


def link_mentions(stg_news: DataFrame, news: DataFrame, entity: DataFrame,
                  news_x_entity: DataFrame, synonym_rules: DataFrame,
                  exclusion_rules: DataFrame, few: bool = False) -> DataFrame:
    """New (news_id, entity_id) links of the batch, against tables that already
    hold the batch's articles and entities."""
    links = (candidate_links(stg_news, news, entity, synonym_rules, exclusion_rules, few)
             .select("news_id", "entity_id").distinct())
    stored = of_batch(news_x_entity.select("news_id", "entity_id"), links.select("news_id"), few)
    return links.join(stored, ["news_id", "entity_id"], "left_anti")


def duplicate_articles(news: DataFrame) -> DataFrame:
    """Articles whose uid an earlier loaded one has: news_id and news_date, and kept_id and kept_date of the other.

    Of articles loaded at the same time the smallest id stays.  Articles without a uid can't be told apart.
    """
    kept = (news.where(F.col("news_external_uid").isNotNull()).groupBy("news_external_uid")
            .agg(F.min(F.struct("load_time", "news_id", "news_date")).alias("kept"), F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    return (news.join(kept, "news_external_uid").where(F.col("news_id") != F.col("kept.news_id"))
            .select("news_id", F.col("kept.news_id").alias("kept_id"), "news_date", F.col("kept.news_date").alias("kept_date")))


def merged_links(news_x_entity: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Links with those of duplicate articles moved to the article that stays; of links that become one, the first load time."""
    return (news_x_entity.join(duplicates.select("news_id", "kept_id"), "news_id", "left")
            .groupBy(F.coalesce("kept_id", "news_id").alias("news_id"), "entity_id").agg(F.min("load_time").alias("load_time")))


def entity_keys(stg_news: DataFrame) -> DataFrame:
    """Stable ids of the entity and article natural keys of a staged batch."""
    ents = (stg_news.select(fold("entity_nm").alias("k1"), F.col("entity_type").alias("k2")).distinct()
            .select(F.lit("entity").alias("kind"), "k1", "k2", F.lit(None).cast("string").alias("k3"),
                    entity_key_id(F.col("k1"), F.col("k2")).alias("id")))
    arts = (article_candidates(stg_news)
            .select(F.lit("article").alias("kind"), F.date_format("news_date", "yyyy-MM-dd").alias("k1"),
                    F.col("news_src_id").alias("k2"), F.col("news_external_uid").alias("k3"),
                    article_key_id(F.col("news_date"), F.col("news_src_id"),
                                   F.col("news_external_uid")).alias("id")))
    return ents.unionByName(arts)
