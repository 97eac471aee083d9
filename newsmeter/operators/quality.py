"""Data-quality reports over staging, the core tables and the marts.

Each report lists offending rows instead of failing a load.  All are
aggregations or anti/semi joins; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmeter.functions.names import MAX_NAME_LENGTH, fold, local_date
from newsmeter.operators import core, marts


def overlong_names(stg_news: DataFrame) -> DataFrame:
    return (stg_news.where(F.length("entity_nm") > MAX_NAME_LENGTH)
            .groupBy("entity_nm", "entity_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.first(F.length("entity_nm")).cast("int").alias("name_length")))


def unknown_type_mentions(stg_news: DataFrame, entity_types: DataFrame) -> DataFrame:
    types = entity_types.select(F.col("entity_type_id").alias("entity_type")).distinct()
    return (stg_news.join(types, "entity_type", "left_anti")
            .groupBy("entity_type", "entity_nm")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("news_uid").alias("articles")))


def name_form_audit(name_forms: DataFrame) -> DataFrame:
    """Forms mapping to several (name, type) entries, or listed more than once."""
    per_entry = name_forms.groupBy("form", "normal", "entity_type").agg(F.count(F.lit(1)).alias("n"))
    return (per_entry.groupBy("form")
            .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("entity_type").alias("types"),
                 F.sum("n").alias("lines"))
            .where((F.col("entries") > 1) | (F.col("lines") > F.col("entries")))
            .select("form", "entries", "types", F.col("lines").cast("bigint")))


def duplicate_uids(news: DataFrame) -> DataFrame:
    """Uids stored more than once.  Distinct counts hold every row several times, so only repeated uids get them."""
    repeated = (news.groupBy(F.col("news_external_uid").alias("_uid")).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1))
    return (news.join(repeated, F.col("news_external_uid").eqNullSafe(F.col("_uid")), "left_semi")
            .groupBy("news_external_uid")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("news_date").alias("dates"),
                 F.countDistinct("news_src_id").alias("sources"),
                 F.min("news_date").alias("first_date"), F.max("news_date").alias("last_date")))


def unlinked_articles(news: DataFrame, news_x_entity: DataFrame) -> DataFrame:
    return (news.join(news_x_entity.select("news_id"), "news_id", "left_anti")
            .select("news_id", "news_date", "news_src_id", "news_external_uid",
                    F.col("news_external_uid").isNull().alias("null_uid")))


def late_articles(news: DataFrame, lookback_days: int = 2, month: int = marts.MONTH_LOOKBACK) -> DataFrame:
    load_date = F.to_date("load_time")
    return (news.where(F.col("news_date") < F.date_sub(load_date, lookback_days))
            .select("news_id", "news_date", load_date.alias("load_date"),
                    F.datediff(load_date, "news_date").cast("int").alias("lag_days"),
                    F.date_add("news_date", month).alias("backfill_end")))


def replayed_articles(stg_news: DataFrame, news: DataFrame) -> DataFrame:
    """Staged (uid, source) whose uid the core already holds."""
    staged = (stg_news.where(F.col("news_uid").isNotNull())
              .select("news_uid", "news_src", F.to_date("news_datetime").alias("d")).distinct())
    stored = (news.where(F.col("news_external_uid").isNotNull())
              .select(F.col("news_external_uid").alias("news_uid"), F.col("news_date").alias("sd"),
                      F.col("news_src_id").alias("ss")))
    per_uid = stored.groupBy("news_uid").agg(F.count(F.lit(1)).alias("stored_rows"))
    same = (staged.join(stored, (staged.news_uid == stored.news_uid) & (staged.d == stored.sd)
                        & (staged.news_src == stored.ss), "left_semi")
            .select("news_uid", "news_src").distinct().withColumn("same_key", F.lit(True)))
    return (staged.join(per_uid, "news_uid")
            .groupBy("news_uid", "news_src")
            .agg(F.countDistinct("d").alias("staged_dates"), F.first("stored_rows").alias("stored_rows"))
            .join(same, ["news_uid", "news_src"], "left")
            .select("news_uid", "news_src", "staged_dates", "stored_rows",
                    F.coalesce("same_key", F.lit(False)).alias("same_key")))


def article_dates_by_zone(stg_news: DataFrame, tz: str) -> DataFrame:
    rows = stg_news.select("news_src", "news_uid", "news_datetime").distinct()
    utc = F.to_date("news_datetime")
    zone = local_date(F.col("news_datetime"), tz)
    return rows.select("news_src", "news_uid", "news_datetime", utc.alias("utc_date"), zone.alias("zone_date"),
                       (utc != zone).alias("shifted"))


def constraint_violations(news: DataFrame, entity: DataFrame, news_x_entity: DataFrame,
                          news_sources: DataFrame, entity_types: DataFrame) -> DataFrame:
    """Key, NOT NULL, length and reference violations of the core tables."""
    def v(df, table, rule, key):
        return (df.groupBy(key.alias("row_key")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key", "rows"))

    def dup(df, cols, table, rule, key):
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        return counts.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             key.alias("row_key"), "rows")

    srcs = news_sources.select("news_src_id").distinct()
    types = entity_types.select("entity_type_id").distinct()
    nid = F.col("news_id").cast("string")
    eid = F.col("entity_id").cast("string")
    link_key = F.concat_ws(":", nid, eid)
    parts = [
        dup(news, ["news_id"], "news", "duplicate_id", nid),
        v(news.where(F.col("news_date").isNull()), "news", "null_date", nid),
        v(news.where(F.col("news_src_id").isNull()), "news", "null_source", nid),
        v(news.where(F.col("news_src_id").isNotNull()).join(srcs, "news_src_id", "left_anti"),
          "news", "unknown_source", nid),
        dup(entity, ["entity_id"], "entity", "duplicate_id", eid),
        v(entity.where(F.length("entity_name") > MAX_NAME_LENGTH), "entity", "name_too_long", eid),
        v(entity.where(F.col("entity_type_id").isNotNull()).join(types, "entity_type_id", "left_anti"),
          "entity", "unknown_type", eid),
        dup(entity, ["entity_name", "entity_type_id"], "entity", "duplicate_entity_key",
            F.concat(F.coalesce("entity_name", F.lit("")), F.lit("|"), F.coalesce("entity_type_id", F.lit("")))),
        dup(news_x_entity, ["news_id", "entity_id"], "news_x_entity", "duplicate_link", link_key),
        v(news_x_entity.join(news.select("news_id"), "news_id", "left_anti"),
          "news_x_entity", "orphan_news", link_key),
        v(news_x_entity.join(entity.select("entity_id"), "entity_id", "left_anti"),
          "news_x_entity", "orphan_entity", link_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows", F.col("rows").cast("bigint"))


def mart_invariants(daily: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows where the daily and statistics marts disagree or break their laws."""
    key = ["actual_date", "news_src_id", "entity_type_id", "entity_id"]
    d = daily.select(F.col("news_date").alias("actual_date"), "news_src_id", "entity_type_id", "entity_id",
                     "mention_qnt")
    order = stats.where(~((F.col("daily_qnt") <= F.col("weekly_qnt")) & (F.col("weekly_qnt") <= F.col("monthly_qnt")))
                        | F.col("daily_qnt").isNull() | F.col("weekly_qnt").isNull() | F.col("monthly_qnt").isNull())
    rank = stats.where(~((F.col("daily_rank") >= 1) & (F.col("weekly_rank") >= 1) & (F.col("monthly_rank") >= 1))
                       | F.col("daily_rank").isNull() | F.col("weekly_rank").isNull()
                       | F.col("monthly_rank").isNull())
    both = d.join(stats.select(*key, "daily_qnt"), key, "full")
    missing = both.where(F.col("daily_qnt").isNull() & F.col("mention_qnt").isNotNull())
    extra = both.where(F.col("mention_qnt").isNull() & F.col("daily_qnt").isNotNull())
    mismatch = both.where(F.col("mention_qnt").isNotNull() & F.col("daily_qnt").isNotNull()
                          & (F.col("mention_qnt") != F.col("daily_qnt")))
    out = None
    for name, df in (("order", order), ("rank", rank), ("missing_stat", missing), ("extra_stat", extra),
                     ("daily_mismatch", mismatch)):
        part = df.select(F.lit(name).alias("check"), *key)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def lost_mentions(stg_news: DataFrame, news: DataFrame, entity: DataFrame, entity_types: DataFrame,
                  news_sources: DataFrame, synonym_rules: DataFrame, exclusion_rules: DataFrame) -> DataFrame:
    """Staged (uid, name, type) groups that yield no link after a full load."""
    new_e = core.load_entities(stg_news, entity, entity_types, exclusion_rules, synonym_rules)
    new_n = core.load_news(stg_news, news, news_sources)
    ent = entity.select("entity_id", "entity_name", "entity_type_id").unionByName(new_e)
    art = news.select("news_id", "news_date", "news_src_id", "news_external_uid").unionByName(new_n)
    linked = (core.candidate_links(stg_news, art, ent, synonym_rules, exclusion_rules)
              .select("news_uid", "entity_nm", "entity_type").distinct())
    groups = stg_news.select("news_uid", "entity_nm", "entity_type").distinct()
    lost = groups.join(linked, groups.news_uid.eqNullSafe(linked.news_uid)
                       & groups.entity_nm.eqNullSafe(linked.entity_nm)
                       & groups.entity_type.eqNullSafe(linked.entity_type), "left_anti")
    ex = core.typed_exclusion_keys(exclusion_rules).withColumn("_x", F.lit(True))
    uids = (art.where(F.col("news_external_uid").isNotNull())
            .select(F.col("news_external_uid").alias("news_uid")).distinct().withColumn("_a", F.lit(True)))
    flagged = (lost.withColumn("n", fold("entity_nm"))
               .join(ex, (F.col("n") == ex.x_name) & (F.col("entity_type") == ex.x_type), "left")
               .join(uids, "news_uid", "left"))
    reason = (F.when(F.col("news_uid").isNull(), F.lit("null_uid"))
              .when(F.col("_x").isNotNull(), F.lit("excluded"))
              .when(F.col("_a").isNull(), F.lit("no_article"))
              .otherwise(F.lit("no_entity")))
    return flagged.select("news_uid", "entity_nm", "entity_type", reason.alias("reason"))
