"""How entities relate: named together, first seen, and names that may mean the same entity.

Articles and their entities are those that the daily counts use: aliases stand for
their canonical entities, and excluded entities are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmeter.functions.names import fold
from newsmeter.operators.extract import WORD
from newsmeter.operators.marts import excluded_entity_ids, synonym_id_map

#: Names of one article that a task pairs with the others; longer lists are dealt over several tasks.
NAMES_AT_ONCE = 200


def article_entities(news: DataFrame, news_x_entity: DataFrame, entity: DataFrame, synonym_rules: DataFrame,
                     exclusion_rules: DataFrame) -> DataFrame:
    """One row per counted fact: news_id and the entity_id it resolves to, with the article's columns.

    Several links of an article may resolve to one entity; the rows then repeat.
    """
    ids = synonym_id_map(synonym_rules, entity).select(F.col("alias_id").alias("entity_id"), "canonical_id").distinct()
    resolved = (news_x_entity.select("news_id", "entity_id").join(entity.select("entity_id"), "entity_id", "left_semi")
                .join(ids, "entity_id", "left").select("news_id", F.coalesce("canonical_id", "entity_id").alias("entity_id")))
    dropped = excluded_entity_ids(exclusion_rules, entity).select("entity_id")
    return resolved.join(dropped, "entity_id", "left_anti").join(news, "news_id")


def entity_pairs(facts: DataFrame) -> DataFrame:
    """Entities named in the same articles: the number of these articles, and their first and last date.

    ``facts`` are rows of :func:`article_entities`.  Pairs are counted where they are
    made, so a pair that most articles have reaches the next stage as one row per task.
    """
    names = facts.groupBy("news_id", "news_date").agg(F.sort_array(F.collect_set("entity_id")).alias("names")).where(F.size("names") > 1)
    parts = names.select("news_id", "news_date", "names", F.explode(F.sequence(F.lit(1), F.size("names"), F.lit(NAMES_AT_ONCE))).alias("part"))
    # The work grows with the pairs, not with the bytes, so the number of tasks is set here.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = parts.repartition(tasks, "news_id", "part").select(
        "news_date", "names", "part", F.posexplode(F.slice("names", F.col("part"), NAMES_AT_ONCE)).alias("at", "entity_a"))
    others = F.slice("names", F.col("part") + F.col("at") + 1, F.size("names"))
    return (first.select("news_date", "entity_a", F.explode(others).alias("entity_b"))
            .groupBy("entity_a", "entity_b")
            .agg(F.count(F.lit(1)).alias("articles"), F.min("news_date").alias("first_date"), F.max("news_date").alias("last_date")))


def first_sightings(facts: DataFrame) -> DataFrame:
    """For each entity ``first``: date, load time and source of its earliest article.

    Of several articles of that date the one loaded first counts, then the smallest source code.
    """
    return facts.groupBy("entity_id").agg(F.min(F.struct("news_date", "load_time", "news_src_id")).alias("first"))


def entity_first_seen(sightings: DataFrame, entity: DataFrame) -> DataFrame:
    """Every stored entity with its first article date and source; without facts both are null."""
    return (entity.select("entity_id", "entity_name", "entity_type_id").join(sightings, "entity_id", "left")
            .select("entity_id", "entity_name", "entity_type_id", F.col("first.news_date").alias("first_date"),
                    F.col("first.news_src_id").alias("first_src")))


def name_words(name: Column) -> Column:
    """The set of words of a name, upper-cased, with Ё as Е."""
    return F.array_distinct(F.regexp_extract_all(F.translate(F.upper(name), "Ё", "Е"), F.lit(f"{WORD}+"), 0))


def synonym_candidates(entity: DataFrame, news_x_entity: DataFrame, synonym_rules: DataFrame) -> DataFrame:
    """Pairs of names of one type where the words of ``name`` all occur in ``fuller_name``.

    A name is looked up by its rarest word only, so frequent words such as "Bank" bring
    few names together; the other words are then compared.  Of two names with the same
    words the smaller one is ``name``.  With each name comes its number of articles, and
    ``has_rule`` says whether a synonym rule joins the two already.
    """
    key = ["entity_name", "entity_type_id"]
    names = (entity.where(F.col("entity_name").isNotNull() & F.col("entity_type_id").isNotNull()).select(*key).distinct()
             .withColumn("words", name_words(F.col("entity_name"))))
    words = names.select("*", F.explode("words").alias("word"))
    frequency = words.groupBy("entity_type_id", "word").agg(F.count(F.lit(1)).alias("names"))
    rarest = (words.select(*key, "word").join(frequency, ["entity_type_id", "word"])
              .groupBy(*key).agg(F.min(F.struct("names", "word")).alias("rarest")).select(*key, "rarest.word")
              .withColumn("words", name_words(F.col("entity_name"))))
    fuller = words.select("entity_type_id", "word", F.col("entity_name").alias("fuller_name"), F.col("words").alias("fuller_words"))
    within = F.size(F.array_except("words", "fuller_words")) == 0
    once = (F.size("words") < F.size("fuller_words")) | (F.col("entity_name") < F.col("fuller_name"))
    pairs = (rarest.join(fuller, ["entity_type_id", "word"]).where(within & once & (F.col("entity_name") != F.col("fuller_name")))
             .select(F.col("entity_name").alias("name"), "fuller_name", "entity_type_id"))

    linked = (news_x_entity.select("news_id", "entity_id").join(entity.select("entity_id", *key), "entity_id")
              .groupBy(*key).agg(F.countDistinct("news_id").alias("n")))
    count_of = lambda name, count: linked.select(F.col("entity_name").alias(name), "entity_type_id", F.col("n").alias(count))
    rules = synonym_rules.select(fold("synonim_entity_nm").alias("a"), fold("entity_nm").alias("b"))
    rules = rules.unionByName(rules.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().withColumn("known", F.lit(True))
    return (pairs.join(count_of("name", "articles"), ["name", "entity_type_id"], "left")
            .join(count_of("fuller_name", "fuller_articles"), ["fuller_name", "entity_type_id"], "left")
            .join(rules, (fold("name") == F.col("a")) & (fold("fuller_name") == F.col("b")), "left")
            .select("name", "fuller_name", "entity_type_id", F.coalesce("articles", F.lit(0)).alias("articles"),
                    F.coalesce("fuller_articles", F.lit(0)).alias("fuller_articles"), F.coalesce("known", F.lit(False)).alias("has_rule")))
