"""Stories: articles of all sources that report the same event, known by the entities they name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmeter.session import checkpoint_root


def alike_articles(facts: DataFrame, max_days: int, min_shared: int, min_percent: int) -> DataFrame:
    """Pairs (a, b) that link all articles that are alike, directly or through others.

    Articles of one day with the same entities form a chain.  One of each such group
    is compared with others: two sets that share ``min_percent`` of their entities
    have one of their rarest entities in common, so only these bring articles together.
    """
    rarity = facts.groupBy("entity_id").agg(F.countDistinct("news_id").alias("_articles"))
    sets = (facts.select("news_id", "news_date", "entity_id").distinct().join(rarity, "entity_id")
            .groupBy("news_id", "news_date").agg(F.sort_array(F.collect_list(F.struct("_articles", "entity_id"))).alias("_named"))
            .where(F.size("_named") >= min_shared)
            .select("news_id", "news_date", F.col("_named.entity_id").alias("names")))
    same = Window.partitionBy("news_date", "names")
    grouped = sets.withColumn("first", F.min("news_id").over(same)).checkpoint()
    chains = grouped.where(F.col("news_id") != F.col("first")).select(F.col("first").alias("a"), F.col("news_id").alias("b"))
    # Of n entities at most n - ceil(share * n) can be missing in a set that is alike.
    rarest = F.slice("names", 1, F.size("names") - F.ceil(F.size("names") * min_percent / 100).cast("int") + 1)
    keyed = grouped.where(F.col("news_id") == F.col("first")).select("news_id", "news_date", "names", F.explode(rarest).alias("key"))
    earlier = keyed.select(F.col("news_id").alias("a"), F.col("names").alias("a_names"), "key", F.col("news_date").alias("a_date"), F.col("news_date").alias("day"))
    later = keyed.select(F.col("news_id").alias("b"), F.col("names").alias("b_names"), "key", F.col("news_date").alias("b_date"),
                         F.explode(F.sequence(F.date_sub("news_date", max_days), "news_date")).alias("day"))
    shared = F.size(F.array_intersect("a_names", "b_names"))
    enough = (shared >= min_shared) & (100 * shared >= min_percent * (F.size("a_names") + F.size("b_names") - shared))
    once = (F.col("a_date") < F.col("b_date")) | (F.col("a") < F.col("b"))
    return chains.unionByName(earlier.join(later, ["key", "day"]).where(once & enough).select("a", "b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node of ``links`` (a, b).

    Each round ties the larger neighbours of a node to its smallest one, then all
    neighbours of a node that are no larger.  Chains halve, so few rounds are needed,
    and a node with many links needs no list of them.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = F.least(F.col("node"), F.min("root").over(Window.partitionBy("node")))
        large = both.withColumn("least", least).where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        small = large.withColumn("least", F.min("root").over(Window.partitionBy("node")))
        tied = (small.where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
                .unionByName(small.select("node", F.col("least").alias("root"))).distinct().checkpoint())
        if tied.exceptAll(edges).isEmpty() and edges.exceptAll(tied).isEmpty():
            return tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct())
        edges = tied


def stories(facts: DataFrame, max_days: int = 1, min_shared: int = 3, min_percent: int = 75) -> DataFrame:
    """Every article that is part of a story, with the story's smallest article id, sizes and dates.

    ``facts`` are rows of ``relations.article_entities``.  Two articles are alike if their
    dates are at most ``max_days`` apart and they share at least ``min_shared`` entities, which
    make up ``min_percent`` or more of all that either names.  Chains of alike articles form a story.
    """
    checkpoint_root(facts.sparkSession)
    members = smallest_reachable(alike_articles(facts, max_days, min_shared, min_percent))
    articles = facts.select("news_id", "news_date", "news_src_id").distinct()
    placed = members.select(F.col("node").alias("news_id"), F.col("root").alias("story_id")).join(articles, "news_id")
    sizes = placed.groupBy("story_id").agg(F.count(F.lit(1)).alias("articles"), F.countDistinct("news_src_id").alias("sources"),
                                           F.min("news_date").alias("first_date"), F.max("news_date").alias("last_date"))
    return placed.select("news_id", "story_id").join(sizes, "story_id").select("news_id", "story_id", "articles", "sources", "first_date", "last_date")
