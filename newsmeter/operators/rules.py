"""What the synonym and exclusion rules do to staged names, and rule audits.

Names are compared folded (Unicode full upper-casing, nothing trimmed).  The
rule tables are small; the staged batch is grouped with partial
aggregation, so the hot spelling is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmeter.functions.names import fold
from newsmeter.operators.core import one_hop_synonyms


def _padded(c: str):
    return F.col(c).rlike(r"(?U)^\s|\s$")


def typed_exclusions(stg_news: DataFrame, exclusion_rules: DataFrame) -> DataFrame:
    """Staged (name, type) that a typed exclusion removes at load, per rule."""
    rules = exclusion_rules.where(F.col("entity_type_id").isNotNull()).select(
        F.col("entity_name").alias("rule_name"), fold("entity_name").alias("_n"),
        F.col("entity_type_id").alias("_t"))
    rows = stg_news.select("entity_nm", "entity_type", fold("entity_nm").alias("n"))
    return (rows.join(rules, (rows.n == rules._n) & (rows.entity_type == rules._t))
            .groupBy("entity_nm", "entity_type", "rule_name").agg(F.count(F.lit(1)).alias("rows")))


def alias_mentions(stg_news: DataFrame, synonym_rules: DataFrame) -> DataFrame:
    """Staged names that are aliases, with how many canonical names they have."""
    syn = one_hop_synonyms(synonym_rules)
    counted = (stg_news.select("entity_nm", "entity_type", fold("entity_nm").alias("alias_name"))
               .groupBy("entity_nm", "entity_type", "alias_name").agg(F.count(F.lit(1)).alias("rows")))
    return (counted.join(syn, "alias_name")
            .groupBy("entity_nm", "entity_type")
            .agg(F.first("rows").alias("rows"), F.countDistinct("canonical_name").alias("canonicals")))


def resolve_synonyms(stg_news: DataFrame, synonym_rules: DataFrame) -> DataFrame:
    """One-hop canonical names of each distinct folded staged name and type."""
    names = (stg_news.where(F.col("entity_nm").isNotNull())
             .select(fold("entity_nm").alias("entity_name"), "entity_type").distinct())
    syn = one_hop_synonyms(synonym_rules)
    return (names.join(syn, names.entity_name == syn.alias_name, "left")
            .select("entity_name", "entity_type",
                    F.coalesce("canonical_name", "entity_name").alias("resolved_name"))
            .distinct())


def synonym_rule_audit(synonym_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """Synonym rules likely to misbehave, one row per flagged rule."""
    r = synonym_rules.select("synonim_entity_nm", "entity_nm", fold("synonim_entity_nm").alias("ua"),
                             fold("entity_nm").alias("uc"))
    per_alias = r.groupBy("ua").agg(F.countDistinct("uc").alias("n_canon"))
    per_pair = r.groupBy("ua", "uc").agg(F.count(F.lit(1)).alias("n_same"))
    aliases = r.select(F.col("ua").alias("uc")).distinct().withColumn("chained", F.lit(True))
    names = (entity.select(F.col("entity_name").alias("uc")).distinct()
             .join(r.select("uc").distinct(), "uc", "left_semi")
             .withColumn("has_entity", F.lit(True)))
    out = (r.join(per_alias, "ua").join(per_pair, ["ua", "uc"]).join(aliases, "uc", "left")
           .join(names, "uc", "left")
           .select("synonim_entity_nm", "entity_nm",
                   (F.col("n_canon") >= 2).alias("multi_canonical"),
                   (F.col("n_same") >= 2).alias("case_duplicate"),
                   F.coalesce("chained", F.lit(False)).alias("chained"),
                   (F.col("ua") == F.col("uc")).alias("self_map"),
                   F.col("has_entity").isNull().alias("canonical_missing"),
                   (_padded("synonim_entity_nm") | _padded("entity_nm")).alias("padded")))
    flags = ["multi_canonical", "case_duplicate", "chained", "self_map", "canonical_missing", "padded"]
    return out.where(" OR ".join(flags))


def exclusion_rule_audit(exclusion_rules: DataFrame, entity: DataFrame) -> DataFrame:
    """Exclusion rules that do not act as written, one row per flagged rule."""
    r = exclusion_rules.select("entity_name", "entity_type_id", fold("entity_name").alias("u"))
    dup = r.groupBy("u").agg(F.count(F.lit(1)).alias("n_same"))
    ents = (entity.select(F.col("entity_name").alias("u"), F.col("entity_type_id").alias("et"))
            .join(r.select("u").distinct(), "u", "left_semi"))
    per_name = ents.groupBy("u").agg(F.collect_set("et").alias("types"))
    out = (r.join(dup, "u").join(per_name, "u", "left")
           .select("entity_name", "entity_type_id",
                   F.col("entity_type_id").isNull().alias("null_type"),
                   F.col("types").isNull().alias("no_entity"),
                   (F.col("entity_type_id").isNotNull() & F.col("types").isNotNull()
                    & ~F.coalesce(F.array_contains("types", F.col("entity_type_id")), F.lit(False)))
                   .alias("type_mismatch"),
                   _padded("entity_name").alias("padded"),
                   (F.col("n_same") >= 2).alias("case_duplicate")))
    return out.where("null_type OR no_entity OR type_mismatch OR padded OR case_duplicate")


def synonym_chains(synonym_rules: DataFrame) -> DataFrame:
    """Names reachable from each alias by two or more rule edges.

    Shortest distances are found breadth first: each round joins the newest
    frontier to the edge list and keeps pairs not reached before, and it stops
    when a round adds nothing (at most one round per distinct name).  The edge
    list is the rule table, a few dozen rows.
    """
    edges = (synonym_rules.select(fold("synonim_entity_nm").alias("a"), fold("entity_nm").alias("b"))
             .where(F.col("a") != F.col("b")).distinct().cache())
    dist = edges.withColumn("d", F.lit(1))
    frontier = dist
    limit = (edges.select("a").union(edges.select("b")).distinct().count() + 1)
    for _ in range(limit):
        step = (frontier.alias("f").join(edges.alias("e"), F.col("f.b") == F.col("e.a"))
                .select(F.col("f.a").alias("a"), F.col("e.b").alias("b"), (F.col("f.d") + 1).alias("d"))
                .join(dist.select("a", "b"), ["a", "b"], "left_anti")
                .groupBy("a", "b").agg(F.min("d").alias("d"))).cache()
        if step.isEmpty():
            break
        dist = dist.unionByName(step).cache()
        frontier = step
    # two or more edges: one edge a -> x, then a shortest path x -> b
    two = (edges.alias("e").join(dist.alias("p"), F.col("e.b") == F.col("p.a"))
           .groupBy(F.col("e.a").alias("alias"), F.col("p.b").alias("reaches"))
           .agg((F.min("p.d") + 1).cast("int").alias("hops")))
    sources = edges.select(F.col("a").alias("reaches")).distinct().withColumn("has_out", F.lit(True))
    return (two.join(sources, "reaches", "left")
            .select("alias", "reaches", "hops", F.col("has_out").isNull().alias("terminal")))
