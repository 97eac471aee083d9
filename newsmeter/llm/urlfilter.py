"""Judge page URLs by host and path rules.

Each URL is expanded into expressions made of a host suffix and a path
prefix.  Expressions meet the rules in an equi-join on a short hash prefix;
the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules up to this many are sent to every executor; more are joined by shuffle.
BROADCAST_RULES = 200_000
#: Copies of each rule in the shuffled join, so that one frequent expression spreads over as many tasks.
SALTS = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column) -> Column:
    """The host itself and every parent domain."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def path_prefixes(path: Column, lengths: list[int]) -> Column:
    """Prefixes of the path that are as long as some rule's path."""
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(path))
    return F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page row: page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the page's path starts with the rule's path.
    Of the rules that fit, the one with the longest host and path together wins,
    then the one with the longer host; of equal rules, a blocking one.  Pages that
    no rule fits get a null rule and the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path.  Repeated
    page rows stay repeated.  Rules with a null are ignored, and so are further
    columns of ``pages``.  No pages give an empty result.
    """
    digest = lambda host, path: F.sha2(F.concat_ws("\n", host, path), 256)
    short = lambda column: F.substring(column, 1, 8)
    rules = rules.select("host", "path", "verdict").dropna()
    # Path lengths are small integers; there are no more of them than letters in the longest rule.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    # One number orders the rules and says where host and path end: both lengths, then block before allow.
    strength = (F.length("host") + F.length("path")) * F.lit(1 << 21).cast("long") + F.length("host") * 2 + (F.col("verdict") == "block").cast("int")
    rules = (rules.select(digest("host", "path").alias("_rule"), strength.alias("_strength"))
             .groupBy("_rule").agg(F.max("_strength").alias("_strength"))
             .withColumn("_short", short("_rule")))

    urls = pages.groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("_copies")).select(
        "page_id", "url", "_copies", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    tried = (urls.withColumn("_suffix", F.explode(host_suffixes(F.col("host"))))
             .withColumn("_prefix", F.explode_outer(path_prefixes(F.col("path"), lengths)))
             .withColumn("_digest", digest("_suffix", "_prefix")).withColumn("_short", short("_digest")))
    if rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:
        met = tried.join(F.broadcast(rules), "_short", "left")
    else:
        met = (tried.withColumn("_salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
               .join(rules.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>"))),
                     ["_short", "_salt"], "left"))
    best = (met.groupBy("page_id", "url", "host", "path", "_copies")
            .agg(F.max(F.when(F.col("_digest") == F.col("_rule"), F.col("_strength"))).alias("_best")))
    host_length = F.shiftright(F.col("_best").bitwiseAND((1 << 21) - 1), 1).cast("int")
    path_length = F.shiftright("_best", 21).cast("int") - host_length
    return best.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(
        "page_id", "host", "path",
        F.when(F.col("_best").isNotNull(), F.concat(F.right("host", host_length), F.left("path", path_length))).alias("rule"),
        F.when(F.col("_best").isNull(), default).when(F.col("_best") % 2 == 1, "block").otherwise("allow").alias("verdict"))
