"""Remove lines that many sites share.

Every line is known by the hash of its trimmed text.  HyperLogLog sketches of the
sites that carry a line are merged by aggregation; lines whose estimate lies near
the threshold get an exact count.  Lines on enough sites are boilerplate and
leave every document.

A text that was copied to many sites proves nothing about its lines, so copies
and near copies count as one document.  They are found by MinHash: texts whose
smallest shingles agree in one band are linked, and links are followed.

In a large corpus any common sentence turns up on every site now and then.  So a
site counts for a line only if a certain share of its documents carry it.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmeter.llm.near_duplicates import connected_components
from newsmeter.session import checkpoint_root

#: log2 of the sketch size; the standard error is about 1.04 / sqrt(2 ** LG_K), here 3 %.
LG_K = 10
#: Estimates within this share of the threshold are counted exactly; over six standard errors.
DOUBT = 0.2
#: Texts that share 80 % of their shingles meet in one of the bands in 98 of 100 cases, those that share 20 % in one.
BANDS, BAND_ROWS = 8, 4
WORDS_PER_SHINGLE = 3


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def document_lines(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``doc_id``, ``copy``, the hash of the text, ``site`` and ``line``, the hash, of every line with so many characters."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.col("source").alias("site"),
                        F.explode(F.split("text", "\n")).alias("_line"))
    return lines.where(F.length(F.btrim("_line")) >= max(min_letters, 1)).select("doc_id", "copy", "site", line_hash(F.col("_line")).alias("line"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``copy`` and ``group`` of the texts that have near copies; a group is named by its smallest ``copy``."""
    words = docs.where("text is not null").select(F.xxhash64("text").alias("copy"), F.split(F.btrim("text"), r"\s+").alias("_words"))
    count = F.greatest(F.size("_words") - WORDS_PER_SHINGLE + 1, F.lit(1))
    names = [f"_word{i}" for i in range(WORDS_PER_SHINGLE)]
    shingles = words.select("copy", F.inline(F.arrays_zip(*[F.slice("_words", i + 1, count) for i in range(WORDS_PER_SHINGLE)]))
                            .alias(*names)).select("copy", F.xxhash64(*names).alias("_hash"))
    # The hash nearest to a random number is a random shingle, and the same one in texts that share it.
    draw = random.Random(0)
    nearest = [F.min(F.col("_hash").bitwiseXOR(F.lit(draw.getrandbits(64) - (1 << 63)))).alias(f"_min{i}") for i in range(BANDS * BAND_ROWS)]
    bands = [F.xxhash64(F.lit(b), *[f"_min{b * BAND_ROWS + i}" for i in range(BAND_ROWS)]) for b in range(BANDS)]
    banded = shingles.groupBy("copy").agg(*nearest).select("copy", F.explode(F.array(*bands)).alias("_band")).checkpoint()
    first = banded.groupBy("_band").agg(F.min("copy").alias("a"), F.count(F.lit(1)).alias("_texts")).where("_texts > 1")
    links = banded.join(first, "_band").select("a", F.col("copy").alias("b"))
    return connected_components(links).select(F.col("node").alias("copy"), F.col("root").alias("group"))


def independent_lines(lines: DataFrame, groups: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``site``, once for each group of copies that carries the line, without lines on too few rows.

    Of the sites that have the copies, one is drawn by hash, so that no site is preferred.
    """
    frequent = lines.groupBy("line").agg(F.count("site").alias("_rows")).where(F.col("_rows") >= min_sites).select("line")
    placed = lines.where(F.col("site").isNotNull()).join(frequent, "line").join(groups, "copy", "left")
    group = F.coalesce("group", "copy")
    return (placed.select("line", group.alias("group"), F.struct(F.xxhash64("site", group).alias("draw"), "site").alias("_site"))
            .groupBy("line", "group").agg(F.min("_site").alias("_site")).select("line", "_site.site"))


def regular_lines(independent: DataFrame, docs: DataFrame, min_share: float) -> DataFrame:
    """``line`` and ``site``, once, where at least ``min_share`` of the site's documents carry the line."""
    sizes = docs.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("site")).agg(F.count(F.lit(1)).alias("_documents"))
    carried = independent.groupBy("line", "site").agg(F.count(F.lit(1)).alias("_rows"))
    return carried.join(sizes, "site").where(F.col("_rows") >= min_share * F.col("_documents")).select("line", "site")


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``n_sites`` of the lines that at least ``min_sites`` sites carry.

    The number is exact near the threshold and an estimate far above it.  Lines
    without a site count for no site.
    """
    # Rows bound sites from above, so lines with fewer rows need no sketch.
    frequent = lines.groupBy("line").agg(F.count("site").alias("_rows")).where(F.col("_rows") >= min_sites).select("line")
    sketched = (lines.join(frequent, "line").where(F.col("site").isNotNull())
                .groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("n_sites"))
                .where(F.col("n_sites") >= min_sites * (1 - DOUBT)))
    sure = sketched.where(F.col("n_sites") > min_sites * (1 + DOUBT))
    doubtful = sketched.where(F.col("n_sites") <= min_sites * (1 + DOUBT)).select("line")
    exact = (lines.join(doubtful, "line").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("n_sites")).where(F.col("n_sites") >= min_sites))
    return sure.unionAll(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, min_share: float = 0.003, min_letters: int = 1) -> DataFrame:
    """One row per document row: doc_id, text without boilerplate, n_lines, n_removed.

    A line is boilerplate if at least ``min_sites`` sites (the column ``source``)
    carry it in texts of their own, each in at least ``min_share`` of its documents: copies
    and near copies of one text count for one site together.  Lines of fewer than
    ``min_letters`` characters stay, as ordinary sentences can be that short.  Outer spaces do not matter.  Blank lines stay.  A null text stays null
    and has no lines.  Documents without a source are cleaned too but count for no
    site.  Rows that repeat a doc_id are cleaned each by its own lines.  Other
    columns are ignored; no documents give an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    carried = document_lines(docs, min_letters).checkpoint()  # numbers only, so that the texts are split once
    independent = regular_lines(independent_lines(carried, near_copies(docs), min_sites), docs, min_share).checkpoint()
    drop = (carried.join(shared_lines(independent, min_sites).select("line"), "line")
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop")))
    marked = rows.join(drop, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("_drop", line_hash(line))))
    return marked.select("doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("n_removed"))
