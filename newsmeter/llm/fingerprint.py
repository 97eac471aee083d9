"""SimHash fingerprints of documents, and the search for close ones.

The words of a text vote on the 64 bits of its fingerprint with their hashes.
Longer words are rarer and say more about a text, so a word's weight grows with
the square of its length.  Long runs without white space, such as Chinese or
Japanese sentences, vote with every three letters in a row instead.  Texts that
share most of their words get fingerprints that differ in few bits.

Votes are counted in whole-stage generated code: each of 32 sums holds the
counters of two bits, and words never leave the task that reads their text.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmeter.session import checkpoint_root

BITS = 64
#: Bytes of text in a range of doc_id that is ordered as one.
RANGE_BYTES = 1 << 20
#: From here on ranges grow instead, so that a table of them always fits every executor.
MOST_RANGES = 1_000_000
#: Letters of the longest word that is one term; from here on, its weight would no longer grow.
LONGEST_WORD = 16
SPACE, LETTER = r"[\h\v]", r"[^\h\v]"
#: Each letter of a longer run that two more follow; the last match takes those two along.
LONG_RUN = (rf"(?:(?<!{LETTER})(?={LETTER}{{{LONGEST_WORD + 1}}})|\G(?!\A))"
            rf"({LETTER})(?=({LETTER}{{2}}))(?:{LETTER}{{2}}(?!{LETTER}))?")


def word_weight(word: Column) -> Column:
    """0 for an empty word, 1 to 16 for words of up to 16 letters and more."""
    letters = F.least(F.length(word), F.lit(LONGEST_WORD))
    return F.ceil(letters * letters / LONGEST_WORD)


def terms(text: Column) -> Column:
    """The words of a text, and every three letters in a row of words of more than 16 letters."""
    triples = lambda word: F.split(F.regexp_replace(word, LONG_RUN, "$1$2 "), " ")
    return F.flatten(F.transform(F.split(text, f"{SPACE}+"), lambda word: F.when(F.length(word) <= LONGEST_WORD, F.array(word)).otherwise(triples(word))))


def voted_bits(votes: DataFrame, keys: list[str]) -> DataFrame:
    """One SimHash for each distinct value of ``keys``, in the long column ``simhash``.

    ``votes`` has the long columns ``hash`` and ``weight``.  A bit of the result is
    set if it is set in hashes of more than half the weight; without any weight
    the result is 0.
    """
    low_bit_of_each_half = F.lit((1 << 32) + 1)
    counts = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(low_bit_of_each_half) * F.col("weight")).alias(f"_votes{k}")
              for k in range(32)]
    elected = lambda votes, bit: F.when(votes * 2 > F.col("_total"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0))
    bits = [elected(F.col(f"_votes{k}").bitwiseAND(F.lit((1 << 32) - 1)), k) for k in range(32)]
    bits += [elected(F.shiftrightunsigned(f"_votes{k}", 32), k + 32) for k in range(32)]
    return (votes.groupBy(*keys).agg(F.sum("weight").alias("_total"), *counts)
            .select(*keys, reduce(Column.bitwiseOR, bits).cast("long").alias("simhash")))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Columns ``keys``, which tell the rows apart, and the ``simhash`` of the column ``text``.

    Words end at any white space.  A null or blank text has fingerprint 0.
    """
    words = texts.select(*keys, F.explode(terms(F.coalesce("text", F.lit("")))).alias("_word"))
    return voted_bits(words.select(*keys, F.xxhash64("_word").alias("hash"), word_weight(F.col("_word")).alias("weight")), keys)


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the two texts' weighted words, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(pi / BITS)))


def as_hex(simhash: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def close_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has a column ``simhash``; repeats count once and nulls not at all.
    The 64 bits are cut into ``blocks``.  Two fingerprints within the radius agree
    in at least ``blocks - radius`` blocks, so there is one table for every choice
    of that many blocks, keyed by their bits, and each close pair meets in at least
    one table.  More blocks mean more tables with longer keys, for larger corpora.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keyed = (prints.select("simhash").where(F.col("simhash").isNotNull()).distinct()
             .select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(signed(m))) for m in masks]))
                     .alias("_table", "_key")))
    left, right = keyed.withColumnRenamed("simhash", "a"), keyed.withColumnRenamed("simhash", "b")
    near = (F.col("a") < F.col("b")) & (differing_bits(F.col("a"), F.col("b")) <= radius)
    return left.join(right, ["_table", "_key"]).where(near).select("a", "b").distinct()


def close_documents(prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct ``simhash``: how many other rows lie within the radius, as ``n_close``."""
    counts = prints.groupBy("simhash").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = close_fingerprints(counts, radius)
    links = pairs.select(F.col("a").alias("simhash"), F.col("b").alias("_other")).unionAll(pairs.select("b", "a"))
    others = (links.join(counts.select(F.col("simhash").alias("_other"), "_rows"), "_other")
              .groupBy("simhash").agg(F.sum("_rows").alias("_others")))
    return counts.join(others, "simhash", "left").select(
        "simhash", (F.col("_rows") - 1 + F.coalesce("_others", F.lit(0))).alias("n_close"))


def with_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text) with ``_own``, the number of the range of descending doc_ids that a row belongs to.

    Ranges hold about as many rows each, and there are more of them the more text there
    is.  They are cut in two steps, by quantiles of all ids and then of each part's.
    Rows without an id make up the last range.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    steps = ceil(min(size / RANGE_BYTES + 2, MOST_RANGES) ** 0.5)
    cuts = F.percentile_approx("doc_id", [i / steps for i in range(1, steps)], 10_000)
    above = lambda cuts: F.size(F.filter(cuts, lambda cut: cut > F.col("doc_id")))
    parts = F.lit(rows.agg(cuts).first()[0] or []).cast("array<long>")
    rows = rows.withColumn("_part", F.when(F.col("doc_id").isNull(), steps).otherwise(above(parts)))
    # At most as many rows as there are steps.
    finer = rows.groupBy("_part").agg(F.coalesce(cuts, F.array().cast("array<long>")).alias("_cuts"))
    within = F.when(F.col("doc_id").isNull(), 0).otherwise(above(F.col("_cuts")))
    return (rows.join(F.broadcast(finer), "_part")
            .select("doc_id", "text", (F.col("_part") * steps + within).cast("long").alias("_own")))


def in_order(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id, each with the text and the place of the next; the last is followed by the first.

    Columns: doc_id, text, next_text, and the long ``range``, ``place`` and
    ``next_place``.  Places are unique.  The order is found within ranges of doc_id;
    the first document of each range is also sent to the range before it, so that
    no task sees more than its own range.  Rows that repeat an id follow each other
    in order of their texts' hashes, and rows without an id come last.
    """
    rows = with_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.withColumn("_rank", F.struct(F.coalesce(-F.col("doc_id"), F.lit(0)).alias("id"), F.xxhash64("text").alias("tie")))

    # One row for each range: its first document, which the range before it must see too.
    heads, all_ranges = rows.groupBy("_own").agg(F.min("_rank").alias("_rank")), Window.partitionBy(F.lit(0))
    guests = heads.withColumn("_guest_of", F.coalesce(F.lag("_own").over(all_ranges.orderBy("_own")), F.max("_own").over(all_ranges)))
    seen = rows.join(F.broadcast(guests), ["_own", "_rank"], "left").withColumn("_seen", F.explode(F.filter(
        F.array(F.struct(F.col("_own").alias("range"), F.lit(False).alias("guest")),
                F.struct(F.col("_guest_of").alias("range"), F.lit(True).alias("guest"))), lambda x: x["range"].isNotNull())))
    line = Window.partitionBy("range").orderBy("guest", "_rank")
    place = lambda within, number: F.shiftleft(within, 40) + number
    return (seen.select("doc_id", "text", "_rank", "_own", "_seen.*")
            .withColumns({"next_text": F.lead("text").over(line), "_next_own": F.lead("_own").over(line),
                          "_next_is_guest": F.lead("guest").over(line), "_number": F.row_number().over(line)})
            .where(~F.col("guest"))
            .select("doc_id", "text", "next_text", "range", place(F.col("range"), F.col("_number")).alias("place"),
                    F.when(F.col("_next_is_guest"), place(F.col("_next_own"), F.lit(1)))
                    .otherwise(place(F.col("range"), F.col("_number") + 1)).alias("next_place")))


def compare_with_edits(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edited text has the last third of the letters replaced by as many from the
    start of the next document, by descending doc_id (see ``in_order``).  Columns:
    doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint (16
    hexadecimal digits), near_edited and near_next (likeness to the edited text
    and to the next document, 0 to 1), and n_close, the number of other documents
    whose fingerprints differ in at most ``radius`` bits.

    A null text counts as empty; empty texts have fingerprint 0.  Repeated rows
    stay repeated.  No rows give an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    length = F.length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = F.concat(F.left("text", length - replaced), F.left("next_text", replaced))
    versions = (in_order(docs)
                .select("doc_id", "range", "place", "next_place", length.cast("long").alias("n_chars"), "text", edited.alias("_edited"))
                .withColumn("edited_sha256", F.sha2("_edited", 256))
                .withColumn("_version", F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"),
                                                          F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text")))))
                .select("doc_id", "range", "place", "next_place", "n_chars", "edited_sha256", "_version.*"))
    # ``range`` among the keys lets the votes be counted where the texts already are.
    prints = fingerprints(versions, ["range", "place", "next_place", "doc_id", "n_chars", "edited_sha256", "edited"]).checkpoint()
    originals = prints.where(~F.col("edited"))
    changed = prints.where("edited").select("place", F.col("simhash").alias("_edited"))
    following = originals.select(F.col("place").alias("next_place"), F.col("simhash").alias("_next"))
    return (originals.join(changed, "place").join(following, "next_place").join(close_documents(originals, radius), "simhash")
            .select("doc_id", "n_chars", "edited_sha256", as_hex(F.col("simhash")).alias("fingerprint"),
                    as_hex(F.col("_edited")).alias("edited_fingerprint"),
                    likeness(F.col("simhash"), F.col("_edited")).alias("near_edited"),
                    likeness(F.col("simhash"), F.col("_next")).alias("near_next"), "n_close"))
