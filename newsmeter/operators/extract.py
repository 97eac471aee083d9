"""Dictionary entity extraction from item descriptions, as Spark joins.

The text of each kept item is cut into alternating runs of word characters
(Unicode letters and digits) and other characters in one pass of the JVM.
A run of word characters is a token.  A dictionary form can only occur where
its own first token lines up with a whole token of the text (the characters
around a match must not be word characters), so forms are joined to text
tokens on that first token; each candidate is then checked against the text
itself.  Leftmost-longest selection is a fold over one item's candidates,
sorted by position: a group as large as one text's matches, never more.

The dictionary is joined, not broadcast by hand: adaptive execution
broadcasts it while it is small and falls back to a shuffle join, with skew
splitting for frequent tokens, when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]"
NON_WORD = r"[^\p{L}\p{N}]"
_RUN_SPLIT = rf"(?<={WORD})(?={NON_WORD})|(?<={NON_WORD})(?={WORD})"
_SENTENCE_END = r"(?U)[.!?…]+(?=\s)"
_SENTENCE_END_AT_TEXT_END = r"[.!?…]$"
_PAIR = "\u0001"   # joins the two tokens of a pair anchor; never inside a token


def strip_text(c):
    """Remove surrounding white space (Unicode white space, as Python strip)."""
    return F.regexp_extract(c, r"(?Us)^\s*(.*\S)?", 1)


def item_texts(valid: DataFrame) -> DataFrame:
    """(file_name, item_pos, text) of kept items, white space stripped."""
    return valid.select("file_name", "item_pos", strip_text(F.col("description")).alias("text"))


def text_tokens(texts: DataFrame) -> DataFrame:
    return _tokens(texts).drop("next_token")


def _tokens(texts: DataFrame) -> DataFrame:
    """One row per word token with its sentence number, token number and offset.

    The text is split into runs and each run is numbered; one window per item
    (ordered by run number) carries the running character offset, the token
    count and the sentence count.  A sentence boundary is a separator run that
    holds a sentence end and follows a token, so sentences without tokens are
    never numbered.  The window's partitions are single items; whole texts are
    shuffled for it, before they turn into many longer rows.
    """
    runs = texts.repartition("file_name", "item_pos").select("file_name", "item_pos", F.length("text").alias("n"),
                        F.posexplode(F.split(F.col("text"), _RUN_SPLIT)).alias("i", "run"))
    is_word = F.col("run").rlike("^" + WORD)
    w = Window.partitionBy("file_name", "item_pos").orderBy("i")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = runs.select(
        "file_name", "item_pos", "i", "run", "n", is_word.alias("word"),
        F.coalesce(F.sum(F.length("run")).over(before), F.lit(0)).alias("start"),
        F.sum(is_word.cast("int")).over(upto).alias("token_no"),
        F.lead("run", 2).over(w).alias("next_token"))
    at_end = (F.col("start") + F.length("run")) == F.col("n")
    ends = (~F.col("word") & (F.col("token_no") > 0)
            & (F.col("run").rlike(_SENTENCE_END) | (at_end & F.col("run").rlike(_SENTENCE_END_AT_TEXT_END))))
    numbered = flagged.withColumn(
        "sentence_no", F.lit(1) + F.coalesce(F.sum(ends.cast("int")).over(before), F.lit(0)))
    return (numbered.where(F.col("word") & (F.length("run") > 0))
            .select("file_name", "item_pos", F.col("sentence_no").cast("int").alias("sentence_no"),
                    F.col("token_no").cast("int").alias("token_no"), F.col("run").alias("token"),
                    F.col("start").cast("int").alias("start"), "next_token"))


def form_anchors(name_forms: DataFrame) -> DataFrame:
    """Each distinct form with its anchor and the anchor's offset in it.

    The anchor is the form's first token, followed by its second token when
    there is one: generic first words of multi-word names ("Bank", "Company")
    would otherwise pair every occurrence in the text with every such name.
    """
    forms = name_forms.select("form").distinct()
    toks = F.regexp_extract_all("form", F.lit(WORD + "+"), 0)
    first = F.get(toks, 0)
    anchor = F.when(F.size(toks) > 1, F.concat(first, F.lit(_PAIR), F.get(toks, 1))).otherwise(first)
    return (forms.select("form", anchor.alias("anchor"), (F.size(toks) > 1).alias("pair"),
                         (F.instr("form", first) - 1).alias("anchor_at"),
                         F.length("form").alias("form_len"))
            .where(F.col("anchor").isNotNull()))


def form_occurrences(texts: DataFrame, tokens: DataFrame, name_forms: DataFrame) -> DataFrame:
    """Every place (file_name, item_pos, start) where a form stands on word boundaries, overlapping ones too.

    ``tokens`` must carry ``next_token`` (see :func:`_tokens`).
    """
    anchors = form_anchors(name_forms).withColumn("anchor", F.xxhash64("anchor"))
    # Both anchor keys of every token position (the token, and the token with
    # the next one) come from one generator.  They are compared by hash, which is
    # shorter to shuffle; the text itself decides below.
    keys = (tokens.select("file_name", "item_pos", F.col("start").alias("tok_at"), F.explode(F.array(
                F.struct(F.xxhash64("token").alias("anchor"), F.lit(False).alias("pair")),
                F.struct(F.xxhash64(F.concat("token", F.lit(_PAIR), "next_token")).alias("anchor"), F.lit(True).alias("pair"))))
            .alias("k"), "next_token")
            .where(~F.col("k.pair") | F.col("next_token").isNotNull())
            .select("file_name", "item_pos", "tok_at", "k.anchor", "k.pair"))
    cand = (keys.join(anchors, ["anchor", "pair"])
            .select("file_name", "item_pos", (F.col("tok_at") - F.col("anchor_at")).alias("start"),
                    "form", "form_len")
            .where(F.col("start") >= 0))
    padded = texts.select("file_name", "item_pos", F.concat(F.lit(" "), "text", F.lit(" ")).alias("padded"))
    checked = cand.join(padded, ["file_name", "item_pos"])
    # The candidate with the characters before and after it.  Cutting it out reads the
    # text from its beginning, so that is done once, as the element of an array.
    place = F.array(F.substring("padded", F.col("start") + 1, F.col("form_len") + 2))
    hit = F.exists(place, lambda p: (F.length(p) == F.col("form_len") + 2) & (F.substring(p, F.lit(2), F.col("form_len")) == F.col("form"))
                   & ~p.rlike(rf"^{WORD}|{WORD}\z"))
    return checked.where(hit).select("file_name", "item_pos", "start", "form", "form_len")


def entity_spans(texts: DataFrame, tokens: DataFrame, name_forms: DataFrame) -> DataFrame:
    """Leftmost-longest dictionary matches on word boundaries, per item."""
    hits = form_occurrences(texts, tokens, name_forms)
    # Longest first at equal start, then a fold keeps matches that begin at or
    # after the end of the last kept one.
    per_item = hits.groupBy("file_name", "item_pos").agg(
        F.sort_array(F.collect_list(F.struct("start", (-F.col("form_len")).alias("neg_len"), "form"))).alias("c"))
    init = F.struct(F.lit(0).alias("end"),
                    F.array().cast("array<struct<start:int,form:string>>").alias("out"))

    def keep(acc, m):
        take = m["start"] >= acc["end"]
        return F.struct(F.when(take, m["start"] - m["neg_len"]).otherwise(acc["end"]).alias("end"),
                        F.when(take, F.concat(acc["out"], F.array(F.struct(m["start"].alias("start"),
                                                                           m["form"].alias("form")))))
                        .otherwise(acc["out"]).alias("out"))

    chosen = per_item.select("file_name", "item_pos", F.aggregate("c", init, keep)["out"].alias("m"))
    return (chosen.select("file_name", "item_pos", F.explode("m").alias("m"))
            .select("file_name", "item_pos", F.col("m.start").cast("int").alias("start"), F.col("m.form").alias("form")))


def normalized_entities(spans: DataFrame, name_forms: DataFrame) -> DataFrame:
    """Each span with every distinct (normal, type) its form maps to."""
    forms = name_forms.select("form", "normal", "entity_type").distinct()
    return (spans.join(forms, "form")
            .select("file_name", "item_pos", "start", "form", "normal", "entity_type"))


def item_entities(normalized: DataFrame) -> DataFrame:
    """Distinct typed names per item, case-sensitive, with their span counts."""
    return (normalized.groupBy("file_name", "item_pos", F.col("normal").alias("entity_nm"), "entity_type")
            .agg(F.count(F.lit(1)).alias("mentions")))
