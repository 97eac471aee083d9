"""A tagger for names that the dictionary lacks, learned from the names it has.

Names are runs of capitalised or quoted words.  How a word ends says much about its
name: its type, and how its dictionary form ends.  The dictionary teaches this: for
every ending, Spark counts the forms that have it, by type and by the change to their
dictionary form.  Runs in the texts that are no listed name are counted too; they keep
ordinary words at the beginning of sentences apart from names.

The counts are the model.  They are saved as a table, and :class:`EndingTagger` applies
them to any text, also as the tagger of ``model.model_entities``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmeter.operators.extract import _tokens, form_occurrences
from newsmeter.session import checkpoint_root

#: A capitalised word, or anything in quotation marks.
WORD = re.compile(r"«[^«»]{1,80}»|(?<![^\W_])[^\W\d_a-zа-яё][^\W_]*(?:-[^\W_]+)*")
SENTENCE_START = re.compile(r"(?:^|[.!?…>]\s*)$")
MAX_WORDS = 3
#: Letters of the longest ending, and the least number of different runs that must share an ending to trust it.
LONGEST_ENDING, LEAST_RUNS = 8, 4
#: Label of runs that are no listed name; other labels hold the type and a change for each word.
NO_NAME = ""
#: A word that begins a sentence each time, so many times, is an ordinary one.
ORDINARY_TIMES = 5


def runs(text: str) -> Iterator[tuple[int, list[str], bool]]:
    """(offset, words, whether a sentence starts there) of the longest runs of name-like words, one space apart."""
    words, start, end = [], 0, -2
    for m in WORD.finditer(text):
        if m.start() != end + 1 or text[end] != " ":
            if words:
                yield start, words, bool(SENTENCE_START.search(text, max(0, start - 3), start))
            words, start = [], m.start()
        words.append(m[0])
        end = m.end()
    if words:
        yield start, words, bool(SENTENCE_START.search(text, max(0, start - 3), start))


def endings(words: list[str]) -> Iterator[list[str]]:
    """For each word its possible endings, longest first, marked with the word's place; a quoted word has one."""
    for i, word in enumerate(words):
        place = f"{len(words)}{i}"
        if word.startswith("«"):
            yield [f"{place}»"]
        else:
            whole = [f"{place}^{word}"] if len(word) <= LONGEST_ENDING else []
            yield whole + [f"{place}{word[-n:]}" for n in range(min(len(word), LONGEST_ENDING), 0, -1)]


def label(form: str, normal: str, entity_type: str) -> str | None:
    """Type and, for each word, the letters to cut off and to add for the dictionary form."""
    words, normals = form.split(" "), normal.split(" ")
    if len(words) != len(normals):
        return None
    changes = []
    for word, base in zip(words, normals):
        same = next((i for i, (a, b) in enumerate(zip(word, base)) if a != b), min(len(word), len(base)))
        changes.append(f"{len(word) - same}{base[same:]}")
    return " ".join([entity_type, *changes])


def apply_label(words: list[str], found: str) -> tuple[str, str]:
    """(dictionary form, type) of a name under a label."""
    entity_type, *changes = found.split(" ")
    cut = [re.match(r"(\d+)(.*)", change).groups() for change in changes]
    return " ".join(word[:len(word) - int(n)] + added for word, (n, added) in zip(words, cut)), entity_type


class EndingTagger:
    """Finds names by the endings of their words; ``counts`` maps an ending to the number of runs by label."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.counts = counts
        self.ordinary = {ending[1:] for ending in counts if ending.startswith("^")}

    def classify(self, words: list[str]) -> str:
        """The most likely label of a run of words: every word votes with its longest known ending."""
        votes = []
        for options in endings(words):
            known = next((self.counts[e] for e in options if e in self.counts), None)
            if known is None:
                return NO_NAME
            votes.append(known)
        totals = [sum(v.values()) for v in votes]
        score = lambda found: sum(log((v.get(found, 0) + 0.01) / total) for v, total in zip(votes, totals))
        return max(sorted(set().union(*votes)), key=score)

    def names(self, text: str) -> Iterator[tuple[str, str, str]]:
        """(form, dictionary form, type) of the names in a text, longest first from left to right."""
        for _, words, starts in runs(text):
            i = 0
            while i < len(words):
                for n in range(min(MAX_WORDS, len(words) - i), 0, -1):
                    part = words[i:i + n]
                    found = NO_NAME if i == 0 and starts and part[0] in self.ordinary else self.classify(part)
                    if found != NO_NAME:
                        yield " ".join(part), *apply_label(part, found)
                        break
                i += n

    def __call__(self, text: str) -> Iterator[tuple[str, str]]:
        return ((normal, entity_type) for _, normal, entity_type in self.names(text))


def train(texts: DataFrame, name_forms: DataFrame) -> DataFrame:
    """The model: rows (ending, label, runs), from all ``texts`` and the dictionary's forms.

    Different runs are counted, not occurrences, so that a frequent name that the
    dictionary lacks weighs as little as a rare one.  Only endings of several runs are
    kept, so the model grows with the language's endings and not with the texts.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
            for text in batch["text"]:
                for _, words, starts in runs(text or ""):
                    for i in range(len(words)):
                        for n in range(1, min(MAX_WORDS, len(words) - i) + 1):
                            seen = found["\t".join(words[i:i + n])]
                            seen[0] += 1
                            seen[1] += starts and i == 0
            yield pd.DataFrame([(run, *seen) for run, seen in found.items()], columns=["run", "times", "starts"])

    def labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = [label(*row) for row in zip(batch["form"], batch["normal"], batch["entity_type"])]
            yield pd.DataFrame({"form": batch["form"], "label": labels}).dropna()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(ending, found) for run, found in zip(batch["run"], batch["label"]) for options in endings(run.split("\t")) for ending in options]
            yield pd.DataFrame(rows, columns=["ending", "label"])

    seen = (texts.select("text").mapInPandas(cut, "run string, times long, starts long")
            .groupBy("run").agg(F.sum("times").alias("times"), F.sum("starts").alias("starts")))
    labels = (name_forms.select("form", "normal", "entity_type").mapInPandas(labelled, "form string, label string")
              .groupBy("form").agg(F.min("label").alias("label")))
    others = seen.withColumn("form", F.translate("run", "\t", " ")).join(labels, "form", "left_anti").withColumn("label", F.lit(NO_NAME))
    known = labels.select(F.translate("form", " ", "\t").alias("run"), "label")
    counted = (known.unionByName(others.select("run", "label")).mapInPandas(spread, "ending string, label string")
               .groupBy("ending", "label").agg(F.count(F.lit(1)).alias("runs")))
    trusted = counted.groupBy("ending").agg(F.sum("runs").alias("all")).where(F.col("all") >= LEAST_RUNS).select("ending")
    ordinary = (others.where((F.instr("run", "\t") == 0) & (F.col("times") >= ORDINARY_TIMES) & (F.col("times") == F.col("starts")))
                .select(F.concat(F.lit("^"), "run").alias("ending"), "label", F.col("times").alias("runs")))
    return counted.join(trusted, "ending").select("ending", "label", "runs").unionByName(ordinary)


def save(model: DataFrame, folder: str) -> None:
    model.write.parquet(folder)


def load(spark: SparkSession, folder: str) -> Callable[[], EndingTagger]:
    """A factory for the tagger saved in ``folder``; the model has a few thousand endings, whatever the size of the corpus."""
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in spark.read.parquet(folder).collect():
        counts[row["ending"]][row["label"]] = row["runs"]
    return lambda: EndingTagger(dict(counts))


def propose_name_forms(texts: DataFrame, name_forms: DataFrame, factory: Callable[[], EndingTagger]) -> DataFrame:
    """Names in the texts that the dictionary does not list: form, normal, entity_type and the number of items with the form."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = factory()
        for batch in batches:
            found = {name for text in batch["text"] for name in tagger.names(text or "")}
            yield pd.DataFrame(sorted(found), columns=["form", "normal", "entity_type"])

    checkpoint_root(texts.sparkSession)
    proposed = (texts.select("text").mapInPandas(find, "form string, normal string, entity_type string").distinct()
                .join(name_forms.select("form").distinct(), "form", "left_anti").checkpoint())
    items = (form_occurrences(texts, _tokens(texts), proposed).select("form", "file_name", "item_pos").distinct()
             .groupBy("form").agg(F.count(F.lit(1)).alias("items")))
    return proposed.join(items, "form")
