"""Entity extraction with a statistical tagger supplied by the caller.

A tagger factory is called once per task, inside ``mapInPandas``, so a model
is loaded once per task rather than once per text; each text is tagged with
``tagger(text) -> iterable of (name, type)``.  A text the tagger fails on
does not fail the job: :func:`tagged_texts` reports it with its error, and stored
runs that use it as their extractor list it among the rejected items.
:func:`model_entities` has the schema of the dictionary extractor's ``item_entities``.

:class:`CapitalisedSpanTagger` is the built-in fallback for when no model is
installed: it proposes runs of capitalised words and guesses their type from
their shape.  It is a baseline, not a substitute for a trained model.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

OUTPUT_SCHEMA = "file_name string, item_pos int, entity_nm string, entity_type string, mentions bigint"
Tagger = Callable[[str], Iterable[tuple[str, str]]]


class CapitalisedSpanTagger:
    """Runs of capitalised words, typed by shape: a quoted name is an
    organisation, two capitalised words a person, a single word a place."""

    _SPAN = re.compile(r"«[^«»]+»|(?:[A-ZА-ЯЁ][\w-]+)(?:\s+[A-ZА-ЯЁ][\w-]+)*")
    _SENTENCE_START = re.compile(r"(?:^|[.!?…]\s+)$")

    def __call__(self, text: str) -> Iterable[tuple[str, str]]:
        for m in self._SPAN.finditer(text):
            span = m.group()
            if span.startswith("«"):
                yield span, "ORG"
                continue
            words = span.split()
            if len(words) == 1 and self._SENTENCE_START.search(text[:m.start()]):
                continue
            yield span, "PER" if len(words) == 2 else ("LOC" if len(words) == 1 else "ORG")


def tagged_texts(texts: DataFrame, tagger_factory: Callable[[], Tagger] = CapitalisedSpanTagger) -> DataFrame:
    """Distinct typed names per item, and one row with an ``error`` and no name for each text the tagger fails on."""
    # Python workers need not have this package installed: the tagger code
    # travels with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    owner = sys.modules.get(getattr(tagger_factory, "__module__", ""), None)
    if owner is not None and owner.__name__.startswith("newsmeter"):
        cloudpickle.register_pickle_by_value(owner)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = tagger_factory()
        for pdf in batches:
            rows = []
            for f, i, t in zip(pdf["file_name"], pdf["item_pos"], pdf["text"]):
                try:
                    found = Counter(tagger(t or ""))
                except Exception as error:
                    rows.append((f, int(i), None, None, 0, f"{type(error).__name__}: {error}"))
                else:
                    rows += [(f, int(i), n, ty, c, None) for (n, ty), c in found.items()]
            yield pd.DataFrame(rows, columns=["file_name", "item_pos", "entity_nm", "entity_type", "mentions", "error"])

    return texts.select("file_name", "item_pos", "text").mapInPandas(run, f"{OUTPUT_SCHEMA}, error string")


def model_entities(texts: DataFrame, tagger_factory: Callable[[], Tagger] = CapitalisedSpanTagger) -> DataFrame:
    """Distinct typed names per item from ``tagger_factory()``'s tagger."""
    return tagged_texts(texts, tagger_factory).where("error IS NULL").drop("error")
