"""Tokens and leftmost-longest dictionary spans against a plain Python scan."""

import os
import re

import pytest

from newsmeter.operators import extract
from newsmeter.sources.tables import SCHEMAS, Tables

WORD = re.compile(r"[^\W_]+")


def _is_word(ch):
    return ch.isalnum()


def brute_spans(text, forms):
    by_len = sorted(set(forms), key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        hit = None
        if i == 0 or not _is_word(text[i - 1]):
            for f in by_len:
                end = i + len(f)
                if text.startswith(f, i) and (end >= len(text) or not _is_word(text[end])):
                    hit = f
                    break
        if hit:
            out.append((i, hit))
            i += len(hit)
        else:
            i += 1
    return out


def brute_tokens(text):
    toks, sent, seen_token = [], 1, False
    pos = 0
    for m in re.finditer(r"[^\W_]+", text):
        gap = text[pos:m.start()]
        if seen_token and (re.search(r"[.!?…]+(?=\s)", gap)):
            sent += 1
        toks.append((sent, len(toks) + 1, m.group(), m.start()))
        seen_token = True
        pos = m.end()
    return toks


TEXTS = [
    "Банк «Рога» и Банку «Рога» помог. Новый Банк открыт!  Москва-Сити, Москве…",
    "«Рога» Рогатый Рога. Рога",
    "Public License and General Public License; Public",
    "a.b. ? ! Москва",
    "",
]
FORMS = ["Банк «Рога»", "Банку «Рога»", "Банк", "«Рога»", "Рога", "Москва", "Москва-Сити", "Москве",
         "Public License", "General Public License", "Public"]


def test_spans_and_tokens_match_a_python_scan(spark):
    texts = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(TEXTS)],
                                  "file_name string, item_pos int, text string")
    forms = spark.createDataFrame([(f, f, "ORG") for f in FORMS], SCHEMAS["name_forms"])
    toks = extract._tokens(texts)
    got = sorted((r.item_pos, r.start, r.form) for r in extract.entity_spans(texts, toks, forms).collect())
    want = sorted((i + 1, s, f) for i, t in enumerate(TEXTS) for s, f in brute_spans(t, FORMS))
    assert got == want
    got_t = sorted((r.item_pos, r.sentence_no, r.token_no, r.token, r.start)
                   for r in extract.text_tokens(texts).collect())
    want_t = sorted((i + 1, *x) for i, t in enumerate(TEXTS) for x in brute_tokens(t))
    assert got_t == want_t


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_spans_on_table_texts(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    from newsmeter.plans import jobs
    b = jobs.snapshot_batch(spark, path)
    texts = {(r.file_name, r.item_pos): r.text for r in b.texts.collect()}
    forms = [r.form for r in Tables(spark, path).name_forms.select("form").distinct().collect()]
    got = sorted((r.file_name, r.item_pos, r.start, r.form) for r in b.spans.collect())
    index = {}
    for f in set(forms):
        m = WORD.search(f)
        if m:
            index.setdefault(m.group(), []).append(f)
    want = []
    for key, text in texts.items():
        cands = {f for m in WORD.finditer(text) for f in index.get(m.group(), [])}
        want += [(*key, s, f) for s, f in brute_spans(text, cands)]
    assert got == sorted(want)


def test_texts_are_shuffled_before_they_are_split(spark, capsys):
    texts = spark.createDataFrame([("f", 1, "One two.")], "file_name string, item_pos int, text string")
    extract.text_tokens(texts).explain()
    plan = capsys.readouterr().out     # steps are listed from the last to the first
    assert "Exchange" in plan and plan.index("Generate posexplode") < plan.index("Exchange")


def test_names_at_line_and_text_ends(spark):
    texts = spark.createDataFrame([("f", 1, "Рога\nБанк Рогами\n\nРога")], "file_name string, item_pos int, text string")
    forms = spark.createDataFrame([(f, f, "ORG") for f in ("Рога", "Рога ", "Банк")], SCHEMAS["name_forms"])
    spans = extract.entity_spans(texts, extract._tokens(texts), forms)
    assert sorted((r.start, r.form) for r in spans.collect()) == [(0, "Рога"), (5, "Банк"), (18, "Рога")]


def test_white_space_around_texts(spark):
    texts = ["", " \u2003\n", "a", "\u00a0 a\n b \u2028", "\ta "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    got = [r.text for r in rows.select("i", extract.strip_text(rows.text).alias("text")).orderBy("i").collect()]
    assert got == [*(t.strip() for t in texts), None]


def test_a_text_is_cut_once_for_each_candidate(spark, capsys):
    texts = spark.createDataFrame([("f", 1, "One two.")], "file_name string, item_pos int, text string")
    forms = spark.createDataFrame([("One", "One", "ORG")], SCHEMAS["name_forms"])
    extract.form_occurrences(texts, extract._tokens(texts), forms).explain("formatted")
    conditions = [line for line in capsys.readouterr().out.splitlines() if line.startswith(("Join condition", "Condition")) and "substring(" in line]
    assert [line.count("substring(padded") for line in conditions] == [1]
