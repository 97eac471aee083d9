"""Entity pairs, first sightings and synonym candidates against plain versions on small tables."""

import datetime as dt
import random
from itertools import combinations

from newsmeter.operators import relations
from newsmeter.plans import warehouse as W
from newsmeter.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 7, 1)


def test_pairs_of_long_lists_equal_all_combinations(spark, monkeypatch):
    monkeypatch.setattr(relations, "NAMES_AT_ONCE", 3)
    draw = random.Random(5)
    articles = {i: (T0.date() + dt.timedelta(days=i % 4), draw.sample(range(20), draw.randint(0, 12))) for i in range(60)}
    facts = [(i, day, e) for i, (day, names) in articles.items() for e in names + names[:2]]
    found = relations.entity_pairs(spark.createDataFrame(facts, "news_id long, news_date date, entity_id long"))
    want = {}
    for day, names in articles.values():
        for pair in combinations(sorted(names), 2):
            want.setdefault(pair, []).append(day)
    assert {tuple(r) for r in found.collect()} == {(*pair, len(days), min(days), max(days)) for pair, days in want.items()}


def test_candidates_share_all_words_of_one_name(spark):
    names = ["Иван Петров", "ПЕТРОВ", "Пётр Семёнов", "СЕМЕНОВ ПЕТР", "Bank", "BANK OF OSLO", "Oslo Bank", "«»", "Oslo-Bank, of!", None, "Straße 5", "STRASSE"]
    entity = spark.createDataFrame([(i, n, None, "PER") for i, n in enumerate(names)] + [(50, "Петров", None, "LOC"), (51, "ПЕТРОВ", None, "PER"), (52, "Bank", None, None)],
                                   SCHEMAS["entity"])
    links = spark.createDataFrame([(1, 1, None), (1, 51, None), (2, 51, None), (2, 0, None), (3, 50, None)], SCHEMAS["news_x_entity"])
    rules = spark.createDataFrame([("петров", "иван петров", None), ("Иван Петров", "петров", None)], SCHEMAS["synonym_rules"])
    found = {tuple(r) for r in relations.synonym_candidates(entity, links, rules).collect()}
    pair = lambda a, b: (a, b, "PER", 0, 0, False)
    assert found == {("ПЕТРОВ", "Иван Петров", "PER", 2, 1, True), pair("Пётр Семёнов", "СЕМЕНОВ ПЕТР") if "Пётр" < "СЕМ" else pair("СЕМЕНОВ ПЕТР", "Пётр Семёнов"),
                     pair("Bank", "BANK OF OSLO"), pair("Bank", "Oslo Bank"), pair("Bank", "Oslo-Bank, of!"), pair("Oslo Bank", "BANK OF OSLO"),
                     pair("Oslo Bank", "Oslo-Bank, of!"), pair("BANK OF OSLO", "Oslo-Bank, of!"), pair("STRASSE", "Straße 5")}


def test_stored_first_sightings_equal_a_recount(spark):
    wh = W.new_warehouse(spark, "test-sightings")
    day = lambda n: dt.datetime(2026, 7, n, 10)
    for name, rows in {"news_sources": [("AAA", "A"), ("BBB", "B")], "entity_types": [("PER", "P")], "synonym_rules": [], "exclusion_rules": []}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(wh.root, name))

    def load(batch, source, *names):
        staged = [(day(n), source, f"{batch}{name}{n}", name, "PER", day(n), 1, False, batch) for n, name in names]
        wh.replace_batch("stg_news", batch, spark.createDataFrame(staged, W.STAGING_SCHEMA))
        W.load_staging(wh)
        W.update_first_seen(wh)
        facts = relations.article_entities(wh.core("news"), wh.core("news_x_entity"), wh.core("entity"), wh.lookup("synonym_rules"), wh.lookup("exclusion_rules"))
        want = relations.entity_first_seen(relations.first_sightings(facts), wh.core("entity"))
        found = {tuple(r)[1:] for r in W.entity_first_seen(wh).collect()}
        assert found == {tuple(r)[1:] for r in want.collect()}
        return {name: (date and date.day, source) for name, _, date, source in found}

    assert load("a", "BBB", (5, "Anna"), (9, "Bob")) == {"ANNA": (5, "BBB"), "BOB": (9, "BBB")}
    assert load("b", "AAA", (5, "Anna"), (3, "Bob"), (4, "Cleo")) == {"ANNA": (5, "BBB"), "BOB": (3, "AAA"), "CLEO": (4, "AAA")}
    spark.createDataFrame([("BOB", "ANNA", day(3))], SCHEMAS["synonym_rules"]).write.mode("append").parquet(table_path(wh.root, "synonym_rules"))
    assert load("c", "AAA", (8, "Cleo")) == {"ANNA": (3, "AAA"), "BOB": (None, None), "CLEO": (4, "AAA")}
    W.update_first_seen(wh)
    assert wh.ledger("sighted_loads").count() == 5
