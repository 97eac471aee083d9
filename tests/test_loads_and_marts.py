"""Hand-worked cases for the loads, the count-time rules and the rolling ranks."""

import datetime as dt

from pyspark.sql import functions as F

from newsmeter.operators import marts
from newsmeter.plans import jobs
from newsmeter.sources.tables import SCHEMAS, empty, seed_lookups

D = dt.date
TS = dt.datetime


def _stg(spark, rows):
    return spark.createDataFrame([(TS.fromisoformat(t), s, u, n, ty, None) for t, s, u, n, ty in rows],
                                 SCHEMAS["stg_news"])


def _rules(spark, syn, exc):
    s = spark.createDataFrame([(a, c, None) for a, c in syn], SCHEMAS["synonym_rules"])
    e = spark.createDataFrame([(n, None, t) for n, t in exc], SCHEMAS["exclusion_rules"])
    return s, e


BATCH = [
    ("2020-12-21 09:00:00", "LNT", "a1", "Россия", "LOC"),
    ("2020-12-21 09:00:00", "LNT", "a1", "РФ", "LOC"),
    ("2020-12-21 09:00:00", "LNT", "a1", "Россия", "LOC"),
    ("2020-12-21 10:00:00", "LNT", "a2", "россия", "LOC"),
    ("2020-12-21 10:00:00", "LNT", "a2", "Штаты", "LOC"),
    ("2020-12-21 10:00:00", "LNT", "a2", "Интерфакс", "ORG"),
    ("2020-12-21 11:00:00", "RIA", "a3", "Вашингтон", "LOC"),
    ("2020-12-21 11:00:00", "RIA", "a3", "ТАСС", "ORG"),
    ("2020-12-21 11:00:00", "RIA", "a3", "X" * 51, "ORG"),
    ("2020-12-21 11:00:00", "RIA", "a3", "Рубль", "MSC"),
    ("2020-12-21 23:50:00", "RIA", "a4", "Москва", "LOC"),
    ("2020-12-22 00:10:00", "RIA", "a4", "Москва", "LOC"),
    ("2020-12-22 08:00:00", "RBK", None, "Газпром", "ORG"),
    ("2020-12-22 09:00:00", "LNT", "a5", "Сбер", "ORG"),
    ("2020-12-22 09:00:00", "LNT", "a5", "Сбербанк", "ORG"),
]


def _load(spark, syn_load, syn_count, exc):
    types, sources = seed_lookups(spark)
    stg = _stg(spark, BATCH)
    s_load, e = _rules(spark, syn_load, exc)
    s_count, _ = _rules(spark, syn_count, exc)
    art, ent, links = jobs.load_batch(stg, empty(spark, "news"), empty(spark, "entity"),
                                      empty(spark, "news_x_entity"), types, sources, s_load, e)
    daily = marts.daily_mentions(art, links, ent, s_count, e, "2020-12-01", "2020-12-31")
    named = daily.join(ent.select("entity_id", "entity_name"), "entity_id").select("news_date", "news_src_id", "entity_name", "entity_type_id",
                                                "mention_qnt")
    return art, ent, links, sorted(tuple(r) for r in named.collect())


def test_load_rules(spark):
    syn = [("РФ", "Россия"), ("Штаты", "США")]
    exc = [("Интерфакс", "ORG"), ("Вашингтон", "PER"), ("ТАСС", None)]
    art, ent, links, daily = _load(spark, syn, syn, exc)
    assert sorted(r.entity_name for r in ent.collect()) == sorted(
        ["РОССИЯ", "ВАШИНГТОН", "ТАСС", "МОСКВА", "ГАЗПРОМ", "СБЕР", "СБЕРБАНК"])
    assert art.count() == 7
    assert links.count() == 8
    assert daily == sorted([
        (D(2020, 12, 21), "LNT", "РОССИЯ", "LOC", 2),
        (D(2020, 12, 21), "RIA", "МОСКВА", "LOC", 1),
        (D(2020, 12, 22), "RIA", "МОСКВА", "LOC", 1),
        (D(2020, 12, 22), "LNT", "СБЕР", "ORG", 1),
        (D(2020, 12, 22), "LNT", "СБЕРБАНК", "ORG", 1),
    ])
    # A synonym added after the load merges the counts, so both links count.
    _, _, _, later = _load(spark, syn, syn + [("Сбер", "Сбербанк")], exc)
    assert (D(2020, 12, 22), "LNT", "СБЕРБАНК", "ORG", 2) in later
    assert not [r for r in later if r[2] == "СБЕР"]


def test_late_synonym_ignores_type_and_exclusion_empties_the_date(spark):
    news = spark.createDataFrame([(10, D(2021, 3, 1), None, "LNT", "u")], SCHEMAS["news"])
    ent = spark.createDataFrame([(1, "ДЖОРДЖИЯ", None, "LOC"), (2, "ДЖОРДЖИЯ", None, "PER"),
                                 (3, "GEORGIA", None, "LOC")], SCHEMAS["entity"])
    links = spark.createDataFrame([(10, 3, None)], SCHEMAS["news_x_entity"])
    syn, exc = _rules(spark, [("Georgia", "Джорджия")], [])
    d = marts.daily_mentions(news, links, ent, syn, exc, "2021-03-01", "2021-03-01")
    assert sorted((r.entity_id, r.entity_type_id, r.mention_qnt) for r in d.collect()) == [(1, "LOC", 1), (2, "LOC", 1)]
    _, exc2 = _rules(spark, [], [("Джорджия", "PER")])
    assert marts.daily_mentions(news, links, ent, syn, exc2, "2021-03-01", "2021-03-01").count() == 0


def _fx2_daily(spark):
    cols = {"A": {D(2020, 12, 31): 100, D(2021, 1, 1): 1, D(2021, 1, 23): 4, D(2021, 1, 24): 1, D(2021, 1, 31): 2},
            "B": {D(2021, 1, 31): 2},
            "C": {D(2021, 1, 30): 5},
            "E": {D(2021, 1, 11): 9, D(2021, 1, 31): 1}}
    ids = {"A": 1, "B": 2, "C": 3, "E": 5}
    rows = [(d, "LNT", ids[k], "LOC", q) for k, v in cols.items() for d, q in v.items()]
    return spark.createDataFrame(rows, "news_date date, news_src_id string, entity_id bigint, "
                                       "entity_type_id string, mention_qnt bigint")


def test_rolling_windows_and_ranks(spark):
    stats = marts.mention_stats(_fx2_daily(spark), "2021-01-29", "2021-01-31")
    got = sorted((r.actual_date, r.entity_id, r.daily_qnt, r.daily_rank, r.weekly_qnt, r.weekly_rank,
                  r.monthly_qnt, r.monthly_rank) for r in stats.collect())
    assert got == [
        (D(2021, 1, 30), 3, 5, 1, 5, 1, 5, 3),
        (D(2021, 1, 31), 1, 2, 1, 3, 2, 8, 2),
        (D(2021, 1, 31), 2, 2, 1, 2, 3, 2, 4),
        (D(2021, 1, 31), 5, 1, 2, 1, 4, 10, 1),
    ]
    ent = spark.createDataFrame([(i, n, None, "LOC") for i, n in ((1, "A"), (2, "B"), (3, "C"), (5, "E"))],
                                SCHEMAS["entity"])
    types, sources = seed_lookups(spark)
    board = marts.leaderboard_view(stats, ent, types, sources).collect()
    assert [(r.actual_date, r.entity_name) for r in board] == [(D(2021, 1, 30), "C")]


def test_reversed_range_is_empty(spark):
    assert marts.mention_stats(_fx2_daily(spark), "2021-01-31", "2021-01-29").count() == 0


def test_range_is_union_of_single_days(spark):
    daily = _fx2_daily(spark)
    whole = sorted(tuple(r) for r in marts.mention_stats(daily, "2021-01-20", "2021-01-31").collect())
    days = []
    for i in range(12):
        d = D(2021, 1, 20) + dt.timedelta(days=i)
        days += [tuple(r) for r in marts.mention_stats(daily, d, d).collect()]
    assert whole == sorted(days)


def test_ranks_without_gaps_in_weekly_ranks(spark):
    daily = _fx2_daily(spark)
    w = marts.window_ranks(daily, "2021-01-31", "2021-01-31", "weekly_qnt", "weekly_rank")
    assert sorted((r.entity_id, r.weekly_rank) for r in w.collect()) == [(1, 2), (2, 3), (3, 1), (5, 4)]
    assert w.where(F.col("weekly_qnt").isNull()).count() == 0


def test_board_of_dates_without_recent_counts(spark, tmp_path):
    # Articles go on for 100 days after the last one that names anybody.
    day = lambda n: D(2026, 1, 1) + dt.timedelta(days=n)
    tables = {"news": [(n, day(n), None, "LNT", f"u{n}") for n in range(160)], "entity": [(1, "A", None, "PER"), (2, "B", None, "PER")],
              "news_x_entity": [(n, 1 + n % 2, None) for n in range(60)], "entity_types": [("PER", "Person")], "news_sources": [("LNT", "Lenta")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = jobs.leaderboard_view(spark, str(tmp_path)).collect()
    assert (row.actual_date, row.entity_name, row.daily_qnt, row.weekly_qnt, row.monthly_qnt, row.monthly_rank) == (day(58), "A", 1, 4, 16, 1)


def test_rolling_totals_equal_a_plain_sum(spark):
    """Gaps longer than a window, touching windows, and counts before the range."""
    counts = {dt.date(2021, 1, 1) + dt.timedelta(days=d): n for d, n in
              [(0, 5), (1, 5), (8, 2), (9, 1), (39, 4), (47, 3), (90, 7), (91, 7)]}
    daily = spark.createDataFrame([(d, "LNT", e, "ORG", n * e) for d, n in counts.items() for e in (1, 2)],
                                  "news_date date, news_src_id string, entity_id bigint, entity_type_id string, mention_qnt bigint")
    start, end = dt.date(2021, 1, 5), dt.date(2021, 4, 2)
    want = set()
    for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)):
        total = lambda back: sum(n for d, n in counts.items() if day - dt.timedelta(days=back) <= d <= day) or None
        if total(30):
            want |= {(day, e, *(t and t * e for t in (total(0), total(7), total(30)))) for e in (1, 2)}
    got = [(r.actual_date, r.entity_id, r.daily_qnt, r.weekly_qnt, r.monthly_qnt)
           for r in marts.rolling_totals(daily, start, end).collect()]
    assert len(got) == len(want) and set(got) == want
