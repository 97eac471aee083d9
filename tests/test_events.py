"""Stories, surges and merged duplicates against plain versions on small tables."""

import datetime as dt
import math
import random
from fractions import Fraction

import pytest

from newsmeter.operators import stories, surges
from newsmeter.plans import warehouse as W
from newsmeter.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 7, 1)


def test_smallest_reachable_node(spark):
    draw = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 160), draw.randrange(100, 160)) for _ in range(40)] + [(200, i) for i in range(201, 230)]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = stories.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == root and len(found) == len(root)


def test_stories_equal_comparing_all_articles(spark):
    draw = random.Random(4)
    events = [draw.sample(range(30), draw.randint(3, 7)) for _ in range(12)]
    articles = {i: (T0.date() + dt.timedelta(days=draw.randrange(6)), f"s{i % 3}", {e for e in draw.choice(events) if draw.random() > 0.08} | set(draw.sample(range(30), i % 2)))
                for i in range(90)}
    facts = [(i, day, source, e) for i, (day, source, names) in articles.items() for e in names]
    alike = lambda a, b: abs((a[0] - b[0]).days) <= 1 and len(a[2] & b[2]) >= 3 and 4 * len(a[2] & b[2]) >= 3 * len(a[2] | b[2])
    root = {i: i for i in articles}
    for _ in range(20):
        for a in articles:
            for b in articles:
                if alike(articles[a], articles[b]):
                    root[a] = root[b] = min(root[a], root[b])
    want = set()
    for i in articles:
        story = [articles[j] for j in articles if root[j] == root[i]]
        if len(story) > 1:
            want.add((i, root[i], len(story), len({s for _, s, _ in story}), min(d for d, *_ in story), max(d for d, *_ in story)))
    found = stories.stories(spark.createDataFrame(facts, "news_id long, news_date date, news_src_id string, entity_id long"))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


@pytest.mark.parametrize("hits, trials, share", [(1, 1, 0.5), (3, 12, 0.1), (40, 60, 0.03), (9, 9, 0.001), (200, 900, 0.05)])
def test_chance_equals_the_exact_sum(hits, trials, share):
    p = Fraction(share)
    exact = sum(math.comb(trials, i) * p ** i * (1 - p) ** (trials - i) for i in range(hits, trials + 1))
    assert surges.log_chance(hits, trials, share) == pytest.approx(math.log(exact.numerator) - math.log(exact.denominator), rel=1e-9)
    assert surges.log_chance(5000, 5000, 1e-9) < -100_000


def test_a_surge_stands_out(spark):
    day = lambda n: T0.date() + dt.timedelta(days=n)
    rows = [(day(n), "s", 1, "PER", 50) for n in range(40)] + [(day(n), s, 2, "PER", 2) for n in range(40) for s in "st"] + [(day(35), "s", 2, "LOC", 30), (day(0), "s", 3, "PER", 1)]
    daily = spark.createDataFrame(rows, "news_date date, news_src_id string, entity_id long, entity_type_id string, mention_qnt long")
    entity = spark.createDataFrame([(i, f"N{i}") for i in (1, 2, 3)], "entity_id long, entity_name string")
    (found,) = surges.surging_entities(daily, entity).collect()
    share = 84 / (54 * 31 + 30)
    assert tuple(found)[:5] == (day(35), 2, "N2", 34, 31 * 4 + 30) and found.expected_qnt == pytest.approx(154 * share)
    assert found.surprise == pytest.approx(-surges.log_chance(34, 154, share) / math.log(10))


def test_duplicates_are_merged_once(spark):
    wh = W.new_warehouse(spark, "test-merge")
    time = lambda n: T0 + dt.timedelta(hours=n)
    tables = {"news": [(1, time(48), time(2), "A", "u"), (2, T0, time(1), "B", "u"), (3, T0, time(1), "A", "u"), (4, T0, T0, "A", "U"), (5, T0, T0, "A", None), (6, T0, T0, "A", None)],
              "news_x_entity": [(1, 10, time(0)), (2, 10, time(3)), (3, 11, time(4)), (4, 10, T0), (9, 10, T0), (1, 12, time(5))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(f"{wh.root}/seed", name))
    wh = W.Warehouse(spark, f"{wh.root}/own", seed=f"{wh.root}/seed")
    assert {r.news_date for r in W.merge_duplicate_articles(wh).collect()} == {T0.date(), time(48).date()}
    for _ in range(2):
        assert {r.news_id for r in wh.core("news").collect()} == {2, 4, 5, 6}
        assert sorted(tuple(r) for r in wh.core("news_x_entity").collect()) == [(2, 10, time(0)), (2, 11, time(4)), (2, 12, time(5)), (4, 10, T0), (9, 10, T0)]
        assert W.merge_duplicate_articles(wh).collect() == []
