"""Rule audits and poll schedules on small rows worked by hand."""

import datetime as dt

from newsmeter.operators import rules
from newsmeter.sources import feeds
from newsmeter.sources.tables import SCHEMAS


def _flags(audit, *names):
    """The set flags of each reported rule, by the columns that name it."""
    return {tuple(r[n] for n in names): {k for k, v in r.asDict().items() if v is True} for r in audit.collect()}


def _entities(spark, *names):
    return spark.createDataFrame([(i, name, None, "PER") for i, name in enumerate(names)], SCHEMAS["entity"])


def test_synonym_rules_that_misbehave(spark):
    pairs = [("Sber", "Sberbank"), ("sber", "SBERBANK"), ("Ali", "One"), ("Ali", "Two"), ("One", "Three"), ("Self", "SELF"),
             ("Fine", "Good"), (" Pad", "Good"), ("Lost", "Nowhere")]
    audit = rules.synonym_rule_audit(spark.createDataFrame([(*p, None) for p in pairs], SCHEMAS["synonym_rules"]),
                                     _entities(spark, "SBERBANK", "ONE", "TWO", "THREE", "SELF", "GOOD"))
    assert _flags(audit, "synonim_entity_nm", "entity_nm") == {
        ("Sber", "Sberbank"): {"case_duplicate"}, ("sber", "SBERBANK"): {"case_duplicate"},
        ("Ali", "One"): {"multi_canonical", "chained"}, ("Ali", "Two"): {"multi_canonical"},
        ("Self", "SELF"): {"chained", "self_map"}, (" Pad", "Good"): {"padded"}, ("Lost", "Nowhere"): {"canonical_missing"}}


def test_exclusion_rules_that_do_not_act_as_written(spark):
    written = [("Untyped", None), ("Ghost", "PER"), ("Firm", "ORG"), ("Dup", "PER"), ("DUP", "PER"), ("Good", "PER")]
    audit = rules.exclusion_rule_audit(spark.createDataFrame([(n, None, t) for n, t in written], SCHEMAS["exclusion_rules"]),
                                       _entities(spark, "UNTYPED", "FIRM", "DUP", "GOOD"))
    assert _flags(audit, "entity_name") == {("Untyped",): {"null_type"}, ("Ghost",): {"no_entity"}, ("Firm",): {"type_mismatch"},
                                            ("Dup",): {"case_duplicate"}, ("DUP",): {"case_duplicate"}}


def test_missed_polls_follow_the_schedule(spark):
    # The first week of September 2026 runs from Tuesday to Monday.
    schedules = {"ODD": "0 0 */2 * *", "MON": "*/30 6-8 * * 1", "ANY": "0 12 1 * 0", "BAD": "0 0 * * 7", "NIL": None}
    registry = spark.createDataFrame([(f"http://{s}", s, cron) for s, cron in schedules.items()], SCHEMAS["rss_feeds"])
    landed = spark.createDataFrame([("ODD", dt.datetime(2026, 9, 1, 0, 1)), ("MON", None), ("MON", dt.datetime(2026, 9, 7, 6))],
                                   "news_src string, poll_time timestamp")
    found = feeds.missed_polls(registry, landed, dt.date(2026, 9, 1), dt.date(2026, 9, 7)).collect()
    assert len(found) == 5 * 7
    assert {(r.news_src, r.poll_date.day): (r.expected, r.landed, r.missing) for r in found if r.expected or r.landed} == {
        ("ODD", 1): (1, 1, 0), ("ODD", 3): (1, 0, 1), ("ODD", 5): (1, 0, 1), ("ODD", 7): (1, 0, 1),
        ("MON", 7): (6, 1, 5), ("ANY", 1): (1, 0, 1), ("ANY", 6): (1, 0, 1)}
