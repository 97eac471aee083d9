"""Name folding and key functions shared by every job.

Entity names are compared upper-cased with the Unicode full case mapping
(``ß`` becomes ``SS``), which is what Spark's ``upper`` does.  Nothing is
trimmed: a padded rule name is a different name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 50   # longest entity name the entity table accepts
MAX_UID_LENGTH = 255   # longest article guid staging accepts


def fold(c: Column | str) -> Column:
    """Upper-case a name for matching (Unicode full mapping, no trimming)."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def entity_key_id(name: Column, entity_type: Column) -> Column:
    """Stable surrogate id of an entity key (folded name, type).

    ``xxhash64`` skips NULL arguments, so a null flag precedes each part and
    keys such as (NULL, 'ORG') and ('ORG', NULL) stay apart.
    """
    return F.xxhash64(F.lit("entity"), name.isNull(), name, entity_type.isNull(), entity_type)


def article_key_id(news_date: Column, news_src: Column, news_uid: Column) -> Column:
    """Stable surrogate id of an article key (date, source, uid), with null
    flags as in :func:`entity_key_id`."""
    return F.xxhash64(F.lit("article"), news_date.isNull(), news_date, news_src.isNull(), news_src,
                      news_uid.isNull(), news_uid)


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone ``tz`` (session zone is UTC)."""
    if tz == "UTC":
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, tz))
