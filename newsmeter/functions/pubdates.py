"""Publication-date parsing for RSS items, as Spark column expressions.

Two forms are accepted, everything else gives NULL:

* RFC 822: optional English weekday and comma, day of 1-2 digits, English
  month abbreviation, year of 4 digits or 2 (read as 20yy), hh:mm with
  optional :ss, and a zone of +hhmm/-hhmm, GMT, UT, UTC, Z or MSK (+03:00).
* ISO 8601: yyyy-mm-ddThh:mm:ss with an optional fraction and a zone of Z
  or +hh:mm/-hh:mm.

The text is taken apart with one regular expression per form and put back
together as ``yyyy-MM-dd HH:mm:ss.SSSSSS+hh:mm``; ``try_to_timestamp`` then
rejects impossible dates and times instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Named zones RFC 822 feeds use, with their UTC offsets.
NAMED_ZONES = {"GMT": "+00:00", "UT": "+00:00", "UTC": "+00:00", "Z": "+00:00", "MSK": "+03:00"}

_RFC822 = (r"^(?i:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s*,\s*)?(\d{1,2})\s+"
           r"(?i:(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec))\s+(\d{4}|\d{2})\s+"
           r"(\d{2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|GMT|UT|UTC|Z|MSK)$")
_ISO8601 = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
            r"(Z|[+-]\d{2}:\d{2})$")
_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _rfc822(t: Column) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(t, _RFC822, i)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(g(2)))
    year = F.when(F.length(g(3)) == 2, F.concat(F.lit("20"), g(3))).otherwise(g(3))
    zone_map = F.create_map(*[x for k, v in NAMED_ZONES.items() for x in (F.lit(k), F.lit(v))])
    zone = F.coalesce(zone_map[g(7)],
                      F.concat(F.substring(g(7), 1, 3), F.lit(":"), F.substring(g(7), 4, 2)))
    seconds = F.when(g(6) == "", F.lit("00")).otherwise(g(6))
    text = F.concat(year, F.lit("-"), F.lpad(month_no.cast("string"), 2, "0"), F.lit("-"),
                    F.lpad(g(1), 2, "0"), F.lit(" "), F.lpad(g(4), 2, "0"), F.lit(":"), g(5),
                    F.lit(":"), seconds, F.lit(".000000"), zone)
    return F.when(t.rlike(_RFC822), F.try_to_timestamp(text, F.lit(_PATTERN)))


def _iso8601(t: Column) -> Column:
    def g(i: int) -> Column:
        return F.regexp_extract(t, _ISO8601, i)
    frac = F.rpad(F.substring(g(7), 1, 6), 6, "0")
    zone = F.when(g(8) == "Z", F.lit("+00:00")).otherwise(g(8))
    text = F.concat(g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit(" "), g(4), F.lit(":"), g(5),
                    F.lit(":"), g(6), F.lit("."), frac, zone)
    return F.when(t.rlike(_ISO8601), F.try_to_timestamp(text, F.lit(_PATTERN)))


def parse_pub_date(c: Column) -> Column:
    """Instant of an RSS publication date, or NULL if it is not RFC 822 or ISO 8601."""
    # An array's element is computed once, however often the patterns refer to it.
    return F.get(F.transform(F.array(_strip(c)), lambda t: F.coalesce(_rfc822(t), _iso8601(t))), 0)
