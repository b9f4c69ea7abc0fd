"""Date and timestamp parsing for mixed-format text.

Parsing is shape-checked with regular expressions first and then converted by
``try_cast``, so an impossible calendar date gives null instead of failing
the job, and the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armada.functions.text import strip_white_space

# Tokens that mark a missing birth date.  Exact rule: the stripped,
# upper-cased text equals one of them (the empty string included).
NULL_TOKENS_EXACT = ("NULL", "KOSONG", "NONE", "")
# Contains rule of the seed load: the upper-cased text contains one of them.
NULL_TOKENS_CONTAINED = ("NULL", "KOSONG")

# The three accepted birth-date shapes, tried in this order: year-month-day
# with dashes, year/month/day with slashes, day/month/year with slashes.
# Year: four digits, 0001 to 9999; month and day: one or two digits.
YMD_DASH = r"^(?!0000)(\d{4})-(\d{1,2})-(\d{1,2})\z"
YMD_SLASH = r"^(?!0000)(\d{4})/(\d{1,2})/(\d{1,2})\z"
DMY_SLASH = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"

# created_at text: yyyy-MM-dd H:mm:ss with a one- or two-digit hour.
DATETIME_TEXT = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}\z"


def is_null_token(c: Column) -> Column:
    """Exact-token rule: stripped and upper-cased text is a null marker."""
    return F.upper(strip_white_space(c)).isin(*NULL_TOKENS_EXACT)


def contains_null_token(c: Column) -> Column:
    """Contains-token rule: the upper-cased text contains a null marker."""
    upper = F.upper(c)
    cond = F.lit(False)
    for token in NULL_TOKENS_CONTAINED:
        cond = cond | upper.contains(token)
    return cond


def _iso_date_text(s: Column) -> Column:
    return (
        F.when(s.rlike(YMD_DASH), s)
        .when(s.rlike(YMD_SLASH), F.translate(s, "/", "-"))
        .when(s.rlike(DMY_SLASH), F.regexp_replace(s, DMY_SLASH, "$3-$2-$1"))
    )


def parse_date_multi(c: Column) -> Column:
    """Birth date as the cleaning job reads it.

    Strip white space; a null token gives null; else the first of
    ``yyyy-M-d``, ``yyyy/M/d``, ``d/M/yyyy`` that fits and forms a real date.
    Slash dates ending in the year are day first.
    """
    s = strip_white_space(c)
    return F.when(~is_null_token(c), _iso_date_text(s).try_cast("date"))


def parse_date_seed(c: Column) -> Column:
    """Birth date as the seed load reads it: contains-token rule, no strip."""
    return F.when(~contains_null_token(c), _iso_date_text(c).try_cast("date"))


def parse_datetime_text(c: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text as ``timestamp_ntz``; anything else is null."""
    return F.when(c.rlike(DATETIME_TEXT), c.try_cast("timestamp_ntz"))


def datetime_text_ok(c: Column) -> Column:
    """True when the text is null, empty or a valid ``yyyy-MM-dd H:mm:ss``."""
    return c.isNull() | (c == "") | parse_datetime_text(c).isNotNull()


def month_of(c: Column) -> Column:
    """``yyyy-MM`` period of a date."""
    return F.date_format(c, "yyyy-MM")


def year_of(c: Column) -> Column:
    """``yyyy`` period of a date."""
    return F.date_format(c, "yyyy")
