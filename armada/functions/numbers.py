"""Whole-number parsing for prices delivered as dotted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_grouped_int(c: Column) -> Column:
    """Remove every dot and read the rest as a signed 64-bit whole number.

    ``1.234.000`` gives 1234000, ``12.50`` gives 1250 and ``-1.000`` gives
    -1000.  Surrounding spaces are ignored.  Text that then is no whole number
    (commas, letters, a currency sign, empty) gives null; callers that must
    fail on such text check :func:`price_text_ok`.  Idempotent on integers.
    """
    return F.trim(F.replace(c.cast("string"), F.lit("."), F.lit(""))).try_cast("bigint")


def price_text_ok(text: Column, parsed: Column) -> Column:
    """True when the text is null or parsed to a number."""
    return text.isNull() | parsed.isNotNull()
