"""Banding of prices and service counts into labelled classes.

Neither band has an "otherwise": a null value gives a null label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price classes of the monthly sales mart, in whole rupiah (inclusive upper
# bounds): LOW up to 250,000,000; MEDIUM up to 400,000,000; HIGH above.
PRICE_BANDS = ((250_000_000, "LOW"), (400_000_000, "MEDIUM"))
PRICE_TOP = "HIGH"

# Service priority of the yearly service mart, by tickets in a year
# (inclusive upper bounds): LOW up to 4; MED 5 to 10; HIGH above 10.
SERVICE_BANDS = ((4, "LOW"), (10, "MED"))
SERVICE_TOP = "HIGH"


def band(c: Column, bands: Sequence[tuple[int, str]], top: str) -> Column:
    """Label of the first band whose inclusive upper bound holds ``c``."""
    expr = None
    for upper, label in bands:
        expr = F.when(c <= upper, label) if expr is None else expr.when(c <= upper, label)
    last = bands[-1][0]
    return expr.when(c > last, top)


def price_class(price: Column) -> Column:
    """LOW, MEDIUM or HIGH by price; null for a null price."""
    return band(price, PRICE_BANDS, PRICE_TOP)


def service_priority(count: Column) -> Column:
    """LOW, MED or HIGH by yearly ticket count; null for a null count."""
    return band(count, SERVICE_BANDS, SERVICE_TOP)
