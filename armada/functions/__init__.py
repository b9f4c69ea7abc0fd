"""Column expressions used by every job; all are native Spark expressions."""

from armada.functions.bands import band, price_class, service_priority
from armada.functions.dates import (
    contains_null_token,
    datetime_text_ok,
    is_null_token,
    month_of,
    parse_date_multi,
    parse_date_seed,
    parse_datetime_text,
    year_of,
)
from armada.functions.numbers import parse_grouped_int, price_text_ok
from armada.functions.regions import first_keyword, join_keywords, keyword_alternation, map_region
from armada.functions.text import clean_text, normal_model, normal_vin, strip_white_space

__all__ = [
    "band",
    "clean_text",
    "contains_null_token",
    "datetime_text_ok",
    "first_keyword",
    "is_null_token",
    "join_keywords",
    "keyword_alternation",
    "map_region",
    "month_of",
    "normal_model",
    "normal_vin",
    "parse_date_multi",
    "parse_date_seed",
    "parse_datetime_text",
    "parse_grouped_int",
    "price_class",
    "price_text_ok",
    "service_priority",
    "strip_white_space",
    "year_of",
]
