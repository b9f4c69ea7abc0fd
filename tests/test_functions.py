"""Column expressions on small invented inputs, including odd values."""

import datetime as dt
import random

from pyspark.sql import functions as F

from armada.functions import (
    clean_text,
    contains_null_token,
    first_keyword,
    is_null_token,
    map_region,
    parse_date_multi,
    parse_date_seed,
    parse_datetime_text,
    parse_grouped_int,
    price_class,
    service_priority,
)
from armada.sources import load_region_dictionary

def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_clean_text(spark):
    values = ["\t jl a \n", "a\nb", "a\r\nb", "a  b", "   ", None, " x　", "straße"]
    assert _one(spark, clean_text, values) == ["JL A", "A B", "A\r B", "A  B", "", None, "X", "STRASSE"]
    twice = _one(spark, lambda c: clean_text(clean_text(c)), values)
    assert twice == _one(spark, clean_text, values)


def test_map_region(spark):
    places, sides = ["OAKMERE", "FENWICK UPON LEA"], ["LOWER", "UPPER"]  # invented
    cases = {
        "Borough of Oakmere Upper": "OAKMERE UPPER",
        "lower; oakmere": "OAKMERE LOWER",
        "OAKMERELOWER": "OAKMERE LOWER",
        "Oakmere Fenwick upon Lea upper / lower": "OAKMERE UPPER",
        "Fenwick\nupon Lea Lower": "FENWICK UPON LEA LOWER",
        "Oakmere": "OAKMERE",
        "Thornby Upper": "THORNBY UPPER",
        None: None,
    }
    assert _one(spark, lambda c: map_region(clean_text(c), places, sides), list(cases)) == list(cases.values())


def test_large_region_dictionary(spark):
    rows = [("city_prefix", i, f"PLACE.{i:05d}", None) for i in range(12_000)] + [("city", 1, "UPPER", None)]
    dictionary = load_region_dictionary(spark.createDataFrame(rows, "list_name string, position int, keyword string, expansion string"))
    mapped = lambda c: map_region(c, dictionary.prefixes("city"), dictionary.qualifiers("city"))
    assert _one(spark, mapped, ["X UPPER PLACE.11999", "PLACEX11999 UPPER", "PLACE.00001"]) == ["PLACE.11999 UPPER", "PLACEX11999 UPPER", "PLACE.00001"]
    assert _one(spark, lambda c: map_region(c, dictionary.prefixes("province"), dictionary.qualifiers("province")), ["A B"]) == ["A B"]


def test_index_finds_what_the_pattern_finds(spark):
    rnd = random.Random(6)
    word = lambda most: "".join(rnd.choices("AB é🙂.", k=rnd.randrange(1, most)))
    rows = [(name, i // 2, word(7), None) for name in ("city", "city_prefix") for i in range(60)]
    rows += [("province", i, "ABC" + word(5), None) for i in range(9)] + [("province_prefix", 1, "", None)]
    entries = spark.createDataFrame(rows, "list_name string, position int, keyword string, expansion string")
    short, long = load_region_dictionary(entries), load_region_dictionary(entries, at_most=10)
    texts = ["", None, "A", "ABC", *(word(30) for _ in range(300)), *("ABC" + word(9) for _ in range(50))]
    for name in ("city", "city_prefix", "province", "province_prefix"):
        found = [_one(spark, lambda c: first_keyword(c, words.lists[name]), texts) for words in (short, long)]
        assert found[0] == found[1], name
        assert any(found[0]) == (name != "province_prefix")


def test_keywords_are_literal_and_ties_go_to_list_order(spark):
    # "NUSA" and "NUSA INDAH" start at one position: the earlier list entry wins.
    assert _one(spark, lambda c: map_region(c, ["NUSA", "NUSA INDAH"], ["BARAT"]), ["NUSA INDAH BARAT"]) == ["NUSA BARAT"]
    assert _one(spark, lambda c: map_region(c, ["A.B"], ["X"]), ["AZB X"]) == ["AZB X"]
    assert _one(spark, lambda c: map_region(c, [], ["X"]), ["A X"]) == ["A X"]


def test_parse_dates(spark):
    values = ["2003-7-9", "2003/07/09", "9/7/2003", "03/04/2003", " 2003-07-09 ", "31/02/2003", "07/19/2003",
              "09-07-2003", "09/07/03", "0000-01-01", "2003-07-09 00:00:00", "kosong", "None", "", "NULL", None,
              "1900-01-01", "2003-07-09\n"]
    d = dt.date
    assert _one(spark, parse_date_multi, values) == [
        d(2003, 7, 9), d(2003, 7, 9), d(2003, 7, 9), d(2003, 4, 3), d(2003, 7, 9), None, None,
        None, None, None, None, None, None, None, None, None, d(1900, 1, 1), d(2003, 7, 9)]
    assert _one(spark, parse_date_seed, values) == [
        d(2003, 7, 9), d(2003, 7, 9), d(2003, 7, 9), d(2003, 4, 3), None, None, None,
        None, None, None, None, None, None, None, None, None, d(1900, 1, 1), None]


def test_null_tokens(spark):
    values = [" null ", "Kosong", "none", "", "xNULLx", "2001-01-01"]
    assert _one(spark, is_null_token, values) == [True, True, True, True, False, False]
    assert _one(spark, contains_null_token, values) == [True, True, False, False, True, False]


def test_parse_prices(spark):
    values = ["1.234.000", "12.50", "-1.000", " 350.000.000 ", "1,000", "Rp1", "TBA", "", "350.000.000,-", None, "42"]
    assert _one(spark, parse_grouped_int, values) == [1234000, 1250, -1000, 350000000, None, None, None, None, None, None, 42]


def test_parse_datetime_text(spark):
    values = ["2026-03-01 9:05:07", "2026-03-01 09:05:07", "2026-02-30 10:00:00", "kemarin", "n/a", "",
              "2026-03-01 24:00:00", " 2026-03-01 9:05:07", "2026-3-1 9:05:07"]
    assert _one(spark, parse_datetime_text, values) == [
        dt.datetime(2026, 3, 1, 9, 5, 7), dt.datetime(2026, 3, 1, 9, 5, 7), None, None, None, None, None, None, None]


def test_bands(spark):
    assert _one(spark, price_class, [250000000, 250000001, 400000000, 400000001, None], "bigint") == [
        "LOW", "MEDIUM", "MEDIUM", "HIGH", None]
    assert _one(spark, service_priority, [4, 5, 10, 11, None], "bigint") == ["LOW", "MED", "MED", "HIGH", None]
