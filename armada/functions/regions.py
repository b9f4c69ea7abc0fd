"""Region standardisation by keyword lists.

A city such as ``KOTA KARANGSARI SELATAN`` is reduced to the leftmost place
keyword plus the leftmost direction keyword found in it (``KARANGSARI
SELATAN``).  The keyword lists come from the region dictionary.  A short list is
compiled into one regular-expression literal, so the match runs in the JVM inside
whole-stage codegen.  Its cost grows with the list, so long lists are looked up by hash:
see :class:`KeywordIndex`.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_PUNCTUATION = set(string.punctuation)


def literal_pattern(keyword: str) -> str:
    """Escape a keyword so that it matches as literal text in a Java regex."""
    return "".join("\\" + ch if ch in _REGEX_PUNCTUATION else ch for ch in keyword)


def keyword_alternation(keywords: Sequence[str]) -> str | None:
    """One capturing alternation of the keywords, in list order.

    Java's regex engine returns the leftmost match and, at one start
    position, the first alternative that matches, so list order breaks ties
    exactly as "lower position wins".  Returns None for an empty list.
    """
    parts = [literal_pattern(k) for k in keywords if k]
    if not parts:
        return None
    return "(" + "|".join(parts) + ")"


@dataclass(frozen=True)
class KeywordIndex:
    """Keywords in buckets by a hash of their first characters.

    At each place of a text only the keywords of one bucket are compared, however many there are.
    """

    width: int  #: number of characters hashed, at most that of the shortest keyword
    size: int  #: number of buckets
    buckets: Column  #: constant array of arrays of keywords in list order

    @staticmethod
    def bucket(start: Column, size: int) -> Column:
        """Number of the bucket, from 0, of keywords with these first characters."""
        return F.pmod(F.xxhash64(start), F.lit(size)).cast("int")

    def first_in(self, c: Column) -> Column:
        def keyword_at(at: Column) -> Column:
            candidates = F.get(self.buckets, self.bucket(F.substring(c, at, F.lit(self.width)), self.size))
            return F.get(F.filter(candidates, lambda k: F.substring(c, at, F.length(k)) == k), F.lit(0))

        places = F.sequence(F.lit(1), F.length(c) - self.width + 1)
        leftmost = F.aggregate(places, F.lit(None).cast("string"), lambda found, at: F.coalesce(found, keyword_at(at)))
        return F.when(F.length(c) >= self.width, leftmost)


def first_keyword(c: Column, keywords: Sequence[str] | KeywordIndex) -> Column:
    """The keyword whose occurrence starts leftmost in ``c``, else null.

    Matches anywhere in the text, without word boundaries.
    """
    if isinstance(keywords, KeywordIndex):
        return keywords.first_in(c)
    pattern = F.lit(keyword_alternation(keywords)).cast("string")
    return F.nullif(F.call_function("regexp_extract", c, pattern, F.lit(1)), F.lit(""))


def join_keywords(prefix: Column, qualifier: Column) -> Column:
    """``prefix qualifier`` when both are present, else null (not concat_ws)."""
    return F.concat(prefix, F.lit(" "), qualifier)


def map_region(cleaned: Column, prefixes: Sequence[str] | KeywordIndex, qualifiers: Sequence[str] | KeywordIndex) -> Column:
    """Leftmost prefix, a space and leftmost qualifier; else the cleaned text."""
    return F.coalesce(
        join_keywords(first_keyword(cleaned, prefixes), first_keyword(cleaned, qualifiers)),
        cleaned,
    )
