"""Text cleaning expressions for address, city, province and model names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of the text (tab, CR, LF, no-break space,
# ideographic space, ...).  ``trim`` only removes U+0020, so it is not used.
# ``\z`` anchors at the very end; ``$`` would also match before a final LF.
WHITE_SPACE_AT_ENDS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner text is untouched."""
    return F.regexp_replace(_col(c), WHITE_SPACE_AT_ENDS, "")


def clean_text(c: Column | str) -> Column:
    """Strip white space at both ends, upper-case, turn each line feed into a space.

    Inner runs of spaces and inner carriage returns are kept, blank text gives
    the empty string and null stays null.  The result is idempotent.
    """
    return F.replace(F.upper(strip_white_space(c)), F.lit("\n"), F.lit(" "))


def normal_model(c: Column | str) -> Column:
    """Model name compared ignoring case and white space at both ends."""
    return F.upper(strip_white_space(c))


def normal_vin(c: Column | str) -> Column:
    """Vehicle id compared ignoring case and spaces at both ends."""
    return F.upper(F.trim(_col(c)))
