"""Word handling for headlines: Unicode lower-casing and splitting at non-alphanumerics."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are neither letters nor decimal digits.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Array of lower-cased words of ``text``; empty pieces dropped."""
    pieces = F.split(F.lower(text), NON_WORD)
    return F.filter(pieces, lambda w: w != "")


def contains_word(text: Column, term: str) -> Column:
    """True when ``text`` holds ``term`` as a whole word, ignoring case."""
    pattern = r"(^|[^\p{L}\p{Nd}])" + r"\Q" + term.lower().replace(r"\E", r"\E\\E\Q") + r"\E" + r"([^\p{L}\p{Nd}]|$)"
    return F.lower(text).rlike(pattern)


