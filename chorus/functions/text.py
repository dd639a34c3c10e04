"""Tokenising texts and user locations with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
# Runs of Unicode white space (no-break space included).
SPACE_PATTERN = r"(?U)\s+"
SPACES_AROUND = r"(?U)^\s+|\s+$"
SPACE_OR_COMMA_PATTERN = r"(?U)[\s,]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def location_tokens(location: Column) -> Column:
    """Tokens of a free-text location: commas deleted, lower-cased, split on
    white space, empty tokens dropped."""
    cleaned = F.lower(F.regexp_replace(location, ",", ""))
    return F.filter(F.split(cleaned, SPACE_PATTERN), lambda t: t != F.lit(""))


def location_tokens_comma_split(location: Column) -> Column:
    """Tokens of a location where commas separate as well as white space."""
    return F.filter(F.split(F.lower(location), SPACE_OR_COMMA_PATTERN), lambda t: t != F.lit(""))


def has_white_space(text: Column) -> Column:
    return text.rlike(r"(?U)\s")
