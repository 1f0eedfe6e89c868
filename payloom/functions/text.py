"""Missing-value handling, whitespace trimming and recoding of free-text answers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, replace, when

from payloom.functions.literals import map_lookup

# Strings that spreadsheets and data tools write for missing values. Matching is exact.
NA_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder for missing strings in stage tables and reports. It is also one of NA_VALUES.
MISSING_TEXT = "nan"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def is_present(text: Column) -> Column:
    """Return a filter condition that is true where the text is neither null nor an NA value."""
    return ~text.isin(*NA_VALUES)


def present(text: Column, otherwise: str | None = None) -> Column:
    """Replace null and NA values with ``otherwise``, leaving other text unchanged."""
    return when(is_present(text), text).otherwise(otherwise)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, since ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def tidy(text: Column) -> Column:
    """Lowercase the text and strip surrounding whitespace."""
    return strip(lower(text))


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring`` from the text."""
    return replace(text, lit(substring), lit(""))


def to_label(value: Column) -> Column:
    """Cast a value to a string for reports, replacing null with ``MISSING_TEXT``."""
    return coalesce(value.cast("string"), lit(MISSING_TEXT))


def apply_aliases(answer: Column, aliases: Mapping[str, str]) -> Column:
    """Map known aliases to their canonical form, leaving other answers unchanged."""
    return coalesce(map_lookup(answer, aliases, "string"), answer)


def ordinal(answer: Column, ordinals: Mapping[str, int]) -> Column:
    """Map a label to its ordinal value, falling back to casting a digits-only answer."""
    parsed_number = when(answer.rlike(r"\A[0-9]{1,9}\z"), answer.cast("int"))
    return coalesce(map_lookup(answer, ordinals, "int"), parsed_number)


def keep_known_categories(
    answer: Column, categories: Iterable[str], otherwise: str
) -> Column:
    """Replace nulls and answers outside ``categories`` with the fallback category ``otherwise``."""
    return when(answer.isin(list(categories)), answer).otherwise(otherwise)
