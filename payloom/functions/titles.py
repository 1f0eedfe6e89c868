"""Job title normalization, seniority flags and tokenization.

By default the rules match substrings, consistent with the feature tables of existing models, so
"Team Leader" becomes "team er". With ``whole_words`` they match only complete words.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from payloom.functions.text import present, strip
from payloom.schemas import SENIORITY_FLAGS

# Synonyms for seniority levels, replaced in this order.
LEVEL_SYNONYMS = {"sr": "senior", "lead": "principal"}
# Seniority keywords, removed from a title in this order.
LEVEL_WORDS = ("senior", "principal", "junior", "staff")
# Terms excluded from the vocabulary.
STOP_WORDS = ("english",)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def normalize_title(job_title: Column, whole_words: bool = False) -> Column:
    """Lowercase and strip the title and expand level synonyms. Missing titles become empty."""
    return strip(_expand_level_synonyms(job_title, whole_words))


def clean_title(job_title: Column, whole_words: bool = False) -> Column:
    """Normalize the title and remove seniority keywords so all levels of a job share one title."""
    title = _expand_level_synonyms(job_title, whole_words)
    for word in LEVEL_WORDS:
        title = _replace(title, word, "", whole_words)
    return strip(title)


def extract_seniority(job_title: Column, whole_words: bool = False) -> Column:
    """Extract the seniority level that starts the normalized title, or an empty string if none."""
    word_boundary = f"(?!{_WORD_CHARACTER})" if whole_words else ""
    pattern = rf"(?U)\A\s*+({'|'.join(SENIORITY_FLAGS)}){word_boundary}"
    return regexp_extract(_expand_level_synonyms(job_title, whole_words), pattern, 1)


def build_seniority_flags(
    job_title: Column, whole_words: bool = False
) -> dict[str, Column]:
    """Build a 0/1 indicator column per seniority level, keyed by name. At most one is 1."""
    level = extract_seniority(job_title, whole_words)
    return {flag: (level == flag).cast("int") for flag in SENIORITY_FLAGS}


def build_title_columns(
    job_title: Column, whole_words: bool = False
) -> dict[str, Column]:
    """Build the cleaned ``title`` and seniority flag columns for use with ``withColumns``."""
    return {
        "title": clean_title(job_title, whole_words),
        **build_seniority_flags(job_title, whole_words),
    }


def terms(title: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokenize into words of 2+ characters, dropping stop words but keeping order and duplicates."""
    tokens = regexp_extract_all(title, lit(_WORD_CHARACTER + "{2,}+"), 0)
    for stop_word in stop_words:
        tokens = array_remove(tokens, stop_word)
    return tokens


def _expand_level_synonyms(job_title: Column, whole_words: bool) -> Column:
    title = lower(present(job_title, ""))
    for synonym, level in LEVEL_SYNONYMS.items():
        title = _replace(title, synonym, level, whole_words)
    return title


def _replace(text: Column, old: str, new: str, whole_words: bool) -> Column:
    if whole_words:
        # Placing the lookbehind after the literal lets the regex engine skip ahead to the word.
        pattern = f"{old}(?<!{_WORD_CHARACTER}{old})(?!{_WORD_CHARACTER})"
        return regexp_replace(text, pattern, new)
    return replace(text, lit(old), lit(new))
