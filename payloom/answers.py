"""Lookups that map survey answers to canonical values and ordinal labels to years."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lower

from payloom import schemas
from payloom.functions.text import (
    apply_aliases,
    ordinal,
    present,
    tidy,
    remove_substring,
)
from payloom.sources.tables import collect_bounded, read_table

UNDISCLOSED_GENDER = "Other or prefer not to answer"

# Spelling variants by region, lowercased and trimmed, with periods removed.
_REGION_SPELLINGS = {
    "united states": (
        "america",
        "the united states",
        "the us",
        "u s",
        "unite states",
        "united sates",
        "united sates of america",
        "united stares",
        "united state",
        "united state of america",
        "united statea",
        "united stated",
        "united states",
        "united states of america",
        "united states of american",
        "unitedstates",
        "unites states",
        "us",
        "usa",
    ),
    "europe": (
        "austria",
        "belgium",
        "denmark",
        "england",
        "england, uk",
        "england, united kingdom",
        "finland",
        "france",
        "germany",
        "great britain",
        "ireland",
        "italy",
        "netherlands",
        "northern ireland",
        "scotland",
        "scotland, uk",
        "spain",
        "sweden",
        "the netherlands",
        "uk",
        "uk (england)",
        "united kingdom",
        "united kingdom (england)",
        "united kingdomk",
        "wales",
    ),
    "oceania": ("australia", "new zealand", "nz"),
}

# Maps answers to their canonical values, keyed by question.
DEFAULT_ALIASES = {
    "age": {
        "under 18": "under 25",
        "18-24": "under 25",
        "55-64": "over_55",
        "65 or over": "over_55",
    },
    "gender": {
        UNDISCLOSED_GENDER: UNDISCLOSED_GENDER,
        "Prefer not to answer": UNDISCLOSED_GENDER,
    },
    "country": {
        spelling: region
        for region, spellings in _REGION_SPELLINGS.items()
        for spelling in spellings
    },
}

# Maps survey labels to years of education or work experience.
DEFAULT_ORDINALS = {
    "education": {
        "High School": 10,
        "Some college": 12,
        "College degree": 14,
        "Master's degree": 16,
        "PhD": 18,
        "Professional degree (MD, JD, etc.)": 22,
    },
    "experience": {
        "1 year or less": 1,
        "2 - 4 years": 3,
        "5-7 years": 6,
        "8 - 10 years": 9,
        "11 - 20 years": 15,
        "21 - 30 years": 25,
        "31 - 40 years": 35,
        "41 years or more": 40,
    },
}

_MAX_LOOKUP_ENTRIES = 100_000


@dataclass(frozen=True)
class AnswerLookups:
    """Aliases and ordinals by question. Hand-curated, so small enough to inline in a query plan."""

    aliases: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: DEFAULT_ALIASES
    )
    ordinals: Mapping[str, Mapping[str, int]] = field(
        default_factory=lambda: DEFAULT_ORDINALS
    )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        aliases_path: str | None = None,
        ordinals_path: str | None = None,
    ) -> Self:
        """Load lookups from stored tables, falling back to the defaults where no path is given."""
        overrides = {}
        if aliases_path is not None:
            overrides["aliases"] = _collect_by_question(
                read_table(spark, aliases_path, schemas.ALIASES)
            )
        if ordinals_path is not None:
            overrides["ordinals"] = _collect_by_question(
                read_table(spark, ordinals_path, schemas.ORDINALS)
            )
        return cls(**overrides)

    def alias(self, question: str, answer: Column) -> Column:
        """Return the canonical form of an answer, or null if it is missing."""
        normalized = (
            normalize_country(answer) if question == "country" else present(answer)
        )
        return apply_aliases(normalized, self.aliases.get(question, {}))

    def ordinal(self, question: str, answer: Column) -> Column:
        """Convert an answer to years, or null if it is neither in the lookup nor numeric."""
        return ordinal(present(answer), self.ordinals.get(question, {}))


def normalize_country(country: Column) -> Column:
    """Normalize a free-text country to match the alias keys. Missing values become null."""
    return tidy(remove_substring(present(country), "."))


def normalize_industry(industry: Column) -> Column:
    """Lowercase a free-text industry for grouping. Whitespace is not trimmed."""
    return lower(present(industry))


def _collect_by_question(df: DataFrame) -> dict[str, dict[str, Any]]:
    entries: dict[str, dict[str, Any]] = {}
    for question, answer, value in collect_bounded(
        df, _MAX_LOOKUP_ENTRIES, "lookup entries"
    ):
        entries.setdefault(question, {})[answer] = value
    return entries
