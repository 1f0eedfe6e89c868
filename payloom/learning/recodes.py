"""Recoding steps that are fitted once on training rows and applied consistently to new data."""

from dataclasses import asdict, dataclass
from operator import call
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from payloom.answers import UNDISCLOSED_GENDER, AnswerLookups, normalize_industry
from payloom.functions.text import keep_known_categories
from payloom.functions.titles import clean_title, build_title_columns
from payloom.operators.frequencies import get_most_frequent_values, mode
from payloom.operators.groups import compute_group_support
from payloom.operators.lookup import LookupTable
from payloom.session import run_concurrently
from payloom.sources.files import read_json, write_json
from payloom.sources.tables import write_table

# Catch-all categories. A free-text "other" is lower-cased, so it is distinct from rare countries.
RARE_INDUSTRY = "other"
RARE_COUNTRY = "Other"


@dataclass(frozen=True)
class RecodeSettings:
    """The number of industries to keep, the minimum salary count per country, and two options.

    ``whole_words`` matches seniority keywords in titles as whole words instead of substrings.
    ``overwrite_education`` writes the education mode to every row instead of only filling nulls.
    """

    industries: int = 22
    country_support: int = 10
    whole_words: bool = False
    overwrite_education: bool = False


def impute(column: Column, fill_value: int | None, overwrite: bool = False) -> Column:
    """Replace nulls with ``fill_value``, or replace every value if ``overwrite`` is set."""
    fill_literal = lit(fill_value).cast("int")
    return fill_literal if overwrite else coalesce(column, fill_literal)


@dataclass(frozen=True)
class CareerTransformer:
    """Recodes education, experience, industry and title. The transform is a pure projection."""

    lookups: AnswerLookups
    settings: RecodeSettings
    education_mode: int | None
    industries: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        lookups: AnswerLookups,
        settings: RecodeSettings = RecodeSettings(),
    ) -> Self:
        """Compute the education mode and the most frequent industries."""
        # Answers repeat, so count the raw values first and recode each distinct value only once.
        education_df, industry_df = (
            df.groupBy(name).count() for name in ("education", "industry")
        )
        industry = normalize_industry(col("industry"))
        jobs = [
            lambda: mode(
                education_df, lookups.ordinal("education", col("education")), "count"
            ),
            lambda: get_most_frequent_values(
                industry_df, industry, settings.industries, "count"
            ),
        ]
        return cls(lookups, settings, *run_concurrently(df.sparkSession, call, jobs))

    def industry(self) -> Column:
        """Return the normalised industry if it was kept during fitting, else ``RARE_INDUSTRY``."""
        return keep_known_categories(
            normalize_industry(col("industry")), self.industries, RARE_INDUSTRY
        )

    def transform(self, df: DataFrame, job_col: str = "job") -> DataFrame:
        """Recode ``education`` and ``industry``; add ``experience``, ``title`` and title flags."""
        years = self.lookups.ordinal("education", col("education"))
        return df.withColumns(
            {
                "education": impute(
                    years, self.education_mode, self.settings.overwrite_education
                ),
                "experience": self.lookups.ordinal(
                    "experience", col("years_field_experience")
                ),
                "industry": self.industry(),
                **build_title_columns(col(job_col), self.settings.whole_words),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted values along with the lookups and settings used to fit them."""
        write_json(spark, f"{path}/career.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the transformer saved at ``path``."""
        params = read_json(spark, f"{path}/career.json")
        lookups = params.pop("lookups")
        settings = params.pop("settings")
        return cls(AnswerLookups(**lookups), RecodeSettings(**settings), **params)


@dataclass(frozen=True)
class Recoder:
    """Applies all feature table recodes. Kept countries stay a table as they grow with the data."""

    career: CareerTransformer
    countries: LookupTable

    @classmethod
    def fit(
        cls,
        trimmed_df: DataFrame,
        lookups: AnswerLookups,
        settings: RecodeSettings = RecodeSettings(),
    ) -> Self:
        """Fit the career transformer and find the countries that meet the minimum salary count."""
        raw_support_df = compute_group_support(trimmed_df, "country", "salary_usd")
        normalized_df = raw_support_df.withColumn(
            "country", lookups.alias("country", col("country"))
        )
        support_df = (
            normalized_df.groupBy("country")
            .agg(F.sum("support").alias("support"))
            .dropna()
        )
        frequent_countries_df = support_df.where(
            col("support") >= settings.country_support
        )
        jobs = [
            lambda: CareerTransformer.fit(trimmed_df, lookups, settings),
            lambda: LookupTable.of(frequent_countries_df, "country"),
        ]
        return cls(*run_concurrently(trimmed_df.sparkSession, call, jobs))

    def transform(self, responses_df: DataFrame) -> DataFrame:
        """Recode rows of the converted table."""
        return self._recode_person(self.career.transform(responses_df))

    def transform_requests(self, requests_df: DataFrame) -> DataFrame:
        """Recode parsed requests. Their years and flags are already numeric and pass through."""
        career_cols = {
            "industry": self.career.industry(),
            "title": clean_title(col("job"), self.career.settings.whole_words),
            "experience": col("years_field_experience"),
        }
        return self._recode_person(requests_df.withColumns(career_cols))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the education mode and the kept industries and countries."""
        self.career.save(spark, path)
        write_table(self.countries.table, f"{path}/countries")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the recoder saved at ``path``."""
        countries_df = spark.read.schema("country string, support bigint").parquet(
            f"{path}/countries"
        )
        return cls(
            CareerTransformer.load(spark, path), LookupTable.of(countries_df, "country")
        )

    def _recode_person(self, df: DataFrame) -> DataFrame:
        lookups = self.career.lookups
        normalized = {
            name: lookups.alias(name, col(name))
            for name in ("age", "gender", "country")
        }
        country = when(isnotnull("support"), col("country")).otherwise(RARE_COUNTRY)
        return (
            self.countries.join(df.withColumns(normalized))
            .withColumn("country", country)
            .fillna({"gender": UNDISCLOSED_GENDER})
            .select(*df.columns)
        )
