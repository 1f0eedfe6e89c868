"""Access to a data directory that stores each input table as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payloom import schemas
from payloom.answers import AnswerLookups
from payloom.functions.literals import with_pushdown_barrier
from payloom.learning.boosting import labelled
from payloom.operators.currency import RateSnapshot
from payloom.operators.ranking import with_row_index
from payloom.operators.splits import with_train_val_split
from payloom.operators.trimming import trim
from payloom.plans.cleaning import clean_responses, load_current_rates
from payloom.sources.tables import read_table

TABLES = {
    "survey_responses": schemas.RESPONSES,
    "response_edits": schemas.EDITS,
    "export_records": schemas.EXPORT_RECORDS,
    "fx_rates": schemas.RATES,
    "answer_aliases": schemas.ALIASES,
    "answer_ordinals": schemas.ORDINALS,
    "score_requests": schemas.REQUESTS,
    "feature_rows": schemas.FEATURES,
    "past_predictions": schemas.PAST_PREDICTIONS,
}


@dataclass(frozen=True)
class Dataset:
    """The input tables in a data directory, and the derived tables shared by many queries."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    @cached_property
    def responses(self) -> DataFrame:
        """The raw survey responses."""
        return self.table("survey_responses")

    @cached_property
    def rates(self) -> RateSnapshot:
        """The latest exchange rate snapshot."""
        return load_current_rates(self.spark, self.path("fx_rates"))

    def lookups(self, aliases: bool = True, ordinals: bool = True) -> AnswerLookups:
        """Read the lookup tables. Pass False to skip a table that the query does not need."""
        return AnswerLookups.read(
            self.spark,
            self.path("answer_aliases") if aliases else None,
            self.path("answer_ordinals") if ordinals else None,
        )

    def converted(self) -> DataFrame:
        """Return the converted table keyed by ``response_id``, avoiding the cost of a row index."""
        return clean_responses(self.responses, self.rates)

    def numbered(self) -> DataFrame:
        """Return the converted table keyed by the row index ``id``."""
        return clean_responses(
            with_row_index(self.responses, "response_id", "id")[0], self.rates, ["id"]
        )

    def trimmed(self, numbered: bool = False) -> DataFrame:
        """Return the converted table with salary outliers removed."""
        df = self.numbered() if numbered else self.converted()
        return trim(
            df.withColumn("salary_usd", with_pushdown_barrier(df.salary_usd)),
            "salary_usd",
        )

    def labelled(self) -> DataFrame:
        """Return the feature rows that have a salary label."""
        return labelled(self.table("feature_rows"))

    def split(self) -> DataFrame:
        """Return the labelled feature rows with their train/validation assignment in ``side``."""
        return with_train_val_split(self.labelled())
