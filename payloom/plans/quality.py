"""Data quality checks for the converted and trimmed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from payloom.operators import rules
from payloom.schemas import CONVERTED
from payloom.session import run_concurrently
from payloom.sources.tables import read_table, write_table

STAGE_RULES = {
    "converted": (
        *(rules.not_null(name) for name in CONVERTED.names),
        rules.non_negative("salary"),
        rules.non_negative("salary_usd"),
    ),
    "trimmed": (
        rules.greater_than("salary_usd", 1_000),
        rules.below("salary_usd", 10_000_000),
    ),
}


def run_checks(
    spark: SparkSession, paths_by_stage: Mapping[str, str], violations_path: str
) -> DataFrame:
    """Count the rule violations in each stage's table and write out the violating rows.

    A schema mismatch raises, since no rules could be checked. Rule violations never raise.
    """

    def check_stage(stage: str) -> DataFrame:
        df = read_table(spark, paths_by_stage[stage], CONVERTED)
        write_table(
            rules.find_violating_rows(df, STAGE_RULES[stage]),
            f"{violations_path}/stage={stage}",
        )
        counts_df = rules.count_violations(df, STAGE_RULES[stage])
        return counts_df.select(lit(stage).alias("stage"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, check_stage, paths_by_stage)
    )
