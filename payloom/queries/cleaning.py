"""Queries for USD conversion, outlier trimming and incremental updates to the converted table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payloom.analysis import answers
from payloom.functions.dates import form_day
from payloom.functions.numbers import amount
from payloom.operators.currency import (
    convert_as_of,
    normalize_currency_code,
    unpivot_rates,
    get_rate_snapshot,
)
from payloom.operators.trimming import (
    approximate_bounds,
    build_bounds_report,
    trim_outliers_by_group,
)
from payloom.plans.cleaning import (
    clean_responses,
    has_named_currency,
    run_cleaning,
    run_export_cleaning,
    run_trimming,
)
from payloom.plans.quality import run_checks
from payloom.plans.upkeep import ConvertedStore
from payloom.queries.dataset import Dataset
from payloom.schemas import EDITS
from payloom.scratch import new_workspace
from payloom.sources.tables import read_table, write_table
from payloom.streaming.feed import write_round_robin


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the converted table: selected questions, row ids, parsed salary and USD salary."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "clean_survey")
    return run_cleaning(
        spark, dataset.path("survey_responses"), dataset.path("fx_rates"), workspace
    ).table


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the converted table from raw exports, quarantining invalid records."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "clean_export_files")
    exports_path = dataset.path("export_records")
    rates_path = dataset.path("fx_rates")
    return run_export_cleaning(
        spark,
        exports_path,
        rates_path,
        f"{workspace}/converted",
        f"{workspace}/quarantine",
    ).table


def trim_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted rows with a USD salary strictly between the exact 2% and 98% quantiles."""
    workspace = new_workspace(spark, "trim_survey")
    write_table(Dataset(spark, data_dir).numbered(), f"{workspace}/converted")
    return run_trimming(spark, f"{workspace}/converted", f"{workspace}/trimmed")


def trim_survey_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converted response with approximate bounds and whether it passes the trim."""
    converted_df = Dataset(spark, data_dir).converted()
    bounds = approximate_bounds(converted_df, "salary_usd")
    is_kept = bounds.keeps(col("salary_usd"))
    write_table(converted_df.where(is_kept), new_workspace(spark, "trim_survey_approx"))
    trim_cols = {**bounds.columns(), "kept": is_kept.eqNullSafe(True)}
    return converted_df.select("response_id", "salary_usd").withColumns(trim_cols)


def trim_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers per country group, so that low-salary countries are not over-trimmed."""
    dataset = Dataset(spark, data_dir)
    grouped_df = answers.add_country_group(
        dataset.converted(), dataset.lookups(ordinals=False)
    )
    trimmed_df = trim_outliers_by_group(grouped_df, "salary_usd", "country_group")
    return trimmed_df.select("response_id", "country_group", "salary_usd", "lo", "hi")


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monetary column's exact outlier bounds and row count after trimming."""
    dataset = Dataset(spark, data_dir)
    amounts_df = clean_responses(dataset.responses, dataset.rates, ["other_comp"])
    amounts_df = amounts_df.withColumn("other_comp", amount(col("other_comp")))
    return build_bounds_report(amounts_df, ["salary_usd", "salary", "other_comp"])


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw responses by currency and cleaning outcome."""
    dataset = Dataset(spark, data_dir)
    return answers.compute_cleaning_funnel(dataset.responses, dataset.rates)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule in the converted and trimmed tables."""
    workspace = new_workspace(spark, "contract_check")
    paths_by_stage = {
        "converted": f"{workspace}/converted",
        "trimmed": f"{workspace}/trimmed",
    }
    write_table(Dataset(spark, data_dir).numbered(), paths_by_stage["converted"])
    run_trimming(
        spark,
        paths_by_stage["converted"],
        paths_by_stage["trimmed"],
        file_format="parquet",
    )
    return run_checks(spark, paths_by_stage, f"{workspace}/violations")


def rates_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide rate file to a long, typed table, flagging the current snapshot."""
    rates_df = unpivot_rates(Dataset(spark, data_dir).table("fx_rates"))
    return write_table(rates_df, new_workspace(spark, "rates_unpivot"))


def convert_at_response_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert salaries to USD using the exchange rate as of each response date."""
    dataset = Dataset(spark, data_dir)
    dated_df = dataset.responses.where(has_named_currency()).select(
        "response_id",
        form_day(col("submitted")).alias("response_date"),
        normalize_currency_code(col("currency")).alias("currency"),
        amount(col("annual_salary")).alias("salary"),
    )
    return convert_as_of(
        dated_df, dataset.table("fx_rates"), "salary", "currency", "response_date"
    )


def clean_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edits into the converted table in several batches and return the result."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "clean_survey_upsert")
    store = ConvertedStore(spark, f"{workspace}/converted")
    store.load(dataset.responses, dataset.rates)
    for batch_path in write_round_robin(
        dataset.table("response_edits"), f"{workspace}/edits"
    ):
        store.merge(read_table(spark, batch_path, EDITS))
    return store.read()


def reprice_clean_table(
    spark: SparkSession, data_dir: str, age_days: int = 30
) -> DataFrame:
    """Return rows whose USD salary changes when rates from ``age_days`` ago are refreshed."""
    dataset = Dataset(spark, data_dir)
    cutoff_date = dataset.rates.day and dataset.rates.day - timedelta(days=age_days)
    store = ConvertedStore(spark, new_workspace(spark, "reprice_clean_table"))
    store.load(
        dataset.responses, get_rate_snapshot(dataset.table("fx_rates"), cutoff_date)
    )
    return store.reprice(dataset.rates)
