"""Pay benchmark queries."""

from pyspark.sql import DataFrame, SparkSession

from payloom.analysis import pay
from payloom.analysis.answers import add_country_group
from payloom.queries.dataset import Dataset
from payloom.schemas import INPUTS, LABEL


def pay_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up count, mean and exact quartiles of pay by country, industry and experience."""
    labelled_df = Dataset(spark, data_dir).labelled()
    return pay.aggregate_pay_by_segment(
        labelled_df, LABEL, ["country", "industry", "experience"]
    )


def top_paid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by median pay in each country group, excluding outliers."""
    data = Dataset(spark, data_dir)
    country_group_df = add_country_group(data.trimmed(), data.lookups(ordinals=False))
    ranked_df = pay.get_top_paid_titles(country_group_df, "country_group")
    return ranked_df.withColumnRenamed("country_group", "country")


def seniority_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay premium of each seniority level within a title, excluding outliers."""
    return pay.compute_seniority_premium(Dataset(spark, data_dir).trimmed())


def title_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pay quartiles for each title with more than two salaries."""
    return pay.approximate_title_quartiles(Dataset(spark, data_dir).converted())


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each feature and pay, without fitting a model."""
    return pay.compute_mutual_information(
        Dataset(spark, data_dir).labelled(), LABEL, INPUTS
    )
