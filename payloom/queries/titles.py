"""Job title queries: group statistics, TF-IDF vectorization and k-means clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, nullif

from payloom.analysis import pay
from payloom.analysis.pay import PAY_STATISTIC_NAMES, add_clean_title
from payloom.functions.numbers import amount
from payloom.learning.kmeans import KMeansSettings
from payloom.learning.tfidf import Vocabulary, count_responses_by_title
from payloom.learning.title_clusters import cluster_titles, sweep_titles
from payloom.operators import groups
from payloom.operators.frequencies import find_heavy_hitters
from payloom.operators.requests import parse_valid_requests
from payloom.operators.splits import with_train_val_split
from payloom.queries.dataset import Dataset
from payloom.scratch import materialize, new_workspace
from payloom.sources.tables import write_table


def min_support_filter(
    spark: SparkSession, data_dir: str, threshold: int = groups.LOW_SUPPORT_THRESHOLD
) -> DataFrame:
    """Return the responses whose title has more than ``threshold`` non-null salaries."""
    responses = add_clean_title(Dataset(spark, data_dir).responses, "job_title")
    df = responses.select(
        "response_id", "title", amount(col("annual_salary")).alias("salary")
    )
    return groups.filter_by_support(df, "title", "salary", threshold).select(
        *df.columns, "support"
    )


def group_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response with the mean and standard deviation of USD pay for its title."""
    df = add_clean_title(Dataset(spark, data_dir).converted()).select(
        "response_id", "title", "salary_usd"
    )
    stats_df = groups.with_target_statistics(df, "title", "salary_usd")
    result_df = stats_df.select(*df.columns, "support", *PAY_STATISTIC_NAMES)
    return result_df.withColumnsRenamed(PAY_STATISTIC_NAMES)


def target_stats_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode titles by leave-one-out mean pay, using only training rows to avoid leakage."""
    labelled_df = (
        Dataset(spark, data_dir).trimmed(numbered=True).dropna(subset="salary_usd")
    )
    df = with_train_val_split(
        materialize(add_clean_title(labelled_df).select("id", "title", "salary_usd"))
    )
    totals_df = groups.compute_training_totals(df, "title", "salary_usd")
    stored_totals_df = write_table(
        totals_df, new_workspace(spark, "target_stats_holdout")
    )
    encoded_df = groups.with_leave_one_out_mean(
        df, stored_totals_df, "title", "salary_usd"
    )
    return encoded_df.select(
        "id", "side", "title", "peers", col("peer_mean").alias("job_salary_mean")
    )


def frequent_titles_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find titles making up at least ``share`` of all non-empty titles, with approximate counts."""
    titles = _load_titles(Dataset(spark, data_dir)).select(
        nullif("title", lit("")).alias("title")
    )
    return find_heavy_hitters(titles, "title", share, tolerance)


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the job title vocabulary and return each term's index and inverse document frequency."""
    title_counts = materialize(
        count_responses_by_title(_load_titles(Dataset(spark, data_dir)))
    )
    return write_table(
        Vocabulary.fit(title_counts).indexed(), new_workspace(spark, "tfidf_fit")
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF for responses and valid requests, fitting on responses only."""
    data = Dataset(spark, data_dir)
    responses = _load_titles(data).select(
        lit("response").alias("origin"), "response_id", "title"
    )
    requests = add_clean_title(parse_valid_requests(data.table("score_requests")))
    documents = responses.union(
        materialize(requests.select(lit("request"), "request_id", "title"))
    )
    vocabulary = Vocabulary.fit(materialize(count_responses_by_title(responses)))
    tfidf_df = vocabulary.transform(documents.toDF("origin", "id", "title"))
    return tfidf_df.select("origin", "id", inline("vector"))


def kmeans_fit(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Cluster titles and return each cluster's term weights, size and cost for the best restart."""
    clusters = cluster_titles(_load_titles(Dataset(spark, data_dir)), settings)
    clusters.save(spark, new_workspace(spark, "kmeans_fit"))
    return clusters.centre_terms()


def kmeans_sweep(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Compute the title clustering cost for k from 4 to 11 and flag the elbow."""
    return sweep_titles(_load_titles(Dataset(spark, data_dir)), settings=settings)


def cluster_assign(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return each response's nearest title cluster and its squared distance to the centroid."""
    titles = _load_titles(Dataset(spark, data_dir))
    assignments_df = cluster_titles(titles, settings).label(titles)
    return assignments_df.select("response_id", "title", "job_cluster", "sq_distance")


def cluster_profile(
    spark: SparkSession, data_dir: str, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Summarize each cluster's size, top terms, typical titles and outlier-trimmed USD pay."""
    data = Dataset(spark, data_dir)
    return pay.profile_clusters(
        cluster_titles(_load_titles(data), settings), add_clean_title(data.trimmed())
    )


def _load_titles(data: Dataset) -> DataFrame:
    return add_clean_title(data.responses, "job_title").select("response_id", "title")
