"""Pay benchmarks by segment, title, seniority and job cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from payloom.functions.literals import collection_literal
from payloom.functions.text import to_label
from payloom.functions.titles import clean_title, extract_seniority
from payloom.learning.title_clusters import ClusteredTitles
from payloom.operators.groups import LOW_SUPPORT_THRESHOLD
from payloom.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    exact_quantiles_from_counts,
    tally,
)
from payloom.operators.ranking import top_n_per_group, with_running_total
from payloom.operators.reshape import fill_missing_column_summaries, melt

ROLLUP_WILDCARD = "*"
NUM_PAY_BINS = 10
PAY_STATISTIC_NAMES = {"mean": "job_salary_mean", "std": "job_salary_std"}


def add_clean_title(df: DataFrame, job_col: str = "job") -> DataFrame:
    """Add a ``title`` column with the cleaned job title, stripped of seniority levels."""
    return df.withColumn("title", clean_title(col(job_col)))


def aggregate_pay_by_segment(
    df: DataFrame, pay_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute count, mean and exact quartiles at each rollup level, including the grand total.

    ``detail`` is the number of dimensions grouped by. Subtotals are rolled up from value counts.
    """
    labeled_df = df.select(
        *(to_label(col(name)).alias(name) for name in dimensions), pay_col
    )
    detail = col("detail")
    rollup_df = (
        tally(labeled_df, pay_col, dimensions)
        .withColumn("detail", explode(sequence(lit(0), lit(len(dimensions)))))
        .withColumns(
            {
                name: when(detail > depth, col(name)).otherwise(ROLLUP_WILDCARD)
                for depth, name in enumerate(dimensions)
            }
        )
    )
    segment_cols = ["detail", *dimensions]
    value_counts = rollup_df.groupBy(*segment_cols, pay_col).agg(
        F.sum("occurrences").alias("occurrences")
    )
    benchmarks = exact_quantiles_from_counts(
        value_counts, pay_col, QUARTILES, segment_cols
    )
    return benchmarks.withColumnRenamed("mean", f"mean_{pay_col}")


def get_top_paid_titles(df: DataFrame, group_col: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` non-empty titles per group, ranked by exact median USD pay."""
    medians = exact_quantiles(
        add_clean_title(df), "salary_usd", {"median_usd": 0.5}, [group_col, "title"]
    )
    is_eligible = when(col("n") > LOW_SUPPORT_THRESHOLD, col("title") != "")
    order_by = [desc("median_usd"), desc("n"), "title"]
    return top_n_per_group(
        medians.where(is_eligible), [group_col], order_by, top_n, "pay_rank"
    ).select(group_col, "pay_rank", "title", col("n").alias("responses"), "median_usd")


def compute_seniority_premium(df: DataFrame) -> DataFrame:
    """Compare mean USD pay at each seniority level with that of the same title without a level."""
    pay_if_titled = when(col("title") != "", col("salary_usd"))
    level_stats = (
        add_clean_title(df)
        .groupBy("title", extract_seniority(col("job")).alias("seniority"))
        .agg(
            count(pay_if_titled).alias("responses"), avg("salary_usd").alias("mean_usd")
        )
        .where(col("responses") > LOW_SUPPORT_THRESHOLD)
    )
    # After aggregation each title has one row per level, so this window cannot be skewed.
    is_base = col("seniority") == ""
    title_window = Window.partitionBy("title")
    base_cols = {
        f"base_{name}": F.max(when(is_base, col(name))).over(title_window)
        for name in ("responses", "mean_usd")
    }
    return (
        level_stats.withColumns(base_cols)
        .where(~is_base & isnotnull("base_responses"))
        .withColumn("pay_ratio", try_divide("mean_usd", "base_mean_usd"))
    )


def approximate_title_quartiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate USD pay quartiles per title, with relative rank error at most ``1 / accuracy``."""
    estimates = percentile_approx("salary_usd", list(QUARTILES.values()), accuracy)
    title_stats = (
        add_clean_title(df)
        .groupBy("title")
        .agg(count("salary_usd").alias("n"), estimates.alias("quartiles"))
    )
    quartiles = [
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return title_stats.where(col("n") > LOW_SUPPORT_THRESHOLD).select(
        "title", "n", *quartiles
    )


def compute_mutual_information(
    df: DataFrame, pay_col: str, input_cols: Sequence[str]
) -> DataFrame:
    """Compute mutual information, in nats, between each input and the decile of non-null pay."""
    cumulative_df = with_running_total(
        tally(df, pay_col), [pay_col], weight="occurrences"
    )
    bins = sorted(
        cumulative_df.groupBy(
            call_function("div", NUM_PAY_BINS * col("before"), col("total"))
        )
        .agg(F.min(pay_col).alias("floor"), F.sum("occurrences").alias("size"))
        .select("floor", "size")
        .collect()
    )
    bin_index = sum(
        ((col(pay_col) >= lower_bound).cast("int") for lower_bound, _ in bins[1:]),
        lit(0),
    )
    categories = {name: col(name).cast("string") for name in input_cols}
    melted_df = melt(df.withColumn("band", bin_index), categories, ["band"], "category")

    # After aggregation each category has one row per pay bin, so this window cannot be skewed.
    category_window = Window.partitionBy("column_name", "category")
    joint_counts = (
        melted_df.groupBy("column_name", "category", "band")
        .agg(count("*").alias("both"))
        .withColumns(
            {
                "alone": F.sum("both").over(category_window),
                "first": F.min("band").over(category_window),
            }
        )
    )
    total = sum(size for _, size in bins) or 1
    bin_probability = get(
        collection_literal([size / total for _, size in bins], "array<double>"), "band"
    )
    mi_term = col("both") / total * ln(col("both") / col("alone") / bin_probability)
    summary = joint_counts.groupBy("column_name").agg(
        count_if(col("band") == col("first")).alias("categories"),
        greatest(F.sum(mi_term), lit(0.0)).alias("nats"),
    )
    return fill_missing_column_summaries(summary, input_cols)


def profile_clusters(
    clustered: ClusteredTitles, salaries_df: DataFrame, num_examples: int = 5
) -> DataFrame:
    """Summarize each job cluster to help label it and assess whether it is a real job family.

    Reports cluster size, mean squared distance, top-weighted terms, most frequent titles, and USD
    pay statistics from ``salaries_df``, whose titles must be among the clustered titles.
    """
    titles = clustered.labelled_titles()
    total_responses = sum(clustered.clustering.responses.values()) or 1
    response_count = F.sum("responses")
    cluster_stats = titles.groupBy("job_cluster").agg(
        response_count.alias("responses"),
        (response_count / total_responses).alias("share"),
        count("*").alias("distinct_titles"),
        (F.sum(col("responses") * col("sq_distance")) / response_count).alias(
            "mean_sq_distance"
        ),
    )
    top_terms = _concat_top_values(
        clustered.centre_terms(), "term", desc("weight"), num_examples, "leading_terms"
    )
    top_titles = _concat_top_values(
        titles, "title", desc("responses"), num_examples, "typical_titles"
    )
    quartiles = {f"{name}_usd": probability for name, probability in QUARTILES.items()}
    pay_stats = exact_quantiles(
        clustered.label(salaries_df), "salary_usd", quartiles, ["job_cluster"]
    )
    return (
        cluster_stats.join(top_terms, "job_cluster", "left")
        .join(top_titles, "job_cluster", "left")
        .join(
            pay_stats.withColumnsRenamed({"n": "salaries", "mean": "mean_usd"}),
            "job_cluster",
            "left",
        )
        .fillna({"salaries": 0, "leading_terms": "", "typical_titles": ""})
    )


def _concat_top_values(
    df: DataFrame, text_col: str, order_by: Column, top_n: int, output_col: str
) -> DataFrame:
    top_df = top_n_per_group(
        df.where(col(text_col) != ""),
        ["job_cluster"],
        [order_by, text_col],
        top_n,
        "rank",
    )
    sorted_values = sort_array(collect_list(struct("rank", text_col)))[text_col]
    return top_df.groupBy("job_cluster").agg(
        array_join(sorted_values, "; ").alias(output_col)
    )
