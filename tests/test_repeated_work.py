"""Test that expensive steps run once per value or distinct spelling rather than once per use."""

from pyspark.sql.functions import lower

from payloom.answers import AnswerLookups
from payloom.learning.recodes import Recoder, RecodeSettings
from payloom.operators.frequencies import get_most_frequent_values
from payloom.queries.dataset import Dataset
from payloom.sources.tables import create_small_df
from tests.support import physical_plan


def test_trim_does_not_reparse_amounts_per_bound(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    dfs = dataset.converted(), dataset.trimmed().where("salary_usd > 0")
    untrimmed_plan, trimmed_plan = (
        physical_plan(df.select("salary_usd")) for df in dfs
    )
    assert (
        trimmed_plan.count("regexp_extract")
        == untrimmed_plan.count("regexp_extract")
        > 0
    )


def test_most_frequent_values_are_weighted_by_count_column(spark):
    counts = [("a", 2), ("A", 2), ("b", 3), ("c", 5), (None, 9)]
    counts_df = create_small_df(spark, counts, "answer string, n int")
    assert get_most_frequent_values(counts_df, lower("answer"), 2, "n") == ["c", "a"]


def test_recoder_aggregates_counts_across_spelling_variants(spark):
    answers = [
        ("USA", "Law", "PhD", 1.0),
        ("U.S.", "law", "18", 1.0),
        ("NA", "art", "7", 1.0),
    ]
    answers += [
        ("nan", None, None, 1.0),
        ("Peru", None, None, 1.0),
        ("peru", None, None, None),
    ]
    schema = "country string, industry string, education string, salary_usd double"
    lookups = AnswerLookups({"country": {"usa": "us"}})
    recoder = Recoder.fit(
        create_small_df(spark, answers, schema), lookups, RecodeSettings(1, 2)
    )
    assert dict(recoder.countries.table.collect()) == {"us": 2}
    assert (recoder.career.education_mode, recoder.career.industries) == (18, ["law"])
