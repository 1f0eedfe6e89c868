"""Read the wide-format exchange-rate table from a stored table or a provider's CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from payloom.schemas import RATES
from payloom.sources.tables import is_csv, read_csv, read_table

PUBLISHED_DATE_HEADER = "Date"


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rates as ``line_no``, ``rate_date`` and one string column per currency.

    ``path`` is either a table with the ``RATES`` schema or a single CSV file in the format that
    rate providers publish: a ``Date`` column plus any number of currency columns.
    """
    csv_df = read_csv(spark, path) if is_csv(spark, path) else None
    if csv_df is None or PUBLISHED_DATE_HEADER not in csv_df.columns:
        return read_table(spark, path, RATES)
    rates_df = csv_df.withColumnRenamed(PUBLISHED_DATE_HEADER, "rate_date")
    return rates_df.select(monotonically_increasing_id().alias("line_no"), "*")
