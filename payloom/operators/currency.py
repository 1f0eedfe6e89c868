"""Exchange rates and conversion to US dollars.

The rate table is in wide format: ``line_no``, ``rate_date`` and one string column of USD per unit
for each currency. An amount in a currency without a rate column passes through unconverted.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    map_from_arrays,
    min_by,
    sequence,
    unix_date,
    when,
)

from payloom.functions.dates import iso_day
from payloom.functions.literals import map_lookup
from payloom.functions.numbers import rate
from payloom.functions.text import MISSING_TEXT, apply_aliases, present
from payloom.operators.lookup import LookupTable

TARGET_CURRENCY = "USD"
# The survey form combines AUD and NZD in one option, which is converted at the AUD rate.
CURRENCY_ALIASES = {"AUD/NZD": "AUD"}


@dataclass(frozen=True)
class RateSnapshot:
    """Exchange rates for one day by currency code. A rate is None if not published that day."""

    day: date | None
    rates: Mapping[str, float | None]

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        """Deserialize a snapshot from the output of ``as_document``."""
        day = document["rate_day"]
        return cls(date.fromisoformat(day) if day else None, document["rates"])

    def as_document(self) -> dict[str, Any]:
        """Return the snapshot as a JSON-serializable dict."""
        return {
            "rate_day": self.day.isoformat() if self.day else None,
            "rates": dict(self.rates),
        }

    def prices(self, currency: Column) -> Column:
        """Return whether the currency has a rate column, even if its rate is null on this day."""
        return currency.isin(list(self.rates))

    def in_usd(self, amount: Column, currency: Column) -> Column:
        """Convert the amount to USD: null if the rate is null, unchanged without a rate column."""
        factor = when(self.prices(currency), map_lookup(currency, self.rates, "double"))
        return amount * factor.otherwise(1.0)

    def resulting_currency(self, currency: Column) -> Column:
        """Return the currency code of the amount produced by ``in_usd``."""
        return when(self.prices(currency), TARGET_CURRENCY).otherwise(currency)


def normalize_currency_code(raw_currency: Column) -> Column:
    """Resolve currency aliases and replace missing values with ``MISSING_TEXT``."""
    return apply_aliases(present(raw_currency, MISSING_TEXT), CURRENCY_ALIASES)


def get_rate_snapshot(rates_df: DataFrame, as_of: date | None = None) -> RateSnapshot:
    """Return the rates of the latest rate day, on or before ``as_of`` if given."""
    daily_df = _parse_rate_days(rates_df)
    if as_of is not None:
        daily_df = daily_df.where(col("rate_day") <= as_of)
    latest_rows = _explode_rates(
        daily_df.orderBy(desc("rate_day"), "line_no").limit(1)
    ).collect()
    if not latest_rows:
        return RateSnapshot(None, dict.fromkeys(_get_currency_columns(rates_df)))
    return RateSnapshot(
        latest_rows[0].rate_day, {row.pair: row.rate for row in latest_rows}
    )


def unpivot_rates(rates_df: DataFrame) -> DataFrame:
    """Unpivot to one row per rate day and currency, keeping the first line of a duplicated day."""
    deduplicated_df = (
        _parse_rate_days(rates_df)
        .groupBy("rate_day")
        .agg(min_by("cells", "line_no").alias("cells"))
    )
    latest_day = _parse_rate_days(rates_df).agg(F.max("rate_day")).first()[0]
    return _explode_rates(deduplicated_df).withColumn(
        "is_current", col("rate_day") == lit(latest_day)
    )


def convert_as_of(
    df: DataFrame,
    rates_df: DataFrame,
    amount_col: str,
    currency_col: str,
    date_col: str,
) -> DataFrame:
    """Add the ``rate_day`` and ``rate`` in effect on each row's date, and ``<amount_col>_usd``.

    Each published rate is forward-filled until the next one. This turns the as-of join into an
    equi-join with a calendar table whose size does not depend on the number of input rows.
    """
    published_df = unpivot_rates(rates_df).dropna(subset="rate")
    last_day = lit(published_df.agg(F.max("rate_day")).first()[0]).cast("date")
    next_day = lead("rate_day").over(Window.partitionBy("pair").orderBy("rate_day"))
    calendar_df = published_df.withColumn(
        "until", coalesce(date_sub(next_day, 1), last_day)
    ).select(
        col("pair").alias(currency_col),
        explode(sequence(unix_date("rate_day"), unix_date("until"))).alias("_day"),
        "rate_day",
        "rate",
    )
    clamped_day = when(col(date_col) > last_day, last_day).otherwise(col(date_col))
    joined_df = LookupTable.of(calendar_df, currency_col, "_day").join(
        df.withColumn("_day", unix_date(clamped_day))
    )
    factor = when(
        col(currency_col).isin(list(_get_currency_columns(rates_df))), col("rate")
    ).otherwise(1.0)
    return joined_df.select(
        *df.columns,
        "rate_day",
        "rate",
        (col(amount_col) * factor).alias(f"{amount_col}_usd"),
    )


def _get_currency_columns(rates_df: DataFrame) -> dict[str, str]:
    return {
        name.upper(): name
        for name in rates_df.columns
        if name not in ("line_no", "rate_date")
    }


def _parse_rate_days(rates_df: DataFrame) -> DataFrame:
    currency_cols = _get_currency_columns(rates_df)
    rate_map = map_from_arrays(lit(list(currency_cols)), array(*currency_cols.values()))
    daily_df = rates_df.select(
        "line_no", iso_day(col("rate_date")).alias("rate_day"), rate_map.alias("cells")
    )
    return daily_df.where(col("rate_day").isNotNull())


def _explode_rates(daily_df: DataFrame) -> DataFrame:
    return daily_df.select("rate_day", explode("cells").alias("pair", "cell")).select(
        "rate_day",
        "pair",
        lit(TARGET_CURRENCY).alias("conv_pair"),
        rate(col("cell")).alias("rate"),
    )
