"""Strict date parsing, independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DAY = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FORM_TIMESTAMP = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) {_TIME_OF_DAY}\z"


def iso_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def form_day(text: Column) -> Column:
    """Parse the date from a ``M/d/yyyy H:mm:ss`` form timestamp, returning null if invalid."""
    date_string = regexp_replace(text, _FORM_TIMESTAMP, "$3-$1-$2")
    return when(text.rlike(_FORM_TIMESTAMP), date_string.try_cast("date"))
