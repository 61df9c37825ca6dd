"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The AC export's date text: day-month-year with a three-letter English month
# (any case), then a 12-hour clock with seconds and AM/PM,
# e.g. '16-Mar-2021 12:00:00 AM'. Spark's parser is strict, so impossible
# days such as 31-Feb fail, and 12:00:00 AM is midnight, 12:00:00 PM noon.
EXPORT_TIMESTAMP_FORMAT = "d-MMM-yyyy h:mm:ss a"


def parse_export_timestamp(text: Column | str) -> Column:
    """Parse export date text to timestamp_ntz; null when null or unreadable.

    The validity test uses the non-failing parser; only text that passed it
    is handed to the zone-less parser, so no session time zone is involved
    in the value and nothing raises under ANSI mode.
    """
    text = F.col(text) if isinstance(text, str) else text
    fmt = F.lit(EXPORT_TIMESTAMP_FORMAT)
    return F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))


def is_bad_export_timestamp(text: Column | str) -> Column:
    """True for non-null text that does not parse; false for null text."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & F.try_to_timestamp(text, F.lit(EXPORT_TIMESTAMP_FORMAT)).isNull()


def month_to_season(month: Column | str) -> Column:
    """Season number of a calendar month: Dec-Feb 1, Mar-May 2, Jun-Aug 3, else 4.

    Anything that is not 1..12, null included, falls in season 4.
    """
    month = F.col(month) if isinstance(month, str) else month
    return (F.when(month.isin(12, 1, 2), F.lit(1))
            .when(month.isin(3, 4, 5), F.lit(2))
            .when(month.isin(6, 7, 8), F.lit(3))
            .otherwise(F.lit(4)))


def date_parts(date: Column) -> list[Column]:
    """DATE_date and its year, month and day numbers."""
    return [date.alias("DATE_date"),
            F.year(date).cast("int").alias("DATE_year_nr"),
            F.month(date).cast("int").alias("DATE_month_nr"),
            F.dayofmonth(date).cast("int").alias("DATE_day_nr")]
