"""The calendar dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName
from lakewright.operators.summaries import alias_columns

OCTOBER = 10


def date_key(date: ColumnOrName) -> Column:
    """Return a date as an integer key in yyyyMMdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def build_calendar(
    df: DataFrame, date_col: str, fiscal_start_month: int = OCTOBER
) -> DataFrame:
    """Build a calendar with one row per day from the earliest to the latest date; empty if there are no dates.

    A fiscal year is named after the calendar year in which it ends.
    """
    date_range = F.sequence(F.min(date_col), F.max(date_col))
    date_spine = df.agg(date_range.alias("days")).select(
        F.explode("days").alias("full_date")
    )
    date = F.col("full_date")
    is_month_end = date == F.last_day(date)
    fiscal_date = F.add_months(date, (13 - fiscal_start_month) % 12)
    attributes = {
        "date_key": date_key(date),
        "full_date": date,
        "calendar_year": F.year(date),
        "month_no": F.month(date),
        "month_name": month_name(date),
        "month_short": F.monthname(date),
        "quarter_no": F.quarter(date),
        "quarter_name": F.format_string("Q%d %d", F.quarter(date), F.year(date)),
        "day_of_week": F.dayofweek(date),
        "day_name": F.date_format(date, "EEEE"),
        "day_short": F.dayname(date),
        "week_of_year": F.weekofyear(date),
        "is_weekend": F.weekday(date) >= 5,
        "is_month_end": is_month_end,
        "is_quarter_end": is_month_end & F.month(date).isin(3, 6, 9, 12),
        "fiscal_year": F.year(fiscal_date),
        "fiscal_quarter": F.quarter(fiscal_date),
    }
    return date_spine.select(*alias_columns(attributes))


def summarize_calendar_years(calendar: DataFrame) -> DataFrame:
    """Return the first and last date and the total, weekday and weekend day counts for each calendar year."""
    return calendar.groupBy("calendar_year").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count("*").alias("day_count"),
        F.count_if(~F.col("is_weekend")).alias("weekdays"),
        F.count_if("is_weekend").alias("weekend_days"),
    )


def month_name(date: ColumnOrName) -> Column:
    """Return the full English name of a date's month."""
    return F.date_format(date, "MMMM")
