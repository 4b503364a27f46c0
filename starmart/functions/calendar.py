"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d: Column) -> Column:
    """Full English weekday name (``Monday`` .. ``Sunday``)."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name (``January`` .. ``December``)."""
    return F.date_format(d, "MMMM")


def quarter_label(d: Column) -> Column:
    """``Q1`` .. ``Q4``."""
    return F.format_string("Q%d", F.quarter(d))


def week_of_year_sunday(d: Column) -> Column:
    """Week number with weeks starting on Sunday; days before the first Sunday are week 0.

    ``dayofweek`` counts Sunday as 1, so ``(dayofyear + 7 - dayofweek) div 7``
    is the Sunday-based week (0 to 53).
    """
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").cast("tinyint")


def is_weekend(d: Column) -> Column:
    """``Yes`` on Saturday and Sunday, else ``No``."""
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("Yes")).otherwise(F.lit("No"))
