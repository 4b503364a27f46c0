"""Column expressions shared by the operators (calendar parts, pricing, formatting)."""

from starmart.functions.calendar import (
    date_key,
    is_weekend,
    month_name,
    quarter_label,
    week_of_year_sunday,
    weekday_name,
)
from starmart.functions.pricing import sale_total
from starmart.functions.text import business_id, versioned_store_name
from starmart.functions.time import hour_window_start, ntz_as_utc

__all__ = [
    "business_id",
    "date_key",
    "hour_window_start",
    "is_weekend",
    "month_name",
    "ntz_as_utc",
    "quarter_label",
    "sale_total",
    "versioned_store_name",
    "week_of_year_sunday",
    "weekday_name",
]
