"""Dashboard filters applied to the mart before any report runs.

- ``global_filter``: an inclusive date range plus value lists on any mart
  columns (AND across fields, OR within one). On a mart stored partitioned
  by ``Date_Year`` the date range also prunes year folders.
- ``row_level_filter``: a branch user sees only the stores of their active
  grants. A data filter, not a security boundary.
- ``cross_filter``: keep the groups selected in another report.

Grant and selection lists are small but not fixed, so they are joined with a
left-semi join and left to the planner; the mart is never multiplied by
repeated grants.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_filter(
    mart: DataFrame,
    dates: tuple[str | dt.date, str | dt.date] | None = None,
    date_column: str = "Date_FullDate",
    **values: Sequence,
) -> DataFrame:
    """Keep rows inside ``dates`` (inclusive) whose columns match any of their listed values.

    ``values`` maps mart column names to allowed values, for example
    ``Store_Province=["North Vale"]``. A NULL never matches.
    """
    cond: Column = F.lit(True)
    if dates is not None:
        lo, hi = (F.lit(d).cast("date") if isinstance(d, str) else F.lit(d) for d in dates)
        cond = cond & F.col(date_column).between(lo, hi)
        if date_column == "Date_FullDate" and "Date_Year" in mart.columns:
            # Also state the year range so a year-partitioned mart prunes folders.
            cond = cond & F.col("Date_Year").between(F.year(lo), F.year(hi))
    for column, allowed in values.items():
        cond = cond & F.col(column).isin(list(allowed))
    return mart.filter(cond)


def active_grants(access: DataFrame, user: str) -> DataFrame:
    """Normalised store IDs (trimmed, upper case) the user holds an unrevoked grant for, once each."""
    return (
        access.filter((F.col("UserName") == F.lit(user)) & F.col("RevokedAt").isNull())
        .select(F.upper(F.trim(F.col("StoreID"))).alias("_grant_store"))
        .distinct()
    )


def row_level_filter(mart: DataFrame, access: DataFrame, user: str) -> DataFrame:
    """Mart rows of the stores ``user`` may see; a user without an active grant sees nothing."""
    allowed = active_grants(access, user)
    key = F.upper(F.trim(F.col("Store_StoreID")))
    return mart.join(allowed, key == F.col("_grant_store"), "left_semi")


def cross_filter(mart: DataFrame, selection: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mart rows whose ``keys`` equal a selected row's; a selected NULL matches NULL."""
    sel = selection.select([F.col(k).alias(f"_sel_{k}") for k in keys]).distinct()
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_sel_{k}"))
    return mart.join(sel, cond, "left_semi")


def top_groups(report: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """The ``n`` rows of ``report`` with the largest ``measure``; ties to the smaller key, NULL key last."""
    return report.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key)).limit(n).select(key)
