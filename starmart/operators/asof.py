"""As-of lookup of the dimension version valid on a date.

A version is valid on a day when ``StartDate <= day`` and (``EndDate`` is
NULL or ``day <= EndDate``). Periods of a dirty dimension may overlap; then
the earliest start wins, then the smallest surrogate key.

Rather than joining every candidate and picking one per row afterwards (a
second shuffle of the large side), the dimension is first cut into
*winning periods*: a version wins from ``max(StartDate, M + 1)`` to its
``EndDate``, where M is the latest end among the versions before it in
(start, key) order, and it wins nowhere when one of those is still open.
Winning periods of a key never overlap, so the range join returns at most
one version per row and needs no follow-up aggregation. The window runs
over one key's versions only (the dimension, not the facts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join


def winning_periods(dim: DataFrame, business_key: str, surrogate_key: str) -> DataFrame:
    """Per dimension row: ``_win_from`` and ``_win_to`` (NULL = open) of the days on which it wins.

    Rows that win on no day are dropped.
    """
    rows = dim.filter(F.col(business_key).isNotNull() & F.col("StartDate").isNotNull())
    before = (
        Window.partitionBy(business_key)
        .orderBy(F.asc("StartDate"), F.asc(surrogate_key), F.asc_nulls_last("EndDate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_end = F.max("EndDate").over(before)
    prior_open = F.max(F.col("EndDate").isNull().cast("int")).over(before)
    win_from = F.when(prior_end.isNull(), F.col("StartDate")).otherwise(
        F.greatest(F.col("StartDate"), F.date_add(prior_end, 1))
    )
    marked = rows.withColumn("_win_from", win_from).withColumn("_win_to", F.col("EndDate")).withColumn(
        "_blocked", F.coalesce(prior_open, F.lit(0)) == 1
    )
    return marked.filter(
        ~F.col("_blocked") & (F.col("_win_to").isNull() | (F.col("_win_from") <= F.col("_win_to")))
    ).drop("_blocked")


def asof_join(
    rows: DataFrame,
    dim: DataFrame,
    row_key: str,
    on_date: str,
    business_key: str,
    surrogate_key: str,
    take: list[str],
    prefix: str,
    how: str = "left",
    frequent: Sequence = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Attach to each row the ``take`` columns of the version of ``dim`` valid on ``on_date``.

    ``row_key`` on ``rows`` matches ``business_key`` as exact text. The
    attached columns are named ``<prefix><column>``; they are NULL when the
    key or date is NULL or no version is valid (with ``how='left'``). For
    ``frequent`` keys and ``spread_by`` see ``joins.lookup_join``.
    """
    win = winning_periods(dim, business_key, surrogate_key).select(
        F.col(business_key).alias(f"_{prefix}bk"),
        F.col("_win_from").alias(f"_{prefix}from"),
        F.col("_win_to").alias(f"_{prefix}to"),
        *[F.col(c).alias(f"{prefix}{c}") for c in take],
    )
    day = F.col(on_date)
    in_period: Column = (day >= F.col(f"_{prefix}from")) & (
        F.col(f"_{prefix}to").isNull() | (day <= F.col(f"_{prefix}to"))
    )
    joined = lookup_join(rows, win, [row_key], [f"_{prefix}bk"], how, in_period, frequent, spread_by)
    return joined.drop(f"_{prefix}bk", f"_{prefix}from", f"_{prefix}to")
