"""Type 2 history: periods, version numbers, audits and snapshots.

Validity periods are whole days and include both ends; a version starts the
day after the previous one ends and only the last is open (NULL end).

Scale: every per-key window here runs *after* the changes are reduced to
one row per key and day (``last_change_per_day``, a partial-then-final
aggregation). A key's window therefore holds at most one row per distinct
day of its history, whatever the size of the change feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_change_per_day(changes: DataFrame, key: str, effective: str, order: Sequence[str]) -> DataFrame:
    """One change per ``key`` and ``effective`` day: the one largest in ``order``.

    Rows with a NULL effective date are ignored; rows repeated whole are
    one change (they tie and are interchangeable).
    """
    cols = changes.columns
    picked = (
        changes.filter(F.col(effective).isNotNull())
        .groupBy(key, effective)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_c"))
    )
    return picked.select("_c.*")


def scd2_periods(changes: DataFrame, key: str, effective: str, order: Sequence[str]) -> DataFrame:
    """Contiguous inclusive periods per key: ``StartDate`` is the change day, ``EndDate`` the day before the next.

    Returns the counting change's columns plus ``StartDate`` and ``EndDate``.
    """
    day = last_change_per_day(changes, key, effective, order)
    w = Window.partitionBy(key).orderBy(effective)
    return day.withColumn("StartDate", F.col(effective)).withColumn(
        "EndDate", F.date_sub(F.lead(effective).over(w), 1)
    )


def scd2_versions(periods: DataFrame, key: str) -> DataFrame:
    """Add ``Version`` (1 for the earliest start, counting up) and ``IsCurrent`` (1 for the open period)."""
    w = Window.partitionBy(key).orderBy("StartDate")
    return periods.withColumn("Version", F.row_number().over(w).cast("int")).withColumn(
        "IsCurrent", F.col("EndDate").isNull().cast("tinyint")
    )


def scd2_history(dim: DataFrame, key: str, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per business key with ``Versions``: its rows as structs of ``fields``, sorted by ``order``.

    Repeated rows appear repeatedly. The array holds one key's history, so
    its size is that key's number of versions.
    """
    sort_first = list(order) + [f for f in fields if f not in order]
    collected = dim.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in sort_first]))).alias("_v")
    )
    reorder = F.transform("_v", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return collected.select(key, reorder.alias("Versions"))


def version_order(columns: Sequence[str], key_column: str) -> list[str]:
    """A total order of dimension rows: start date, surrogate key, then every other column.

    Rows that agree on start and key are planted faults; ordering them by
    their remaining values keeps every result deterministic.
    """
    first = ["StartDate", key_column]
    return first + [c for c in columns if c not in first]


def current_dimension(dim: DataFrame, key: str, key_column: str) -> DataFrame:
    """The latest version of every business key: latest ``StartDate``, ties to the largest surrogate key.

    A grouped ``max_by`` rather than a window, so a key with many rows is
    reduced on each partition before the shuffle.
    """
    cols = dim.columns
    order = version_order(cols, key_column)
    latest = dim.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_c")
    )
    return latest.select("_c.*")


def mended_history(dim: DataFrame, key: str, key_column: str) -> DataFrame:
    """A faulty version history made contiguous: one version per start date, each ending the day before the next.

    Of versions starting on one day that with the largest surrogate key stays, then that with the smallest values.
    The last version is open and current; versions are renumbered from 1.
    Rows without a business key or start date can't be placed and are left out.
    """
    placed = dim.filter(F.col(key).isNotNull() & F.col("StartDate").isNotNull())
    smallest = [F.struct(F.col(c).isNull(), F.col(c)) for c in dim.columns]
    kept = placed.groupBy(key, "StartDate").agg(
        F.min_by(F.struct(*dim.columns), F.struct(F.negative(key_column), *smallest)).alias("_c")).select("_c.*")
    w = Window.partitionBy(key).orderBy("StartDate")
    following = F.lead("StartDate").over(w)
    return kept.select(*dim.columns, following.alias("_next"), F.row_number().over(w).alias("_number")).withColumns({
        "EndDate": F.date_sub("_next", 1),
        "IsCurrent": F.col("_next").isNull().cast("tinyint"),
        "Version": F.col("_number"),
    }).select(dim.columns)


def membership_transitions(dim: DataFrame, key: str = "CustomerID", key_column: str = "CustomerKey",
                           attribute: str = "MembershipLevel") -> DataFrame:
    """Counts of moves of ``attribute`` from one version to the next, per (from, to) pair.

    Rows repeated whole count once; NULL is a value of its own.
    """
    rows = dim.dropDuplicates()
    w = Window.partitionBy(key).orderBy(*[F.asc_nulls_first(c) for c in version_order(rows.columns, key_column)])
    pairs = rows.select(
        key,
        F.lag(attribute).over(w).alias("FromLevel"),
        F.col(attribute).alias("ToLevel"),
        F.row_number().over(w).alias("_pos"),
    ).filter(F.col("_pos") > 1)
    return pairs.groupBy("FromLevel", "ToLevel").agg(
        F.count(F.lit(1)).alias("Transitions"), F.count_distinct(key).alias("Customers")
    )


def scd2_audit(dim: DataFrame, key: str = "CustomerID", key_column: str = "CustomerKey") -> DataFrame:
    """Breaches of the versioning rules, one row per (business key, surrogate key, issue).

    Issues: ``repeated_key`` (a surrogate key on several distinct rows or
    business keys), ``inverted`` (end before start), ``gap`` and ``overlap``
    (against the previous row in start order, marking the later row),
    ``wrong_current`` (flag not 1 exactly when the end is open) and
    ``wrong_version`` (number differs from the row's position from 1).
    """
    rows = dim.dropDuplicates()
    key_rows = rows.groupBy(key_column).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = (
        rows.join(key_rows.filter(F.col("_rows") > 1), key_column, "left_semi")
        .select(key, key_column, F.lit("repeated_key").alias("Issue"))
    )
    w = Window.partitionBy(key).orderBy(*[F.asc_nulls_first(c) for c in version_order(rows.columns, key_column)])
    prev_end = F.lag("EndDate").over(w)
    pos = F.row_number().over(w)
    flagged = rows.select(
        key, key_column, "StartDate", "EndDate", "IsCurrent", "Version",
        prev_end.alias("_prev_end"), pos.alias("_pos"),
    )
    has_prev = F.col("_pos") > 1
    checks = {
        "inverted": F.col("EndDate") < F.col("StartDate"),
        "gap": has_prev & (F.col("StartDate") > F.date_add(F.col("_prev_end"), 1)),
        "overlap": has_prev & (F.col("_prev_end").isNull() | (F.col("_prev_end") >= F.col("StartDate"))),
        "wrong_current": F.col("EndDate").isNull() != F.coalesce(F.col("IsCurrent") == 1, F.lit(False)),
        "wrong_version": ~F.col("Version").eqNullSafe(F.col("_pos")),
    }
    issues = flagged.select(
        key, key_column,
        F.explode(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])).alias("Issue"),
    ).filter(F.col("Issue").isNotNull())
    return issues.unionByName(repeated).distinct()
