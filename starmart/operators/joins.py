"""Joining a large row stream (sales, POS lines) to a dimension.

Spark decides at run time, from the bytes it has measured, whether a dimension
is broadcast or both sides are shuffled. One key can hold a large share of the
facts (the walk-in guest holds about a tenth of all sales, and rows without a
key all go together). Joins that are told of such keys deal their rows over many
tasks (``frequent_values``); for others, adaptive execution splits a shuffle
partition once it is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


INTEGERS = {"tinyint", "smallint", "int", "bigint"}
#: The rows of a frequent key are dealt over so many tasks.
SLOTS = 64
#: A customer dimension with more rows is never broadcast. Its files tell Spark little: a row takes some hundred
#: times more memory in each task's lookup table than on disk.
BROADCAST_ROWS = 1_000_000


def frequent_values(rows: DataFrame, column: str) -> list:
    """The values that about one row in a thousand or more has, at most 100, found in one pass over the column.

    They only decide how a join deals its rows, never its result. A stream has none.
    """
    if rows.isStreaming:
        return []
    found = rows.select(F.expr(f"approx_top_k(`{column}`, 100)").alias("top"), F.count("*").alias("n")).first()
    return [value.item for value in found.top or [] if value.item is not None and value["count"] * 1000 >= found.n]


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    frequent: Sequence = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``left`` (large) to ``right`` (a dimension) on key equality plus an optional condition.

    ``left_keys`` and ``right_keys`` must have distinct names so that the
    result keeps both; ``condition`` may refer to columns of either side.
    Rows whose first key is NULL or one of the ``frequent`` values are dealt
    over many tasks by ``spread_by``, a column of ``left`` that differs from row
    to row; the dimension rows of these values are repeated for each task.
    """
    cond = F.lit(True) if condition is None else condition
    left_types, right_types = dict(left.dtypes), dict(right.dtypes)
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (F.col(lk) == F.col(rk))
        # The hash changes no match. It keeps Spark from reusing an earlier shuffle of
        # either side, and only sides shuffled for this join can have a large key split.
        # Equal numbers have equal hashes only if their types are equal too.
        types = {left_types[lk], right_types[rk]}
        if types <= INTEGERS:
            cond = cond & (F.xxhash64(F.col(lk).cast("bigint")) == F.xxhash64(F.col(rk).cast("bigint")))
        elif len(types) == 1:
            cond = cond & (F.xxhash64(lk) == F.xxhash64(rk))
    if not frequent or spread_by is None:
        return left.join(right, cond, how)
    key, own_key = F.col(left_keys[0]), F.col(right_keys[0])
    slot = F.when(key.isNull() | key.isin(frequent), F.pmod(F.xxhash64(spread_by), F.lit(SLOTS)).cast("int")).otherwise(0)
    slots = F.when(own_key.isin(frequent), F.sequence(F.lit(0), F.lit(SLOTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = left.withColumn("_slot", slot).join(
        right.withColumn("_own_slot", F.explode(slots)), cond & (F.col("_slot") == F.col("_own_slot")), how)
    return dealt.drop("_slot", "_own_slot")
