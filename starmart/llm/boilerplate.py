"""Removing lines that many sites share, in DataFrame functions only.

For every distinct line a HyperLogLog sketch counts the sites it stands on.
Sketches merge as they are aggregated, so a line on a million pages costs no
more than one on two. Lines whose estimate is near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import stored

MIN_SITES = 10
SKETCH_BITS = 12
#: Three standard errors of a sketch of that size.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text_column: str = "text", site_column: str = "source") -> DataFrame:
    """Lines that stand on at least ``min_sites`` sites: ``line`` (a hash) and ``keeper``.

    ``keeper`` is the hash of the one text that keeps the line, so that
    nothing vanishes from the corpus, copied documents least of all. Lines are
    compared without the blanks around them; blank lines are never shared.
    Rows without a site count as one site.
    """
    lines = docs.select(
        F.xxhash64(text_column).alias("keeper"), F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("site"),
        F.explode(F.split(text_column, "\n")).alias("line")).filter(F.trim("line") != "").select(
        line_hash(F.col("line")).alias("line"), "site", "keeper")
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("keeper").alias("keeper"))
    slack = max(1.0, min_sites * MARGIN)
    likely = stored(spread.select("line", "keeper", F.hll_sketch_estimate("sites").alias("sites"))
                    .filter(F.col("sites") >= min_sites - slack), "line-sites")
    near = likely.filter(F.col("sites") <= min_sites + slack).select("line", "keeper")
    exact = lines.select("line", "site").join(near, "line").groupBy("line").agg(
        F.count_distinct("site").alias("sites"), F.first("keeper").alias("keeper")).filter(F.col("sites") >= min_sites)
    return likely.filter(F.col("sites") > min_sites + slack).select("line", "keeper").unionByName(exact.select("line", "keeper"))


def without_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text_column: str = "text",
                         site_column: str = "source", removed_column: str = "removed_lines") -> DataFrame:
    """All rows of ``docs``, their texts without the lines that many sites share (see ``shared_lines``).

    ``removed_column`` is added and tells how many lines went. Every row
    stays: a text made up of shared lines only becomes empty, a null text
    stays null. Repeated rows are treated alike.
    """
    shared = stored(shared_lines(docs, min_sites, text_column, site_column), "shared-lines")
    lines = docs.select(F.xxhash64(text_column).alias("text_hash"), F.explode(F.split(text_column, "\n")).alias("line"))
    going = lines.select("text_hash", line_hash(F.col("line")).alias("line")).distinct().join(shared, "line").filter(
        "text_hash != keeper").groupBy("text_hash").agg(F.collect_set("line").alias("going"))
    # Stored, so that Spark can split the join for a text with very many copies.
    going = stored(going, "going-lines")
    # The list grows with the corpus, so it is never broadcast: the cost then grows evenly too.
    # Rows travel as one value, so no column of theirs can clash with the columns used here.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_column).alias("text_hash")).join(
        going.hint("merge"), "text_hash", "left")
    old = F.split(F.col("row")[text_column], "\n")
    kept = F.filter(old, lambda line: (F.trim(line) == "") | ~F.array_contains("going", line_hash(line)))
    text = F.when(F.col("going").isNull(), F.col("row")[text_column]).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("going").isNull(), F.lit(0)).otherwise(F.size(old) - F.size(kept))
    return rows.select(*[(text if name == text_column else F.col("row")[name]).alias(name)
                         for name in docs.columns if name != removed_column], removed.alias(removed_column))
