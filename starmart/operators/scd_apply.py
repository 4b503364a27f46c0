"""Applying a change feed to an existing dimension as SCD type 0, 1 or 2.

Parquet tables have no MERGE, so each function returns a new snapshot;
the jobs write it to a new location. Existing surrogate keys never change
(facts point at them); new versions get keys above every existing key.

Updates are applied per customer in (EffectiveDate, UpdatedAt, UpdateID)
order and rows repeated whole count once. Type 2 is sequential: an
update is judged against the version left by the previous accepted one.
It runs as a JVM-side ``aggregate`` fold over each customer's sorted
updates, so the work is a group-by on the customer key; a group holds one
customer's own updates (a change feed per member), never the fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import surrogate_keys
from starmart.operators.scd import current_dimension

ATTRIBUTES = ["Nickname", "Gender", "BirthYear", "MembershipLevel", "City", "Province"]
FIXED = ["Nickname", "Gender", "BirthYear"]
TRACKED = ["MembershipLevel", "City", "Province"]
DIM_COLUMNS = ["CustomerKey", "CustomerID", *ATTRIBUTES, "StartDate", "EndDate", "IsCurrent", "Version"]
UPDATE_ORDER = ["EffectiveDate", "UpdatedAt", "UpdateID"]


@dataclass(frozen=True)
class Versioned:
    """What the type 2 merge needs to know of a dimension: its keys, and which attributes open a version when they change."""

    key: str
    business_id: str
    fixed: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def attributes(self) -> list[str]:
        return [*self.fixed, *self.tracked]


CUSTOMERS = Versioned("CustomerKey", "CustomerID", tuple(FIXED), tuple(TRACKED))
STORES = Versioned("StoreKey", "StoreID", (), ("StoreName", "City", "Province", "Address"))
PRODUCTS = Versioned("ProductKey", "ProductID", ("ProductName", "Category", "Size"), ("Price",))


def _new_versions(rows: DataFrame, dim: DataFrame, of: Versioned) -> DataFrame:
    """Give new version rows keys above every existing key, dense in order of business ID and start."""
    largest = dim.select(F.coalesce(F.max(of.key), F.lit(0)).cast("long")).scalar()
    return surrogate_keys(rows, [of.business_id, "StartDate"], largest, of.key)


def scd0_apply(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 0: existing customers never change; a new customer is inserted once, from its first update."""
    ups = updates.dropDuplicates()
    new = ups.join(dim.select("CustomerID").distinct(), "CustomerID", "left_anti")
    first = new.groupBy("CustomerID").agg(
        F.min_by(F.struct(*ups.columns), F.struct(*UPDATE_ORDER)).alias("_u")
    ).select("_u.*")
    rows = first.select(
        "CustomerID", *ATTRIBUTES,
        F.col("EffectiveDate").alias("StartDate"),
        F.lit(None).cast("date").alias("EndDate"),
        F.lit(1).cast("tinyint").alias("IsCurrent"),
        F.lit(1).cast("int").alias("Version"),
    )
    return dim.select(DIM_COLUMNS).unionByName(_new_versions(rows, dim, CUSTOMERS).select(DIM_COLUMNS))


def scd1_apply(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1: each customer takes the attributes of its last update (NULLs included), else keeps its latest row."""
    ups = updates.dropDuplicates()
    last = ups.groupBy("CustomerID").agg(F.max_by(F.struct(*ATTRIBUTES), F.struct(*UPDATE_ORDER)).alias("_u"))
    existing = current_dimension(dim.dropDuplicates(), "CustomerID", "CustomerKey").select(
        "CustomerID", F.struct(*ATTRIBUTES).alias("_e")
    )
    merged = existing.join(last, "CustomerID", "full_outer")
    pick = F.when(F.col("_u").isNotNull(), F.col("_u")).otherwise(F.col("_e"))
    return merged.select("CustomerID", *[pick[a].alias(a) for a in ATTRIBUTES])


def _fold_updates(state: Column, u: Column, of: Versioned, reported: list[str]) -> Column:
    """One step of the type 2 merge: refuse, ignore or accept update ``u``."""
    has_open = state["exists"]
    # An open version without a start date refuses nothing (the comparison is unknown).
    refused = has_open & F.coalesce(u["EffectiveDate"] <= state["open_start"], F.lit(False))
    same = has_open
    for t in of.tracked:
        same = same & u[t].eqNullSafe(state[t])
    accept = ~refused & ~same
    version = F.when(has_open, state["version"] + 1).otherwise(F.lit(1))
    new_row = F.struct(
        u["EffectiveDate"].alias("StartDate"),
        version.cast("int").alias("Version"),
        *[F.when(has_open, state[f]).otherwise(u[f]).alias(f) for f in of.fixed],
        *[u[t].alias(t) for t in of.tracked],
    )
    refusal = F.struct(*[u[c].alias(c) for c in reported], state["open_start"].alias("OpenStartDate"))
    return F.struct(
        (has_open | accept).alias("exists"),
        F.when(accept, u["EffectiveDate"]).otherwise(state["open_start"]).alias("open_start"),
        F.when(accept, version).otherwise(state["version"]).cast("int").alias("version"),
        *[F.when(accept & ~has_open, u[f]).otherwise(state[f]).alias(f) for f in of.fixed],
        *[F.when(accept, u[t]).otherwise(state[t]).alias(t) for t in of.tracked],
        F.when(accept, F.concat(state["accepted"], F.array(new_row))).otherwise(state["accepted"]).alias("accepted"),
        F.when(refused, F.concat(state["refused"], F.array(refusal))).otherwise(state["refused"]).alias("refused"),
    )


def scd2_merge(dim: DataFrame, updates: DataFrame, of: Versioned = CUSTOMERS) -> tuple[DataFrame, DataFrame]:
    """Type 2 merge: the new dimension snapshot and the refused updates.

    On a change of a tracked attribute (NULL equals NULL) the open version is
    closed the day before and a version starts with the update's tracked
    values and the previous version's other attributes. Updates
    that change nothing are ignored; updates not after the open version's
    start are refused. A new member of the dimension starts at version 1 with
    all of its first update's values.
    """
    id_, key, types = of.business_id, of.key, dict(dim.dtypes)
    reported = ["UpdateID", "EffectiveDate", *of.attributes, "UpdatedAt"]
    order = [*UPDATE_ORDER, *of.attributes]
    ups = updates.dropDuplicates().select(id_, *UPDATE_ORDER, *[F.col(a).cast(types[a]).alias(a) for a in of.attributes])
    open_rows = current_dimension(dim.dropDuplicates(), id_, key).filter(F.col(id_).isNotNull())
    per_member = ups.groupBy(id_).agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_ups"))
    joined = per_member.join(
        open_rows.select(
            id_,
            F.col(key).alias("_open_key"),
            F.col("StartDate").alias("_open_start"),
            F.col("Version").alias("_open_version"),
            *[F.col(c).alias(f"_open_{c}") for c in of.attributes],
        ),
        id_,
        "left",
    )
    update_types = {**types, **dict(ups.dtypes), "OpenStartDate": "date"}

    def empty(columns: list[str]) -> Column:
        return F.array().cast(f"array<struct<{','.join(f'{c}:{update_types[c]}' for c in columns)}>>")

    init = F.struct(
        F.col("_open_key").isNotNull().alias("exists"),
        F.col("_open_start").alias("open_start"),
        F.coalesce(F.col("_open_version"), F.lit(0)).cast("int").alias("version"),
        *[F.col(f"_open_{a}").alias(a) for a in of.attributes],
        empty(["StartDate", "Version", *of.attributes]).alias("accepted"),
        empty([*reported, "OpenStartDate"]).alias("refused"),
    )
    folded = joined.select(
        id_, "_open_key", "_open_start",
        F.aggregate("_ups", init, lambda state, u: _fold_updates(state, u, of, reported)).alias("_s"),
    ).checkpoint(eager=True)

    accepted = folded.select(id_, F.posexplode("_s.accepted").alias("_i", "_v"), F.col("_s.accepted").alias("_all"))
    next_start = F.element_at(F.col("_all"), F.col("_i") + 2)["StartDate"]
    new_rows = accepted.select(
        id_,
        *[F.col("_v")[a].alias(a) for a in of.attributes],
        F.col("_v.StartDate").alias("StartDate"),
        F.when(F.col("_i") + 1 < F.size("_all"), F.date_sub(next_start, 1)).alias("EndDate"),
        F.when(F.col("_i") + 1 < F.size("_all"), F.lit(0)).otherwise(F.lit(1)).cast("tinyint").alias("IsCurrent"),
        F.col("_v.Version").alias("Version"),
    )
    closing = folded.filter(F.size("_s.accepted") > 0).filter(F.col("_open_key").isNotNull()).select(
        F.col(id_).alias("_cid"), F.col("_open_key").alias("_ckey"), F.col("_open_start").alias("_cstart"),
        F.date_sub(F.col("_s.accepted")[0]["StartDate"], 1).alias("_close"),
    )
    is_open = (
        (F.col(id_) == F.col("_cid")) & (F.col(key) == F.col("_ckey"))
        & F.col("StartDate").eqNullSafe(F.col("_cstart"))
    )
    columns = [key, id_, *of.attributes, "StartDate", "EndDate", "IsCurrent", "Version"]
    kept = dim.join(closing, is_open, "left").withColumns({
        "EndDate": F.coalesce("_close", "EndDate"),
        "IsCurrent": F.when(F.col("_close").isNotNull(), F.lit(0).cast("tinyint")).otherwise(F.col("IsCurrent")),
    })
    snapshot = kept.select(columns).unionByName(_new_versions(new_rows, dim, of).select(columns))
    refused = folded.select(id_, F.explode("_s.refused").alias("_r")).select(
        "_r.UpdateID", id_, *[f"_r.{c}" for c in [*reported[1:], "OpenStartDate"]]
    )
    return snapshot, refused


def named_store_updates(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Store updates with a name each: without one, the name of the store's earliest version, ``' - '`` and the update's city.

    A store not yet in ``dim`` takes its earliest name from its first update. The name stays NULL if a part of it is.
    """
    known = dim.filter("StoreID IS NOT NULL").groupBy("StoreID").agg(
        F.min_by(F.struct("StoreName"), F.struct("StartDate", "StoreKey")).alias("_known"))
    first = updates.groupBy("StoreID").agg(F.min_by(F.struct("StoreName"), F.struct(*UPDATE_ORDER)).alias("_first"))
    names = first.join(known, "StoreID", "left").select("StoreID", F.coalesce("_known", "_first")["StoreName"].alias("_name"))
    derived = F.concat("_name", F.lit(" - "), "City")
    return updates.join(names, "StoreID").withColumn("StoreName", F.coalesce("StoreName", derived)).select(updates.columns)


def priced_product_updates(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Price updates of known products that name a price, in the shape ``scd2_merge`` takes."""
    known = updates.filter("NewPrice IS NOT NULL").join(dim.select("ProductID"), "ProductID", "left_semi")
    return known.withColumnRenamed("NewPrice", "Price").withColumns({a: F.lit(None).cast("string") for a in PRODUCTS.fixed})


def scd2_apply(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """The type 2 snapshot (see ``scd2_merge``)."""
    return scd2_merge(dim, updates)[0]


def placed_updates(history: DataFrame, updates: DataFrame, of: Versioned = CUSTOMERS) -> DataFrame:
    """A mended history with dated updates put in their places, back-dated ones included.

    Of several updates of a member on one day the last entered counts. On a
    version's first day it changes that version's tracked values. On another
    day it starts a version, without a key yet, unless its values are those in
    force. A new version takes its other attributes from the member's first
    version, or first update. The order in which updates arrive makes no difference.
    """
    id_, types = of.business_id, dict(history.dtypes)
    counting = updates.groupBy(id_, F.col("EffectiveDate").alias("StartDate")).agg(
        F.max_by(F.struct(*of.attributes), F.struct("UpdatedAt", "UpdateID")).alias("_u"))
    both = history.join(counting, [id_, "StartDate"], "full")
    updated, known = F.col("_u").isNotNull(), F.col(of.key).isNotNull()
    days = Window.partitionBy(id_).orderBy("StartDate")
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_known = F.first(F.when(known, F.struct(*of.fixed)), ignorenulls=True).over(whole)
    first_update = F.first(F.when(updated, F.struct(*[F.col("_u")[c].cast(types[c]).alias(c) for c in of.fixed])), ignorenulls=True).over(whole)
    events = both.select(
        id_, "StartDate", of.key, *[F.when(known, F.col(c)).otherwise(F.coalesce(first_known, first_update)[c]).alias(c) for c in of.fixed],
        *[F.when(updated, F.col("_u")[c].cast(types[c])).otherwise(F.col(c)).alias(c) for c in of.tracked])
    in_force = F.struct(*of.tracked)
    changes = known | ~in_force.eqNullSafe(F.lag(in_force).over(days))
    versions = events.withColumn("_changes", changes).filter("_changes")
    following = F.lead("StartDate").over(days)
    return versions.withColumns({
        "EndDate": F.date_sub(following, 1), "IsCurrent": following.isNull().cast("tinyint"), "Version": F.row_number().over(days),
    }).select(history.columns)
