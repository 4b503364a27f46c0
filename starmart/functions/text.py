"""Formatting of business identifiers and versioned names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_id(prefix: str, number: Column, digits: int) -> Column:
    """``prefix`` plus ``number`` zero-padded to at least ``digits`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{digits}d", number.cast("long"))


def versioned_store_name(version: Column, supplied: Column, first_name: Column, city: Column) -> Column:
    """A store version's name: the supplied name, else ``<first name> - <city>`` from version 2 on.

    Version 1 without a supplied name has no name; a later version without one
    takes the first version's name and its own city (NULL when either is NULL).
    """
    derived = F.when(first_name.isNull() | city.isNull(), F.lit(None)).otherwise(
        F.concat(first_name, F.lit(" - "), city)
    )
    return F.coalesce(supplied, F.when(version > 1, derived))
