"""Sale pricing: quantity times unit price, less one absolute discount, floored at zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_total(quantity: Column, unit_price: Column, discount: Column, unknown_as_zero: bool = False) -> Column:
    """``max(quantity * unit_price - coalesce(discount, 0), 0)`` as ``decimal(18,2)``.

    A missing discount means full price. By default a NULL quantity or price
    gives a NULL total. With ``unknown_as_zero`` it gives 0, as ``greatest``
    over a NULL amount does; fact rows use that so their total is never NULL.
    """
    gross = quantity.cast("decimal(18,0)") * unit_price
    net = gross - F.coalesce(discount, F.lit(0).cast("decimal(18,2)"))
    floored = F.when(net < 0, F.lit(0)).otherwise(net)
    unknown = F.lit(0) if unknown_as_zero else F.lit(None)
    return F.when(quantity.isNull() | unit_price.isNull(), unknown).otherwise(floored).cast("decimal(18,2)")
