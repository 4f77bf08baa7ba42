"""Casting and aggregation of monetary amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


def cast_money(amount: Column) -> Column:
    """Round ``amount`` to cents, half away from zero. Returns null if the result exceeds ten digits."""
    return amount.try_cast(MONEY)


def can_overflow_money(data_type: DataType) -> bool:
    """Return whether ``cast_money`` can fail on this type. Up to seven integer digits fit even after rounding."""
    return (
        not isinstance(data_type, DecimalType)
        or data_type.precision - data_type.scale > 7
    )


def money_total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
