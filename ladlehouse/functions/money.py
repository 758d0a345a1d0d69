"""Exact decimal arithmetic for money. Amounts are never cast to double, and ties round away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(24,10)"
MONEY_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"
PRECISE_MONEY_TYPE = "decimal(19,5)"
RATING_TYPE = "decimal(4,3)"


def round_to_cents(amount: Column, data_type: str = MONEY_TYPE) -> Column:
    """Round an amount to cents, returning null if it overflows `data_type`."""
    return amount.try_cast(data_type)


def sum_amounts(amount: Column | str) -> Column:
    """Sum a group's amounts exactly and round the total. Return 0 if there are no non-null amounts."""
    return round_to_cents(F.coalesce(F.sum(amount), F.lit(0)), TOTAL_TYPE)


def sum_array_amounts(array_sql: str, amount_sql: str) -> Column:
    """Sum `amount_sql` exactly over an array, with each element bound to `entry`. Null amounts and arrays add 0."""
    sum_type = "decimal(37,10)"
    merge_sql = (
        f"(total, entry) -> CAST(total + coalesce({amount_sql}, 0) AS {sum_type})"
    )
    return F.expr(
        f"coalesce(aggregate({array_sql}, CAST(0 AS {sum_type}), {merge_sql}), 0)"
    )
