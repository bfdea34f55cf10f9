"""Column-level building blocks: every function maps Columns to a Column."""

from pricemart.functions.scalars import (
    surrogate_key, size_quantity, size_unit, size_unit_decimal, unit_price,
    midnight, money,
)
