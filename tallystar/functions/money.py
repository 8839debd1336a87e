"""Exact money arithmetic.

A sale line's amount is quantity x unit price x (1 - discount), computed in
decimal and rounded half away from zero to cents per row, before any sum.
Python float literals would turn the expression into a double (3.50 at 5% off
is 3.33 in decimal but 3.32 in double), so every literal here is a Decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schema import AMOUNT, REVENUE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_exact(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
                 discount: str | Column = "discount") -> Column:
    """The unrounded amount as decimal(28,4); null when any input is null."""
    qty = _col(quantity).cast("decimal(10,0)")
    return qty * _col(unit_price) * (F.lit(Decimal("1")) - _col(discount))


def sales_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
                 discount: str | Column = "discount") -> Column:
    """The stored amount, decimal(12,2).

    The cast rounds half up on the absolute value; under ANSI mode a value
    beyond decimal(12,2) raises an error instead of becoming null.
    """
    return amount_exact(quantity, unit_price, discount).cast(AMOUNT)


def try_sales_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
                     discount: str | Column = "discount") -> Column:
    """As :func:`sales_amount`, but null where the value does not fit decimal(12,2)."""
    return amount_exact(quantity, unit_price, discount).try_cast(AMOUNT)


def gross_amount(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit price, exact (decimal(21,2))."""
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)


def revenue(c: Column) -> Column:
    """Normalise a money sum to decimal(22,2), the type of one sum of amounts."""
    return c.cast(REVENUE)
