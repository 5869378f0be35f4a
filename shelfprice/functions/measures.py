"""Exact line measures.

Prices are stored as 32-bit floats. Summing float products in different orders
can move a daily price across the 5 % repricing threshold, so a line's price is
rounded to whole cents and its pack fraction to thousandths, and volumes and
revenues are multiplied and summed as decimals. Only final values become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_DECIMAL = "decimal(18,2)"
BASE_DECIMAL = "decimal(9,3)"


def exact_price(price: Column | str = "price") -> Column:
    """Stored price rounded half-up to cents, as a decimal (null for NaN or overflow)."""
    c = F.col(price) if isinstance(price, str) else price
    return c.try_cast(PRICE_DECIMAL)


def exact_base(base: Column | str = "sales_qty_base") -> Column:
    """Stored pack fraction rounded half-up to thousandths, as a decimal."""
    c = F.col(base) if isinstance(base, str) else base
    return c.try_cast(BASE_DECIMAL)


def exact_volume() -> Column:
    """``sales_qty_base * sales_qty`` as an exact decimal; null when a factor is null."""
    return exact_base() * F.col("sales_qty").cast("decimal(10,0)")


def exact_revenue() -> Column:
    """``volume * price`` as an exact decimal; null when a factor is null."""
    return exact_volume() * exact_price()
