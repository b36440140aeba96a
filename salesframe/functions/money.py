"""Revenue expressions. Revenue is quantity times the captured unit price, kept exact as decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
ORDER_STATUSES = ("completed", "pending", "cancelled", "refunded")


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price; an int times decimal(12,2) is decimal(23,2), null when a factor is null."""
    return F.col(quantity) * F.col(unit_price)


def zero_money(col: Column, precision: int = 33, scale: int = 2) -> Column:
    """Replace a null money total with an exact zero of the same type."""
    return F.coalesce(col, F.lit(0).cast(f"decimal({precision},{scale})"))


def exact_product(quantity: str, price: str) -> Column:
    """The product of two ``decimal(38,10)`` columns with 14 places, where plain multiplication keeps 6.

    Numbers with more digits than that leaves room for are multiplied with 6 places.
    """
    short, fine = F.col(quantity).try_cast("decimal(20,4)"), F.col(price).try_cast("decimal(17,10)")
    fits = (short == F.col(quantity)) & (fine == F.col(price))
    return F.when(fits, short * fine).otherwise(F.try_multiply(quantity, price).try_cast("decimal(38,14)"))
