"""Money arithmetic for the batch revenue layer (DOUBLE, rounded once at the end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import _col


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times unit price as a DOUBLE."""
    return _col(quantity).cast("double") * _col(price)


def round_money(c: Column | str) -> Column:
    """Round to two places, halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), 2)
