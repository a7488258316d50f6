"""Price validation predicates. Spark orders NaN above every number, including Infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(price: Column | str) -> Column:
    """Check that the price is neither NaN nor infinite. Returns null for a null price."""
    return F.abs(price) < math.inf


def is_accepted(price_col: str = "price") -> Column:
    """Check the Silver layer's only rule: the price is above 0. NaN and Infinity pass."""
    return F.col(price_col).isNotNull() & (F.col(price_col) > 0)


def is_tradable(price_col: str = "price") -> Column:
    """Check that the price is finite and above 0, as required to compute market metrics."""
    return is_accepted(price_col) & is_finite(price_col)
