"""Exact medians computed without sorting an entire group.

Trades are counted per narrow price band, and only the one or two bands containing the median rank
are sorted. Prices must be finite and positive, and keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands per unit of natural log price, which makes each about 0.1% wide.
BAND_DENSITY = 1024


def price_band() -> Column:
    """Return the index of the log-scale band containing ``price``."""
    return F.floor(F.log("price") * BAND_DENSITY)


def find_median_bands(band_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's median bands, given rows of ``keys``, ``band`` and ``trades``.

    Each row includes the group's trade count (``total``) and the count in lower bands (``below``).
    """
    band_spec = Window.partitionBy(*keys).orderBy("band")
    full_frame = band_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("size")
    return (
        band_counts.groupBy(*keys, "band")
        .agg(F.sum("trades").alias("size"))
        .withColumns(
            {
                "total": F.sum(size).over(full_frame),
                "below": F.sum(size).over(band_spec) - size,
            }
        )
        .where(_contains_median(size))
    )


def median_price(price_levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``median_price`` per group from one ``trades`` count per ``keys`` and ``price``."""
    banded = price_levels.withColumn("band", price_band())
    price_spec = Window.partitionBy(*keys, "band").orderBy("price")
    return (
        banded.join(find_median_bands(banded, keys), [*keys, "band"])
        .withColumn(
            "below", F.col("below") + F.sum("trades").over(price_spec) - F.col("trades")
        )
        .where(_contains_median(F.col("trades")))
        .groupBy(*keys)
        .agg(F.avg("price").alias("median_price"))
    )


def _contains_median(size: Column) -> Column:
    """Check whether the ``size`` trades ranked after the lowest ``below`` include a median rank."""
    return F.col("total").between(2 * F.col("below"), 2 * (F.col("below") + size))
