"""Per-symbol price outlier detection by z-score. Null symbols form their own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_finite
from tickflow.operators.joins import lookup_join
from tickflow.operators.windows import to_gold_with_counts
from tickflow.schemas import schema

STDDEV_THRESHOLD = 3.0
BASELINE_SCHEMA = schema(symbol="string", mean_price="double", stddev_price="double")

NON_FINITE = "non_finite"
NO_BASELINE = "no_baseline"
OUTLIER = "outlier"
OK = "ok"


def baseline(silver: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each symbol's finite prices."""
    # Rounding can give identical prices a tiny standard deviation that flags them all as outliers.
    all_equal = (F.min("price") == F.max("price")) & (F.count("*") > 1)
    return (
        silver.where(is_finite("price"))
        .groupBy("symbol")
        .agg(
            F.when(all_equal, F.min("price"))
            .otherwise(F.avg("price"))
            .alias("mean_price"),
            F.when(all_equal, 0.0)
            .otherwise(F.stddev_samp("price"))
            .alias("stddev_price"),
        )
    )


def flag_outliers(
    trades: DataFrame, statistics: DataFrame, num_stddevs: float = STDDEV_THRESHOLD
) -> DataFrame:
    """Add the symbol's baseline ``statistics`` and a ``verdict`` to a batch or stream of trades."""
    stddev = F.col("stddev_price")
    verdict = (
        F.when(~is_finite("price"), NON_FINITE)
        .when(stddev.isNull() | (stddev == 0), NO_BASELINE)
        .when(
            F.abs(F.col("price") - F.col("mean_price")) > num_stddevs * stddev, OUTLIER
        )
        .otherwise(OK)
    )
    return lookup_join(trades, statistics, ["symbol"]).withColumn("verdict", verdict)


def is_quarantined() -> Column:
    """Return whether a trade's verdict requires quarantine. A missing baseline alone does not."""
    return F.col("verdict").isin(NON_FINITE, OUTLIER)


def to_filtered_gold(flagged: DataFrame) -> DataFrame:
    """Aggregate non-quarantined trades to Gold, with trade and quarantine counts per window."""
    masked = flagged.withColumns(
        {name: F.when(~is_quarantined(), F.col(name)) for name in ("price", "volume")}
    )
    quarantined_count = F.count_if(is_quarantined()).alias("quarantined_count")
    return to_gold_with_counts(masked, extra=[quarantined_count]).where(
        F.col("trade_count") > 0
    )
