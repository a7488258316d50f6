"""An outlier-robust price baseline, computed by sigma clipping until convergence.

A symbol's retained prices always form a contiguous range. Spark aggregates that range into moments
for a bounded number of narrow bins (cells), so clipping can iterate without rescanning the trades.
This is exact as long as each bound falls between bins. When a bound falls inside a bin, the symbol
gets another pass with a narrower range and therefore finer bins.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickflow.functions.prices import is_finite
from tickflow.operators.joins import lookup_join
from tickflow.operators.outliers import STDDEV_THRESHOLD
from tickflow.schemas import schema
from tickflow.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANGE_SCHEMA = schema(
    symbol="string", total="long", rounds="integer", low="double", high="double"
)
# The last three fields are null until the symbol has converged.
_CLIP_RESULT_SCHEMA = schema(
    _RANGE_SCHEMA, kept_count="long", mean_price="double", stddev_price="double"
)
_CLIP_RESULT_ARROW_SCHEMA = to_arrow_schema(_CLIP_RESULT_SCHEMA)


def clipped_baseline(
    silver: DataFrame,
    stddev_threshold: float = STDDEV_THRESHOLD,
    max_cells: int = 2**20,
) -> DataFrame:
    """Return each symbol's kept and removed counts, clipped mean and stddev, and iteration count.

    ``max_cells`` bounds memory per task. It affects the number of passes but not the result.
    """
    if stddev_threshold < 1:
        raise ValueError("a limit below one deviation could remove every price")
    prices = silver.where(is_finite("price")).select("symbol", "price")
    ranges = prices.groupBy("symbol").agg(
        F.count("*").alias("total"),
        F.lit(0).alias("rounds"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    results = None
    while results is None or not ranges.isEmpty():
        by_symbol = _bin_prices(prices, ranges, max_cells).groupBy("symbol")
        clipped = by_symbol.applyInArrow(
            lambda bins: _sigma_clip(bins, stddev_threshold), _CLIP_RESULT_SCHEMA
        )
        pass_results = materialize(clipped)
        results = pass_results if results is None else results.union(pass_results)
        ranges = pass_results.where(F.col("kept_count").isNull()).select(
            _RANGE_SCHEMA.names
        )
    return results.where(F.col("kept_count").isNotNull()).select(
        "symbol",
        "kept_count",
        (F.col("total") - F.col("kept_count")).alias("removed_count"),
        "mean_price",
        "stddev_price",
        "rounds",
    )


def _bin_prices(prices: DataFrame, ranges: DataFrame, max_cells: int) -> DataFrame:
    """Compute moments of the prices in each range, in bins of roughly equal relative width."""
    origin = F.asinh("low")
    grids = ranges.withColumns({"origin": origin, "width": F.asinh("high") - origin})
    bin_index = F.floor(
        F.try_divide(F.asinh("price") - F.col("origin"), "width") * max_cells
    )
    return (
        lookup_join(prices, grids, ["symbol"])
        .where(F.col("price").between(F.col("low"), F.col("high")))
        .groupBy("symbol", "total", "rounds", bin_index.alias("cell"))
        .agg(
            F.count("*").alias("size"),
            F.avg("price").alias("mean"),
            F.var_pop("price").alias("variance"),
            F.min("price").alias("least"),
            F.max("price").alias("most"),
        )
    )


def _sigma_clip(bins: pa.Table, stddev_threshold: float) -> pa.Table:
    """Sigma-clip one symbol's bins until convergence or until a bound falls inside a bin."""
    result = {name: bins[name][0].as_py() for name in ("symbol", "total", "rounds")}
    moment_columns = "least", "most", "size", "mean", "variance"
    moments = np.array([bins[name].to_numpy() for name in moment_columns], dtype=float)
    moments = moments[:, np.argsort(moments[0])]
    while True:
        bin_min, bin_max, sizes, means, variances = moments
        count = sizes.sum()
        if bin_min[0] == bin_max[-1]:
            mean, sigma = bin_min[0], 0.0
        else:
            mean = sizes @ means / count
            sigma = np.sqrt(sizes @ (variances + (means - mean) ** 2) / (count - 1))
        low = mean - stddev_threshold * sigma
        high = mean + stddev_threshold * sigma
        has_outliers = (bin_min < low) | (bin_max > high)
        if not has_outliers.any():
            stddev = sigma if count > 1 else None
            result.update(kept_count=int(count), mean_price=mean, stddev_price=stddev)
            break
        result["rounds"] += 1
        if (has_outliers & (bin_max >= low) & (bin_min <= high)).any():
            result.update(low=max(low, bin_min[0]), high=min(high, bin_max[-1]))
            break
        moments = moments[:, ~has_outliers]
    return pa.Table.from_pylist([result], schema=_CLIP_RESULT_ARROW_SCHEMA)
