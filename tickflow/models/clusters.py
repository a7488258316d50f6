"""K-means clustering of symbols by trading behavior."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.prices import is_tradable
from tickflow.sources.scratch import materialize

_FEATURE_COLUMNS = ("trade_count", "avg_volume", "avg_price")
_SYMBOLS_PER_TASK = 200_000
_SEEDS = range(5)
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def cluster_symbols(
    silver: DataFrame, num_clusters: int = 5, min_trades: int = 10
) -> DataFrame:
    """Run k-means on the standardized logs of each symbol's trade count, mean volume and price."""
    profiles = materialize(
        silver.where(
            F.col("symbol").isNotNull() & is_tradable() & (F.col("volume") > 0)
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            F.avg("volume").alias("avg_volume"),
            F.avg("price").alias("avg_price"),
        )
        .where(F.col("trade_count") >= min_trades)
    )
    moments = [
        F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
        for name in _FEATURE_COLUMNS
    ]
    num_symbols, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    if num_symbols == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = [
        _standardize_log(name, *stats)
        for name, stats in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    # K-means initialization samples by row position, so partition and sort deterministically.
    partitioned = profiles.repartition(
        math.ceil(num_symbols / _SYMBOLS_PER_TASK), "symbol"
    )
    features_df = materialize(partitioned.sortWithinPartitions("symbol")).withColumn(
        "features", array_to_vector(F.array(*features, _tie_breaker()))
    )
    return (
        _fit_best_model(features_df, num_clusters)
        .transform(features_df)
        .drop("features")
    )


def _standardize_log(column: str, mean: float, stddev: float) -> Column:
    if stddev < _MIN_STDDEV:
        return F.lit(0.0)
    return F.round((F.log(column) - mean) / stddev, 6)


def _tie_breaker() -> Column:
    """Return a tiny jitter feature that separates identical profiles to avoid empty clusters."""
    return F.hash("symbol") / 2**31 * 1e-4


def _fit_best_model(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit one model per seed and select by fewest empty clusters, then lowest training cost."""

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    kmeans = KMeans(k=num_clusters, tol=0.01, predictionCol="cluster_id")
    return min(
        (kmeans.setSeed(seed).fit(features_df) for seed in _SEEDS), key=selection_key
    )
