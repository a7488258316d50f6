"""Machine learning queries. Supervised models use a time-based train/test split."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.models import bad_prices, clusters, forecasts
from tickflow.queries.dataset import GOLD_HISTORY, SILVER_TRADES, TRADE_REVIEWS
from tickflow.sources.scratch import new_run_dir

TRADES_TRAINED_UNTIL = datetime(2025, 3, 6, tzinfo=UTC)
WINDOWS_TRAINED_UNTIL = datetime(2025, 3, 2, tzinfo=UTC)


def bad_price_classifier(
    spark: SparkSession, data_dir: str, split: datetime = TRADES_TRAINED_UNTIL
) -> DataFrame:
    """Train a bad-price classifier on labeled trades before ``split`` and score later trades."""
    model_path = f"{new_run_dir(spark)}/model"
    features_df = bad_prices.with_price_features(SILVER_TRADES.read(spark, data_dir))
    is_train = F.col("ingest_timestamp") < split
    bad_prices.train(
        features_df.where(is_train), TRADE_REVIEWS.read(spark, data_dir), model_path
    )
    return bad_prices.score(features_df.where(~is_train), model_path)


def volume_forecast(
    spark: SparkSession, data_dir: str, split: datetime = WINDOWS_TRAINED_UNTIL
) -> DataFrame:
    """Forecast a symbol's volume in each Gold window from its earlier windows."""
    return forecasts.forecast_volume(GOLD_HISTORY.read(spark, data_dir), split)


def price_direction_model(
    spark: SparkSession, data_dir: str, split: datetime = WINDOWS_TRAINED_UNTIL
) -> DataFrame:
    """Predict the probability that a symbol's mean price rises from one window to the next."""
    return forecasts.forecast_direction(GOLD_HISTORY.read(spark, data_dir), split)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by trading activity, trade size and price level."""
    return clusters.cluster_symbols(SILVER_TRADES.read(spark, data_dir))
