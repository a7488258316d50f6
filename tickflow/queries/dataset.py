"""A dataset is a directory with one Parquet file or directory, ``NAME.parquet``, per input table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.sources.tables import Table


class InputTable(NamedTuple):
    """An input table in a dataset, with its declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def table(self, data_dir: str) -> Table:
        return Table(self.path(data_dir), self.schema)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.table(data_dir).read(spark)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.table(data_dir).stream(spark)


OUTBOUND_TRADES = InputTable("outbound_trades", schemas.TRADE_SCHEMA)
TRADE_MESSAGES = InputTable("trade_messages", schemas.MESSAGE_SCHEMA)
CONSUMER_COMMITS = InputTable("consumer_commits", schemas.OFFSET_COMMIT_SCHEMA)
BRONZE_TRADES = InputTable("bronze_trades", schemas.BRONZE)
SILVER_TRADES = InputTable("silver_trades", schemas.SILVER)
CLOCK_FAULT_TRADES = InputTable("clock_fault_trades", schemas.SILVER)
GOLD_HISTORY = InputTable("gold_history", schemas.GOLD)
TRADE_REVIEWS = InputTable("trade_reviews", schemas.PRICE_LABEL_SCHEMA)
LISTED_SYMBOLS = InputTable("listed_symbols", schemas.LISTING_SCHEMA)
