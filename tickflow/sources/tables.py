"""Path-based Parquet tables, always read with an explicit schema."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow import schemas
from tickflow.functions.times import utc_date
from tickflow.session import overridden
from tickflow.sources.files import Location

WRITE_CONF = {
    # Spark's default, INT96, is slower to write and has no statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task covers only a few dates, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
# File creation dominates small writes, so spread small partitions across all cores.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# These columns are mostly unique, so dictionary encoding would be wasted work.
_HIGH_CARDINALITY_COLUMNS = (
    "message_value",
    "message_timestamp",
    "raw_payload",
    "kafka_ingest_time",
    "trade_id",
    "trade_timestamp",
    "ingest_timestamp",
    "moving_avg_price",
)
# Zstandard level 1 writes trades about as fast as Snappy and uses 40% less space.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
}

_BATCH_COMMIT_MARKER = "_SUCCESS"
_STREAM_COMMIT_LOG = "_spark_metadata"

# Streaming output is partitioned by the UTC date of the first of these timestamp columns it has.
_DATE_COLUMNS = {
    "kafka_ingest_time": "ingest_date",
    "ingest_timestamp": "ingest_date",
    "window_start": "window_date",
    "session_start": "session_date",
}
# A streaming read must declare up front any partition columns that an empty table may gain later.
_PARTITION_COLUMNS = ("batch_id", "delivery", *_DATE_COLUMNS.values())

# DataFrame alias marking a stream whose micro-batches read only part of the available input.
RATE_LIMITED_MARKER = "capped_batches"


@dataclass(frozen=True)
class Table:
    """A Parquet directory or file, optionally partitioned by one column."""

    path: str
    schema: StructType
    partition_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. For a streaming sink, only committed batches are visible."""
        return (
            spark.read.schema(self.schema).parquet(self.path).select(self.schema.names)
        )

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if Location(spark, self.path).exists():
            return self.read(spark)
        return create_empty_df(spark, self.schema)

    def read_days(
        self, spark: SparkSession, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Read an inclusive range of UTC dates, with the date column from ``with_date_partition``.

        Date-partitioned tables use partition pruning, including for later filters on the date
        column. Unpartitioned tables skip row groups using their timestamp statistics.
        """
        time_column, date_column = _get_date_columns(self.schema)
        if _is_partitioned_by(Location(spark, self.path), date_column):
            partitioned_schema = schemas.schema(self.schema, **{date_column: "date"})
            df = Table(self.path, partitioned_schema).read(spark)
            filter_column = F.col(date_column)
            to_bound = F.lit
        else:
            df, _ = with_date_partition(self.read_or_empty(spark))
            filter_column = F.col(time_column)
            to_bound = lambda day: datetime.combine(day, time(), UTC)
        if start_date is not None:
            df = df.where(filter_column >= to_bound(start_date))
        if end_date is not None:
            df = df.where(filter_column < to_bound(end_date + timedelta(days=1)))
        return df

    def read_partition(self, spark: SparkSession, value: str) -> DataFrame:
        """Read one partition without listing the others. The partition column is omitted."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        return Table(f"{self.path}/{self.partition_by}={value}", data_schema).read(
            spark
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the existing partition values as sorted strings."""
        prefix = f"{self.partition_by}="
        names = Location(spark, self.path).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def stream(
        self, spark: SparkSession, max_files: int | None = None, paused: bool = False
    ) -> DataFrame:
        """Read the table as a stream, oldest file first. If ``paused``, no files are discovered.

        ``max_files`` limits the files per micro-batch. Watermarked stages reject such a stream,
        because the watermark would advance between files and mark backlogged trades as late.
        """
        path = self.path
        if Location(spark, path).is_file():
            # The file source accepts a directory or a glob, but not a single file path.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        partition_types = {
            name: "string"
            for name in _PARTITION_COLUMNS
            if name not in self.schema.names
        }
        reader = spark.readStream.schema(schemas.schema(self.schema, **partition_types))
        if max_files:
            reader.option("maxFilesPerTrigger", max_files)
        if paused:
            # Data file names never start with an underscore, so this filter excludes them all.
            reader.option("pathGlobFilter", "_*")
        df = reader.parquet(path).select(self.schema.names)
        return df.alias(RATE_LIMITED_MARKER) if max_files else df

    def overwrite(self, df: DataFrame, max_records_per_file: int | None = None) -> None:
        """Overwrite the table with ``df``. Raise ``ValueError`` if the path has unrelated files."""
        if unexpected_entries := self._strays(df.sparkSession):
            raise ValueError(
                f"{self.path} is not this table: it holds {unexpected_entries[0]}"
            )
        options = (
            {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
        )
        self._write(df, "overwrite", partitionOverwriteMode="static", **options)

    def overwrite_partitions(self, df: DataFrame, *subpartition_columns: str) -> None:
        """Overwrite only the partitions present in ``df``, split by any ``subpartition_columns``."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions")
        self._write(
            df, "overwrite", *subpartition_columns, partitionOverwriteMode="dynamic"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(df, "append")

    def _strays(self, spark: SparkSession) -> list[str]:
        """Return the directory entries that a write to this table would not have created."""
        table_dir = Location(spark, self.path)
        if (table_dir / _BATCH_COMMIT_MARKER).exists():
            return []
        expected_prefixes = (
            f"{self.partition_by}=" if self.partition_by else "part-",
            "_",
            ".",
        )
        return [
            name for name in table_dir.names() if not name.startswith(expected_prefixes)
        ]

    def _write(
        self, df: DataFrame, mode: str, *subpartition_columns: str, **options: str | int
    ) -> None:
        spark = df.sparkSession
        if Location(spark, f"{self.path}/{_STREAM_COMMIT_LOG}").exists():
            raise ValueError(
                f"{self.path} belongs to a stream; a batch write would corrupt it"
            )
        writer = (
            df.select(self.schema.names)
            .write.mode(mode)
            .options(**WRITE_OPTIONS, **options)
        )
        partition_columns = (
            [self.partition_by, *subpartition_columns] if self.partition_by else []
        )
        with overridden(
            spark, WRITE_CONF | (_SMALL_PARTITION_CONF if partition_columns else {})
        ):
            writer.parquet(self.path, partitionBy=partition_columns)


class BatchTable(Table):
    """An append-only table for ``foreachBatch``, with one partition per batch.

    The partition column is ``batch_id``, or the string column ``delivery`` if ``named`` is set.
    """

    def __init__(self, path: str, schema: StructType, named: bool = False) -> None:
        partition_column, partition_type = (
            ("delivery", "string") if named else ("batch_id", "long")
        )
        super().__init__(
            path,
            schemas.schema(schema, **{partition_column: partition_type}),
            partition_column,
        )

    def append_once(
        self, df: DataFrame, batch: int | str, by_date: bool = False
    ) -> bool:
        """Idempotently append a batch, optionally partitioned by date. Return whether it was new.

        The batch is written to a hidden staging directory and then moved into place. A replay
        leaves existing files untouched, so downstream streams do not reprocess them. Directory
        renames are not atomic on object stores, so a replay also moves any files left in staging.
        """
        table_dir = Location(df.sparkSession, self.path)
        staging_dir = table_dir / f"_drafts/{batch}"
        target_dir = table_dir / f"{self.partition_by}={batch}"
        if is_new := not target_dir.exists():
            df = df.select(self.schema.names[:-1])
            df, date_column = with_date_partition(df) if by_date else (df, None)
            Table(staging_dir.uri, df.schema, date_column).overwrite(df)
        _move_missing(staging_dir, target_dir)
        return is_new


def with_date_partition(df: DataFrame) -> tuple[DataFrame, str]:
    """Add the UTC date partition column and return the DataFrame and the column's name."""
    time_column, date_column = _get_date_columns(df.schema)
    return df.withColumn(date_column, utc_date(time_column)), date_column


def get_distinct_dates(df: DataFrame, time_column: str) -> list[date]:
    """Return the distinct non-null UTC dates of ``time_column`` in ascending order."""
    return sorted(
        day for (day,) in df.select(utc_date(time_column)).distinct().collect() if day
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(null_columns)


def validate_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any table paths overlap, since writing one would destroy another."""
    for left, right in combinations([Location(spark, path) for path in paths], 2):
        if left.overlaps(right):
            raise ValueError(f"the tables {left.uri} and {right.uri} overlap")


def _get_date_columns(schema: StructType) -> tuple[str, str]:
    for time_column, date_column in _DATE_COLUMNS.items():
        if time_column in schema.names:
            return time_column, date_column
    raise ValueError(
        f"a table is split by one of {list(_DATE_COLUMNS)}, and this has none"
    )


def _is_partitioned_by(table_dir: Location, column: str) -> bool:
    """Return whether a table is partitioned by ``column``, at the top level or within batches."""
    return table_dir.has_match(f"{column}=*") or table_dir.has_match(f"*=*/{column}=*")


def _move_missing(source: Location, target: Location) -> None:
    if not target.exists():
        source.move_to(target)
    elif not target.is_file():
        for name in source.names():
            _move_missing(source / name, target / name)
