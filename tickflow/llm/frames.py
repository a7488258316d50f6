"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.words import sanitize_text
from tickflow.session import overridden
from tickflow.sources.scratch import new_run_dir

# Once a result is written to shared storage, its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates lineage in a way that survives executor loss. It also lets adaptive query
    execution (AQE) split skewed partitions in downstream joins, which it cannot do while one side
    is an aggregate on the join key.
    """
    spark = df.sparkSession
    path = new_run_dir(spark)
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_merge_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, so Spark can spill to disk and split skewed partitions.

    This avoids broadcasting a join side that grows with the corpus, however small its compressed
    files are, so small and large corpora run the same plan.
    """
    return df.hint("merge")


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, a sanitized non-null ``text``, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), *extra_cols
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` using its first column as the key.

    Rows with a null key are dropped. For duplicate keys, the greatest row by the remaining columns
    is kept. Only the key column is read and shuffled unless there are duplicates.
    """
    key, *value_cols = df.columns
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where(F.col("count") > 1).count() == 0:
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def in_hash_sample(sample_size: int, total_rows: Column | int, *keys: str) -> Column:
    """Return a predicate that samples about ``sample_size`` rows by hash, or all rows if fewer."""
    return (
        F.pmod(F.xxhash64(*keys), F.greatest(F.lit(total_rows), F.lit(1))) < sample_size
    )
