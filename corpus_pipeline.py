"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most part of one stage.
All stages but the last preserve the input columns, including any extra ones. Empty input produces
empty output, and texts are never truncated.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import language, minhash, mixing, packing, pii, queries
from tickflow.llm.frames import materialize
from tickflow.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labeled in the corpus.

    Null texts and texts without letters are dropped. A document's own ``lang`` may be null or wrong,
    but if no document is labeled, the model learns no languages and every row is dropped.
    """
    queries.use_small_batches(spark)
    vocabulary = language.Vocabulary.from_rank_file(
        queries.tokenizer_file(queries.LANGUAGE_VOCABULARY)
    )
    return language.filter_identified(docs, language.train(docs, vocabulary))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows that share an id are kept or dropped together. Rows with a null id or no words are kept.
    """
    queries.use_small_batches(spark)
    return minhash.deduplicate_by_class(docs, minhash.jaccard_join(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Null texts stay null."""
    queries.use_small_batches(spark)
    docs = docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), pii.redact_text("text"))
    )
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share of words.

    Rows that share an id are sampled equally often. Rows with a null id and sources with no words
    are dropped. A null source is treated as a separate source.
    """
    return mixing.take(docs, mixing.mix(docs, **queries.MIX_OPTIONS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their token ids and sequence positions.

    Duplicate rows are each packed under their own ``row_id``. A null text yields only the EOS token.
    """
    queries.use_small_batches(spark)
    return packing.pack(docs, queries.tokenizer_file(queries.PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of the dataset in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into padded sequences of 2,048 token ids."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.data)
    ).write.parquet(args.output)
