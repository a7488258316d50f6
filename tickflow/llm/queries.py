"""Queries that run the corpus operators with production settings on a dataset's full tables.

Vocabulary files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment
variable.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    cap_filters,
    language,
    minhash,
    mixing,
    packing,
    pii,
    secret_scan,
    substrings,
    top_k,
    toxicity,
)
from tickflow.llm.words import TARGET_BATCH_BYTES

PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
TOXICITY_THRESHOLD = 0.3

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    With Spark's default of 64 MB, every task holds several off-heap copies of a large batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(TARGET_BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.generate_labelled_samples(docs))
    spans_df = secret_scan.find_secrets(docs, model)
    return _build_span_report(
        spans_df, secret_scan.RULE_KINDS, lambda span: span.kind != "random"
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity >= 0.98 within a label."""
    return cap_filters.near_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled words per document for a 150% budget and round-robin source weights 5:2:1."""
    plan = mixing.mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and cluster at word 5-gram Jaccard similarity >= 0.8."""
    return minhash.jaccard_join(read_table(spark, data_dir, "documents"))


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document and return word counts and a digest."""
    deduped_df = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbors of every 20th vector, quantizing in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", top_k.quantize("embedding", 64).alias("embedding")
    )
    return top_k.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""
    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, pii.KINDS, lambda span: ~span.disguised)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4) == 2
    scored_df = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    vocab = language.Vocabulary.from_rank_file(
        tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    held_out = _assign_fold(3) == 1
    predictions_df = language.identify(
        docs, language.train(docs.where(~held_out), vocab)
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


CATALOG = {
    query.__name__: query
    for query in (
        scan_secrets,
        dedup_embeddings,
        pack_documents,
        mix_sources,
        join_similar_documents,
        dedup_substrings,
        search_embeddings,
        scan_personal_data,
        score_toxicity,
        identify_languages,
    )
}


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _build_span_report(
    spans_df: DataFrame,
    kinds: tuple[str, ...],
    is_base_span: Callable[[Column], Column],
) -> DataFrame:
    """Return counts and a digest of the fixed-pattern matches, plus all spans as a string."""
    base_spans = F.filter("spans", is_base_span)

    def serialize_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
