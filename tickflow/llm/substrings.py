"""Cross-document substring deduplication using a compacted de Bruijn graph.

Each window of ``width`` words is an edge from the node for its first ``width - 1`` words to the
node for its last ``width - 1`` words, so a document is a walk through the graph.

1. Identical windows share a minimizer, the minimum hash of their shorter n-grams. Only excerpts
   whose minimizers occur in multiple documents can contain duplicates, so only they are added to
   the graph.
2. A node is a junction if walks enter or leave it in more than one way, or start or end there.
   Joining the walks with the junctions compacts them into nonbranching paths, as in Minkin, Pham
   and Medvedev, "TwoPaCo" (2017). A walk that uses one edge of such a path traverses all of it.
3. A path's source is its first occurrence in the corpus. Paths that are adjacent both in a later
   document and at their sources are merged into spans, which are verified against the source text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.arrays import (
    Ragged,
    hash_pairs,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)
from tickflow.llm.frames import (
    select_id_and_text,
    with_merge_hint,
    deduplicate_by_id,
    materialize,
)
from tickflow.llm.words import TokenizedTexts, split_batches, split_words

# Maximum windows per excerpt, so that downstream steps are independent of document length.
_EXCERPT_WINDOWS = 1024
_STEP_COLUMNS = {
    "node": "long",
    "edge": "long",
    "passage": "long",
    "doc_id": "long",
    "excerpt": "int",
    "position": "int",
}


def find_repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Find spans of ``width`` or more words that also occur in a document with a lower ``doc_id``.

    Returns ``doc_id``, the span's ``start`` and ``length`` in words, and its first occurrence as
    ``source_doc_id`` and ``source_start``. Spans can overlap. Together they cover exactly the
    windows that also occur in an earlier document, so repeats within a single document are ignored.
    Words are compared verbatim, ignoring the whitespace between them. A 64-bit hash collision can
    cause a false negative, but never a false positive.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and rows that share a
    ``doc_id`` are deduplicated by keeping the maximum text. Empty input yields an empty result.
    """
    return _find_repeated_spans(deduplicate_by_id(select_id_and_text(docs)), width)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``, with words joined by
    single spaces. Duplicates are detected on the original input, not on the remaining text. Null
    text becomes an empty string, and ids are handled as in ``find_repeated_spans``.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    with_spans = texts.join(
        _group_spans_by_document(_find_repeated_spans(texts, width)), "doc_id", "left"
    )
    return with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    if width < 2:
        raise ValueError("width must be at least 2")
    excerpts = _find_candidate_excerpts(texts, width)
    spans = _merge_along_sources(_find_later_copies(_compact_paths(excerpts, width)))
    return materialize(_verify_spans(spans, excerpts, width))


def _find_candidate_excerpts(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``text`` of candidate windows, keyed by ``doc_id`` and word offset ``excerpt``."""
    schema = "minimizer long, doc_id long, start long, length long"
    runs = materialize(texts.mapInArrow(partial(_minimizer_runs, width), schema))
    minimizers = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = with_merge_hint(
        materialize(minimizers.where("is_shared").select("minimizer"))
    )
    with_spans = texts.join(
        _group_spans_by_document(runs.join(shared, "minimizer", "left_semi")), "doc_id"
    )
    schema = "doc_id long, excerpt int, text string"
    return materialize(with_spans.mapInArrow(partial(_extract_excerpts, width), schema))


def _compact_paths(excerpts: DataFrame, width: int) -> DataFrame:
    """Return every occurrence of each nonbranching path.

    ``path`` is the hash of the path's first edge, and ``edges`` is its edge count.
    """

    def generate_steps(*names: str) -> DataFrame:
        schema = ", ".join(f"{name} {_STEP_COLUMNS[name]}" for name in names)
        return excerpts.mapInArrow(partial(_walk_excerpts, width, names), schema)

    is_junction = (F.min("passage") != F.max("passage")) | (F.min("passage") == 0)
    nodes = (
        generate_steps("node", "passage")
        .groupBy("node")
        .agg(is_junction.alias("is_junction"))
    )
    junctions = materialize(nodes.where("is_junction").select("node"))

    location_cols = ["doc_id", "excerpt", "position"]
    boundaries = generate_steps("node", "edge", *location_cols).join(
        with_merge_hint(junctions), "node", "left_semi"
    )
    window_spec = Window.partitionBy("doc_id", "excerpt").orderBy("position")
    edge_count = F.lead("position").over(window_spec) - F.col("position")
    paths = boundaries.select(
        F.col("edge").alias("path"), *location_cols, edge_count.alias("edges")
    )
    return materialize(paths.where(F.col("edges").isNotNull()))


def _find_later_copies(paths: DataFrame) -> DataFrame:
    """Return the path occurrences whose ``source`` is in an earlier document."""
    sources = paths.groupBy("path", "edges").agg(
        F.min(F.struct("doc_id", "excerpt", "position")).alias("source"),
        F.max("doc_id").alias("last"),
    )
    repeated = with_merge_hint(
        materialize(sources.where(F.col("source.doc_id") < F.col("last")).drop("last"))
    )
    return paths.join(repeated, ["path", "edges"]).where(
        F.col("source.doc_id") < F.col("doc_id")
    )


def _merge_along_sources(duplicates: DataFrame) -> DataFrame:
    aligned = duplicates.select(
        "doc_id",
        "excerpt",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.excerpt").alias("source_excerpt"),
        (F.col("source.position") - F.col("position")).alias("shift"),
        "position",
        "edges",
    )
    alignment_cols = aligned.columns[:-2]
    # Gaps and islands: across contiguous paths, end position minus running edge count is constant.
    running_edges = F.sum("edges").over(
        Window.partitionBy(*alignment_cols).orderBy("position")
    )
    return (
        aligned.withColumn("gaps", F.col("position") + F.col("edges") - running_edges)
        .groupBy(*alignment_cols, "gaps")
        .agg(
            F.min("position").alias("position"),
            F.sum("edges").cast("int").alias("edges"),
        )
    )


def _verify_spans(spans: DataFrame, excerpts: DataFrame, width: int) -> DataFrame:
    length = F.col("edges") + (width - 1)
    source_position = F.col("position") + F.col("shift")
    source_keys = ["source_doc_id", "source_excerpt"]
    return (
        spans.join(with_merge_hint(excerpts), ["doc_id", "excerpt"])
        .withColumn("digest", _digest_of_words(F.col("position"), length))
        .drop("text")
        .join(with_merge_hint(excerpts.toDF(*source_keys, "text")), source_keys)
        .where(F.col("digest") == _digest_of_words(source_position, length))
        .select(
            "doc_id",
            (F.col("excerpt") + F.col("position")).cast("long").alias("start"),
            length.cast("long").alias("length"),
            "source_doc_id",
            (F.col("source_excerpt") + source_position)
            .cast("long")
            .alias("source_start"),
        )
    )


def _digest_of_words(start: Column, length: Column) -> Column:
    prefix = F.call_function(
        "substring_index", F.col("text"), F.lit(" "), start + length
    )
    return F.sha2(F.call_function("substring_index", prefix, F.lit(" "), -length), 256)


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into an array, whose size is bounded by its word count."""
    span_list = F.collect_list(F.struct("start", "length")).alias("spans")
    return with_merge_hint(spans.groupBy("doc_id").agg(span_list))


def _minimizer_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share a minimizer (about 16 windows at width 50)."""
    ngram_size = max(1, width * 2 // 5)
    for batch in split_batches(batches):
        ngrams = split_words(batch["text"]).hashes().windows(ngram_size)
        minimizers = ngrams.windows(width - ngram_size + 1, np.minimum)
        row_indices = minimizers.owners()
        is_start = run_starts(minimizers.values) | run_starts(row_indices)
        yield pa.record_batch(
            {
                "minimizer": minimizers.values[is_start].view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices[is_start]),
                "start": np.flatnonzero(is_start)
                - minimizers.offsets[row_indices[is_start]],
                "length": run_lengths(is_start),
            }
        )


def _span_mask(codes: Ragged, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words covered by their row's ``spans``."""
    flat_spans = spans.flatten()
    size = len(codes.values) + 1
    counts = spans.value_lengths().fill_null(0).to_numpy()
    starts = (
        np.repeat(codes.offsets[:-1], counts) + flat_spans.field("start").to_numpy()
    )
    ends = starts + flat_spans.field("length").to_numpy()
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return coverage[:-1] > 0


def _extract_excerpts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        codes, vocabulary = split_words(batch["text"])
        window_starts = np.flatnonzero(_span_mask(codes, batch["spans"]))
        segment_lengths = run_lengths(
            run_starts(window_starts - np.arange(len(window_starts)))
        )
        is_start = concat_ranges(0, segment_lengths) % _EXCERPT_WINDOWS == 0
        starts = window_starts[is_start]
        lengths = run_lengths(is_start) + width - 1
        row_indices = codes.owners()[starts]
        excerpts = Ragged(
            codes.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "excerpt": (starts - codes.offsets[row_indices]).astype(np.int32),
                "text": TokenizedTexts(excerpts, vocabulary).joined(),
            }
        )


def _walk_excerpts(
    width: int, names: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node in each excerpt's walk.

    ``edge`` is the outgoing edge. ``passage`` is a hash of the words immediately before and after
    the node, or 0 at either end of the walk.
    """
    for batch in split_batches(batches):
        word_hashes = split_words(batch["text"]).hashes()
        nodes = word_hashes.windows(width - 1)
        row_indices = nodes.owners()
        position = concat_ranges(0, nodes.lengths())
        node_starts = word_hashes.offsets[row_indices] + position
        previous_word = word_hashes.values.take(node_starts - 1, mode="clip")
        next_word = word_hashes.values.take(node_starts + width - 1, mode="clip")
        context_hash = hash_pairs(previous_word, next_word)
        context_hash[nodes.offsets[:-1]] = context_hash[nodes.offsets[1:] - 1] = 0
        columns = {
            "node": nodes.values.view(np.int64),
            "edge": hash_pairs(nodes.values, next_word).view(np.int64),
            "passage": context_hash.view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices),
            "excerpt": batch["excerpt"].take(row_indices),
            "position": position.astype(np.int32),
        }
        yield pa.record_batch({name: columns[name] for name in names})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        codes, vocabulary = split_words(batch["text"])
        remaining_codes = codes.where(~_span_mask(codes, batch["spans"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": codes.lengths(),
                "n_removed": codes.lengths() - remaining_codes.lengths(),
                "text": TokenizedTexts(remaining_codes, vocabulary).joined(),
            }
        )
