"""Mix sources to target weights using balanced sampling of whole documents.

The sampler is the cube method of Deville and Tillé, "Efficient Balanced Sampling" (2004). Each
document starts with an inclusion probability for one extra copy. The flight phase runs a random
walk on these probabilities in the null space of two constraints, the source's word count and
document count, until nearly all are 0 or 1. Blocks of a source are processed independently, and
their undecided documents are pooled for the next pass. The landing phase then rounds the last few
probabilities of each source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.arrays import lengths_to_offsets
from tickflow.llm.frames import (
    select_id_and_text,
    with_merge_hint,
    deduplicate_by_id,
    materialize,
)
from tickflow.llm.words import WORD_PATTERN
from tickflow.operators.joins import null_safe_join

Weights = Mapping[str | None, float] | Sequence[float]

# Maximum number of probabilities that the landing phase rounds by exhaustive search.
_LANDING_SIZE = 16
# Landing phase penalty per extra or missing document, as a fraction of the mean word count.
_DOCUMENT_COST = 0.05
# Number of initial flight steps that balance the longest undecided document against all others.
_LEADING_STEPS = 32
_TOLERANCE = 1e-9
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute the copies to sample per document so that each ``source`` gets its share of words.

    ``weights`` is either a mapping from source to weight (default 0), or a list assigned
    round-robin to the sources in code point order, nulls last. ``budget`` times the total word
    count is allocated by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed. A task holds about ``block_rows`` documents of a source at a time.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    number of ``copies`` to sample, and the resulting word count ``taken``. Within a source, copies
    differ by at most one. The result depends on ``seed``, but not on row order or partitioning.

    A null text has size 0, and a null source is treated as a separate source. A source with no
    words has target 0 and is not sampled. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the longest. Empty input returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or limit can be negative"
        )
    if block_rows < 2 * _LANDING_SIZE:
        raise ValueError(f"block_rows must be at least {2 * _LANDING_SIZE}")

    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    texts = select_id_and_text(docs, F.col("source").cast("string"))
    sizes = deduplicate_by_id(materialize(texts.select("doc_id", size, "source")))
    sources = _allocate_budget(_with_source_weights(sizes, weights), budget, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_df = null_safe_join(sizes, sources, ["source"], "inner").withColumn(
        "copies", epochs
    )

    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    copies = F.col("copies").cast("long")
    return _sample_copies(expected_df, max_source_docs, block_rows, seed).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in the ``mix`` plan, keeping all columns."""
    repeated_ids = F.explode(F.array_repeat("doc_id", F.col("copies").cast("int")))
    return docs.join(
        with_merge_hint(plan.select(repeated_ids.alias("doc_id"))), "doc_id"
    ).select(docs["*"])


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, moving all but a few inclusion probabilities to 0 or 1.

    Preserves the sum of ``chances`` and their sum weighted by ``sizes``. The longest documents are
    processed first, each balanced against all others while enough remain to compensate. The rest
    are updated in vectorized batches of adjacent triples.
    """
    chances = chances.copy()
    for step in count():
        undecided = np.flatnonzero((chances > 0) & (chances < 1))
        if len(undecided) <= _LANDING_SIZE:
            return chances
        if step < _LEADING_STEPS:
            groups = undecided[None]
            directions = _project_direction(chances[undecided], sizes[undecided])[None]
        else:
            num_triples = min(len(undecided) // 3, len(undecided) - _LANDING_SIZE)
            groups = undecided[-3 * num_triples :].reshape(num_triples, 3)
            directions = np.cross(np.ones(3), sizes[groups])
            directions[~directions.any(axis=1)] = (1, -1, 0)
        chances[groups] = _take_random_step(chances[groups], directions, random)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to 0 or 1, minimizing word and document count error."""
    undecided = np.flatnonzero((chances > 0) & (chances < 1))
    word_errors, doc_errors = np.zeros(1), np.zeros(1)
    for prob, size in zip(chances[undecided], sizes[undecided], strict=True):
        word_errors = np.concatenate(
            [word_errors - prob * size, word_errors + (1 - prob) * size]
        )
        doc_errors = np.concatenate([doc_errors - prob, doc_errors + (1 - prob)])
    mean_size = (1 + sizes[undecided].sum()) / max(len(undecided), 1)
    best_bitmask = np.argmin(
        abs(word_errors) + _DOCUMENT_COST * mean_size * abs(doc_errors)
    )
    rounded = chances.copy()
    rounded[undecided] = best_bitmask >> np.arange(len(undecided)) & 1
    return rounded


def _project_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project the longest document's unit vector onto the null space of the constraints.

    The projection is weighted so that probabilities closer to 0 or 1 change less.
    """
    stddev = np.sqrt(chances * (1 - chances))
    constraints, _ = np.linalg.qr(np.column_stack([stddev, stddev * sizes]))
    direction = -constraints @ constraints[sizes.argmax()]
    direction[sizes.argmax()] += 1
    if direction[sizes.argmax()] < _TOLERANCE:
        # All other sizes are equal, so the longest is fixed. Shift probability between two others.
        return np.bincount(np.argsort(sizes)[:2], [1, -1], len(sizes))
    return stddev * direction


def _take_random_step(
    chances: np.ndarray, directions: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities along its direction until one of them reaches 0 or 1.

    The step goes forward or backward at random, with odds that preserve every expected value.
    """
    with np.errstate(divide="ignore"):
        forward, backward = (
            (np.where(direction > 0, 1 - chances, chances) / abs(direction)).min(axis=1)
            for direction in (directions, -directions)
        )
    step = np.where(
        random.random(len(chances)) * (forward + backward) < backward,
        forward,
        -backward,
    )
    updated = chances + step[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def _sample_copies(
    df: DataFrame, max_source_docs: int, block_rows: int, seed: int
) -> DataFrame:
    """Round ``copies`` by balanced sampling. No source may exceed ``max_source_docs`` documents."""
    decided_dfs, docs_per_block = [], block_rows
    is_fractional = F.col("copies") != F.floor("copies")
    while not decided_dfs or docs_per_block < max_source_docs:
        block_id = F.pmod(
            F.xxhash64("doc_id", F.lit(docs_per_block)),
            F.ceil(F.col("documents") / docs_per_block),
        )
        blocks = df.groupBy("source", block_id)
        flight_df = materialize(
            blocks.applyInArrow(
                lambda table: _run_block_flight_phase(seed, table), df.schema
            )
        )
        decided_dfs.append(flight_df.where(~is_fractional))
        df = flight_df.where(is_fractional)
        docs_per_block *= block_rows // _LANDING_SIZE
    landing_df = df.groupBy("source").applyInArrow(
        lambda table: _update_copies(_run_block_flight_phase(seed, table), land),
        df.schema,
    )
    return reduce(DataFrame.union, decided_dfs, landing_df)


def _run_block_flight_phase(seed: int, block: pa.Table) -> pa.Table:
    # Update similar-sized documents together, which also preserves the length distribution.
    block = block.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    rng = np.random.default_rng([seed % 2**64, block["doc_id"][0].as_py() % 2**64])
    return _update_copies(block, partial(fly, random=rng))


def _update_copies(
    block: pa.Table, update_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    probs, base_copies = np.modf(block["copies"].to_numpy())
    copies = base_copies + update_fn(probs, block["size"].to_numpy())
    return block.set_column(
        block.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _with_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each ``source`` with its ``documents`` count, ``source_size`` and ``weight``."""
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return materialize(sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))

    # Source cardinality can be high (one per web host), so rank within sorted partitions and
    # collect only the per-partition counts to the driver.
    sorted_df = sources.orderBy(F.col("source").asc_nulls_last())
    sorted_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [counts.get(i, 0) for i in range(max(counts, default=0))]
    )
    weight_index = (
        F.lit(offsets)[partition_id] + F.col("place") % (1 << _ROW_BITS)
    ) % len(weights)
    weight = F.lit([float(weight) for weight in weights])[weight_index.cast("int")]
    return sorted_df.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at ``max_epochs``."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = limit <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level or math.isclose(next_level, level, rel_tol=1e-14):
            return sources.withColumn("target", F.least(limit, weight * level)).drop(
                "weight"
            )
        level = next_level
