"""Exact maximum inner product search using cover trees over both queries and data.

The top level of the trees is distributed with Spark. Well-separated pivots partition the space into
regions, and each region's queries and data are hash-partitioned into blocks of bounded size, each
with its own cover tree. A query block first searches a data block in its own region, which gives a
lower bound on each query's k-th best score. Spark then prunes the block pairs whose covering radii
rule out reaching the lowest of those bounds. Tasks search the remaining pairs, pruning node pairs
in the same way.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tickflow.llm.cover_tree import (
    NO_LOWER_BOUND,
    CoverTree,
    farthest_first,
    score_bound,
    search,
)
from tickflow.llm.frames import in_hash_sample, deduplicate_by_id, materialize

_BLOCK_SCHEMA = "is_query boolean, block long, home long, center array<double>, radius double, tree binary"
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]
_SEARCH_RESULT_SCHEMA = (
    "block long, floors array<long>,"
    " matches array<struct<query_id: long, vec_id: long, score: long>>"
)
# Below this squared norm, the inner product of two vectors fits in a long.
_MAX_SQUARED_NORM = 9.2e18
_SAMPLES_PER_PIVOT = 4


def quantize(embedding: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that is not finite or overflows int64."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return the exact top ``k`` rows of ``data`` by inner product for each row of ``queries``.

    Both inputs need a ``vec_id`` and an integer ``embedding``, as produced by ``quantize``.
    ``skip_own`` excludes matches with the query's own id. Each tree holds about ``block_rows``
    vectors. Pivots are selected from at most ``sample_rows`` rows and only affect performance.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending
    ``vec_id``. If a query has fewer than ``k`` candidates, all of them are returned.

    Vectors are excluded if they are null, have a null component, or have a norm large enough to
    overflow a score. Vectors with fewer dimensions are zero-padded. Rows with a null ``vec_id`` are
    dropped, and rows that share a ``vec_id`` are deduplicated by keeping the maximum vector. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors_df = materialize(
        _filter_valid_vectors(data, is_query=False).union(
            _filter_valid_vectors(queries, is_query=True)
        )
    )
    blocks, num_data_blocks = _build_index(vectors_df, block_rows, sample_rows)
    query_blocks = blocks.where("is_query")
    data_blocks = blocks.where(~F.col("is_query")).select(
        *(
            F.col(name).alias(f"data_{name}")
            for name in ("block", "center", "radius", "tree")
        )
    )
    search_fn = partial(_search_pairs, k, skip_own)

    initial_pairs = query_blocks.join(data_blocks, F.col("home") == F.col("data_block"))
    first_pass = materialize(
        initial_pairs.select("block", "tree", "data_tree").mapInArrow(
            search_fn, _SEARCH_RESULT_SCHEMA
        )
    )
    query_blocks = query_blocks.join(first_pass.select("block", "floors"), "block")

    second_pass = (
        _find_candidate_pairs(query_blocks, data_blocks, num_data_blocks)
        .join(query_blocks.select("block", "tree", "floors"), "block")
        .join(data_blocks.select("data_block", "data_tree"), "data_block")
        .repartition("block", "data_block")
        .mapInArrow(search_fn, _SEARCH_RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first_pass.union(second_pass)
        .select(F.inline("matches"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>"))
    float_vector = F.col("embedding").cast("array<double>")
    valid_df = deduplicate_by_id(df).where(
        _dot(float_vector, float_vector) < _MAX_SQUARED_NORM
    )
    return valid_df.withColumn("is_query", F.lit(is_query))


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _build_index(
    df: DataFrame, block_rows: int, sample_rows: int
) -> tuple[DataFrame, int]:
    """Return the query and data blocks, each side numbered from 0, and the data block count."""
    pivots = _select_pivots(df, block_rows, sample_rows)
    num_regions, dim = pivots.shape

    @F.arrow_udf("long")
    def nearest_pivot(vectors: pa.Array) -> pa.Array:
        similarity = (
            _to_matrix(vectors, dim) @ pivots.T - (pivots * pivots).sum(axis=1) / 2
        )
        return pa.array(similarity.argmax(axis=1))

    with_region = materialize(
        df.withColumn("region", nearest_pivot("embedding").cast("int"))
    )
    block_counts = np.zeros((2, num_regions), np.int64)
    for is_query, region, count in (
        with_region.groupBy("is_query", "region").count().collect()
    ):
        block_counts[int(is_query), region] = math.ceil(count / block_rows)
    block_offsets = np.array(
        [lengths_to_offsets(side_counts)[:-1] for side_counts in block_counts]
    )
    num_data_blocks = max(int(block_counts[0].sum()), 1)

    def build_block_tree(block: pa.Table) -> pa.Table:
        region = block["region"][0].as_py()
        block_id = block["block"][0].as_py()
        vectors = _to_matrix(block["embedding"].combine_chunks(), dim).astype(np.int64)
        tree = CoverTree.build(block["vec_id"].to_numpy(), vectors)
        return pa.table(
            {
                "is_query": block["is_query"][:1],
                "block": [block_id],
                "home": [
                    (
                        block_offsets[0, region]
                        + block_id % max(block_counts[0, region], 1)
                    )
                    % num_data_blocks
                ],
                "center": [tree.points[tree.center[0]].astype(float)],
                "radius": [tree.radius[0]],
                "tree": [tree.to_bytes()],
            }
        )

    flat_index = F.col("is_query").cast("int") * num_regions + F.col("region")
    block_col = F.lit(block_offsets.ravel())[flat_index] + F.pmod(
        F.xxhash64("vec_id"), F.lit(block_counts.ravel())[flat_index]
    )
    blocks = with_region.withColumn("block", block_col).groupBy("is_query", "block")
    return (
        materialize(blocks.applyInArrow(build_block_tree, _BLOCK_SCHEMA)),
        num_data_blocks,
    )


def _select_pivots(df: DataFrame, block_rows: int, sample_rows: int) -> np.ndarray:
    """Select one pivot per data block by farthest-first traversal, limited by the sample size."""
    num_data_rows, dim = df.agg(
        F.count_if(~F.col("is_query")), F.max(F.size("embedding"))
    ).first()
    sample = df.where(
        ~F.col("is_query") & in_hash_sample(sample_rows, num_data_rows, "vec_id")
    )
    points = _to_matrix(
        sample.limit(sample_rows).toArrow()["embedding"].combine_chunks(), dim or 1
    )
    num_pivots = min(
        math.ceil(num_data_rows / block_rows), len(points) // _SAMPLES_PER_PIVOT
    )
    return (
        points[farthest_first(points, 0, num_pivots)[0]]
        if num_pivots
        else np.zeros((1, dim or 1))
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    rows = Ragged.from_arrow(vectors)
    matrix = np.zeros((len(rows), dim))
    matrix[rows.owners(), concat_ranges(0, rows.lengths())] = rows.values
    return matrix


def _find_candidate_pairs(
    query_blocks: DataFrame, data_blocks: DataFrame, num_data_blocks: int
) -> DataFrame:
    """Return the unsearched (``block``, ``data_block``) pairs not pruned by root score bounds."""
    roots = query_blocks.select(
        "block", "home", "center", "radius", F.array_min("floors").alias("worst")
    )
    data_block_ids = F.sequence(F.lit(0).cast("long"), F.lit(num_data_blocks - 1))
    upper_bound = score_bound(
        _dot("center", "data_center"),
        F.sqrt(_dot("center", "center")),
        F.col("radius"),
        F.sqrt(_dot("data_center", "data_center")),
        F.col("data_radius"),
    )
    return (
        roots.withColumn("data_block", F.explode(data_block_ids))
        .join(data_blocks.drop("data_tree"), "data_block")
        .where((F.col("data_block") != F.col("home")) & (upper_bound >= F.col("worst")))
        .select("block", "data_block")
    )


def _search_pairs(
    k: int, skip_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            (pair,) = batch[i : i + 1].to_pylist()
            query_tree, data_tree = map(
                CoverTree.from_bytes, (pair["tree"], pair["data_tree"])
            )
            lower_bounds = np.array(
                pair.get("floors") or [NO_LOWER_BOUND] * len(query_tree.ids)
            )
            results = search(query_tree, data_tree, k, lower_bounds, skip_own)
            matches = pa.StructArray.from_arrays(list(results.T.copy()), _MATCH_COLUMNS)
            yield pa.record_batch(
                {
                    "block": [pair["block"]],
                    "floors": [lower_bounds],
                    "matches": pa.ListArray.from_arrays([0, len(matches)], matches),
                }
            )
