"""Bucket-based similarity joins that count and cluster similar rows without materializing pairs.

1. Exact duplicates are collapsed into one canonical row with a count.
2. Rows are joined on their buckets. A row's anchor is the minimum id across its buckets, so similar
   rows usually share an anchor. Buckets too large for one cell (a bounded-size partition of rows)
   can be split first.
3. For an anchor with many rows, the core is the rows within half the distance threshold of a pivot.
   By the triangle inequality they all match each other, so their links are counted without
   pairwise comparison.
4. Each anchor's core and non-core rows are hash-partitioned into separate cells. A tile is a pair
   of cells that share a bucket and are not in the same core. A row's content is shuffled once to
   each tile in which it shares a bucket, regardless of how many buckets it shares there.
5. Each tile is verified by one task. A pair of rows is compared in at most one tile, so link counts
   can be summed. The task emits a count and one edge per row, and connected components are then
   computed across tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.frames import with_merge_hint, materialize
from tickflow.operators.components import connected_components

SKETCH_SCHEMA = "id long, digest binary, load double, buckets array<long>"

# Margin added to the closeness threshold to absorb rounding errors in similarity scores.
ROUNDING_TOLERANCE = 1e-9

Verifier = Callable[[pa.Array], np.ndarray]
Splitter = Callable[[DataFrame], DataFrame]


def link_duplicates(
    sketches: DataFrame,
    contents: DataFrame,
    verify: Verifier,
    verify_close: Verifier,
    split_buckets: Splitter | None = None,
) -> DataFrame:
    """Return each ``id`` with its ``n_links`` and ``root``, the minimum id in its component.

    ``sketches`` must match ``SKETCH_SCHEMA``. Rows with the same ``digest`` are exact duplicates,
    and rows with a null digest are never linked. ``load`` is the fraction of a cell that the row
    occupies. ``contents`` maps each ``id`` to its ``content``, and ``verify`` maps an array of
    contents to a symmetric boolean match matrix. ``verify_close`` is a stricter test: two contents
    that are both close to a third must match each other.

    ``split_buckets`` receives the ``contents`` of all rows in buckets too large for one cell. It
    returns each ``id`` that may match another of those rows, with its ``finer`` candidate buckets
    and a ``stays`` flag indicating whether the row also remains in its oversized buckets.
    """
    rows = _with_canonical_ids(materialize(sketches))
    candidates = _find_candidates(rows, contents)
    if split_buckets:
        candidates = _find_candidates(
            _refine_buckets(candidates, split_buckets), candidates
        )
    cores = _find_cores(candidates, verify_close)
    tiles = _assign_tiles(_assign_groups(candidates, cores)).join(
        with_merge_hint(candidates["id", "content"]), "id"
    )
    verified = tiles.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(verify, tile), "id long, links long, to long"
    )
    edges = materialize(verified.union(_link_within_cores(cores)))

    link_counts = edges.groupBy(F.col("id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges.select("id", "to").distinct(), "id", "to")
    linked = materialize(
        link_counts.join(
            with_merge_hint(roots.toDF("original", "root")), "original", "left"
        )
    )
    return rows.join(with_merge_hint(linked), "original", "left").select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "original").alias("root"),
    )


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add the canonical (minimum) id per digest as ``original`` and the row count as ``copies``.

    Only canonical rows keep their buckets.
    """
    duplicate_groups = (
        sketches.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    canonical_id = F.coalesce("original", "id")
    return materialize(
        sketches.join(
            with_merge_hint(materialize(duplicate_groups)), "digest", "left"
        ).select(
            "id",
            canonical_id.alias("original"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
            "load",
            F.when(F.col("id") == canonical_id, F.col("buckets")).alias("buckets"),
        )
    )


def _find_candidates(df: DataFrame, contents: DataFrame) -> DataFrame:
    """Return rows that share a bucket, with their ``anchor`` and total bucket size, ``company``."""
    is_oversized = (F.sum("load") > 1).alias("overflows")
    postings = df.select("id", "copies", "load", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("id").alias("first"), F.count("*").alias("members"), is_oversized)
        .where(F.col("members") > 1)
    )
    candidates = (
        postings.join(with_merge_hint(materialize(shared_buckets)), "bucket")
        .groupBy("id", "copies", "load")
        .agg(
            F.min("first").alias("anchor"),
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(F.when(F.col("overflows"), F.col("bucket"))).alias(
                "overflowing"
            ),
            F.sum("members").alias("company"),
        )
    )
    return materialize(
        candidates.join(with_merge_hint(contents["id", "content"]), "id")
    )


def _refine_buckets(candidates: DataFrame, split_buckets: Splitter) -> DataFrame:
    refinements = split_buckets(
        candidates.where(F.size("overflowing") > 0)["id", "content"]
    )
    small_buckets = F.array_except("buckets", "overflowing")
    retained_buckets = F.when(F.col("stays"), F.col("buckets")).otherwise(small_buckets)
    buckets = F.concat(retained_buckets, F.coalesce("finer", F.array())).alias(
        "buckets"
    )
    joined = candidates.join(with_merge_hint(refinements), "id", "left")
    return materialize(joined.select("id", "copies", "load", buckets))


def _find_hot_keys(
    candidates: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the key values whose rows need more than one cell, with the count as ``cells``."""
    groups = candidates.groupBy(keys).agg(
        F.ceil(F.sum("load")).alias("cells"), *extra_aggs
    )
    return with_merge_hint(materialize(groups.where(F.col("cells") > 1)))


def _assign_cell(num_cells_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_cells_col).alias("cell")


def _explode_cells(num_cells_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_cells_col) - 1)).alias("cell")


def _find_cores(candidates: DataFrame, verify_close: Verifier) -> DataFrame:
    """Return the rows close to each hot anchor's pivot, its row with the largest ``company``."""

    def filter_near_pivot(cell: pa.Table) -> pa.Table:
        is_pivot = cell["id"].is_null().to_numpy()
        is_close = verify_close(cell["content"].combine_chunks())[is_pivot.argmax()]
        return cell.select(["anchor", "id", "copies"]).filter(is_close & ~is_pivot)

    hot_anchors = _find_hot_keys(
        candidates, ["anchor"], F.max_by("id", F.struct("company", "id")).alias("id")
    )
    pivots = candidates["id", "content"].join(hot_anchors, "id")
    members = candidates.join(hot_anchors.drop("id"), "anchor")
    cells = members.select(
        "anchor", _assign_cell("cells"), "content", "id", "copies"
    ).unionByName(
        pivots.select("anchor", _explode_cells("cells"), "content"),
        allowMissingColumns=True,
    )
    schema = "anchor long, id long, copies long"
    return materialize(
        cells.groupBy("anchor", "cell").applyInArrow(filter_near_pivot, schema)
    )


def _link_within_cores(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("anchor").agg(
        F.sum("copies").alias("rows"), F.min("id").alias("to")
    )
    link_count = F.col("rows") - F.col("copies")
    return cores.join(with_merge_hint(materialize(totals)), "anchor").select(
        "id", link_count.alias("links"), "to"
    )


def _assign_groups(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each candidate a ``group`` struct of its anchor, core flag and cell count."""
    keys = ["anchor", "is_core"]
    core_flags = with_merge_hint(cores.select("id", F.lit(True).alias("is_core")))
    flagged = candidates.drop("content", "overflowing").join(core_flags, "id", "left")
    df = materialize(flagged.fillna({"is_core": False}))
    group = F.struct(*keys, F.coalesce("cells", F.lit(1)).alias("cells")).alias("group")
    return df.join(_find_hot_keys(df, keys), keys, "left").select(
        "id", "copies", group, "buckets"
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and ``tile``, with its ``side`` (null for same-cell tiles)."""
    postings = candidates.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_groups = postings.select("bucket", F.col("group").alias("other")).distinct()
    cross_group = postings.join(with_merge_hint(bucket_groups), "bucket").where(
        F.col("group") != F.col("other")
    )
    within_group = candidates.where(~F.col("group.is_core")).withColumn(
        "other", F.col("group")
    )
    comparisons = within_group.drop("buckets").unionByName(
        cross_group.drop("bucket").distinct()
    )

    own_cell = F.struct("group.anchor", "group.is_core", _assign_cell("group.cells"))
    other_cell = F.struct("other.anchor", "other.is_core", "cell")
    return comparisons.select("*", _explode_cells("other.cells")).select(
        "id",
        "copies",
        F.struct(
            F.least(own_cell, other_cell).alias("low"),
            F.greatest(own_cell, other_cell).alias("high"),
        ).alias("tile"),
        F.when(own_cell != other_cell, own_cell < other_cell).alias("side"),
    )


def _verify_tile(verify: Verifier, tile: pa.Table) -> pa.Table:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    adjacency = verify(tile["content"].combine_chunks())
    sides = ids if tile["side"].null_count else tile["side"].to_numpy()
    adjacency &= sides[:, None] != sides
    link_counts = adjacency @ copies

    roots, unvisited = ids.copy(), link_counts > 0
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    has_links = link_counts > 0
    return pa.table(
        {"id": ids[has_links], "links": link_counts[has_links], "to": roots[has_links]}
    )
