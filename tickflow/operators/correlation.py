"""Pairwise correlation of symbol returns, computed as a tiled matrix product.

A self-join on window would produce one row per pair and window. Instead, symbols are hashed into
the cells of a square grid, and windows into slices. Each task processes a tile of bounded size
(one grid line for one slice), multiplying it one small chunk (``strip``) of windows at a time. It
emits one row of moments per pair, which Spark merges across slices.

Lines wrap around the grid, whose side length is prime, so any two cells share exactly one line. A
symbol is shuffled once per line through its cell and is paired with different symbols on each.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators import history
from tickflow.operators.components import connected_components
from tickflow.operators.joins import materialize_with_join_hint
from tickflow.schemas import schema
from tickflow.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_WINDOWS = 30

# Dense matrices and their temporary copies use many times the memory of the input returns.
_WINDOWS_PER_CHUNK = 1_024
_SYMBOLS_PER_BATCH = 64

# Count, means and centered sums of products over the windows shared by x and y.
_MOMENTS_SCHEMA = schema(
    x="string",
    y="string",
    n="long",
    mean_x="double",
    mean_y="double",
    xx="double",
    yy="double",
    xy="double",
)


def pairwise_correlations(
    gold: DataFrame,
    min_shared: int = MIN_SHARED_WINDOWS,
    block_symbols: int = 128,
    slice_windows: int = 16_384,
) -> DataFrame:
    """Compute the Pearson correlation of each pair with at least ``min_shared`` shared windows.

    Tiles are sized for ``2 * block_symbols`` by ``slice_windows``. Neither affects the result.
    """
    pair_spec = Window.partitionBy("x", "y")
    n = F.col("n")

    def pooled_comoment(a: str, b: str) -> Column:
        da, db = F.col(f"mean_{a}"), F.col(f"mean_{b}")
        return (
            F.sum(a + b) + F.sum(n * da * db) - F.sum(n * da) * F.sum(n * db) / F.sum(n)
        )

    denominator = F.sqrt(pooled_comoment("x", "x")) * F.sqrt(pooled_comoment("y", "y"))
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), pooled_comoment("x", "y") / denominator)
    )
    return (
        _build_tiles(gold, min_shared, block_symbols, slice_windows)
        .groupBy("slope", "line", "slice")
        .applyInArrow(_tile_moments, _MOMENTS_SCHEMA)
        # Subtract each pair's minimum mean so the means of a constant series are exactly 0.
        .withColumns(
            {
                mean: F.col(mean) - F.min(mean).over(pair_spec)
                for mean in ("mean_x", "mean_y")
            }
        )
        .groupBy("x", "y")
        .agg(
            F.sum(n).alias("shared_windows"),
            F.when(denominator > 0, correlation).alias("correlation"),
        )
        .where(F.col("shared_windows") >= min_shared)
        .withColumns({"symbol_a": F.least("x", "y"), "symbol_b": F.greatest("x", "y")})
        .select("symbol_a", "symbol_b", "shared_windows", "correlation")
    )


def find_correlated_groups(
    gold: DataFrame, min_correlation: float = 0.7, min_shared: int = MIN_SHARED_WINDOWS
) -> DataFrame:
    """Find connected components of highly correlated symbols, labeled by their smallest symbol."""
    edges = pairwise_correlations(gold, min_shared).where(
        F.col("correlation") >= min_correlation
    )
    non_roots = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_symbol"
    )
    group_sizes = non_roots.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        history.filter_priced_windows(gold)
        .select("symbol")
        .distinct()
        .join(non_roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1})
        .select("symbol", "group_symbol", "group_size")
    )


def _build_tiles(
    gold: DataFrame, min_shared: int, block_symbols: int, slice_windows: int
) -> DataFrame:
    """Collect ``times`` and ``returns`` per symbol and chunk, replicated to each tile using them."""
    num_windows = gold.agg(F.approx_count_distinct("window_start")).first()[0]
    num_slices = _num_chunks(num_windows, slice_windows)
    num_chunks = num_slices * _num_chunks(num_windows, num_slices * _WINDOWS_PER_CHUNK)
    point = F.struct(F.unix_micros("window_start").alias("time"), "log_return")
    series = materialize(
        history.compute_log_returns(gold)
        .withColumn("strip", _hash_bucket("window_start", num_chunks))
        .groupBy("symbol", "strip")
        .agg(F.collect_list(point).alias("points"))
        # Two primitive arrays use half the space of one array of structs.
        .withColumns(
            {"times": F.col("points.time"), "returns": F.col("points.log_return")}
        )
        .drop("points")
    )
    eligible_symbols = materialize_with_join_hint(
        series.groupBy("symbol")
        .agg(F.sum(F.size("returns")).alias("size"))
        .where(F.col("size") >= min_shared)
    )
    grid_size = _prime_grid_size(
        _num_chunks(eligible_symbols.count(), 2 * block_symbols)
    )
    # Vertical lines are encoded as slope ``grid_size``. A single-cell grid has only one line.
    num_slopes = grid_size + 1 if grid_size > 1 else 1
    x = F.col("cell") % grid_size
    y = F.floor(F.col("cell") / grid_size)
    slope = F.col("slope")
    return (
        series.join(eligible_symbols, "symbol", "left_semi")
        .withColumn("slice", F.col("strip") % num_slices)
        .withColumn("cell", _hash_bucket("symbol", grid_size * grid_size))
        .withColumn("slope", F.explode(F.sequence(F.lit(0), F.lit(num_slopes - 1))))
        .withColumn(
            "line",
            F.when(slope == grid_size, x).otherwise(
                F.pmod(y - slope * x, F.lit(grid_size))
            ),
        )
    )


def _num_chunks(total: int, chunk_size: int) -> int:
    return max(1, math.ceil(total / chunk_size))


def _prime_grid_size(min_size: int) -> int:
    """Return the smallest integer >= ``min_size`` that is 1 or a prime."""
    grid_size = min_size
    while any(
        grid_size % factor == 0 for factor in range(2, math.isqrt(grid_size) + 1)
    ):
        grid_size += 1
    return grid_size


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


def _tile_moments(tile: pa.Table) -> pa.Table:
    """Compute the moments of every symbol pair in a tile with at least one shared window."""
    sort_keys = [("cell", "ascending"), ("symbol", "ascending")]
    symbols = tile.select(["cell", "symbol"]).sort_by(sort_keys)["symbol"].unique()
    symbol_rows = pc.index_in(tile["symbol"], symbols).to_numpy()
    chunk_ids = tile["strip"].to_numpy()
    symbol_indices = np.arange(len(symbols))
    cells = tile["cell"].take(pc.index_in(symbols, tile["symbol"])).to_numpy()

    # Symbols in one cell share all its lines. Pair them only on the horizontal to avoid duplicates.
    is_horizontal = tile["slope"][0].as_py() == 0
    pair_starts = (
        symbol_indices + 1
        if is_horizontal
        else np.searchsorted(cells, cells, side="right")
    )

    totals = np.zeros((6, len(symbols), len(symbols)))
    for chunk_id in np.unique(chunk_ids):
        chunk_mask = chunk_ids == chunk_id
        series = tile.select(["times", "returns"]).filter(chunk_mask)
        values, present = _to_return_matrices(
            series, symbol_rows[chunk_mask], len(symbols)
        )
        for batch_rows in np.array_split(
            symbol_indices, _num_chunks(len(symbols), _SYMBOLS_PER_BATCH)
        ):
            (i, j), moments = _chunk_moments(
                values, present, batch_rows, pair_starts[batch_rows]
            )
            totals[:, i, j] = _merge_moments(totals[:, i, j], moments)
        del values, present

    i, j = np.nonzero(totals[0])
    n, *moments = totals[:, i, j]
    pair_columns = [symbols.take(i), symbols.take(j)]
    return pa.table(
        [*pair_columns, n.astype(np.int64), *moments], names=_MOMENTS_SCHEMA.names
    )


def _chunk_moments(
    values: np.ndarray,
    present: np.ndarray,
    batch_rows: np.ndarray,
    pair_starts: np.ndarray,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the matrix row indices and moments of the pairs that share a window.

    Each row in ``batch_rows`` is paired with all rows from its ``pair_starts`` index onward.
    """
    start = pair_starts.min()
    x = values[batch_rows]
    y = values[start:].T
    has_x = present[batch_rows]
    has_y = present[start:].T

    shared_counts = has_x @ has_y
    pairs = np.nonzero(
        (shared_counts > 0) & (pair_starts[:, None] <= np.arange(start, len(values)))
    )
    n = shared_counts[pairs]
    mean_x = (x @ has_y)[pairs] / n
    mean_y = (has_x @ y)[pairs] / n
    raw_xx = (x**2 @ has_y)[pairs]
    raw_yy = (has_x @ y**2)[pairs]
    xx = raw_xx - n * mean_x**2
    yy = raw_yy - n * mean_y**2
    moments = np.array([mean_x, mean_y, xx, yy, (x @ y)[pairs] - n * mean_x * mean_y])

    # Nearly constant series suffer catastrophic cancellation, so recompute those pairs directly.
    x_rows = batch_rows[pairs[0]]
    y_rows = start + pairs[1]
    for k in np.flatnonzero((n > 1) & ((xx < 1e-4 * raw_xx) | (yy < 1e-4 * raw_yy))):
        shared_mask = present[x_rows[k]] * present[y_rows[k]] > 0
        moments[:, k] = _direct_moments(
            values[x_rows[k], shared_mask], values[y_rows[k], shared_mask]
        )
    return (x_rows, y_rows), np.vstack([n, moments])


def _merge_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of windows, preserving zero variance for a constant series."""
    n = old[0] + new[0]
    weight = new[0] / n
    dx, dy = mean_deltas = new[1:3] - old[1:3]
    correction = old[0] * weight * np.array([dx * dx, dy * dy, dx * dy])
    return np.vstack(
        [n, old[1:3] + weight * mean_deltas, old[3:] + new[3:] + correction]
    )


def _to_return_matrices(
    series: pa.Table, symbol_rows: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a symbol-by-window matrix of returns (0 where missing) and its 0/1 presence mask."""
    rows = np.repeat(symbol_rows, pc.list_value_length(series["times"]).to_numpy())
    times = pc.list_flatten(series["times"]).to_numpy()
    windows = np.unique(times)
    columns = np.searchsorted(windows, times)
    values, present = np.zeros((2, num_symbols, len(windows)))
    values[rows, columns] = pc.list_flatten(series["returns"]).to_numpy()
    present[rows, columns] = 1
    return values, present


def _direct_moments(x: np.ndarray, y: np.ndarray) -> list[float]:
    mean_x = x[0] + (x - x[0]).mean()
    mean_y = y[0] + (y - y[0]).mean()
    dx, dy = x - mean_x, y - mean_y
    return [mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy]
