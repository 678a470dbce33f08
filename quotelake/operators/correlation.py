"""Pairwise Pearson correlation of daily returns, computed over each symbol pair's overlapping dates.

The cross join of symbols is never materialized. Symbols are hash-partitioned into tiles of bounded
size, and each task correlates two tiles by matrix multiplication and returns a few rows per symbol.
Every pair has its own set of dates, so no bound can prune pairs: exact search is quadratic in the
number of symbols, though independent of the number of ticks. In exact mode, each tile is written
once and tasks receive only the IDs of the tile pairs to read. Peer search may be approximate, so by
default it compares only symbols that share a locality-sensitive hashing (LSH) bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.operators.indicators import with_log_return
from quotelake.operators.joins import lookup
from quotelake.operators.ranking import get_top_n_per_key
from quotelake.session import materialize, materialize_with_metrics, get_parallelism
from quotelake.sources.files import fresh_location, ship_package, task_file_system

MIN_DAYS = 60
TILE_SIZE = 1024

# Returns are hashed in segments of this many calendar days, so that partially overlapping
# histories can still share a bucket.
_SEGMENT_DAYS = 128
_COMPARISONS_PER_TASK = 16

# Reduces the symbols of two tiles and their correlation matrix to output rows.
CorrelationReducer = Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def correlated_groups(
    bars: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_DAYS,
    tile_size: int = TILE_SIZE,
    exact: bool = True,
) -> DataFrame:
    """Group symbols into connected components, with an edge wherever correlation is at least `threshold`.

    For millions of symbols, set `exact=False` to find edges with LSH. This gives no false positives,
    but a component connected by a single edge may be split in two.
    """
    series, tiles = _build_return_series(bars, min_days, tile_size)

    def build_spanning_edges(
        left: np.ndarray, right: np.ndarray, matrix: np.ndarray
    ) -> pd.DataFrame:
        symbols, node_ids = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        rows, columns = np.nonzero(matrix >= threshold)
        labels = _label_components(
            len(symbols), node_ids[rows], node_ids[len(left) + columns]
        )
        return pd.DataFrame({"symbol": symbols, "parent": symbols[labels]}).query(
            "symbol != parent"
        )

    compare = (
        _compare_all_pairs
        if exact
        else partial(_compare_within_buckets, size=tile_size)
    )
    edges = compare(
        series.where("moves"),
        tiles,
        min_days,
        build_spanning_edges,
        "symbol string, parent string",
    )
    return connected_components(series.select("symbol"), edges)


def correlated_peers(
    bars: DataFrame,
    count: int = 3,
    min_days: int = MIN_DAYS,
    tile_size: int = TILE_SIZE,
    exact: bool = False,
) -> DataFrame:
    """Return up to `count` of the most correlated peers per symbol, with their exact correlations.

    Recall is about 95% for top peers with a correlation of at least 0.6, regardless of the number of
    symbols. `exact=True` finds all of them, at a cost quadratic in the number of symbols.
    """

    def select_top_peers(
        left: np.ndarray, right: np.ndarray, matrix: np.ndarray
    ) -> pd.DataFrame:
        return pd.concat(
            [
                _top_peers(left, right, matrix, count),
                _top_peers(right, left, matrix.T, count),
            ]
        )

    series, tiles = _build_return_series(bars, min_days, tile_size)
    compare = (
        _compare_all_pairs
        if exact
        else partial(_compare_within_buckets, size=tile_size)
    )
    schema = "symbol string, peer string, correlation double"
    candidates = compare(
        series.where("moves"), tiles, min_days, select_top_peers, schema
    )
    deduplicated = candidates.groupBy("symbol", "peer").agg(
        F.max("correlation").alias("correlation")
    )
    return get_top_n_per_key(
        deduplicated, ["symbol"], [F.desc("correlation"), "peer"], count
    ).drop("place")


def _build_return_series(
    bars: DataFrame, min_days: int, tile_size: int
) -> tuple[DataFrame, int]:
    """Return one row per symbol with at least `min_days` returns, and the tile count for non-constant series.

    The arrays hold one entry per day, so their size is bounded by the date range.
    """
    ship_package(bars.sparkSession)
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "log_return"))
    )
    per_symbol = (
        with_log_return(bars)
        .where("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            points.alias("points"),
            (F.min("log_return") < F.max("log_return")).alias("moves"),
        )
        .where(F.size("points") >= min_days)
        .selectExpr(
            "symbol", "moves", "points.day AS days", "points.log_return AS returns"
        )
    )
    series, metrics = materialize_with_metrics(per_symbol, moving=F.count_if("moves"))
    return series, max(math.ceil(metrics["moving"] / tile_size), 1)


def _compare_all_pairs(
    series: DataFrame,
    tiles: int,
    min_days: int,
    digest: CorrelationReducer,
    columns: str,
) -> DataFrame:
    """Write each tile to shared storage once, then correlate every pair of tiles."""
    spark = series.sparkSession
    location = fresh_location(series.sparkSession)
    tiled = series.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(tiles))).drop(
        "moves"
    )
    tiled.repartition("tile").write.partitionBy("tile").parquet(location.path)
    root = location.qualified()
    tile_dirs = [name for name in location.names() if name.startswith("tile=")]

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = task_file_system(root)
        read_tile = lru_cache(2)(
            lambda tile: pq.read_table(
                f"{path}/{tile_dirs[tile]}", filesystem=fs
            ).to_pandas()
        )
        for pair_id in (pair_id for batch in batches for pair_id in batch["id"]):
            # Pair IDs index the lower triangle of the tile matrix in row-major order.
            left = (math.isqrt(8 * pair_id + 1) - 1) // 2
            yield _correlate_and_reduce(
                read_tile(left),
                read_tile(pair_id - math.comb(left + 1, 2)),
                min_days,
                digest,
            )

    num_comparisons = math.comb(len(tile_dirs) + 1, 2)
    return spark.range(
        num_comparisons, numPartitions=_comparison_task_count(series, num_comparisons)
    ).mapInPandas(correlate, columns)


def _compare_within_buckets(
    series: DataFrame,
    tiles: int,
    min_days: int,
    digest: CorrelationReducer,
    columns: str,
    size: int,
) -> DataFrame:
    """Correlate within LSH buckets. Buckets average half a tile; skewed ones get more tiles, not larger ones."""
    num_buckets = 2 * tiles
    # Two series with correlation 0.6 collide in about one of every num_buckets^0.45 hash tables.
    num_hash_tables = math.ceil(2 * num_buckets**0.45) + 1
    num_projections = math.ceil(math.sqrt(num_buckets))

    def add_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                buckets=_assign_buckets(
                    batch, num_hash_tables, num_projections, min_days // 2
                )
            )

    def correlate(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _correlate_and_reduce(
            *(group[group["tile"] == tile] for tile in key[1:]), min_days, digest
        )

    schema = (
        "symbol string, days array<int>, returns array<double>, buckets array<bigint>"
    )
    repartitioned = series.drop("moves").repartition(
        get_parallelism(series.sparkSession), "symbol"
    )
    bucketed = (
        materialize(repartitioned.mapInPandas(add_buckets, schema))
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / size).alias("tiles")
    )
    tile_counts, metrics = materialize_with_metrics(
        tile_counts, comparisons=F.expr("coalesce(sum(tiles * (tiles + 1) DIV 2), 0)")
    )
    group_keys = ["bucket", "left", "right"]
    return (
        lookup(bucketed, tile_counts, ["bucket"], spread_by="symbol")
        .withColumn("tile", F.pmod(F.xxhash64("symbol"), F.col("tiles")))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .withColumns(
            {"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}
        )
        .select(*group_keys, "tile", "symbol", "days", "returns")
        .repartition(
            _comparison_task_count(series, metrics["comparisons"]), *group_keys
        )
        .groupBy(*group_keys)
        .applyInPandas(correlate, columns)
    )


def _comparison_task_count(series: DataFrame, num_comparisons: int) -> int:
    return max(
        min(num_comparisons, get_parallelism(series.sparkSession)),
        num_comparisons // _COMPARISONS_PER_TASK,
        1,
    )


def _correlate_and_reduce(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int, digest: CorrelationReducer
) -> pd.DataFrame:
    """Correlate two tiles, which may be the same, and reduce the matrix with `digest`."""
    _, returns = _as_matrix(pd.concat([left, right]))
    matrix = _correlation_matrix(returns[: len(left)], returns[len(left) :], min_days)
    if left["symbol"].equals(right["symbol"]):
        np.fill_diagonal(matrix, np.nan)
    return digest(left["symbol"].to_numpy(), right["symbol"].to_numpy(), matrix)


def _as_matrix(series: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct days and a symbol-by-day matrix of returns, with NaN for missing values."""
    days, columns = np.unique(
        np.concatenate(series["days"].to_numpy()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(series)), series["days"].map(len))
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[rows, columns] = np.concatenate(series["returns"].to_numpy())
    return days, matrix


def _correlation_matrix(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> np.ndarray:
    """Correlate each row of `left` with each row of `right`; NaN if too few days overlap or either is constant."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap_days = left_mask @ right_mask.T
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = (x * x) @ right_mask.T
    sum_sq_y = left_mask @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / overlap_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / overlap_days
        pearson = (x @ y.T - sum_x * sum_y / overlap_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    is_defined = (
        (overlap_days >= min_days)
        & (sum_sq_dev_x > 1e-12 * sum_sq_x)
        & (sum_sq_dev_y > 1e-12 * sum_sq_y)
    )
    return np.where(is_defined, pearson.clip(-1, 1), np.nan)


def _top_peers(
    symbols: np.ndarray, peers: np.ndarray, matrix: np.ndarray, count: int
) -> pd.DataFrame:
    count = min(count, len(peers))
    top_indices = (
        np.argpartition(-matrix, count - 1, axis=1)[:, :count]
        if count
        else np.empty((len(symbols), 0), int)
    )
    correlations = np.take_along_axis(matrix, top_indices, axis=1)
    data = {
        "symbol": symbols.repeat(count),
        "peer": peers[top_indices.ravel()],
        "correlation": correlations.ravel(),
    }
    return pd.DataFrame(data).dropna()


def _label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the minimum node ID in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _assign_buckets(
    series: pd.DataFrame, num_hash_tables: int, num_projections: int, min_returns: int
) -> list[np.ndarray]:
    """Assign each symbol one LSH bucket per hash table and segment with at least `min_returns` returns.

    The threshold is capped at half the count in the symbol's densest segment, so thinly traded symbols
    also get buckets. A bucket is identified by the nearest random direction in each of two sets. All hash
    tables except the first use ranks instead of returns, so a single stock split or spike cannot dominate.
    """
    days, returns = _as_matrix(series)
    centred, ranks = (
        np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        for values in (returns, pd.DataFrame(returns).rank(axis=1).to_numpy())
    )
    bucket_ids = []
    for table_index in range(num_hash_tables):
        rng, values = np.random.default_rng(table_index), (
            ranks if table_index else centred
        )
        segments, offsets = np.divmod(
            days + _SEGMENT_DAYS + rng.integers(_SEGMENT_DAYS), _SEGMENT_DAYS
        )
        projections = rng.standard_normal((2, _SEGMENT_DAYS, num_projections))
        counts = {
            segment: np.isfinite(returns[:, segments == segment]).sum(axis=1)
            for segment in set(segments)
        }
        min_counts = np.minimum(min_returns, np.max(list(counts.values()), axis=0) / 2)
        for segment, count in counts.items():
            in_segment = segments == segment
            first_hash, second_hash = (
                values[:, in_segment] @ projections[:, offsets[in_segment]]
            ).argmax(axis=2)
            bucket_id = (
                (int(segment) * num_hash_tables + table_index) * num_projections
                + first_hash
            ) * num_projections + second_hash
            bucket_ids.append(np.where(count >= min_counts, bucket_id, -1))
    return [row[row >= 0] for row in np.transpose(bucket_ids)]
