"""Tests for correlated groups and peers, using pandas pairwise correlations as the reference."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.operators.correlation import correlated_groups, correlated_peers
from quotelake.plans import market, market_sql
from quotelake.plans.common import read_daily_bars
from tests.builders import make_bars_df, collect_sorted_rows, table, watchlist
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def closes() -> pd.DataFrame:
    """Generate closes from 20 sector factors plus varying noise, with missing days, late starts and one flat series."""
    rng = np.random.default_rng(5)
    sector_returns = rng.normal(size=(250, 20))
    returns = sector_returns[:, np.arange(160) % 20] + rng.normal(
        size=(250, 160)
    ) * rng.uniform(0.4, 1.1, 160)
    prices = (
        pd.DataFrame(np.exp(0.01 * returns.cumsum(axis=0)))
        .add_prefix("S")
        .mask(rng.random((250, 160)) < 0.03)
    )
    prices.iloc[:150, :8] = prices.iloc[:200, 8:12] = np.nan
    return prices.assign(FLAT=1.0)


@pytest.fixture(scope="module")
def returns(closes) -> pd.DataFrame:
    return closes.apply(lambda series: np.log(series.dropna()).diff())


@pytest.fixture(scope="module")
def pairs(returns) -> pd.DataFrame:
    corr_matrix = returns.corr(min_periods=60).rename_axis(
        index="symbol", columns="peer"
    )
    return (
        corr_matrix.stack()
        .dropna()
        .rename("correlation")
        .reset_index()
        .query("symbol != peer")
    )


def closes_to_bars(spark, closes: pd.DataFrame):
    return make_bars_df(
        spark, **closes.astype(object).where(closes.notna(), None).to_dict("list")
    )


def reference_connected_components(symbols, edges) -> list[tuple]:
    components = {symbol: {symbol} for symbol in symbols}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (symbol, min(component), len(component))
        for symbol, component in components.items()
    )


def compute_recall(
    actual: pd.DataFrame, pairs: pd.DataFrame, threshold: float
) -> float:
    """Return recall of each symbol's top three peers with correlation >= `threshold`.

    Also assert that all reported correlations match the reference.
    """
    joined = actual.merge(pairs, on=["symbol", "peer"], how="left", validate="1:1")
    np.testing.assert_allclose(joined.correlation_x, joined.correlation_y, atol=1e-9)
    assert actual.groupby("symbol").size().max() <= 3
    top_peers = (
        pairs[pairs.correlation >= threshold]
        .sort_values("correlation")
        .groupby("symbol")
        .tail(3)
    )
    return len(top_peers.merge(actual, on=["symbol", "peer"])) / len(top_peers)


def test_groups_match_reference_across_multiple_tiles(spark, closes, returns, pairs):
    edges = pairs.query("correlation >= 0.6")
    expected = reference_connected_components(
        returns.columns[returns.count() >= 60], zip(edges.symbol, edges.peer)
    )
    assert {size for _, _, size in expected} >= {1, 7}
    assert (
        collect_sorted_rows(
            correlated_groups(closes_to_bars(spark, closes), tile_size=40)
        )
        == expected
    )


def test_approximate_groups_are_subsets_of_exact_groups_and_mostly_complete(
    spark, closes, returns, pairs
):
    edges = pairs.query("correlation >= 0.6")
    expected = reference_connected_components(
        returns.columns[returns.count() >= 60], zip(edges.symbol, edges.peer)
    )
    expected_groups = {symbol: group for symbol, group, _ in expected}

    actual = collect_sorted_rows(
        correlated_groups(closes_to_bars(spark, closes), tile_size=40, exact=False)
    )

    assert all(
        expected_groups[symbol] == expected_groups[group] for symbol, group, _ in actual
    )
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [f"C{i:02}" for i in range(24)]
    random.Random(3).shuffle(chain)
    spokes = [f"H{i:02}" for i in range(30)]
    edges = [*zip(chain, chain[1:]), *(("HUB", spoke) for spoke in spokes)]
    symbols = [*chain, *spokes, "HUB", "ALONE"]

    edges_df = table(
        spark,
        "symbol string, parent string",
        [(max(edge), min(edge)) for edge in edges],
    )
    assert collect_sorted_rows(
        connected_components(watchlist(spark, *symbols), edges_df)
    ) == reference_connected_components(symbols, edges)


def test_exact_peers_have_full_recall(spark, closes, pairs):
    actual = (
        correlated_peers(closes_to_bars(spark, closes), tile_size=40, exact=True)
        .toArrow()
        .to_pandas()
    )
    assert compute_recall(actual, pairs, threshold=-1) == 1


def test_approximate_search_recalls_90_percent_of_strong_peers(spark, closes, pairs):
    actual = (
        correlated_peers(closes_to_bars(spark, closes), tile_size=16)
        .toArrow()
        .to_pandas()
    )
    assert compute_recall(actual, pairs, threshold=0.6) >= 0.9


@pytest.mark.parametrize("days_apart", [7, 30])
def test_finds_peers_for_infrequently_traded_symbols(spark, closes, pairs, days_apart):
    sparse_date = F.date_from_unix_date(
        (F.unix_date("trade_date") - 19_000) * days_apart
    )
    peers_df = correlated_peers(
        closes_to_bars(spark, closes).withColumn("trade_date", sparse_date),
        tile_size=40,
    )
    assert compute_recall(peers_df.toArrow().to_pandas(), pairs, threshold=0.6) >= 0.9


def test_exact_peers_match_sql_reference_on_sample_data(spark, data_dir):
    actual = (
        correlated_peers(read_daily_bars(spark, data_dir), exact=True)
        .toArrow()
        .to_pandas()
    )
    assert (
        compute_recall(
            actual,
            run_sql(market_sql.PAIR_CORRELATIONS, data_dir).to_pandas(),
            threshold=-1,
        )
        == 1
    )


def test_approx_peers_job_recalls_90_percent_of_strong_peers_on_largest_sample(
    spark, samples
):
    sample_dir = str(samples / "sf0.1")
    actual = market.approx_correlated_peers(spark, sample_dir).toArrow().to_pandas()
    assert (
        compute_recall(
            actual,
            run_sql(market_sql.PAIR_CORRELATIONS, sample_dir).to_pandas(),
            threshold=0.6,
        )
        >= 0.9
    )
