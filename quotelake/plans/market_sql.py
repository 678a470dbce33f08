"""Reference SQL for the expected output of the `market` jobs."""

from quotelake.plans.common_sql import BY_DATE, CLEAN_CTES

SCREENER = f"""
WITH {CLEAN_CTES},
latest AS (
    SELECT symbol, trade_date, close, max(close) OVER past_year AS high_52w, min(close) OVER past_year AS low_52w,
        sma_200d, rsi_14
    FROM panel WINDOW past_year AS ({BY_DATE} RANGE INTERVAL 363 DAYS PRECEDING)
    QUALIFY bar = max(bar) OVER (PARTITION BY symbol)
)
SELECT * FROM watchlist LEFT JOIN latest USING (symbol)
"""

TOP_MOVERS = f"""
WITH {CLEAN_CTES},
closing AS (SELECT DISTINCT ON (symbol, trade_date) * FROM quotes ORDER BY clock DESC, t DESC)
SELECT trade_date, if(dp > 0, 'gainer', 'loser') AS side,
    CAST(rank() OVER (PARTITION BY trade_date, side ORDER BY abs(dp) DESC, symbol) AS INTEGER) AS place,
    symbol, c AS close, dp AS change_percent
FROM closing WHERE dp <> 0 QUALIFY place <= 10
"""

BREADTH = f"""
WITH {CLEAN_CTES},
counts AS (
    SELECT trade_date, count(*) AS symbols, count(*) FILTER (close > p) AS advancers,
        count(*) FILTER (close < p) AS decliners, count(*) FILTER (close - sma_50d > 1e-9 * close) AS above_sma_50
    FROM panel GROUP BY trade_date
)
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY trade_date) AS BIGINT) AS ad_line FROM counts
"""

BETAS = f"""
WITH {CLEAN_CTES},
paired AS (
    SELECT symbol, log_return AS own, avg(log_return) OVER (PARTITION BY trade_date) AS market FROM moves WHERE bar > 1
)
SELECT symbol, count(*) AS days, if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
    if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market), NULL) AS correlation
FROM paired GROUP BY symbol HAVING count(*) >= 20
"""

_PAIR_CTES = """
series AS MATERIALIZED (SELECT symbol, trade_date, log_return AS r FROM moves WHERE bar > 1),
pairs AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation
    FROM series AS a JOIN series AS b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)"""

# Brute-force pairwise correlations, used as ground truth for the approximate peer search.
PAIR_CORRELATIONS = f"WITH {CLEAN_CTES}, {_PAIR_CTES} FROM pairs"

CORRELATED_GROUPS = f"""
WITH RECURSIVE {CLEAN_CTES}, {_PAIR_CTES},
reach AS (
    SELECT symbol, symbol AS reached FROM series GROUP BY symbol HAVING count(*) >= 60
    UNION
    SELECT reach.symbol, peer FROM reach JOIN pairs ON pairs.symbol = reached WHERE correlation >= 0.6
)
SELECT symbol, min(reached) AS group_symbol, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY symbol
"""
