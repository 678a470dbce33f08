"""Reference SQL for the model-independent output of the `learning` jobs, and ground truth for model evaluation."""

from quotelake.plans.common_sql import BY_DATE, CLEAN_CTES

RANGE_SAMPLES = f"""
WITH {CLEAN_CTES}
SELECT symbol, trade_date, true_range, lag(atr_14) OVER ({BY_DATE}) AS baseline, p AS prev_close FROM panel
QUALIFY bar > 15 AND year(trade_date) >= 2025
"""

DIRECTION_SAMPLES = f"""
WITH {CLEAN_CTES}, cases AS (SELECT symbol, trade_date, close > p AS went_up FROM steps WHERE bar > 15)
SELECT *, (SELECT avg(CAST(went_up AS INTEGER)) FROM cases WHERE year(trade_date) < 2025) AS earlier_share
FROM cases WHERE year(trade_date) >= 2025
"""

RISK_PROFILES = f"""
WITH {CLEAN_CTES}, clipped AS (SELECT symbol, least(greatest(log_return, -0.2), 0.2) AS move FROM moves WHERE bar > 1)
SELECT symbol, avg(move) AS mean_return, stddev_pop(move) AS volatility
FROM clipped GROUP BY symbol HAVING count(*) >= 60
"""

GROSS_SPIKES = f"WITH {CLEAN_CTES} SELECT symbol, t, c AS price, c > 1.5 * h OR c < l / 1.5 AS gross FROM quotes"

NEXT_MOVES = f"WITH {CLEAN_CTES} SELECT symbol, trade_date, abs(lead(log_return) OVER ({BY_DATE})) AS next_move FROM moves"
