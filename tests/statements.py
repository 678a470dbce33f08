"""Reference SQL for each job whose full result can be expressed exactly in SQL."""

from quotelake.plans import (
    audits,
    audits_sql,
    charts,
    charts_sql,
    end_to_end,
    end_to_end_sql,
    gold,
    gold_sql,
    indicators,
    indicators_sql,
    ingest,
    ingest_sql,
    lake,
    lake_sql,
    loads,
    loads_sql,
    market,
    market_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    ingest.land_quotes_in_lake: ingest_sql.LANDED_OBJECTS,
    ingest.reland_topic_into_lake: ingest_sql.RELANDED_OBJECTS,
    ingest.decode_topic_messages: ingest_sql.DECODED_MESSAGES,
    ingest.encode_quotes: ingest_sql.REPLAYED_QUOTES,
    ingest.poll_failure_rates: ingest_sql.POLL_FAILURE_RATES,
    loads.load_new_objects: loads_sql.LOADED_ROWS,
    loads.load_from_bucket: loads_sql.NEW_BUCKET_OBJECTS,
    loads.advance_load_cursors: loads_sql.ADVANCED_CURSORS,
    loads.new_data_gate: loads_sql.NEW_OBJECT_COUNTS,
    loads.load_resume_after_stop: loads_sql.OBJECTS_BY_LOAD_RUN,
    loads.backfill_missed_objects: loads_sql.MISSED_OBJECTS,
    silver.bronze_quotes: silver_sql.RENAMED_RAW_ROWS,
    silver.typed_quote_times: silver_sql.QUOTE_TIMES,
    silver.newest_fetches: silver_sql.NEWEST_FETCHES,
    silver.silver_full_refresh: silver_sql.REFRESHED_SILVER,
    silver.silver_incremental_merge: silver_sql.MERGED_SILVER,
    silver.rejected_quotes: silver_sql.REJECTED_QUOTES,
    silver.upsert_touched_bars: silver_sql.AFFECTED_BARS,
    gold.gold_kpi: gold_sql.LAST_FETCHED_TILES,
    gold.gold_kpi_history: gold_sql.KPI_HISTORY,
    gold.gold_kpi_latest: gold_sql.LAST_TRADED_TILES,
    gold.gold_ohlc_daily: gold_sql.DAILY_BARS,
    gold.gold_sma_daily: gold_sql.MOVING_AVERAGES,
    gold.gold_rsi_daily: gold_sql.RELATIVE_STRENGTH,
    gold.gold_atr_daily: gold_sql.AVERAGE_TRUE_RANGE,
    gold.gold_candlestick: gold_sql.CANDLES,
    gold.gold_treechart: gold_sql.TREECHART,
    gold.dashboard_range_read: gold_sql.CHART_RANGE,
    end_to_end.build_all_models: end_to_end_sql.MODEL_SIZES,
    end_to_end.scheduled_load_cycle: end_to_end_sql.CYCLE_REPORT,
    end_to_end.serve_current_models: end_to_end_sql.DASHBOARD_SNAPSHOTS,
    end_to_end.apply_quote_corrections: end_to_end_sql.CORRECTED_BARS,
    end_to_end.topic_to_daily_bars: end_to_end_sql.BARS_FROM_TOPIC,
    end_to_end.live_minute_schedule: end_to_end_sql.LIVE_CYCLE_REPORT,
    lake.lake_listing: lake_sql.FOLDER_LISTING,
    lake.lake_object_times: lake_sql.OBJECT_TIMES,
    lake.quarantine_lake_objects: lake_sql.QUARANTINED_OBJECTS,
    lake.document_cast_profile: lake_sql.FIELD_PROFILE,
    audits.cursor_audit: audits_sql.CURSOR_STATUS,
    audits.incremental_drift: audits_sql.MERGE_DRIFT,
    audits.kpi_disagreement: audits_sql.KPI_MISMATCHES,
    audits.feed_quality_daily: audits_sql.DAILY_QUALITY,
    audits.quote_revisions: audits_sql.REVISIONS,
    audits.vendor_bar_check: audits_sql.VENDOR_CHECK,
    audits.symbol_freshness: audits_sql.FRESHNESS,
    audits.trading_gaps: audits_sql.TRADING_GAPS,
    audits.unlisted_symbols: audits_sql.UNLISTED_SYMBOLS,
    audits.stage_backlog: audits_sql.STAGE_PROGRESS,
    charts.recent_candles: charts_sql.RECENT_CANDLES,
    charts.symbol_volatility: charts_sql.SYMBOL_VOLATILITY,
    charts.kpi_as_of_month_end: charts_sql.MONTH_END_QUOTES,
    charts.filled_daily_closes: charts_sql.FILLED_CLOSES,
    charts.split_adjusted_closes: charts_sql.SPLIT_ADJUSTED_CLOSES,
    charts.chart_downsample: charts_sql.CHART_POINTS,
    charts.ohlc_weekly_monthly: charts_sql.PERIOD_BARS,
    indicators.daily_gain_loss: indicators_sql.GAINS_AND_LOSSES,
    indicators.daily_true_range: indicators_sql.TRUE_RANGES,
    indicators.indicator_panel: indicators_sql.INDICATOR_PANEL,
    indicators.rsi_alerts: indicators_sql.RSI_ALERTS,
    indicators.sma_crossovers: indicators_sql.CROSSOVERS,
    indicators.atr_breakouts: indicators_sql.BREAKOUTS,
    indicators.rsi_forward_returns: indicators_sql.FORWARD_RETURNS,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.rolling_volatility: indicators_sql.ROLLING_VOLATILITY,
    indicators.max_drawdown: indicators_sql.MAX_DRAWDOWNS,
    indicators.ema_macd: indicators_sql.MACD,
    indicators.smoothed_rsi_atr: indicators_sql.SMOOTHED_RSI_ATR,
    indicators.backtest_trend_rules: indicators_sql.TREND_BACKTEST,
    market.market_screener: market_sql.SCREENER,
    market.top_movers: market_sql.TOP_MOVERS,
    market.market_breadth: market_sql.BREADTH,
    market.market_beta: market_sql.BETAS,
    market.correlated_symbol_groups: market_sql.CORRELATED_GROUPS,
    streams.stream_silver_quotes: streams_sql.STREAMED_QUOTES,
    streams.stream_daily_bars: streams_sql.STREAMED_DAILY_BARS,
    streams.stream_five_minute_bars: streams_sql.FIVE_MINUTE_BARS,
    streams.stream_latest_kpi: streams_sql.LIVE_TILES,
    streams.stream_indicators: streams_sql.LIVE_INDICATORS,
    streams.stream_late_messages: streams_sql.LATE_MESSAGES,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_feed_sessions: streams_sql.FEED_SESSIONS,
}
