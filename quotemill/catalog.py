"""Registry of built-in queries by name. Each takes a SparkSession and the directory of the input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    correlation,
    factors,
    market,
    peers,
    risk,
    series,
    splits,
    trends,
)
from quotemill.learning import anomalies, forecasts, per_symbol, segments
from quotemill.plans import (
    bronze,
    catch_up,
    daily_run,
    export,
    gold,
    ingest,
    models,
    revisions,
    silver,
    warehouse,
)
from quotemill.quality import incoming, reconciliation, stored
from quotemill.streaming import (
    archive,
    boards,
    busiest,
    late,
    matching,
    per_tick,
    quotes,
    sessions,
    sliding,
    ticker,
)
from quotemill.streaming.intraday_mart import stream_intraday_mart
from quotemill.streaming.upkeep import table_compaction
from quotemill.ticks import backfill, charts, daily, feed, intraday, sketches

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        daily_run.daily_batch_run,
        ingest.land_quote_responses,
        bronze.raw_to_bronze,
        silver.bronze_to_silver,
        gold.silver_to_gold,
        warehouse.warehouse_incremental_load,
        models.warehouse_models,
        models.warehouse_model_tests,
        ingest.fetch_run_report,
        bronze.landed_file_audit,
        bronze.rejected_quotes,
        warehouse.incremental_load_plan,
        warehouse.warehouse_upsert,
        warehouse.warehouse_load_changed,
        gold.gold_incremental,
        gold.gold_restatement,
        catch_up.daily_runs_replay,
        revisions.quote_revision_history,
        export.sorted_price_export,
        bronze.landed_symbols,
        silver.silver_quarantine,
        gold.gold_preview,
        warehouse.warehouse_high_water_marks,
        models.warehouse_fact,
        models.mart_dashboard_refresh,
        reconciliation.layer_counts,
        incoming.bronze_column_profile,
        incoming.bronze_duplicate_keys,
        incoming.first_return_rule_check,
        stored.bar_sanity_violations,
        stored.symbol_freshness,
        stored.missing_day_gaps,
        stored.frozen_price_runs,
        stored.refetch_plan,
        reconciliation.warehouse_reconciliation,
        series.forward_filled_closes,
        series.period_bars,
        splits.split_adjusted_prices,
        market.symbol_performance,
        market.daily_top_movers,
        market.market_breadth_index,
        series.volume_spikes,
        trends.drawdown_episodes,
        series.range_52_weeks,
        trends.moving_avg_crossovers,
        trends.crossover_backtest,
        trends.smoothed_indicators,
        risk.rolling_market_beta,
        market.volatility_decile_returns,
        correlation.correlated_pairs,
        correlation.correlation_clusters,
        risk.clipped_volatility,
        factors.return_factors,
        risk.return_quantiles_approx,
        peers.similar_symbols_approx,
        feed.publish_ticks,
        feed.tick_parse,
        backfill.tick_sliding_avg_backfill,
        backfill.tick_last10_backfill,
        feed.late_tick_audit,
        feed.watermark_options,
        feed.dead_letter_reasons,
        daily.ticks_to_daily_gold,
        daily.tick_daily_reconciliation,
        daily.ticks_with_daily_context,
        intraday.tick_time_weighted_avg,
        intraday.tick_realized_volatility,
        intraday.tick_bad_prints,
        sketches.tick_price_quantiles_approx,
        sketches.feed_distinct_counts_approx,
        charts.tick_chart_downsample,
        sliding.stream_sliding_avg,
        sliding.stream_sliding_avg_restarts,
        sliding.stream_live_append_log,
        per_tick.stream_last10_avg,
        archive.stream_tick_archive,
        boards.stream_minute_bars,
        boards.stream_latest_price,
        per_tick.stream_price_alerts,
        matching.stream_tick_vs_average,
        sessions.stream_feed_sessions,
        boards.stream_feed_health,
        quotes.stream_quote_ingest,
        quotes.stream_corrections_merge,
        busiest.stream_busiest_symbols_approx,
        late.stream_late_ticks,
        sliding.late_window_repair,
        ticker.stream_console_ticker,
        stream_intraday_mart,
        table_compaction,
        forecasts.next_day_direction_model,
        forecasts.volatility_forecast_model,
        per_symbol.volume_models_per_symbol,
        per_symbol.garch_models_per_symbol,
        segments.symbol_risk_segments,
        anomalies.bar_anomaly_scores,
    )
}
