"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``{name}.parquet``, and returns the job's result as a DataFrame.  Jobs
whose result is a stored table write it under the session's checkpoint folder
and return the table as read back.
"""

from .models import (
    atr_daily,
    bronze_quotes,
    candlestick,
    candlestick_last_12,
    indicator_panel,
    kpi_divergence,
    kpi_history,
    kpi_latest,
    kpi_snapshot,
    market_clock,
    ohlc_daily,
    rejected_quotes,
    rsi_daily,
    silver_quotes,
    sma_daily,
    treechart,
)
from .loads import (
    advanced_cursors,
    backfill_new_symbols,
    compact_landing,
    corrupt_objects,
    effective_cursors,
    late_objects,
    load_counts,
    load_new_quotes,
    load_runs_replay,
    raw_load_and_clean,
    recover_late_objects,
    refresh_decision,
    replay_load_and_refresh,
    typed_load,
    untracked_objects,
)
from .reports import (
    approx_daily_median_price,
    approx_distinct_market_times,
    bar_revisions,
    correlated_symbols,
    daily_returns_volatility,
    daily_tick_counts,
    fetch_lag_daily,
    market_day_summary,
    range_discrepancy,
    rsi_alerts,
    session_coverage,
    silver_quality_report,
    sma_crossover_backtest,
    split_adjusted_bars,
    symbol_coverage,
    symbol_freshness,
)
from .incremental import (
    indicators_incremental,
    kpi_history_incremental,
    ohlc_daily_incremental,
    silver_by_trade_date,
    silver_incremental,
    silver_rerun_after_stop,
    touched_bars,
)
from .streams import (
    land_quote_stream,
    minute_refresh_schedule,
    refresh_gold,
    stream_daily_polls,
    stream_decode_messages,
    stream_end_to_end,
    stream_kpi_history,
    stream_load_cursor,
    stream_price_alerts,
    stream_silver_upsert,
)
