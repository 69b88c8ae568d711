"""Jobs of monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import market as K
from ..operators import quotes as Q
from ..operators import reports as R
from ..operators import research as S
from ..sources.landing import parse_object_keys
from ..sources.messages import decode_messages
from ..sources.responses import stamp_quotes
from ..sources.tables import read_table
from .common import raw, silver


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: how raw polls reduce to clean ticks."""
    return Q.quality_report(raw(spark, folder))


def daily_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw polls and surviving ticks per symbol and New York date."""
    r = raw(spark, folder)
    return R.daily_tick_counts(r, Q.clean_quotes(r))


def range_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose tick range differs from the vendor's day range."""
    return B.range_discrepancy(silver(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per allow-list symbol: tracked flag, bars and their dates, load cursor."""
    return R.symbol_coverage(read_table(spark, folder, "tracked_symbols"),
                             read_table(spark, folder, "load_cursors"),
                             B.daily_ohlc(silver(spark, folder)))


def symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked symbol, the newest fetch time at each stage from poll to clean table, to see where it is stuck."""
    table = lambda name: read_table(spark, folder, name)
    r = table("raw_quotes")
    return R.symbol_freshness(table("tracked_symbols"), {
        "last_polled": stamp_quotes(table("api_responses")).select("symbol", "fetched_at"),
        "last_published": decode_messages(table("quote_messages")).select("symbol", "fetched_at"),
        "last_landed": parse_object_keys(table("landing_writes")).select("symbol", "landed_ts"),
        "last_loaded": table("load_cursors").select("symbol", "last_ts"),
        "last_raw": r.select("symbol", "fetched_at"),
        "last_clean": Q.clean_quotes(r).select("symbol", F.unix_seconds("fetched_at")),
    })


def approx_distinct_market_times(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct market seconds per symbol and New York month."""
    return R.approx_distinct_market_times(raw(spark, folder))


def approx_daily_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median tick price per symbol and New York date."""
    return B.daily_median(silver(spark, folder))


def fetch_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and New York date: clean ticks, stale ticks and fetch lag."""
    return R.fetch_lag_daily(silver(spark, folder))


def daily_returns_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the volatility of daily returns rather than of price levels."""
    return K.returns_volatility(B.daily_ohlc(silver(spark, folder)))


def rsi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a symbol becomes overbought or oversold."""
    return K.rsi_alerts(B.daily_ohlc(silver(spark, folder)))


def market_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per market date, how many symbols rose and fell, and the biggest gainer and loser."""
    return K.market_day_summary(silver(spark, folder))


def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and trading date, the share of session minutes with a tick, to find polling gaps."""
    return K.session_coverage(silver(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars as known at the end of their own day, beside today's version, so that backtests use no later knowledge."""
    return S.bar_revisions(raw(spark, folder))


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars in terms of today's shares, so that a split doesn't look like a crash."""
    return S.split_adjusted_bars(silver(spark, folder))


def sma_crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, what holding only while the 50-bar average is above the 200-bar one would have earned."""
    return S.sma_crossover_backtest(B.daily_ohlc(silver(spark, folder)))


def correlated_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """For each symbol, the ten others whose daily returns move most like its own."""
    return S.correlated_symbols(B.daily_ohlc(silver(spark, folder)))
