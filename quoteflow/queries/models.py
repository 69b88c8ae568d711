"""Jobs of the quote models: bronze, silver, bars, indicators, KPI, treechart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import local_date, utc_instant, wall_clock
from ..operators import bars as B
from ..operators import indicators as I
from ..operators import kpi as K
from ..operators import quotes as Q
from ..operators.treechart import treechart as treechart_op
from ..plans.store import TableStore
from ..schemas import CANDLE_COLUMNS, OHLC_COLUMNS, PANEL_COLUMNS, RAW_FIELDS, SILVER_COLUMNS
from .common import raw, silver


def bronze_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze view over the raw table: readable names, every row kept."""
    view = Q.normalize_quotes(raw(spark, folder))
    view.createOrReplaceTempView("bronze_quotes")
    return spark.table("bronze_quotes")


def silver_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver in one full run, written as a stored table and read back."""
    store = TableStore.fresh(spark, "silver")
    store.overwrite(silver(spark, folder), "silver_quotes")
    return store.read("silver_quotes").select(*SILVER_COLUMNS)


def rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of raw rows silver does not keep, written beside silver."""
    store = TableStore.fresh(spark, "rejected")
    store.overwrite(Q.rejected_quotes(raw(spark, folder)), "rejected_quotes")
    return store.read("rejected_quotes").select(*RAW_FIELDS, "reason")


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_ohlc(silver(spark, folder))


def ohlc_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC bars, rebuilt in full as a stored table."""
    store = TableStore.fresh(spark, "ohlc")
    store.overwrite(_bars(spark, folder), "ohlc_daily")
    return store.read("ohlc_daily").select(*OHLC_COLUMNS)


def candlestick(spark: SparkSession, folder: str) -> DataFrame:
    """Daily candles over every day, rebuilt in full as a stored table."""
    store = TableStore.fresh(spark, "candles")
    store.overwrite(B.candlesticks(silver(spark, folder)), "candlestick")
    return store.read("candlestick").select(*CANDLE_COLUMNS)


def candlestick_last_12(spark: SparkSession, folder: str) -> DataFrame:
    """Candles of each symbol's twelve latest trading dates."""
    return B.candlesticks(silver(spark, folder), last_n=12).select(*CANDLE_COLUMNS)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return I.indicator_panel(_bars(spark, folder))


def sma_daily(spark: SparkSession, folder: str) -> DataFrame:
    """SMA 20/50/200 of daily closes, rebuilt in full as a stored table."""
    store = TableStore.fresh(spark, "sma")
    out = I.with_sma(_bars(spark, folder)).select(
        "symbol", "trade_date", "close", "sma_20d", "sma_50d", "sma_200d")
    store.overwrite(out, "sma_daily")
    return store.read("sma_daily")


def rsi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """RSI 14, stored partitioned by trade date and clustered by symbol."""
    store = TableStore.fresh(spark, "rsi")
    out = I.with_rsi(_bars(spark, folder)).select("symbol", "trade_date", "rsi_14")
    store.overwrite_by_date(out, "rsi_daily")
    return store.read("rsi_daily").select("symbol", "trade_date", "rsi_14")


def atr_daily(spark: SparkSession, folder: str) -> DataFrame:
    """ATR 14, stored partitioned by trade date and clustered by symbol."""
    store = TableStore.fresh(spark, "atr")
    out = I.with_atr(_bars(spark, folder)).select("symbol", "trade_date", "atr_14")
    store.overwrite_by_date(out, "atr_daily")
    return store.read("atr_daily").select("symbol", "trade_date", "atr_14")


def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bar with its SMAs, RSI and ATR."""
    return _panel(spark, folder).select(*PANEL_COLUMNS)


def treechart(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day mean price and all-time volatility per symbol, stored in full."""
    store = TableStore.fresh(spark, "treechart")
    store.overwrite(treechart_op(silver(spark, folder)), "treechart")
    return store.read("treechart")


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the most recently fetched clean quote, stored in full."""
    store = TableStore.fresh(spark, "kpi")
    store.overwrite(K.kpi_snapshot(silver(spark, folder)), "kpi_snapshot")
    return store.read("kpi_snapshot")


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """KPI columns of every clean quote, as an append-only stored table."""
    store = TableStore.fresh(spark, "history")
    store.append_batch(K.kpi_history(silver(spark, folder)), "kpi_history", 1)
    return store.read("kpi_history")


def kpi_latest(spark: SparkSession, folder: str) -> DataFrame:
    """View over the stored history: per symbol, the row with the latest market time."""
    store = TableStore.fresh(spark, "history")
    store.append_batch(K.kpi_history(silver(spark, folder)), "kpi_history", 1)
    view = K.kpi_latest(store.read("kpi_history"))
    view.createOrReplaceTempView("kpi_latest")
    return spark.table("kpi_latest")


def kpi_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose newest-fetch and newest-market-time tiles are different quotes."""
    s = silver(spark, folder)
    return K.kpi_divergence(s, K.kpi_history(s))


def market_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct market second with its UTC instant, New York clock and date."""
    ts = raw(spark, folder).where(F.col("t").isNotNull()).select("t").distinct()
    return ts.select(
        "t",
        utc_instant(F.col("t")).alias("market_time_utc"),
        wall_clock(F.col("t")).alias("market_time_us"),
        local_date(F.col("t")).alias("trade_date"),
    )
