"""Refresh job: after a load with new objects, rebuild the model tables in order.

Order: bronze view, silver (full run over raw), then from silver the daily
bars, candles, indicator tables, KPI snapshot, KPI history and its latest view,
and the treechart.  Silver and bars are written once and read back, so every
later table scans the stored copy instead of recomputing its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import indicators as I
from ..operators import kpi as K
from ..operators.quotes import clean_quotes, normalize_quotes
from ..operators.treechart import treechart
from .store import TableStore

GOLD_TABLES = ("silver_quotes", "ohlc_daily", "candlestick", "sma_daily", "rsi_daily", "atr_daily",
               "kpi_snapshot", "kpi_history", "treechart")


def rebuild_gold(store: TableStore, silver: DataFrame) -> None:
    """Rebuild bars, candles, indicators, KPI tables and treechart from ``silver``."""
    store.overwrite(B.daily_ohlc(silver), "ohlc_daily")
    bars = store.read("ohlc_daily")
    store.overwrite(B.candlesticks(silver), "candlestick")
    panel = I.indicator_panel(bars)
    store.overwrite(panel.select("symbol", "trade_date", "close", "sma_20d", "sma_50d", "sma_200d"), "sma_daily")
    store.overwrite_by_date(panel.select("symbol", "trade_date", "rsi_14"), "rsi_daily")
    store.overwrite_by_date(panel.select("symbol", "trade_date", "atr_14"), "atr_daily")
    store.overwrite(K.kpi_snapshot(silver), "kpi_snapshot")
    store.overwrite(K.kpi_history(silver), "kpi_history")
    K.kpi_latest(store.read("kpi_history")).createOrReplaceTempView("kpi_latest")
    store.overwrite(treechart(silver), "treechart")


def refresh_models(store: TableStore, raw: DataFrame) -> None:
    """Rebuild every model table from ``raw`` into ``store``: silver in one full run first."""
    normalize_quotes(raw).createOrReplaceTempView("bronze_quotes")
    store.overwrite(clean_quotes(raw), "silver_quotes")
    rebuild_gold(store, store.read("silver_quotes"))


def table_sizes(spark: SparkSession, store: TableStore, names=GOLD_TABLES) -> DataFrame:
    """One row per stored table: its name and row count."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
             for n in names]
    return reduce(DataFrame.unionByName, parts)
