"""KPI tiles and KPI history from silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KPI_COLUMNS, KPI_HISTORY_COLUMNS


def _kpi_projection(silver: DataFrame) -> list[Column]:
    return [
        "symbol", "current_price", "change_amount", "change_percent", "day_open", "day_high",
        "day_low", "prev_close", F.col("market_time_us").alias("market_time_local"),
    ]


def kpi_history(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """KPI columns of every silver row, keyed by symbol and UTC market time, after the columns in ``keep``."""
    return silver.select(
        *keep, *_kpi_projection(silver), "market_time_utc", F.col("fetched_at").alias("as_of_time")
    ).select(*keep, *KPI_HISTORY_COLUMNS)


def _top_per_symbol(df: DataFrame, *order: Column) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def kpi_snapshot(silver: DataFrame, keep_utc: bool = False) -> DataFrame:
    """Per symbol the most recently fetched silver row (ties: latest market time)."""
    top = _top_per_symbol(
        silver, F.col("fetched_at").desc_nulls_last(), F.col("market_timestamp_raw").desc()
    )
    cols = KPI_COLUMNS + (["market_time_utc"] if keep_utc else [])
    return kpi_history(top).select(*cols)


def kpi_latest(history: DataFrame, keep_utc: bool = False) -> DataFrame:
    """Per symbol the history row with the latest market time."""
    top = _top_per_symbol(history, F.col("market_time_utc").desc())
    cols = KPI_COLUMNS + (["market_time_utc"] if keep_utc else [])
    return top.select(*cols)


def kpi_divergence(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Symbols whose newest-fetch and newest-market-time tiles are different rows."""
    snap = kpi_snapshot(silver, keep_utc=True).select(
        "symbol",
        F.col("market_time_utc").alias("_s_utc"),
        F.col("market_time_local").alias("snapshot_market_time"),
        F.col("as_of_time").alias("snapshot_as_of"),
    )
    latest = kpi_latest(history, keep_utc=True).select(
        "symbol",
        F.col("market_time_utc").alias("_l_utc"),
        F.col("market_time_local").alias("latest_market_time"),
        F.col("as_of_time").alias("latest_as_of"),
    )
    return snap.join(latest, "symbol").where(F.col("_s_utc") != F.col("_l_utc")).select(
        "symbol", "snapshot_market_time", "snapshot_as_of", "latest_market_time", "latest_as_of"
    )
