"""Moving averages, RSI and ATR over daily bars.

Frames count bars, not calendar days, and partial frames at the start give
values.  All indicators share one window specification, so Spark sorts the
bar table once per symbol for every one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SMA_PERIODS = (20, 50, 200)
RSI_PERIOD = 14
ATR_PERIOD = 14


def bar_window():
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_sma(bars: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    """``sma_{n}d`` = mean close of the current bar and up to n - 1 before it."""
    w = bar_window()
    out = bars
    for n in periods:
        out = out.withColumn(f"sma_{n}d", F.avg("close").over(w.rowsBetween(1 - n, 0)))
    return out


def with_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """RSI from simple means of gains and losses; 100 when there is no loss."""
    w = bar_window()
    delta = F.col("close") - F.lag("close").over(w)
    frame = w.rowsBetween(1 - period, 0)
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    g = F.avg(gain).over(frame)
    l_ = F.avg(loss).over(frame)
    rsi = F.when(l_ == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))
    return bars.withColumn(f"rsi_{period}", rsi)


def with_atr(bars: DataFrame, period: int = ATR_PERIOD) -> DataFrame:
    """ATR: mean true range, the previous close taken from the prior bar.

    The first bar has no previous close, so its true range is NULL (not the
    high-low range), and bars 2..period average one value fewer.
    """
    w = bar_window()
    p = F.lag("close").over(w)
    tr = F.when(
        p.isNotNull(),
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - p), F.abs(F.col("low") - p)),
    )
    return bars.withColumn(f"atr_{period}", F.avg(tr).over(w.rowsBetween(1 - period, 0)))


def indicator_panel(bars: DataFrame) -> DataFrame:
    """Bars with SMA 20/50/200, RSI 14 and ATR 14 side by side."""
    return with_atr(with_rsi(with_sma(bars)))
