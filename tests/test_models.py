"""Golden cases for silver, bars, indicators, KPI and treechart.

The quotes below are invented for the tests; expected values follow from the
definitions by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import bars as B
from quoteflow.operators import indicators as I
from quoteflow.operators import kpi as K
from quoteflow.operators import quotes as Q
from quoteflow.operators.treechart import treechart
from quoteflow.schemas import RAW_QUOTES

# id, symbol, t, fetched_at, c, o, h, l, pc  (d = c - pc, dp = 100 d / pc)
CORE = [
    (1, "AAA", 1704205800, 1704205801, 10, 10, 10.5, 9.5, 9),
    (2, "AAA", 1704205800, 1704205807, 11, 10, 11.5, 9.5, 9),
    (3, "AAA", 1704209400, 1704209401, 13, 10, 14, 9.5, 9),
    (4, "AAA", 1704243600, 1704243601, 12, 10, 14, 9, 9),
    (5, "AAA", 1704292200, 1704292201, 15, 15, 15, 15, 12),
    (6, "AAA", 1704378600, 1704378601, 14, 14, 14, 14, 16),
    (7, "AAA", 1704295800, 1704378700, 16, 15, 16, 15, 12),
    (8, "BBB", 1704205800, 1704205802, 20, 20, 20, 20, 19),
    (9, "BBB", 1704209400, 1704209402, 21, 20, 21, 20, 19),
    (10, "BBB", 1704209400, 1704209408, 0, 20, 21, 20, 19),
    (11, "BBB", 1704213000, 1704213002, 22, 20, 20, 23, 19),
    (12, "BBB", 1704216600, 1704216602, 22, 20, 22, 20, None),
    (13, "BBB", 1704220200, 1704220202, 22, 0, 22, 20, 19),
]


def raw_rows(ids=None):
    rows = []
    for i, sym, t, f, c, o, h, l, pc in CORE:
        if ids is not None and i not in ids:
            continue
        d = None if pc is None else float(c - pc)
        dp = None if pc is None else 100.0 * (c - pc) / pc
        rows.append((float(c), d, dp, float(h), float(l), float(o),
                     None if pc is None else float(pc), t, sym, f))
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_QUOTES)


def test_silver_keeps_newest_valid(raw):
    got = sorted((r.symbol, r.market_timestamp_raw, r.current_price) for r in Q.clean_quotes(raw).collect())
    assert got == [
        ("AAA", 1704205800, 11.0), ("AAA", 1704209400, 13.0), ("AAA", 1704243600, 12.0),
        ("AAA", 1704292200, 15.0), ("AAA", 1704295800, 16.0), ("AAA", 1704378600, 14.0),
        ("BBB", 1704205800, 20.0),
    ]


def test_rejected_accounts_for_every_row(raw):
    rej = Q.rejected_quotes(raw)
    reasons = sorted((r.symbol, r.fetched_at, r.reason) for r in rej.collect())
    assert reasons == [
        ("AAA", 1704205801, "superseded"),
        ("BBB", 1704209402, "superseded"),
        ("BBB", 1704209408, "invalid"),
        ("BBB", 1704213002, "invalid"),
        ("BBB", 1704216602, "invalid"),
        ("BBB", 1704220202, "invalid"),
    ]
    assert rej.count() + Q.clean_quotes(raw).count() == raw.count()


def test_rejected_counts_repeats_and_null_keys(spark):
    base = raw_rows({8})
    nan = float("nan")
    rows = base * 3 + [(nan, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 5, "CCC", 7), (1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, None, "CCC", 7)]
    df = spark.createDataFrame(rows, RAW_QUOTES)
    got = sorted((r.symbol, r.reason) for r in Q.rejected_quotes(df).collect())
    assert got == [("BBB", "superseded"), ("BBB", "superseded"), ("CCC", "invalid"), ("CCC", "null_key")]
    report = {r.symbol: r for r in Q.quality_report(df).collect()}
    assert report["BBB"].raw_rows == 3 and report["BBB"].superseded_rows == 2 and report["BBB"].silver_rows == 1
    assert report["CCC"].null_key_rows == 1 and report["CCC"].invalid_keys == 1


def test_daily_bars_and_candles(raw):
    silver = Q.clean_quotes(raw)
    bars = {(r.symbol, str(r.trade_date)): r for r in B.daily_ohlc(silver).collect()}
    a = bars[("AAA", "2024-01-02")]
    assert (a.open, a.high, a.low, a.close) == (11.0, 13.0, 11.0, 12.0)
    assert a.last_tick_time == dt.datetime(2024, 1, 2, 20, 0)
    b = bars[("AAA", "2024-01-03")]
    assert (b.open, b.high, b.low, b.close) == (15.0, 16.0, 15.0, 16.0)
    candles = {(r.symbol, str(r.candle_time)): r for r in B.candlesticks(silver).collect()}
    c = candles[("AAA", "2024-01-02")]
    assert (c.candle_low, c.candle_high, c.candle_open, c.candle_close, c.trend_line) == (9.0, 14.0, 11.0, 12.0, 12.0)
    assert candles[("AAA", "2024-01-03")].trend_line == 15.5
    assert len(bars) == 4


def test_indicators_on_golden_bars(raw):
    panel = I.indicator_panel(B.daily_ohlc(Q.clean_quotes(raw)))
    rows = {(r.symbol, str(r.trade_date)): r for r in panel.collect()}
    first = rows[("AAA", "2024-01-02")]
    assert first.rsi_14 == 100.0 and first.atr_14 is None and first.sma_200d == 12.0
    assert rows[("AAA", "2024-01-03")].atr_14 == 4.0
    last = rows[("AAA", "2024-01-04")]
    assert last.atr_14 == 3.0 and abs(last.rsi_14 - 66.666667) < 1e-6 and last.sma_20d == 14.0


def test_kpi_snapshot_and_latest_differ(raw):
    silver = Q.clean_quotes(raw)
    snap = {r.symbol: r.current_price for r in K.kpi_snapshot(silver).collect()}
    latest = {r.symbol: r.current_price for r in K.kpi_latest(K.kpi_history(silver)).collect()}
    assert snap == {"AAA": 16.0, "BBB": 20.0}
    assert latest == {"AAA": 14.0, "BBB": 20.0}
    div = K.kpi_divergence(silver, K.kpi_history(silver)).collect()
    assert [r.symbol for r in div] == ["AAA"]


def test_treechart(raw):
    rows = treechart(Q.clean_quotes(raw)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.symbol == "AAA" and r.avg_price == 14.0
    assert abs(r.volatility - 1.707825) < 1e-6 and abs(r.relative_volatility - 0.126506) < 1e-6


def _bars(spark, closes, spread=0.0):
    start = dt.date(2024, 1, 1)
    rows = [("S", start + dt.timedelta(days=2 * i), float(c), float(c) + spread, float(c) - spread, float(c))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double")


def test_ramp_sma_rsi_atr(spark):
    panel = I.indicator_panel(_bars(spark, range(1, 211), spread=1.0)).orderBy("trade_date").collect()
    for i, r in enumerate(panel, start=1):
        for n in (20, 50, 200):
            want = (i + 1) / 2 if i < n else i - (n - 1) / 2
            assert abs(getattr(r, f"sma_{n}d") - want) < 1e-9
        assert r.rsi_14 == 100.0
        assert (r.atr_14 is None) if i == 1 else abs(r.atr_14 - 2.0) < 1e-9


def test_one_loss_leaving_the_frame(spark):
    closes = [100, 90] + list(range(91, 105))
    panel = I.indicator_panel(_bars(spark, closes)).orderBy("trade_date").collect()
    assert panel[0].rsi_14 == 100.0 and panel[0].atr_14 is None
    assert panel[1].rsi_14 == 0.0 and panel[1].atr_14 == 10.0
    assert abs(panel[13].rsi_14 - 54.545455) < 1e-6 and abs(panel[13].atr_14 - 1.692308) < 1e-6
    assert abs(panel[14].rsi_14 - 56.521739) < 1e-6 and abs(panel[14].atr_14 - 1.642857) < 1e-6
    assert panel[15].rsi_14 == 100.0 and panel[15].atr_14 == 1.0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_daylight_saving_independent_of_session_zone(spark, zone):
    from quoteflow.functions.clock import wall_clock

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1710053999,), (1710054000,), (1730611800,), (1730615400,)], "t long")
        got = [r.w for r in df.select(wall_clock(F.col("t")).alias("w")).orderBy("t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3, 0, 0),
                   dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 11, 3, 1, 30)]


def test_repeated_autumn_hour_orders_by_epoch(spark):
    # Two ticks on the same New York wall clock; the later epoch second closes the day.
    rows = [(10.0, 0.0, 0.0, 11.0, 9.0, 10.0, 10.0, 1730615400, "S", 2),
            (12.0, 0.0, 0.0, 13.0, 9.0, 10.0, 10.0, 1730611800, "S", 1)]
    bars = B.daily_ohlc(Q.clean_quotes(spark.createDataFrame(rows, RAW_QUOTES))).collect()
    assert (bars[0].open, bars[0].close) == (12.0, 10.0)


def test_no_python_evaluation_in_model_plans(raw):
    silver = Q.clean_quotes(raw)
    for df in (B.daily_ohlc(silver), I.indicator_panel(B.daily_ohlc(silver)), treechart(silver)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
