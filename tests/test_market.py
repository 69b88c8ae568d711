"""Market summaries on small tables built by hand."""

import datetime as dt

from quoteflow.operators import market as K


def bars(spark, closes):
    day = dt.date(2024, 1, 1)
    rows = [(s, day + dt.timedelta(days=3 * i), c, c, c) for s, cs in closes.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double, high double, low double")


def test_volatility_of_returns(spark):
    got = {r.symbol: r for r in K.returns_volatility(bars(spark, {"A": [100.0, 110.0, 99.0], "B": [5.0], "C": [2.0, 3.0]})).collect()}
    assert got["A"].returns == 2 and abs(got["A"].volatility - 0.1) < 1e-12
    assert (got["B"].returns, got["B"].volatility) == (0, None)
    assert (got["C"].returns, got["C"].volatility) == (1, 0.0)


def test_alerts_start_after_a_full_period_and_are_not_repeated(spark):
    up = [float(i) for i in range(1, 20)]
    down = [100.0 - i for i in range(19)]
    got = K.rsi_alerts(bars(spark, {"UP": up, "DOWN": down, "SHORT": up[:14]})).collect()
    first = dt.date(2024, 1, 1) + dt.timedelta(days=3 * 14)
    assert sorted((r.symbol, r.trade_date, r.alert) for r in got) == [("DOWN", first, "oversold"), ("UP", first, "overbought")]
