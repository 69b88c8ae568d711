"""Revisions, splits, the crossover backtest, correlated symbols and price alerts on rows built by hand."""

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo

import pytest

from quoteflow.operators import research as S
from quoteflow.operators.quotes import clean_quotes
from quoteflow.plans.store import TableStore
from quoteflow.sources import messages as M
from quoteflow.sources.tables import read_table
from quoteflow.streaming import alerts as SA
from quoteflow.streaming.sources import stream_table
from tests.test_streams import bag, feed, publish

NOON = 1704214800  # 2024-01-02 12:00 in New York
DAY = 86400
RAW = "symbol string, t long, fetched_at long, c double, d double, dp double, h double, l double, o double, pc double"


def quotes(spark, rows):
    """Rows of (symbol, t, fetched_at, price, previous close)."""
    return spark.createDataFrame([(s, t, f, c, 0.0, 0.0, c, c, c, pc) for s, t, f, c, pc in rows], RAW)


def closes(spark, series):
    day = dt.date(2023, 1, 1)
    rows = [(s, day + dt.timedelta(days=i), c) for s, cs in series.items() for i, c in enumerate(cs) if c is not None]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_revisions_show_late_and_corrected_quotes(spark):
    raw = quotes(spark, [
        ("SAME", NOON, NOON, 10.0, 9.0), ("SAME", NOON, NOON, 10.0, 9.0),
        ("LATE", NOON, NOON + DAY, 10.0, 9.0),
        ("FIXED", NOON, NOON, 10.0, 9.0), ("FIXED", NOON, NOON + DAY, 11.0, 9.0),
        ("GONE", NOON, NOON, 10.0, 9.0), ("GONE", NOON, NOON + DAY, -1.0, 9.0),
        ("UNKNOWN", NOON, None, 10.0, 9.0),
    ])
    got = {r.symbol: (r.known_close, r.final_close, r.revised) for r in S.bar_revisions(raw).collect()}
    assert got == {"SAME": (10.0, 10.0, False), "LATE": (None, 10.0, True), "FIXED": (10.0, 11.0, True),
                   "GONE": (10.0, None, True), "UNKNOWN": (None, 10.0, True)}


def test_splits_adjust_all_earlier_bars(spark):
    series = {
        "SPLIT": [(0, 90.0, 90.0), (1, 100.0, 90.0), (2, 26.0, 25.0)],
        "MERGED": [(0, 1.0, 1.0), (1, 10.0, 10.0)],
        "GAP": [(0, 100.0, 100.0), (5, 26.0, 25.0)],
        "TWICE": [(0, 60.0, 60.0), (1, 30.0, 30.0), (2, 10.0, 10.0)],
    }
    rows = [(s, NOON + day * DAY, NOON + day * DAY, c, pc) for s, bars in series.items() for day, c, pc in bars]
    got = {}
    for r in S.split_adjusted_bars(clean_quotes(quotes(spark, rows))).orderBy("trade_date").collect():
        got.setdefault(r.symbol, []).append((r.split_factor, round(r.close, 9)))
    assert got == {"SPLIT": [(1, 22.5), (1, 25), (4, 26)], "MERGED": [(1, 10), (0.1, 10)],
                   "GAP": [(1, 100), (1, 26)], "TWICE": [(1, 10), (2, 10), (3, 10)]}


def test_crossover_counts_steps_after_a_full_average(spark):
    rising = [float(i) for i in range(1, 202)]
    got = {r.symbol: r for r in S.sma_crossover_backtest(closes(spark, {
        "UP": rising, "DOWN": rising[::-1], "FLAT": [5.0] * 230, "SHORT": rising[:200]})).collect()}
    assert sorted(got) == ["DOWN", "FLAT", "UP"]
    up = got["UP"]
    assert (up.steps, up.held_steps, up.trades, up.low_to_peak) == (1, 1, 1, 1)
    assert math.isclose(up.strategy_value, 1.005) and math.isclose(up.hold_value, 1.005)
    assert (got["DOWN"].held_steps, got["DOWN"].strategy_value, got["DOWN"].hold_value) == (0, 1, 0.5)
    assert (got["FLAT"].steps, got["FLAT"].trades) == (30, 0)


def test_crossover_equals_a_loop(spark):
    rng = random.Random(5)
    prices = [100.0]
    for _ in range(700):
        prices.append(prices[-1] * (1 + rng.gauss(0, 0.03)))
    mean = lambda i, n: sum(prices[i + 1 - n : i + 1]) / n
    value = peak = low = 1.0
    held = trades = 0
    before = False
    for i in range(199, 700):
        now = mean(i, 50) - mean(i, 200) > 1e-7
        value *= prices[i + 1] / prices[i] if now else 1
        peak = max(peak, value)
        low = min(low, value / peak)
        held, trades, before = held + now, trades + (now and not before), now
    got = S.sma_crossover_backtest(closes(spark, {"A": prices})).collect()[0]
    assert (got.steps, got.held_steps, got.trades) == (501, held, trades) and trades > 1
    assert math.isclose(got.strategy_value, value) and math.isclose(got.low_to_peak, low)


@pytest.mark.parametrize("block", [3, 512])
def test_correlations_equal_a_loop_over_pairs(spark, block):
    rng = random.Random(7)
    days = 90
    market = [rng.gauss(0, 1) for _ in range(days)]
    series = {}
    for k in range(9):
        price, own = 50.0, []
        for m in market:
            price *= 1 + 0.01 * (m * (k - 4) / 4 + rng.gauss(0, 0.5))
            own.append(price if rng.random() > 0.05 else None)
        series[f"S{k}"] = own
    series["TWIN"] = [c and 2 * c for c in series["S8"]]  # ties with S8 for every peer
    series["FLAT"] = [7.0] * days
    series["NEW"] = [None] * 65 + [float(i) for i in range(25)][1:] + [3.0]
    returns = {}
    for s, cs in series.items():
        known = [(i, c) for i, c in enumerate(cs) if c is not None]
        returns[s] = {(a, b): y / x - 1 for (a, x), (b, y) in zip(known, known[1:])}
    want = set()
    for a in series:
        found = []
        for b in series:
            shared = returns[a].keys() & returns[b].keys()
            x, y = [returns[a][k] for k in shared], [returns[b][k] for k in shared]
            if a == b or len(shared) < 30 or len(set(x)) == 1 or len(set(y)) == 1:
                continue
            mx, my = sum(x) / len(x), sum(y) / len(y)
            cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
            r = cov / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y))
            found.append((-round(r, 9), b, len(shared)))
        want |= {(a, i, b, round(-r, 6), n) for i, (r, b, n) in enumerate(sorted(found)[:4], 1)}
    got = S.correlated_symbols(closes(spark, series), peers=4, block_symbols=block).collect()
    assert {(r.symbol, r.peer_rank, r.peer, round(r.correlation, 6), r.shared_returns) for r in got} == want
    assert len(got) == len(want) == 40


def test_correlations_of_no_bars(spark):
    assert S.correlated_symbols(closes(spark, {"A": [1.0, 2.0]}).where("false")).count() == 0


def test_alert_stream_with_restarts_equals_a_loop(spark, data_dir):
    folder, staged = feed(spark, f"{data_dir}/odd", "quote_messages", "offset")
    store = TableStore.fresh(spark, "t-alerts")
    stream = stream_table(spark, folder, "quote_messages", max_files=1)
    seen = 0
    for i in (2, 0, 3, 1):  # messages may come in any order
        publish(staged[i], folder, "quote_messages", i)
        SA.run_alert_stream(stream, store, store.path("_checkpoint"))
        now = store.read(SA.ALERTS).count()
        assert now > seen  # alerts are given out with each batch
        seen = now
    messages = read_table(spark, f"{data_dir}/odd", "quote_messages")
    want = {}
    for r in M.decode_messages(messages).collect():
        bad = lambda x: x is None or math.isnan(x)
        if r.t is None or any(map(bad, (r.c, r.pc, r.o, r.h, r.l))) or min(r.c, r.pc, r.o) <= 0 or r.h < r.l:
            continue
        move = round(r.c / r.pc - 1, 6)
        if abs(move) < 0.05:
            continue
        at = dt.datetime.fromtimestamp(r.t, dt.timezone.utc)
        key = r.symbol, at.astimezone(ZoneInfo("America/New_York")).date(), "up" if move > 0 else "down"
        first, price = want.get(key, (at, r.c))
        want[key] = min(first, at), (max if move > 0 else min)(price, r.c)
    got = SA.current_alerts(store)
    assert got.columns == ["symbol", "trade_date", "direction", "first_time", "extreme_price"]
    utc = got.selectExpr("symbol", "trade_date", "direction", "unix_seconds(first_time) s", "extreme_price").collect()
    assert {tuple(r) for r in utc} == {(*k, int(a.timestamp()), p) for k, (a, p) in want.items()}
    assert bag(store.read(SA.QUARANTINE)) == bag(M.undecodable_messages(messages))
