"""Research on daily bars: revisions, share splits, a moving-average backtest and correlated symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import local_date
from .bars import bars_with_restated_close, daily_ohlc
from .indicators import bar_window, with_sma
from .quotes import clean_quotes

PRICES = ["open", "high", "low", "close"]
SPLIT_RATIO = 1.4
SPLIT_MAX_DAYS = 4
PEERS = 10
MIN_SHARED = 30
BLOCK_SYMBOLS = 512
CHUNK_DAYS = 2048


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Each bar as known at the end of its own day, beside the bar that all fetches give today.

    Only quotes fetched by the end of their New York market date were known on it.  A bar can exist on
    one side only: ticks may all come late, or a later fetch may turn out invalid.
    """
    in_time = local_date(F.col("fetched_at")) <= local_date(F.col("t"))
    side = lambda rows, name: daily_ohlc(clean_quotes(rows)).select(
        "symbol", "trade_date", *[F.col(p).alias(f"{name}_{p}") for p in PRICES])
    both = side(raw.where(in_time), "known").join(side(raw, "final"), ["symbol", "trade_date"], "full")
    same = F.lit(True)
    for p in PRICES:
        same = same & F.col(f"known_{p}").eqNullSafe(F.col(f"final_{p}"))
    return both.withColumn("revised", ~same)


def _nearest_half(x: Column) -> Column:
    return F.round(x * 2) / 2


def split_adjusted_bars(silver: DataFrame) -> DataFrame:
    """Bars in terms of today's shares, with the split that took effect on each bar.

    After a split the vendor restates the previous close, so its ratio to the close on record is the
    ratio of the split.  Smaller differences and gaps of more than ``SPLIT_MAX_DAYS`` days count as none.
    """
    w = bar_window()
    before, restated = F.lag("close").over(w), F.col("restated_close")
    recent = F.date_diff("trade_date", F.lag("trade_date").over(w)) <= SPLIT_MAX_DAYS
    factor = (
        F.when(recent & (before / restated >= SPLIT_RATIO), _nearest_half(before / restated))
        .when(recent & (restated / before >= SPLIT_RATIO), 1 / _nearest_half(restated / before))
        .otherwise(F.lit(1.0))
    )
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    bars = bars_with_restated_close(silver).withColumn("split_factor", factor)
    bars = bars.withColumn("_later", F.coalesce(F.product("split_factor").over(later), F.lit(1.0)))
    return bars.select("symbol", "trade_date", *[(F.col(p) / F.col("_later")).alias(p) for p in PRICES], "split_factor")


def sma_crossover_backtest(bars: DataFrame, fast: int = 50, slow: int = 200, margin: float = 1e-7) -> DataFrame:
    """Per symbol, the outcome of holding only while the fast moving average is above the slow one.

    A step leads from one bar to the next; steps count from the first bar with a full slow average.  ``margin``
    keeps rounding noise between equal averages from counting as a signal.  ``low_to_peak`` is the
    strategy's deepest fall: its value over its highest value so far.
    """
    w = bar_window()
    steps = with_sma(bars, (fast, slow)).select(
        "symbol", "trade_date", F.row_number().over(w).alias("n"), (F.lead("close").over(w) / F.col("close")).alias("growth"),
        (F.col(f"sma_{fast}d") - F.col(f"sma_{slow}d") > margin).alias("held"),
    ).where((F.col("n") >= slow) & F.col("growth").isNotNull())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.when(F.col("held"), F.col("growth")).otherwise(F.lit(1.0))
    steps = steps.withColumn("value", F.product(gain).over(so_far)).select(
        "*", (F.col("held") & ~F.lag("held", 1, False).over(w)).alias("bought"),
        F.greatest(F.lit(1.0), F.max("value").over(so_far)).alias("peak"))
    return steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if("held").alias("held_steps"),
        F.count_if("bought").alias("trades"),
        F.max_by("value", "n").alias("strategy_value"),
        F.product("growth").alias("hold_value"),
        F.min(F.col("value") / F.col("peak")).alias("low_to_peak"),
    )


def _dense(rows: pd.DataFrame, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns of each symbol at ``steps`` (0 where it has none), and where it has one."""
    values = np.zeros((len(rows), len(steps)))
    known = np.zeros((len(rows), len(steps)))
    for i, (own, returns) in enumerate(zip(rows["steps"], rows["returns"])):
        at = np.searchsorted(steps, own)
        hit = (at < len(steps)) & (steps[np.minimum(at, len(steps) - 1)] == own)
        values[i, at[hit]] = returns[hit]
        known[i, at[hit]] = 1
    return values, known


def _exact(a: pd.Series, b: pd.Series) -> float:
    """Correlation of two symbols from their shared returns; NaN if one never changes."""
    _, i, j = np.intersect1d(a["steps"], b["steps"], assume_unique=True, return_indices=True)
    x, y = a["returns"][i], b["returns"][j]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _block_correlations(left: pd.DataFrame, right: pd.DataFrame, min_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation (NaN where there is none) and number of shared returns of all pairs of two blocks.

    Sums over shared returns are matrix products, taken over ``CHUNK_DAYS`` steps at a time.  They can't tell
    a tiny variance from none, so pairs with one are computed from their returns.
    """
    if left.empty or right.empty:
        return np.zeros((len(left), len(right))), np.zeros((len(left), len(right)))
    steps = np.intersect1d(np.concatenate(left["steps"].to_list()), np.concatenate(right["steps"].to_list()))
    n, sx, sy, sxx, syy, sxy = np.zeros((6, len(left), len(right)))
    for start in range(0, len(steps), CHUNK_DAYS):
        part = steps[start : start + CHUNK_DAYS]
        (x, in_x), (y, in_y) = _dense(left, part), _dense(right, part)
        n += in_x @ in_y.T
        sx += x @ in_y.T
        sy += in_x @ y.T
        sxx += (x * x) @ in_y.T
        syy += in_x @ (y * y).T
        sxy += x @ y.T
    enough = n >= min_shared
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    with np.errstate(all="ignore"):
        found = np.where(enough, (n * sxy - sx * sy) / np.sqrt(vx * vy), np.nan)
    unsure = enough & ~((vx > 1e-6 * n * sxx) & (vy > 1e-6 * n * syy))
    for i, j in np.argwhere(unsure):
        found[i, j] = _exact(left.iloc[i], right.iloc[j])
    return np.clip(found, -1, 1), n


def _best(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, n: np.ndarray, most: int) -> pd.DataFrame:
    """The best ``most`` peers of each symbol in a block; ``peers`` are in code point order."""
    rounded = np.round(found, 9)
    order = np.argsort(-rounded, axis=1, kind="stable")[:, :most]  # NaN comes last
    row = np.repeat(np.arange(len(symbols)), order.shape[1])
    col = order.ravel()
    table = pd.DataFrame({"symbol": symbols[row], "peer": peers[col], "correlation": found[row, col],
                          "rounded": rounded[row, col], "shared_returns": n[row, col].astype("int64")})
    return table[table["correlation"].notna()]


def correlated_symbols(bars: DataFrame, peers: int = PEERS, min_shared: int = MIN_SHARED,
                       block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol, the ``peers`` others whose daily returns correlate most with its own.

    Two symbols share a return when both have one between the same two dates.  Every pair of symbols has to be
    looked at, so symbols are put into blocks and each task correlates two blocks by matrix products: a
    task holds the histories of about ``2 * block_symbols`` symbols, and only the best peers leave it.
    """
    w = bar_window()
    day = lambda c: F.unix_date(c).cast("bigint")
    returns = bars.select(
        "symbol", (day(F.col("trade_date")) * 2**24 + day(F.col("trade_date")) - day(F.lag("trade_date").over(w))).alias("step"),
        (F.col("close") / F.lag("close").over(w) - 1).alias("r"),
    ).where("r is not null")
    # One row per symbol; a history has at most one return per calendar day.
    histories = returns.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("step", "r"))).alias("h")).where(
        F.size("h") >= min_shared).select("symbol", F.col("h.step").alias("steps"), F.col("h.r").alias("returns"))
    blocks = -(-bars.select("symbol").distinct().count() // block_symbols) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = histories.withColumn("block", own).withColumn("other", other).select(
        "*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)
        first, second = rows["first"].iat[0], rows["second"].iat[0]
        left = rows[rows["block"] == first]
        right = left if first == second else rows[rows["block"] == second]
        found, n = _block_correlations(left, right, min_shared)
        a, b = left["symbol"].to_numpy(), right["symbol"].to_numpy()
        if first == second:
            found = np.triu(found, 1) + np.tril(found.T, -1)  # the same number both ways
            np.fill_diagonal(found, np.nan)
            return _best(a, a, found, n, peers)
        return pd.concat([_best(a, b, found, n, peers), _best(b, a, found.T, n.T, peers)])

    best = paired.groupBy("first", "second").applyInPandas(
        correlate, "symbol string, peer string, correlation double, rounded double, shared_returns long")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("rounded"), "peer"))
    return best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select(
        "symbol", "peer_rank", "peer", "correlation", "shared_returns")
