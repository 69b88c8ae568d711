"""Property checks of silver and its rejected rows on generated quotes.

Quotes are made up for the test: few symbols and market times so keys repeat,
with exact duplicates, NULLs, NaN, zero and negative prices.
"""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow.operators import quotes as Q
from quoteflow.schemas import RAW_QUOTES
from tests.compare import norm

price = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 0.5, 1.0, 2.0, 3.0]))
row = st.tuples(price, price, price, price, price, price, price,
                st.one_of(st.none(), st.sampled_from([0, 100, 200])),
                st.one_of(st.none(), st.sampled_from(["A", "B", "a "])),
                st.one_of(st.none(), st.sampled_from([1, 2, 3])))
rows = st.lists(row, max_size=40).flatmap(lambda xs: st.just(xs + xs[: len(xs) // 3]))


def _key(v):
    """Sort key for 'descending, NULL last, NaN highest' as an ascending tuple."""
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, float(v))


def _ok(x):
    return x is not None and not math.isnan(x) and x > 0


def brute_silver(data):
    groups = {}
    for r in data:
        if r[8] is None or r[7] is None:
            continue
        groups.setdefault((r[8], r[7]), []).append(r)
    kept = []
    for rs in groups.values():
        best = max(rs, key=lambda r: (_key(r[9]),) + tuple(_key(v) for v in r[:7]))
        c, d, dp, h, l_, o, pc = best[:7]
        valid = _ok(c) and _ok(pc) and _ok(o) and h is not None and l_ is not None \
            and not math.isnan(h) and not math.isnan(l_) and h >= l_
        if valid:
            kept.append(best)
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_silver_matches_brute_force_and_accounts_for_every_row(spark, data):
    df = spark.createDataFrame(data, RAW_QUOTES)
    silver = Q.clean_quotes(df).select(
        "current_price", "change_amount", "change_percent", "day_high", "day_low", "day_open",
        "prev_close", "market_timestamp_raw", "symbol").collect()
    want = [r[:9] for r in brute_silver(data)]
    assert Counter(tuple(norm(v) for v in r) for r in silver) == Counter(tuple(norm(v) for v in r) for r in want)
    rejected = Q.rejected_quotes(df)
    assert rejected.count() + len(silver) == len(data)
    reasons = Counter(r.reason for r in rejected.collect())
    assert reasons["null_key"] == sum(1 for r in data if r[7] is None or r[8] is None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_silver_independent_of_partitioning(spark, data):
    df = spark.createDataFrame(data, RAW_QUOTES)
    a = Counter(tuple(norm(v) for v in r) for r in Q.clean_quotes(df).collect())
    b = Counter(tuple(norm(v) for v in r) for r in Q.clean_quotes(df.repartition(3).sortWithinPartitions("c")).collect())
    assert a == b
