"""The load job and its replay against a brute-force Python load."""

import datetime as dt
import re
from collections import Counter

import pytest

from quoteflow import queries as Q
from quoteflow.operators.bars import daily_ohlc
from quoteflow.operators.quotes import clean_quotes
from quoteflow.plans import load as P
from quoteflow.plans.store import TableStore
from quoteflow.schemas import LANDED_COLUMNS, LANDING_WRITES, LOAD_CURSORS, RAW_FIELDS, TRACKED_SYMBOLS
from quoteflow.sources import cursors as C
from quoteflow.sources.landing import latest_writes
from quoteflow.sources.tables import read_table
from tests.compare import norm
from tests.pyref import load_object, quote_from

_DIGITS = re.compile(r"^[+-]?[0-9]+$")


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def py_listing(writes):
    best = {}
    for w in writes:
        cur = best.get(w.object_key)
        if cur is None or (w.written_at, w.body) > (cur.written_at, cur.body):
            best[w.object_key] = w
    return best


def py_key(key):
    symbol = key.split("/", 1)[0]
    stem = key.rsplit("/", 1)[-1].replace(".json", "")
    return symbol, (int(stem) if _DIGITS.match(stem) else None)


def py_load(listing, tracked, cursors):
    """Brute-force single load: (rows, late, corrupt, new cursors)."""
    rows, late, corrupt, newest = [], [], [], {}
    for key, w in listing.items():
        symbol, ts = py_key(key)
        if symbol == "None":
            corrupt.append((key, "no_symbol", w.body))
            continue
        if symbol not in tracked:
            continue
        if ts is None:
            corrupt.append((key, "bad_name", w.body))
            continue
        cur = cursors.get(symbol, 0)
        if ts <= cur:
            late.append((key, symbol, ts, cur))
            continue
        newest[symbol] = max(newest.get(symbol, ts), ts)
        obj = load_object(w.body)
        if obj is None:
            corrupt.append((key, "unreadable", w.body))
        else:
            rows.append((key, ts) + quote_from(obj, from_body=True))
    advanced = dict(cursors)
    advanced.update({s: max(v, cursors.get(s, v)) for s, v in newest.items()})
    return rows, late, corrupt, advanced


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def inputs(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    writes = read_table(spark, folder, "landing_writes")
    tracked = read_table(spark, folder, "tracked_symbols")
    cursors = read_table(spark, folder, "load_cursors")
    return writes, tracked, cursors


def test_single_load_matches_brute_force(spark, inputs):
    writes, tracked, cursors = inputs
    w = writes.collect()
    tracked_set = {r.symbol for r in tracked.collect() if r.tracked}
    cur = {r.symbol: r.last_ts for r in cursors.collect()}
    rows, late, corrupt, advanced = py_load(py_listing(w), tracked_set, cur)

    store = TableStore.fresh(spark, "test-load")
    listing = latest_writes(writes)
    run = P.run_load(store, listing, tracked, cursors, run_id=1)
    assert bag(run.loaded().select(*LANDED_COLUMNS).collect()) == bag(rows)
    assert bag(run.late().select("object_key", "symbol", "landed_ts", "cursor").collect()) == bag(late)
    assert bag(run.quarantine().select("object_key", "reason", "body").collect()) == bag(corrupt)
    assert bag(run.cursors().select("symbol", "last_ts").collect()) == bag(advanced.items())
    counts = {r.symbol: r for r in run.counts().collect()}
    for r in counts.values():
        assert r.new_objects == r.loaded_rows + r.unreadable_objects
    assert sum(r.loaded_rows for r in counts.values()) == len(rows)

    # A replay of the same run and a following run load nothing twice.
    P.run_load(store, listing, tracked, cursors, run_id=1)
    second = P.run_load(store, listing, tracked, cursors, run_id=2)
    assert second.loaded().count() == 0
    assert second.refresh().collect()[0].refresh is False
    assert store.read(P.RAW).count() == len(rows)


def test_daily_replay_matches_day_by_day_loop(spark, inputs):
    writes, tracked, cursors = inputs
    w = writes.collect()
    tracked_set = {r.symbol for r in tracked.collect() if r.tracked}
    cur = {r.symbol: r.last_ts for r in cursors.collect()}

    def day(ts):
        return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()

    days = sorted({day(x.written_at) for x in w})
    want = []
    for d in days:
        visible = [x for x in w if day(x.written_at) <= d]
        rows, _late, _corrupt, cur = py_load(py_listing(visible), tracked_set, cur)
        want += [(d,) + r for r in rows]
    loaded, _changes = P.replay_daily_loads(writes, tracked, cursors)
    got = loaded.select("run_date", *LANDED_COLUMNS).collect()
    assert bag(got) == bag(want)


def test_landing_case_from_hand(spark):
    # Invented landing objects; one cursor (AAA, 100) and allow-list AAA, BBB.
    t0 = dt.datetime(2024, 1, 2, 12, 0)
    good = '{"c": 10.0, "d": 1.0, "dp": 11.1, "h": 10.5, "l": 9.5, "o": 10.0, "pc": 9.0, "t": 99, "symbol": "AAA", "fetched_at": %d}'
    writes = spark.createDataFrame([
        ("AAA/99.json", good % 99, t0),
        ("AAA/100.json", good % 100, t0),
        ("AAA/101.json", good % 101, t0),
        ("AAA/101.json", (good % 101).replace("10.0, \"d\"", "12.0, \"d\""), t0 + dt.timedelta(seconds=1)),
        ("AAA/102.json", "{oops", t0),
        ("AAA/notes.json", good % 5, t0),
        ("BBB/5.json", '{"c": 1.0, "t": 5, "symbol": "BBB"}', t0),
        ("None/7.json", '{"c": 1.0, "t": 7}', t0),
    ], LANDING_WRITES)
    tracked = spark.createDataFrame([("AAA", True, t0), ("BBB", True, t0)], TRACKED_SYMBOLS)
    cursors = spark.createDataFrame([("AAA", 100)], LOAD_CURSORS)
    classified = C.classify_listing(latest_writes(writes), tracked, cursors)
    rows = {r.object_key: r for r in C.new_rows(classified).collect()}
    assert set(rows) == {"AAA/101.json", "BBB/5.json"}
    assert rows["AAA/101.json"].c == 12.0 and rows["BBB/5.json"].fetched_at is None
    assert sorted((r.object_key, r.reason) for r in C.corrupt_objects(classified).collect()) == [
        ("AAA/102.json", "unreadable"), ("AAA/notes.json", "bad_name"), ("None/7.json", "no_symbol")]
    assert sorted(r.object_key for r in C.late_objects(classified).collect()) == ["AAA/100.json", "AAA/99.json"]
    assert sorted((r.symbol, r.last_ts) for r in C.advance_cursors(cursors, classified).collect()) == [
        ("AAA", 102), ("BBB", 5)]


def test_backfill_gives_the_whole_history_of_new_symbols_only(spark, data_dir):
    folder = f"{data_dir}/odd"
    writes = read_table(spark, folder, "landing_writes").collect()
    known = {r.symbol for r in read_table(spark, folder, "load_cursors").collect()}
    new = {r.symbol for r in read_table(spark, folder, "tracked_symbols").collect() if r.tracked} - known
    rows = [r[2:] for r in py_load(py_listing(writes), new, {})[0]]
    want = daily_ohlc(clean_quotes(spark.createDataFrame(rows, read_table(spark, folder, "raw_quotes").select(*RAW_FIELDS).schema)))
    got = Q.backfill_new_symbols(spark, folder).collect()
    assert got and bag(got) == bag(want.collect())


def test_refresh_without_new_objects_rebuilds_nothing(spark, data_dir, tmp_path):
    tables = ("raw_quotes", "landing_writes", "load_cursors", "tracked_symbols")
    for name in tables:
        df = read_table(spark, f"{data_dir}/odd", name)
        (df.limit(0) if name == "landing_writes" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    assert Q.refresh_gold(spark, str(tmp_path)).collect() == []
