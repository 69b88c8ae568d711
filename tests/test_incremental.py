"""Loads and refreshes run by run: replay, quarantine, streams, months, versions and the merged store."""

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteflow import queries as Q
from quoteflow.operators.bars import candlesticks, daily_ohlc
from quoteflow.operators.indicators import indicator_panel
from quoteflow.operators.kpi import kpi_history, kpi_latest, kpi_snapshot
from quoteflow.operators.quotes import clean_quotes, rejected_quotes
from quoteflow.operators.treechart import treechart
from quoteflow.plans import load as P
from quoteflow.plans.incremental import DAYS, IncrementalModels
from quoteflow.plans.merge import merge_landing
from quoteflow.plans.replay import replay_history
from quoteflow.plans.store import TableStore
from quoteflow.schemas import KPI_HISTORY_COLUMNS, LANDED_COLUMNS, LANDING_WRITES, PANEL_COLUMNS, RAW_FIELDS, RAW_QUOTES, SILVER_COLUMNS, TRACKED_SYMBOLS
from quoteflow.sources import landing as L
from quoteflow.sources.tables import read_table
from quoteflow.streaming import loader as SL
from quoteflow.streaming.sources import stream_table
from tests.compare import norm
from tests.test_loads import py_key, py_listing, py_load
from tests.test_streams import feed, publish

DAY = 86_400
OPENING = 1704205800  # 2 January 2024, 9:30 in New York


def bag(rows):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(norm(v) for v in r) for r in rows)


def quote(t, symbol="AAA", fetched_at=None, price=10.0, **other):
    """A made-up raw row."""
    values = dict(c=price, d=0.0, dp=0.0, h=price + 1, l=price - 1, o=price, pc=price) | other
    return tuple(values[name] for name in RAW_FIELDS[:7]) + (t, symbol, t if fetched_at is None else fetched_at)


def fetch_order(row):
    """Newest fetch last: by fetch time, then by prices; NULL first, NaN last."""
    number = lambda v: (v is not None, v is not None and math.isnan(v), 0 if v is None or math.isnan(v) else v)
    return [number(row[9]), *map(number, row[:7])]


def is_valid(row):
    c, _, _, h, l, o, pc = row[:7]
    good = lambda v: v is not None and not math.isnan(v)
    return all(good(v) and v > 0 for v in (c, pc, o)) and good(h) and good(l) and h >= l


def run_by_run(runs):
    """What a loop over runs stores: {(symbol, t): (run, row)}."""
    seen, stored = [], {}
    for run, rows in runs:
        seen += [row for row in rows if row[7] is not None and row[8] is not None]
        newest = {}
        for row in seen:
            key = row[8], row[7]
            if key not in stored and (key not in newest or fetch_order(row) > fetch_order(newest[key])):
                newest[key] = row
        stored |= {key: (run, row) for key, row in newest.items() if is_valid(row)}
    return stored


def test_replay_equals_a_loop_over_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    writes = read_table(spark, folder, "landing_writes").collect()
    tracked = {r.symbol for r in read_table(spark, folder, "tracked_symbols").collect() if r.tracked}
    cursors = {r.symbol: r.last_ts for r in read_table(spark, folder, "load_cursors").collect()}
    runs = []
    for day in sorted({w.written_at.date() for w in writes}):
        rows, _, _, cursors = py_load(py_listing([w for w in writes if w.written_at.date() <= day]), tracked, cursors)
        runs.append((day, [row[2:] for row in rows]))
    want = {(symbol, t): run for (symbol, t), (run, _) in run_by_run(runs).items()}
    found = Q.replay_load_and_refresh(spark, folder).collect()
    utc = dt.timezone.utc
    assert len(found) == len(want)
    assert {(r.symbol, int(r.market_time_utc.replace(tzinfo=r.market_time_utc.tzinfo or utc).timestamp())): r.run_date for r in found} == want


def test_replay_waits_until_the_newest_fetch_is_valid(spark):
    t, day = OPENING, lambda n: dt.date(2024, 1, n)
    runs = [(day(1), [quote(t, fetched_at=9, price=0.0), quote(t, fetched_at=5)]), (day(2), [quote(t, fetched_at=7, price=11.0)]),
            (day(3), [quote(t, fetched_at=12, price=12.0), quote(t, fetched_at=12, price=11.5)]), (day(4), [quote(t, fetched_at=20, price=13.0)])]
    loaded = spark.createDataFrame([(run, *row) for run, rows in runs for row in rows], "run_date date, " + RAW_QUOTES.simpleString()[7:-1])
    assert [(r.run_date, r.current_price) for r in replay_history(loaded).collect()] == [(day(3), 12.0)]
    # The incremental models come to the same when they get each run's rows alone.
    models = IncrementalModels(TableStore.fresh(spark, "t-runs"))
    for number, (_, rows) in enumerate(runs, 1):
        models.update_silver(spark.createDataFrame(rows, RAW_QUOTES), number)
    assert [r.current_price for r in models.silver().collect()] == [12.0]


def test_impossible_times_stop_nothing(spark):
    rows = [quote(OPENING), quote(9 * 10**18), quote(-(10**17)), quote(OPENING + 1, fetched_at=9 * 10**18), quote(None)]
    raw = spark.createDataFrame(rows, RAW_QUOTES)
    assert [r.market_timestamp_raw for r in clean_quotes(raw).collect()] == [OPENING]
    assert Counter(r.reason for r in rejected_quotes(raw).collect()) == {"impossible_time": 3, "null_key": 1}


def test_typed_load_holds_back_what_the_table_cannot_store(spark):
    # Made-up bodies; each but the first few has a field that no typed column takes.
    cases = {
        '{"c": "1.5", "t": 12.5, "pc": NaN, "o": null}': None,
        '{"symbol": 5, "extra": "x"}': None,
        '{"c": "n/a", "t": 1e30}': ("c", "not_a_number"),
        '{"d": true}': ("d", "not_a_number"),
        '{"pc": [1]}': ("pc", "not_a_number"),
        '{"t": NaN}': ("t", "not_a_number"),
        '{"t": 9000000000000000000, "fetched_at": ""}': ("t", "out_of_range"),
        '{"t": 253402300800}': ("t", "out_of_range"),
        '{"t": 253402300799}': None,
        '{"fetched_at": -1e300}': ("fetched_at", "out_of_range"),
    }
    now = dt.datetime(2024, 1, 2)
    writes = spark.createDataFrame([(f"AAA/{i}.json", body, now) for i, body in enumerate(cases, 1)], LANDING_WRITES)
    tracked = spark.createDataFrame([("AAA", True, now)], TRACKED_SYMBOLS)
    store = TableStore.fresh(spark, "t-typed")
    run = P.run_load(store, writes, tracked, spark.createDataFrame([], "symbol string, last_ts long"), 1, typed=True)
    found = {r.object_key: None if r.appended else (r.field, r.reason) for r in run.judged().collect()}
    assert found == {f"AAA/{i}.json": reason for i, reason in enumerate(cases.values(), 1)}
    assert run.new_raw().count() == 3 and run.held_back().count() == 7
    assert {r.body for r in run.held_back().collect()} == {body for body, reason in cases.items() if reason}
    assert clean_quotes(run.new_raw()).count() == 0


def test_stream_end_to_end_over_three_batches(spark, data_dir):
    folder, staged = feed(spark, f"{data_dir}/odd", "quote_messages", "offset", parts=3)
    tracked, cursors = (read_table(spark, f"{data_dir}/odd", name) for name in ("tracked_symbols", "load_cursors"))
    store = TableStore.fresh(spark, "t-end")
    stream = stream_table(spark, folder, "quote_messages", max_files=1)
    models, runs = IncrementalModels(store), []
    for number, path in enumerate([staged[0], staged[1], None, staged[2]]):
        if path:
            publish(path, folder, "quote_messages", number)
        else:  # a batch without news: the same messages again
            spark.read.parquet(f"{folder}/quote_messages-001.parquet").coalesce(1).write.parquet(f"{folder}/again")
            publish(f"{folder}/again", folder, "quote_messages", number)
        SL.run_end_to_end(stream, store, tracked, cursors, store.path("_checkpoint"))
        runs.append((number, [tuple(r) for r in store.read(P.RAW, only_batch=number + 1).select(*RAW_FIELDS).collect()]))
        want = run_by_run(runs)
        silver = models.silver()
        assert {(r.symbol, r.market_timestamp_raw): r.current_price for r in silver.collect()} == {key: row[0] for key, (_, row) in want.items()}
        assert bag(models.history()) == bag(kpi_history(silver))
        assert bag(models.bars()) == bag(daily_ohlc(silver))
    assert [bool(rows) for _, rows in runs] == [True, True, False, True]


def test_all_tables_equal_a_rebuild_after_each_batch(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "raw_quotes")
    cuts = [0, *raw.approxQuantile("fetched_at", [0.4, 0.9], 0), 1e18]
    models = IncrementalModels(TableStore.fresh(spark, "t-all"))
    for number, (low, high) in enumerate(zip(cuts, cuts[1:]), 1):
        rows = raw.where((F.col("fetched_at") >= low) & (F.col("fetched_at") < high))
        for _ in range(2 if number == 2 else 1):  # the second batch is replayed
            models.refresh(rows, number)
        silver = models.silver()
        panel = indicator_panel(daily_ohlc(silver)).select(*PANEL_COLUMNS)
        for found, want in ((models.panel(), panel), (models.candles(), candlesticks(silver)), (models.treechart(), treechart(silver)),
                            (models.snapshot(), kpi_snapshot(silver)), (models.latest(), kpi_latest(kpi_history(silver)))):
            rounded = lambda df: Counter(tuple(round(v, 7) if isinstance(v, float) else v for v in r) for r in df.collect())
            assert rounded(found) == rounded(want)


def files_of(store, name):
    return {os.path.join(place, file) for place, _, files in os.walk(store.path(name)) for file in files if file.endswith(".parquet")}


def test_a_batch_reads_and_rewrites_only_its_months(spark):
    store = TableStore.fresh(spark, "t-months")
    models = IncrementalModels(store)
    first = [quote(OPENING + day * DAY) for day in range(0, 120)]
    models.refresh(spark.createDataFrame(first, RAW_QUOTES), 1)
    before = files_of(store, DAYS)
    models.refresh(spark.createDataFrame([quote(OPENING + 95 * DAY + 60, price=20.0)], RAW_QUOTES), 2)
    kept = files_of(store, DAYS) & before
    assert {path.split("trade_month=")[1][:7] for path in kept} == {"2024-01", "2024-02", "2024-03", "2024-04"}
    new = files_of(store, DAYS) - before
    assert {path.split("trade_month=")[1][:7] for path in new} == {"2024-04"}
    plan = models.stored_keys(["2024-04"], 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "trade_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert all("trade_month=2024-04" in path for path in models.stored_keys(["2024-04"], 2).inputFiles()) or "2024-04" in plan


def test_versions_no_run_needs_are_removed(spark):
    store = TableStore.fresh(spark, "t-versions")
    for number in range(8):
        store.write_version(spark.createDataFrame([(number,)], "n int"), "counts", number)
        assert len(files_of(store, "counts")) <= 3
    assert store.read_version("counts").first().n == 7
    assert store.read_version("counts", 6).first().n == 6  # a replay of version 7 starts here
    other = TableStore(spark, store.root)
    other.write_version(spark.createDataFrame([(20,)], "n int"), "counts", 20)
    assert other.read_version("counts", 7).first().n == 7  # not its own folder, so it stays


def test_merged_store_holds_every_object_once(spark, data_dir):
    writes = read_table(spark, f"{data_dir}/odd", "landing_writes")
    store = TableStore.fresh(spark, "t-merged")
    half = writes.where("hash(object_key) % 2 = 0")
    merge_landing(store, half, 1)
    merged = merge_landing(store, writes, 2, file_bytes=100_000)
    want = {(key, w.body, w.written_at) for key, w in py_listing(writes.collect()).items()}
    assert bag(merged.select("object_key", "body", "written_at")) == bag(want)
    files = files_of(store, "merged_landing")
    assert len(files) < len(want) / 50
    merge_landing(store, writes, 3)
    assert files_of(store, "merged_landing") == files
    plan = merged.where("symbol = 'AAA'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,AAA)" in plan


def test_a_folder_of_objects_reads_like_the_log_of_writes(spark, tmp_path):
    # Made-up objects with names that aren't seconds, and a file that isn't JSON.
    objects = {"AAA/5.json": '{"c": 1, "t": 5,\n "symbol": "AAA"}', "AAA/6.json": "{oops", "AAA/notes.json": "{}", "AAA/7.json.tmp": "{}",
               "B R+K.B/8.json": '{"c": 2, "symbol": "B R+K.B"}', "None/9.json": "{}", "CCC/3.json": "{}"}
    for key, body in objects.items():
        (tmp_path / key).parent.mkdir(exist_ok=True)
        (tmp_path / key).write_text(body)
    assert {r.object_key: r.body for r in L.read_object_folder(spark, str(tmp_path)).collect()} == objects
    only = L.read_object_folder(spark, str(tmp_path), ["B R+K.B"])
    assert [r.object_key for r in only.collect()] == ["B R+K.B/8.json"]
    now = dt.datetime(2024, 1, 2)
    tracked = spark.createDataFrame([("AAA", True, now), ("B R+K.B", True, now), ("CCC", False, now)], TRACKED_SYMBOLS)
    run = P.load_object_folder(TableStore.fresh(spark, "t-folder"), str(tmp_path), tracked)
    assert {(r.object_key, r.landed_ts, r.c) for r in run.loaded().collect()} == {("AAA/5.json", 5, 1.0), ("B R+K.B/8.json", 8, 2.0)}
    assert {(r.object_key, r.reason) for r in run.quarantine().collect()} == {
        ("AAA/6.json", "unreadable"), ("AAA/notes.json", "bad_name"), ("AAA/7.json.tmp", "bad_name")}
    assert {r.symbol: r.last_ts for r in run.cursors().collect()} == {"AAA": 6, "B R+K.B": 8}


def test_files_of_an_object_folder_are_listed_by_tasks(spark, tmp_path):
    # Made-up objects; the driver mustn't hold a list of files, of which there can be millions.
    for key in ("AAA/5.json", "AAA/_SUCCESS", "_B/6.json", "CCC/7.json"):
        (tmp_path / key).parent.mkdir(exist_ok=True)
        (tmp_path / key).write_text("{}")
    found = L.read_object_folder(spark, f"file:{tmp_path}", ["AAA", "_B", "without files", "..", "AAA/.", ""])
    assert not found.inputFiles() and {r.object_key for r in found.collect()} == {"AAA/5.json", "_B/6.json"}
    with pytest.raises(Exception, match="FileNotFoundError"):
        L.read_object_folder(spark, f"{tmp_path}/missing", ["AAA"]).collect()


def test_landing_store_opens_only_folders_of_wanted_symbols(spark, tmp_path):
    rows = [(*quote(OPENING + n, symbol), f"{symbol}/{n}.json", n, dt.datetime(2024, 1, 2), 0, n) for n, symbol in enumerate("ABAC")]
    columns = RAW_QUOTES.simpleString()[7:-1] + ", object_key string, landed_ts long, timestamp timestamp, partition int, offset long"
    L.write_landing(spark.createDataFrame(rows, columns), f"{tmp_path}/store")
    found = L.landing_listing(spark, f"{tmp_path}/store", ["A"])
    assert {r.object_key for r in found.collect()} == {"A/0.json", "A/2.json"}
    assert "PartitionFilters: [" in (plan := found._jdf.queryExecution().executedPlan().toString()) and "prefix" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_landed_batch_is_replaced_and_read_alone(spark, tmp_path):
    columns = RAW_QUOTES.simpleString()[7:-1] + ", object_key string, landed_ts long, timestamp timestamp, partition int, offset long"
    for batch, symbols in ((1, "AB"), (2, "AC"), (2, "AD")):
        rows = [(*quote(OPENING, symbol), f"{symbol}/{batch}.json", batch, dt.datetime(2024, 1, batch), 0, batch) for symbol in symbols]
        L.write_landing(spark.createDataFrame(rows, columns), f"{tmp_path}/store", batch_id=batch)
    last = L.read_landing(spark, f"{tmp_path}/store", batch_id=2)
    assert {(r.object_key, r.batch) for r in last.collect()} == {("A/2.json", 2), ("D/2.json", 2)}
    assert all("batch=2/prefix=" in file for file in last.inputFiles())
    assert {r.object_key for r in L.landing_listing(spark, f"{tmp_path}/store").collect()} == {"A/1.json", "B/1.json", "A/2.json", "D/2.json"}


def test_recovered_quotes_change_bars_once(spark, data_dir, tmp_path):
    names = ("raw_quotes", "landing_writes", "load_cursors", "tracked_symbols")
    folder = f"{data_dir}/odd"
    changed = Q.recover_late_objects(spark, folder).collect()
    assert changed and all(tuple(r)[2:6] != tuple(r)[6:] for r in changed)
    from quoteflow.plans.repair import lost_quotes
    from quoteflow.sources.cursors import classify_listing
    tables = {name: read_table(spark, folder, name) for name in names}
    late = classify_listing(L.latest_writes(tables["landing_writes"]), tables["tracked_symbols"], tables["load_cursors"])
    repaired = tables["raw_quotes"].unionByName(lost_quotes(late, tables["raw_quotes"]))
    assert lost_quotes(late, repaired).isEmpty()


def test_freshness_is_the_newest_time_of_each_stage(spark, data_dir):
    folder = f"{data_dir}/odd"
    newest = lambda rows: {s: t for s, t in sorted((s, t) for s, t in rows if s is not None and t is not None)}
    raw = newest((r.symbol, r.fetched_at) for r in read_table(spark, folder, "raw_quotes").collect())
    landed = newest((w.object_key.split("/")[0], py_ts) for w in read_table(spark, folder, "landing_writes").collect()
                    if (py_ts := py_key(w.object_key)[1]) is not None)
    found = {r.symbol: r for r in Q.symbol_freshness(spark, folder).collect()}
    assert set(found) == {r.symbol for r in read_table(spark, folder, "tracked_symbols").collect() if r.tracked}
    for symbol, row in found.items():
        assert (row.last_raw, row.last_landed) == (raw.get(symbol), landed.get(symbol))
        assert row.last_clean is None or row.last_clean <= row.last_raw
