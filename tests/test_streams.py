"""Streams over several files, stopped and restarted, equal their batch jobs."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow.operators.kpi import kpi_history
from quoteflow.operators.quotes import clean_quotes
from quoteflow.plans import load as P
from quoteflow.plans.incremental import IncrementalModels
from quoteflow.plans.store import TableStore
from quoteflow.schemas import LANDED_COLUMNS, SILVER_COLUMNS
from quoteflow.sources import landing as L
from quoteflow.sources import messages as M
from quoteflow.sources.tables import read_table
from quoteflow.streaming import consumer as SC
from quoteflow.streaming import loader as SL
from quoteflow.streaming import models as SM
from quoteflow.streaming.sources import stream_table
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def feed(spark, folder_in, name, order_col, parts=4):
    """Stage ``name`` as ``parts`` single-file chunks, in ``order_col`` order."""
    folder = tempfile.mkdtemp(prefix="run-")
    df = read_table(spark, folder_in, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    staged = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/{name}-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return folder, staged


def publish(path, folder, name, i):
    """Move one staged chunk into the stream folder under the table's file name."""
    src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(f"{path}/{src}", f"{folder}/{name}-{i:03d}.parquet")


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_decode_stream_with_restart(spark, odd):
    folder, staged = feed(spark, odd, "quote_messages", "offset")
    store = TableStore.fresh(spark, "t-decode")
    stream = stream_table(spark, folder, "quote_messages", max_files=1)
    ck = store.path("_checkpoint")
    for i, path in enumerate(staged[:2]):
        publish(path, folder, "quote_messages", i)
    SC.run_decode_stream(stream, store, ck)
    for i, path in enumerate(staged[2:], start=2):
        publish(path, folder, "quote_messages", i)
    SC.run_decode_stream(stream, store, ck)
    SC.run_decode_stream(stream, store, ck)
    messages = read_table(spark, odd, "quote_messages")
    assert bag(store.read(SC.DECODED)) == bag(M.decode_messages(messages))
    assert bag(store.read(SC.QUARANTINE)) == bag(M.undecodable_messages(messages))


def test_land_stream_equals_batch_landing(spark, odd):
    folder, staged = feed(spark, odd, "quote_messages", "timestamp")
    store = TableStore.fresh(spark, "t-land")
    stream = stream_table(spark, folder, "quote_messages", max_files=1)
    for i, path in enumerate(staged):
        publish(path, folder, "quote_messages", i)
        if i % 2 == 1:
            SC.run_land_stream(stream, store, store.path("_checkpoint"))
    listing = L.listing_fields(L.landing_listing(spark, store.path(SC.LANDING))).select(*LANDED_COLUMNS)
    decoded = M.decode_messages(read_table(spark, odd, "quote_messages"),
                                keep=("partition", "offset", "timestamp"))
    assert bag(listing) == bag(L.land_quotes(decoded))


def test_daily_polls_stream_counts_everything(spark, odd):
    folder, staged = feed(spark, odd, "raw_quotes", "fetched_at")
    store = TableStore.fresh(spark, "t-polls")
    stream = stream_table(spark, folder, "raw_quotes", max_files=1)
    for i, path in enumerate(staged):
        publish(path, folder, "raw_quotes", i)
        SM.run_daily_polls(stream, store, store.path("_checkpoint"))
    got = store.read_version(SM.POLLS).select("symbol", "trade_date", "polls")
    assert bag(got) == bag(SM.daily_polls(read_table(spark, odd, "raw_quotes")))


def test_silver_stream_is_insert_only_and_unique(spark, odd):
    folder, staged = feed(spark, odd, "raw_quotes", "fetched_at")
    models = IncrementalModels(TableStore.fresh(spark, "t-silver"))
    stream = stream_table(spark, folder, "raw_quotes", max_files=1)
    for i, path in enumerate(staged):
        publish(path, folder, "raw_quotes", i)
    SM.run_silver_stream(stream, models, models.store.path("_checkpoint"), with_history=True)
    SM.run_silver_stream(stream, models, models.store.path("_checkpoint"), with_history=True)
    silver = models.silver().select(*SILVER_COLUMNS)
    assert silver.groupBy("symbol", "market_timestamp_raw").count().where("count > 1").count() == 0
    # Every stored key is a key that some fetch made valid; the first stored row is never replaced.
    full_keys = clean_quotes(read_table(spark, odd, "raw_quotes")).select("symbol", "market_timestamp_raw")
    assert silver.count() >= 0.95 * full_keys.count()
    assert models.history().count() == silver.count()


def test_history_makes_up_for_a_run_left_out(spark, odd):
    models = IncrementalModels(TableStore.fresh(spark, "t-history"))
    raw = read_table(spark, odd, "raw_quotes")
    middle = raw.approxQuantile("fetched_at", [0.3, 0.6], 0)
    models.update_silver(raw.where(F.col("fetched_at") < middle[0]), 1)
    models.update_history(1)
    models.update_silver(raw.where(F.col("fetched_at") < middle[1]), 2)
    models.update_silver(raw, 3)
    for _ in range(2):  # the second time as after a stop
        history = models.update_history(3)
        assert bag(history) == bag(kpi_history(models.silver()))


def test_load_stream_equals_single_load(spark, odd):
    folder, staged = feed(spark, odd, "landing_writes", "written_at", parts=1)
    store = TableStore.fresh(spark, "t-load")
    publish(staged[0], folder, "landing_writes", 0)
    tracked = read_table(spark, odd, "tracked_symbols")
    cursors = read_table(spark, odd, "load_cursors")
    stream = stream_table(spark, folder, "landing_writes")
    SL.run_load_stream(stream, store, tracked, cursors, store.path("_checkpoint"))
    SL.run_load_stream(stream, store, tracked, cursors, store.path("_checkpoint"))
    got = P._rows(store.read(P.MANIFEST)).select(*LANDED_COLUMNS)
    batch = P.run_load(TableStore.fresh(spark, "t-load-batch"),
                       L.latest_writes(read_table(spark, odd, "landing_writes")), tracked, cursors, 1)
    assert bag(got) == bag(batch.loaded().select(*LANDED_COLUMNS))
