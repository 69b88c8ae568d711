"""Price alerts straight from the quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import NEW_YORK, local_date, possible_time, utc_instant
from ..operators.quotes import is_valid
from ..plans.store import TableStore
from ..sources import messages as M
from .consumer import QUARANTINE
from .sources import run_available

ALERTS = "price_alerts"
KEY = ["symbol", "trade_date", "direction"]
MOVE = 0.05


def price_alerts(quotes: DataFrame, threshold: float = MOVE, tz: str = NEW_YORK) -> DataFrame:
    """Per symbol, New York date and direction, the first quote that far from the previous close, and the extreme price.

    Every valid quote counts by itself: an alert stays, even if a later fetch corrects its market time.
    """
    move = F.round(F.col("c") / F.col("pc") - 1, 6)
    direction = F.when(move >= threshold, "up").when(move <= -threshold, "down")
    far = quotes.where(possible_time(F.col("t")) & is_valid()).select(
        "symbol", local_date(F.col("t"), tz).alias("trade_date"), direction.alias("direction"), "t", "c")
    found = far.where(F.col("direction").isNotNull()).groupBy(*KEY).agg(
        F.min("t").alias("t"), F.min("c").alias("low"), F.max("c").alias("high"))
    extreme = F.when(F.col("direction") == "up", F.col("high")).otherwise(F.col("low"))
    return found.select(*KEY, utc_instant(F.col("t")).alias("first_time"), extreme.alias("extreme_price"))


def alert_batches(store: TableStore):
    """A ``foreachBatch`` function: the batch's alerts at once, and its undecodable messages.

    A batch writes what its own messages raise and never reads earlier alerts, so old messages and reruns are harmless.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist()
        good, bad = M.split_messages(tagged)
        store.append_batch(price_alerts(good), ALERTS, batch_id)
        store.append_batch(bad, QUARANTINE, batch_id)
        tagged.unpersist()

    return handle


def run_alert_stream(messages: DataFrame, store: TableStore, checkpoint: str) -> None:
    run_available(messages.writeStream.foreachBatch(alert_batches(store)), checkpoint)


def current_alerts(store: TableStore) -> DataFrame:
    """All alerts so far, one row for each symbol, date and direction."""
    extreme = F.when(F.col("direction") == "up", F.max("extreme_price")).otherwise(F.min("extreme_price"))
    return store.read(ALERTS).groupBy(*KEY).agg(F.min("first_time").alias("first_time"), extreme.alias("extreme_price"))
