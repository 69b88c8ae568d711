"""Making up for quotes that the load left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import is_json_object, parse_body, quote_fields
from ..functions.rows import rows_where
from ..operators.bars import daily_ohlc
from ..operators.quotes import clean_quotes
from ..schemas import RAW_FIELDS

IDENTITY = ["symbol", "t", "fetched_at"]
PRICES = ["open", "high", "low", "close"]


def lost_quotes(classified: DataFrame, raw: DataFrame) -> DataFrame:
    """Readable quotes of late objects that the raw table doesn't have under the same symbol, market and fetch time."""
    late = classified.where(F.col("_status") == "late").select("body", parse_body(F.col("body")).alias("_j"))
    quotes = rows_where(late, is_json_object(F.col("body"), F.col("_j")), *quote_fields(F.col("_j")))
    known = raw.select(*[F.col(name).alias(f"_{name}") for name in IDENTITY]).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in IDENTITY]
    return quotes.join(known, same[0] & same[1] & same[2], "left_anti").select(*RAW_FIELDS)


def changed_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars whose prices differ between two raw tables, or that only one of them gives."""
    side = lambda raw, name: daily_ohlc(clean_quotes(raw)).select("symbol", "trade_date", F.struct(*PRICES).alias(name))
    both = side(before, "old").join(side(after, "new"), ["symbol", "trade_date"], "full")
    columns = [F.col(f"{name}.{price}").alias(f"{name}_{price}") for name in ("old", "new") for price in PRICES]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("symbol", "trade_date", *columns)
