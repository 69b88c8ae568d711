"""Schemas of the input tables and of the model outputs, in column order."""

from pyspark.sql import types as T

PRICE_FIELDS = ["c", "d", "dp", "h", "l", "o", "pc"]
RAW_FIELDS = PRICE_FIELDS + ["t", "symbol", "fetched_at"]

RAW_QUOTES = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]
    + [
        T.StructField("t", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.LongType()),
    ]
)

QUOTE_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.LongType()),
    ]
)

LANDING_WRITES = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

LOAD_CURSORS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("last_ts", T.LongType())]
)

TRACKED_SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

INPUT_TABLES = {
    "raw_quotes": RAW_QUOTES,
    "quote_messages": QUOTE_MESSAGES,
    "api_responses": API_RESPONSES,
    "landing_writes": LANDING_WRITES,
    "load_cursors": LOAD_CURSORS,
    "tracked_symbols": TRACKED_SYMBOLS,
}

# Bronze names for the vendor's short fields, in bronze column order.
BRONZE_NAMES = {
    "c": "current_price",
    "d": "change_amount",
    "dp": "change_percent",
    "h": "day_high",
    "l": "day_low",
    "o": "day_open",
    "pc": "prev_close",
    "t": "market_timestamp",
}

SILVER_COLUMNS = [
    "symbol", "current_price", "change_amount", "change_percent", "day_high", "day_low",
    "day_open", "prev_close", "market_timestamp_raw", "market_time_utc", "market_time_us",
    "fetched_at",
]

KPI_COLUMNS = [
    "symbol", "current_price", "change_amount", "change_percent", "day_open", "day_high",
    "day_low", "prev_close", "market_time_local", "as_of_time",
]

KPI_HISTORY_COLUMNS = KPI_COLUMNS[:-1] + ["market_time_utc", "as_of_time"]

OHLC_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "last_tick_time"]

CANDLE_COLUMNS = [
    "symbol", "candle_time", "candle_low", "candle_high", "candle_open", "candle_close",
    "trend_line",
]

PANEL_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "sma_20d", "sma_50d", "sma_200d",
    "rsi_14", "atr_14",
]

LANDED_COLUMNS = ["object_key", "landed_ts"] + RAW_FIELDS
