"""Quote records as topic messages: encoding, decoding and quarantine.

The message shape is that of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so the same decoding runs over a
live topic or over files holding a topic's messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonfields import is_json_object, parse_body, quote_fields, quote_json
from ..functions.rows import rows_where
from ..schemas import RAW_FIELDS

QUOTE_TOPIC = "stock-quotes"


def encode_messages(quotes: DataFrame) -> DataFrame:
    """One message per quote: key = symbol bytes, value = UTF-8 JSON of the ten fields."""
    return quotes.select(
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(quote_json(), "UTF-8").alias("value"),
    )


def with_decoding(messages: DataFrame) -> DataFrame:
    """Add the parsed record ``_j``, its ``_symbol`` and the quarantine ``_reason``.

    Reasons, in order: 'null_value', 'not_utf8', 'not_json' (not one JSON
    object, truncated text included), 'no_symbol' (missing, null, not a string
    or empty).  Rows with a NULL ``_reason`` decode to quote records.
    """
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    decoded = messages.withColumn("_text", F.when(utf8, text)).withColumn(
        "_j", parse_body(F.col("_text"))
    )
    symbol = F.col("_j")["symbol"]
    decoded = decoded.withColumn("_symbol", F.when(F.schema_of_variant(symbol) == "STRING",
                                                   F.variant_get(symbol, "$", "string")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.coalesce(utf8, F.lit(False)), F.lit("not_utf8"))
        .when(~is_json_object(F.col("_text"), F.col("_j")), F.lit("not_json"))
        .when(F.coalesce(F.col("_symbol"), F.lit("")) == "", F.lit("no_symbol"))
    )
    return decoded.withColumn("_reason", reason)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Quote records from decodable messages, with the message columns in ``keep``."""
    tagged = with_decoding(messages)
    return rows_where(tagged, F.col("_reason").isNull(), *[F.col(k).alias(k) for k in keep],
                      *quote_fields(F.col("_j")))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become quote records, with the reason."""
    tagged = with_decoding(messages)
    return rows_where(tagged, F.col("_reason").isNotNull(), F.col("partition").alias("partition"),
                      F.col("offset").alias("offset"), F.col("timestamp").alias("timestamp"),
                      F.col("_reason").alias("reason"))


def split_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")):
    """``(decoded, quarantined)`` from one pass of decoding."""
    return decode_messages(messages, keep), undecodable_messages(messages)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = QUOTE_TOPIC,
               stream: bool = True) -> DataFrame:
    """Subscribe to the quote topic from the earliest offset (needs Spark's Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str = QUOTE_TOPIC) -> None:
    """Publish ``key`` / ``value`` messages to the quote topic (Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_topic_files(messages: DataFrame, path: str, topic: str = QUOTE_TOPIC,
                      partitions: int = 4) -> None:
    """Append messages to a file-backed topic in the Kafka source's shape.

    Messages are spread over ``partitions`` by key (keyless ones by Spark task);
    offsets are unique and increase within a partition, as a broker's would.
    """
    part = F.when(
        F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(partitions))
    ).otherwise(F.pmod(F.spark_partition_id(), F.lit(partitions)))
    out = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)


def decoded_fields(decoded: DataFrame) -> DataFrame:
    return decoded.select(*RAW_FIELDS)
