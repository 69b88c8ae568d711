"""Polled vendor responses: stamping good ones into raw quotes, classifying failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfields import as_double, as_whole, is_json_object, parse_body
from ..functions.rows import rows_where
from ..schemas import PRICE_FIELDS, RAW_FIELDS


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``_outcome``: 'stamped', or the failure 'no_response' / 'http_error' / 'not_json'.

    The body is parsed once, into ``_j``, for both the outcome and the fields.
    """
    parsed = responses.withColumn("_j", parse_body(F.col("body")))
    outcome = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") >= 400, F.lit("http_error"))
        .when(~is_json_object(F.col("body"), F.col("_j")), F.lit("not_json"))
        .otherwise(F.lit("stamped"))
    )
    return parsed.withColumn("_outcome", outcome)


def stamp_quotes(responses: DataFrame) -> DataFrame:
    """Raw quote records from successful JSON-object responses.

    Prices and ``t`` are read from the body; ``symbol`` and ``fetched_at`` always
    come from the response row, replacing body fields of those names.
    """
    tagged = classify_responses(responses)
    j = F.col("_j")
    return rows_where(
        tagged,
        F.col("_outcome") == "stamped",
        *[as_double(j[name]).alias(name) for name in PRICE_FIELDS],
        as_whole(j["t"]).alias("t"),
        F.col("symbol").alias("symbol"),
        F.col("fetched_at").alias("fetched_at"),
    ).select(*RAW_FIELDS)


def failed_responses(responses: DataFrame) -> DataFrame:
    """Every response that gives no quote, with the kind of failure."""
    tagged = classify_responses(responses)
    return rows_where(tagged, F.col("_outcome") != "stamped", F.col("symbol").alias("symbol"),
                      F.col("fetched_at").alias("fetched_at"), F.col("status").alias("status"),
                      F.col("_outcome").alias("reason"))


def error_rates(responses: DataFrame) -> DataFrame:
    """Per symbol and UTC day of the poll: polls, stamped, and failures by kind."""
    from ..functions.clock import utc_date

    outcome = F.col("_outcome")
    return (
        classify_responses(responses)
        .withColumn("day", utc_date(F.col("fetched_at")))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(outcome == "stamped").alias("stamped"),
            F.count_if(outcome == "no_response").alias("no_response"),
            F.count_if(outcome == "http_error").alias("http_error"),
            F.count_if(outcome == "not_json").alias("not_json"),
            F.count_if(F.col("status") == 429).alias("rate_limited"),
        )
    )
