"""Reading of JSON bodies, landing times and tables stored as folders."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quoteflow.functions.jsonfields import as_double, as_whole, is_json_object, parse_body
from quoteflow.sources.landing import landing_listing, write_landing
from quoteflow.sources.tables import read_table
from quoteflow.streaming.sources import run_available, stream_table


def test_only_one_whole_object_counts(spark):
    # Made up for the test: bodies with text after the object, and numbers with type suffixes.
    bodies = {'{"c":1}': True, "{}": True, '{"c":NaN}': True, '{"c":1} {"c":2}': False, '{"c":1}}': False, '{"c":1}x}': False,
              '{"c":1},{"c":2}': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("j", parse_body(F.col("body")))
    assert {r.body: r.ok for r in rows.select("body", is_json_object(F.col("body"), F.col("j")).alias("ok")).collect()} == bodies
    texts = spark.createDataFrame([("12d",), ("5f",), ("7",), ("inf",)], "x string")
    got = [tuple(r) for r in texts.select(as_double(F.col("x")), as_whole(F.col("x"))).collect()]
    assert got == [(None, None), (None, None), (7.0, 7), (float("inf"), None)]


def test_later_write_wins_within_a_millisecond(spark, tmp_path):
    at = datetime(2024, 1, 2, 15, 0, 0, 100)
    quote = {"d": 0.0, "dp": 0.0, "h": 1.0, "l": 1.0, "o": 1.0, "pc": 1.0, "t": 1, "symbol": "A", "fetched_at": 5}
    rows = [quote | {"c": 1.0, "timestamp": at + timedelta(microseconds=700), "partition": 0, "offset": 0},
            quote | {"c": 2.0, "timestamp": at, "partition": 1, "offset": 9}]
    schema = ("c double, d double, dp double, h double, l double, o double, pc double, t long, symbol string, fetched_at long,"
              " timestamp timestamp, partition int, offset long")
    records = spark.createDataFrame(rows, schema).selectExpr("*", "'A/5.json' as object_key", "5L as landed_ts")
    write_landing(records, str(tmp_path / "store"))
    assert '"c":1.0' in landing_listing(spark, str(tmp_path / "store")).first().body


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    table = read_table(spark, f"{data_dir}/sf0.001", "raw_quotes")
    table.repartition(3).write.parquet(str(tmp_path / "in" / "raw_quotes.parquet"))
    out = str(tmp_path / "out")
    run_available(stream_table(spark, str(tmp_path / "in"), "raw_quotes").writeStream.format("parquet").option("path", out), str(tmp_path / "log"))
    assert spark.read.parquet(out).count() == table.count() > 0
