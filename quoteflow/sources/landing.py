"""The landing store: one JSON object per symbol and fetch second.

Objects are addressed as ``{symbol}/{epoch second}.json``.  A store here is a
log of writes; the current listing keeps each key's latest write.  Writing
many records per file under one folder per symbol replaces one tiny object per
quote, while reading the latest write per key keeps the overwrite semantics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonfields import quote_json
from ..schemas import RAW_FIELDS

_TIMESTAMP_NAME = r"^[+-]?[0-9]+$"
_FOLDER_NAME = r"^(?!\.*\z)[^/\x00]+\z"
_HIDDEN = ("_", ".")
_PIECE = 1 << 24  # bytes of content that a task holds at a time


def key_symbol(key: Column) -> Column:
    """Text before the first '/', or the whole key when there is none."""
    return F.substring_index(key, "/", 1)


def key_timestamp(key: Column) -> Column:
    """Epoch second named by the key: its base name without '.json', when all digits."""
    stem = F.replace(F.substring_index(key, "/", -1), F.lit(".json"), F.lit(""))
    return F.when(stem.rlike(_TIMESTAMP_NAME), stem.try_cast("bigint"))


def object_key(symbol: Column, ts: Column) -> Column:
    return F.concat(symbol, F.lit("/"), ts.cast("string"), F.lit(".json"))


def parse_object_keys(keys: DataFrame) -> DataFrame:
    """``object_key`` -> ``symbol``, ``landed_ts`` (NULL when the name has no timestamp)."""
    return keys.select(
        "object_key",
        key_symbol(F.col("object_key")).alias("symbol"),
        key_timestamp(F.col("object_key")).alias("landed_ts"),
    )


def latest_writes(writes: DataFrame) -> DataFrame:
    """The current listing: per key, the body and time of its latest write."""
    w = Window.partitionBy("object_key").orderBy(F.col("written_at").desc(), F.col("body").desc())
    top = writes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return top.select("object_key", "body", "written_at")


def rewritten_objects(writes: DataFrame) -> DataFrame:
    """Keys with two or more distinct writes: counts and first / last write times."""
    distinct = writes.select("object_key", "body", "written_at").distinct()
    return (
        distinct.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
        .where(F.col("writes") >= 2)
    )


def landing_records(decoded: DataFrame) -> DataFrame:
    """Decoded records with their object key; ``fetched_at`` else the message second.

    ``landed_ts`` names the object and is kept apart from ``fetched_at``, which
    stays NULL when the record had none.
    """
    ts = F.coalesce(F.col("fetched_at"), F.unix_seconds(F.col("timestamp")))
    return decoded.withColumn("landed_ts", ts).withColumn(
        "object_key", object_key(F.col("symbol"), F.col("landed_ts"))
    )


def last_record_per_key(records: DataFrame) -> DataFrame:
    """Per object key, the record of the latest message (then partition, offset)."""
    w = Window.partitionBy("object_key").orderBy(
        F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    return records.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def land_quotes(decoded: DataFrame) -> DataFrame:
    """Listing after landing decoded records: one row per key, the later record wins."""
    last = last_record_per_key(landing_records(decoded))
    return last.select("object_key", "landed_ts", *RAW_FIELDS)


def write_landing(records: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write landing records as JSON under one folder per symbol.

    Each record keeps its object key, landing second, message position and its
    quote as the JSON body.  With ``batch_id`` the write replaces only that
    batch's folder, so a replayed batch lands the same files again.
    """
    out = records.select(
        F.col("symbol").alias("prefix"),
        "object_key",
        "landed_ts",
        F.col("timestamp").alias("written_at"),
        "partition",
        "offset",
        quote_json().alias("body"),
    )
    # Range partitioning keeps each task on a contiguous run of symbols (few
    # files per folder) while a hot symbol is still split across tasks.
    # A stated number of tasks also keeps a small batch from being written by one.
    tasks = int(out.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = out.repartitionByRange(tasks, "prefix", "object_key")
    writer = writer.write.option("timestampFormat", WRITE_TIME).partitionBy("prefix")
    if batch_id is None:
        writer.mode("append").json(path)
        return
    # Tasks move their files into place themselves: the driver would move the folders of many symbols one by one.
    # What a stopped write leaves is replaced when its batch is replayed.
    writer = writer.option("partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.mode("overwrite").json(f"{path}/batch={batch_id}")


# Full precision: of two writes within a millisecond the later one must still win.
WRITE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_ts", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def read_landing(spark: SparkSession, path: str, symbols: list[str] | None = None, batch_id: int | None = None) -> DataFrame:
    """The landing store as a write log: ``object_key``, ``body``, ``written_at``, message position and batch.

    Later writes of a key replace earlier ones when the listing is taken with ``last_landed``.  With
    ``symbols``, only the folders of these are opened; with ``batch_id``, those of other batches aren't even listed.
    """
    files = (
        spark.read.schema(LANDED_FILE_SCHEMA)
        .option("basePath", path)
        .option("timestampFormat", WRITE_TIME)
        .option("recursiveFileLookup", "false")
        .json(path if batch_id is None else f"{path}/batch={batch_id}")
    )
    if symbols is not None:
        files = files.where(F.col("prefix").isin(symbols))
    return files.select("object_key", "body", "written_at", "partition", "offset", "batch")


def landing_listing(spark: SparkSession, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Current listing of a landing store: latest write per key."""
    return last_landed(read_landing(spark, path, symbols))


def last_landed(log: DataFrame) -> DataFrame:
    """The latest write of each key; message position breaks ties in write time."""
    w = Window.partitionBy("object_key").orderBy(
        F.col("written_at").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    top = log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return top.select("object_key", "body", "written_at")


def _open_root(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, and the path in it."""
    if path.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _folders(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Names of the folders in ``path``, once for each input row."""
    files, root = _open_root(path)
    for batch in batches:
        for _ in range(batch.num_rows):
            found = [info.base_name for info in files.get_file_info(pafs.FileSelector(root)) if info.type == pafs.FileType.Directory]
            yield pa.RecordBatch.from_arrays([pa.array([name for name in found if not name.startswith(_HIDDEN)], pa.string())], ["symbol"])


def _objects(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Keys and dates of the files in the folder of each symbol; a symbol without one has none."""
    files, root = _open_root(path)
    if files.get_file_info(root).type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    for batch in batches:
        for symbol in batch["symbol"].to_pylist():
            found = files.get_file_info(pafs.FileSelector(f"{root}/{symbol}", allow_not_found=True))
            found = [info for info in found if info.type == pafs.FileType.File and not info.base_name.startswith(_HIDDEN)]
            keys = pa.array([f"{symbol}/{info.base_name}" for info in found], pa.string())
            dates = pa.array([info.mtime_ns // 1000 for info in found], pa.timestamp("us", "UTC"))
            yield pa.RecordBatch.from_arrays([keys, dates], ["object_key", "written_at"])


def _bodies(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The listed objects with their content, in pieces of limited size."""
    files, root = _open_root(path)
    for batch in batches:
        start, size, bodies = 0, 0, []
        for end, key in enumerate(batch["object_key"].to_pylist(), 1):
            with files.open_input_file(f"{root}/{key}") as file:
                bodies.append(file.read())
            size += len(bodies[-1])
            if size > _PIECE or end == batch.num_rows:
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["object_key"], pa.array(bodies, pa.binary()), part["written_at"]], ["object_key", "body", "written_at"])
                start, size, bodies = end, 0, []


def read_object_folder(spark: SparkSession, path: str, symbols: list[str] | None = None) -> DataFrame:
    """A folder that holds one file per object, ``{symbol}/{second}.json``, as a listing.

    Keys come from the files' paths and the write time from their dates.  With ``symbols``, only the folders of
    these are listed.  Hidden files (names that start with ``_`` or ``.``) are left out.

    Such a folder can hold many millions of files, so tasks list and open them, and neither their names nor
    their number burden the driver.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if symbols is None:
        folders = spark.range(1).mapInArrow(partial(_folders, path=path), "symbol string")
    else:
        folders = spark.createDataFrame([(symbol,) for symbol in symbols], "symbol string").where(F.col("symbol").rlike(_FOLDER_NAME))
    # A stated number of tasks, as names are so short that few tasks would get them all.
    listed = folders.repartition(tasks).mapInArrow(partial(_objects, path=path), "object_key string, written_at timestamp")
    found = listed.repartition(tasks).mapInArrow(partial(_bodies, path=path), "object_key string, body binary, written_at timestamp")
    return found.withColumn("body", F.col("body").cast("string"))


def listing_fields(listing: DataFrame) -> DataFrame:
    """Parse a listing's bodies into ``object_key``, ``landed_ts`` and the ten fields."""
    from ..functions.jsonfields import is_json_object, parse_body, quote_fields

    parsed = listing.withColumn("_j", parse_body(F.col("body")))
    parsed = parsed.where(is_json_object(F.col("body"), F.col("_j")))
    return parsed.select(
        "object_key", key_timestamp(F.col("object_key")).alias("landed_ts"),
        *quote_fields(F.col("_j")),
    )
