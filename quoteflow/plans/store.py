"""Parquet tables under one root folder, written so that reruns are safe.

* ``overwrite``: full rebuild of a table (gold tables).
* ``append_batch``: an append keyed by batch id.  Each batch lives in its own
  ``batch=N`` partition and is written with dynamic partition overwrite, so a
  batch replayed after a failure replaces its own rows instead of adding them
  twice.  ``read(name, before_batch=N)`` gives the state a batch must see, which
  excludes whatever an interrupted earlier attempt of that batch wrote.
* ``write_version`` / ``read_version``: small tables (cursors) kept as numbered
  versions, the newest version at or below a run being current.
* ``write_months`` / ``read_months``: tables partitioned by month of which a run
  rewrites only some months.  Each rewritten month gets a folder of its own, and a
  small list written last says which folder is current, so readers never see half a
  run and a rerun changes nothing.

Versions that no later run or its replay can need are removed, but only folders that this
object wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..session import new_work_dir

BATCH = "batch"
VERSION = "version"
MONTH = "trade_month"
KEEP_VERSIONS = 3  # the current one, the one a replay starts from, and one for readers still at work


class TableStore:
    """A folder of Parquet tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._written: dict[str, set[str]] = {}
        self._months: dict[tuple[str, int], dict[str, int]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty store under the session's checkpoint folder."""
        return cls(spark, new_work_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _reader(self):
        return self.spark.read.option("mergeSchema", "false")

    def _remember(self, name: str, schema: T.StructType, *partition: tuple[str, T.DataType]) -> None:
        fields = [f for f in schema.fields if f.name not in {p for p, _ in partition}]
        fields += [T.StructField(p, dtype) for p, dtype in partition]
        self._schemas[name] = T.StructType(fields)

    def _scan(self, name: str) -> DataFrame:
        """Read a table; a table written empty is read with the schema it was written with."""
        reader = self._reader()
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self._scan(name).schema
            return True
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        self._schemas.pop(name, None)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite_by_date(self, df: DataFrame, name: str, date_col: str = "trade_date") -> None:
        """Rebuild partitioned by date, rows clustered by symbol within each file.

        Range partitioning on (date, symbol) gives each task a contiguous run of
        dates, so each date folder gets few files, while a very large day is
        still split across several tasks instead of landing in one.  The number of tasks is
        stated, or a small table would be merged into one task that writes every folder.
        """
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(tasks, date_col, "symbol").sortWithinPartitions(date_col, "symbol")
        laid_out.write.mode("overwrite").partitionBy(date_col).parquet(self.path(name))

    def append_batch(self, df: DataFrame, name: str, batch_id: int,
                     partition_by: tuple[str, ...] = (), staging: bool = False) -> None:
        """Append ``df`` as batch ``batch_id``; rerunning the batch replaces it.

        A staging table serves one batch only, so its earlier batches are removed.
        """
        extra = [(p, df.schema[p].dataType) for p in partition_by]
        self._remember(name, df.schema, (BATCH, T.IntegerType()), *extra)
        if partition_by:  # few files for each folder; a large folder is still written by several tasks
            df = df.hint("rebalance", *partition_by)
        (
            df.withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *partition_by)
            .parquet(self.path(name))
        )
        if staging:
            self._retire(name, {f"{BATCH}={batch_id}"}, lambda folder: folder != f"{BATCH}={batch_id}")

    def read(self, name: str, before_batch: int | None = None,
             only_batch: int | None = None, after_batch: int | None = None,
             months: list[str] | None = None) -> DataFrame | None:
        """The table, or ``None`` before its first write.

        Batch-keyed tables can be limited to batches below ``before_batch``, above
        ``after_batch`` or to one batch, and those partitioned by month to ``months``; the
        filters prune whole partitions.
        """
        if not self.exists(name):
            return None
        df = self._scan(name)
        if months is not None:
            df = df.where(F.col(MONTH).isin(months))
        if BATCH in df.columns:
            if before_batch is not None:
                df = df.where(F.col(BATCH) < before_batch)
            if after_batch is not None:
                df = df.where(F.col(BATCH) > after_batch)
            if only_batch is not None:
                df = df.where(F.col(BATCH) == only_batch)
            df = df.drop(BATCH)
        return df

    def last_batch(self, name: str, before_batch: int) -> int | None:
        """The newest batch below ``before_batch`` with rows, or ``None``."""
        if not self.exists(name):
            return None
        return self._scan(name).where(F.col(BATCH) < before_batch).agg(F.max(BATCH)).first()[0]

    def write_version(self, df: DataFrame, name: str, version: int) -> None:
        """Write ``df`` as version ``version`` (a rerun replaces that version only)."""
        self._remember(name, df.schema, (VERSION, T.IntegerType()))
        (
            df.withColumn(VERSION, F.lit(int(version)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.path(name))
        )
        self._retire(name, {f"{VERSION}={version}"}, lambda folder: int(folder.rpartition("=")[2]) <= version - KEEP_VERSIONS)

    def _retire(self, name: str, written: set[str], obsolete) -> None:
        """Note folders of a table written by this object, and remove its obsolete ones."""
        own = self._written.setdefault(name, set())
        own |= written
        for folder in [folder for folder in own if obsolete(folder)]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{folder}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            own.discard(folder)

    def read_version(self, name: str, at_most: int | None = None) -> DataFrame | None:
        """The newest version at or below ``at_most`` (the newest overall if None)."""
        if not self.exists(name):
            return None
        df = self._scan(name)
        if at_most is not None:
            df = df.where(F.col(VERSION) <= at_most)
        newest = df.agg(F.max(VERSION).alias("_v"))
        return df.join(F.broadcast(newest), F.col(VERSION) == F.col("_v")).drop(VERSION, "_v")

    def _current_months(self, name: str, at_most: int | None) -> dict[str, int]:
        """The version that holds each month: one entry per month; lists written by this object are remembered."""
        if (name, at_most) in self._months:
            return self._months[name, at_most]
        parts = self.read_version(f"{name}_months", at_most)
        return {} if parts is None else {row[MONTH]: row["part"] for row in parts.collect()}

    def write_months(self, df: DataFrame, name: str, version: int, months: list[str]) -> None:
        """Replace ``months`` by the rows of ``df``, which lie in them, as version ``version``; other months keep their files."""
        self._remember(name, df.schema, (MONTH, T.StringType()), (VERSION, T.IntegerType()))
        current = self._current_months(name, version - 1) | dict.fromkeys(months, version)
        (
            df.withColumn(VERSION, F.lit(int(version)))
            .hint("rebalance", MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH, VERSION)
            .parquet(self.path(name))
        )
        listed = self.spark.createDataFrame(list(current.items()), f"{MONTH} string, part int").coalesce(1)
        self.write_version(listed, f"{name}_months", version)
        self._months[name, version] = current
        self._months.pop((name, version - KEEP_VERSIONS), None)
        folder = lambda month, part: f"{MONTH}={month}/{VERSION}={part}"
        needed = {folder(*part) for back in range(KEEP_VERSIONS) if version - back >= 0
                  for part in self._current_months(name, version - back).items()}
        self._retire(name, {folder(month, version) for month in months}, lambda part: part not in needed)

    def read_months(self, name: str, at_most: int | None = None, months: list[str] | None = None) -> DataFrame | None:
        """The table as of version ``at_most`` (the newest if None), limited to ``months`` if given.

        The current folders are named in a filter on partitions, so no other is opened.
        """
        if not self.exists(name):
            return None
        parts = self._current_months(name, at_most)
        wanted = [f"{month}/{part}" for month, part in parts.items() if months is None or month in months]
        return self._scan(name).where(F.concat_ws("/", MONTH, VERSION).isin(wanted)).drop(VERSION)
