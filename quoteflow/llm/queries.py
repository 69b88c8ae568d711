"""Ready-to-run jobs over a folder of tables: each applies one operator to a whole table.

Each job takes ``(spark, folder)`` and returns one row per document, page or piece, with
digests of the operator's output, so that results of any size can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import contamination, exact, language, lines, neardup, packing, pages, repeats, resample, runs, secrets, toxicity


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stands for each document's text, and how many rows share that text."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = secrets.train_character_models(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in secrets.KNOWN],
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("known", "added"), _by_start)).alias("spans"),
    )


def _by_start(a, b):
    """Order of spans by start alone; spans of known forms at one start keep their order."""
    return F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the packed sequences."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_languages(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document; the smallest id of each group is kept."""
    found = neardup.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that also occur elsewhere."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = pages.main_text(read_table(spark, folder, "pages"))
    return found.select("*", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document are common ones, and a digest of the text without them."""
    docs = read_table(spark, folder, "documents")
    found = lines.drop_repeated_lines(docs.select("doc_id", "text"))
    return found.select("doc_id", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark, and the tenth of them drawn by it."""
    return resample.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them, chosen by id, are held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.train_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.try_element_at(F.array_sort("runs", _longest_first), F.lit(1))
    numbers = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    listed = F.array_join(F.transform("runs", lambda run: F.concat(numbers(run), F.lit("\n"))), "")
    found = runs.collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")],
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _longest_first(a, b):
    """Order of runs by length, greatest first, then by start, then by period."""
    key = lambda run: F.struct(-run["length"], run["start"], run["period"])
    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)
