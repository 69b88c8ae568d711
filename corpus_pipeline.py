"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; :func:`run` writes it as
Parquet in the folder that the cluster shares and hands the table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.contamination import benchmark_leaks
from quoteflow.llm.language import UNKNOWN, identify_language, train_languages
from quoteflow.llm.lines import drop_repeated_lines
from quoteflow.llm.neardup import near_duplicates
from quoteflow.llm.packing import pack_pieces, token_pieces
from quoteflow.session import new_work_dir
from quoteflow.sources.tables import read_table


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in their text; ``lang`` becomes the predicted language.

    If no document has a language to learn from, ``lang`` stays as it is.
    """
    model = train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many others have; those of which nothing is left go."""
    found = drop_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("language", keep_known_language),
    ("lines", remove_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    root = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
