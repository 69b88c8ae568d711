"""Benchmark questions inside documents, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import merge_join

WINDOW = 5
SHARE = 0.75
LITERALS = 3  # least plain words in a window that is looked up
BROADCAST_ROWS = 2_000_000  # 16 MB of hashes
# A typed placeholder stands for a word that may be exchanged.  Names are capitalised words inside a sentence.
SLOTS = (
    ("", r"(?<!\S)[\p{Ps}\p{Sc}+-]*\d[\d.,:/]*+[%\p{Sc}\p{Pe}.,;:!?]*+(?!\S)"),
    ("", r"(?i)(?<!\S)(?:mm|cm|m|km|inch(?:es)?|feet|foot|ft|yards?|miles?|metres?|meters?|mg|g|kg|grams?|kilograms?|pounds?|lbs?|ounces?|ml|l|lit(?:re|er)s?|gallons?"
               r"|seconds?|minutes?|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|degrees?|km/h|mph|percent)[.,;:!?]*(?!\S)"),
    ("", r"(?<=[^.!?:\s]\s)\p{Lu}\p{Ll}[\p{L}'’-]*+[.,;:!?]*+(?!\S)"),
)


def words(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def _marked(text: Column, slots: tuple) -> Column:
    for mark, pattern in slots:
        text = F.regexp_replace(text, pattern, mark)
    return text


def templates(texts: DataFrame) -> DataFrame:
    """``texts(text, ...)`` with ``form`` and ``template``: the same words in lower case, with placeholders.

    Form 0 has placeholders for numbers, units and names.  Names are told by their capital letter,
    which a text in lower case, in capitals or in title case doesn't set apart.  So there is a second
    row where a form that keeps names as words differs.
    """
    # Each step is a column of its own, or it would be made anew for both forms.
    kept = texts.withColumn("kept", _marked(F.coalesce("text", F.lit("")), SLOTS[:-1]))
    both = kept.withColumn("named", _marked(F.col("kept"), SLOTS[-1:]))
    forms = F.posexplode(F.array_distinct(F.array(F.lower("named"), F.lower("kept")))).alias("form", "template")
    return both.select(*texts.columns, forms).withColumn("template", words(F.col("template")))


def word_codes(tokens: Column) -> Column:
    """A hash of each word without the punctuation at its end."""
    return F.transform(tokens, lambda w: F.xxhash64(F.rtrim(w, F.lit(".,;:!?"))))


def _is_slot(word: Column) -> Column:
    return word.isin([mark for mark, _ in SLOTS])


def windows(codes: Column, size: int = WINDOW) -> Column:
    """A hash of every run of ``size`` word codes, in order; shorter texts have none."""
    starts = F.when(F.size(codes) >= size, F.sequence(F.lit(0), F.size(codes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(size)]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item whose question it holds.

    ``docs(doc_id, text, ...)`` and ``benchmark(item_id, text, ...)`` are turned into templates,
    in which numbers, units and names are typed placeholders, and meet in a hash join of
    template windows.  A second template keeps names as words, so capital letters don't matter to a
    question with its own names.  A pair counts when windows that hold at least ``share`` of the
    windows of either template fit together: at one alignment, each value of the item must always
    stand for the same value of the document.  Returns ``doc_id``, ``item_id`` and the larger ``share``.

    Windows with fewer than ``LITERALS`` plain words are not looked up.  Items without any other
    window, NULL texts and empty tables give no pairs.  Repeated rows give one pair.
    """
    checkpoint_root(docs.sparkSession)
    item = ["item_id", "form"]
    items = templates(benchmark.select("item_id", "text")).withColumnsRenamed({"text": "item_text", "template": "item"})
    spots = items.select("item_id", "form", "item", word_codes(F.col("item")).alias("codes"))
    spots = spots.select("item_id", "form", "item", F.posexplode(windows(F.col("codes"), size)).alias("item_at", "window"))
    plain = F.size(F.filter(F.slice("item", F.col("item_at") + 1, size), lambda w: ~_is_slot(w)))
    spots = spots.where(plain >= LITERALS).select("item_id", "form", "item_at", "window").distinct().checkpoint()
    sizes = spots.groupBy("item_id", "form").agg(F.count_distinct("item_at").alias("n_windows"))

    keys = spots.select("window").distinct()
    if keys.count() <= BROADCAST_ROWS:  # a larger benchmark is joined by shuffling
        keys = F.broadcast(keys)
    # The codes are a column of their own, or they would be made anew for every window.
    seen = templates(docs.select("doc_id", "text")).select("doc_id", word_codes(F.col("template")).alias("codes"))
    seen = seen.select("doc_id", F.posexplode(windows(F.col("codes"), size)).alias("at", "window"))
    hits = seen.join(keys, "window", "left_semi").distinct().checkpoint()
    met = merge_join(hits, spots, "window").select("doc_id", *item, "item_at", (F.col("at") - F.col("item_at")).alias("shift"))
    held = met.groupBy("doc_id", *item).agg(F.count_distinct("item_at").alias("n"))
    likely = merge_join(held, sizes, item).where(F.col("n") >= share * F.col("n_windows")).select("doc_id", *item, "n_windows")
    aligned = merge_join(met, likely, ["doc_id", *item]).groupBy("doc_id", *item, "shift", "n_windows").agg(
        F.collect_set("item_at").alias("found")
    )

    # Only documents that hold most of an item are read again, to compare the values in its slots.
    texts = merge_join(docs.select("doc_id", "text"), likely.select("doc_id").distinct(), "doc_id", "left_semi")
    both = merge_join(aligned, texts.select("doc_id", words(F.col("text")).alias("said")), "doc_id")
    both = merge_join(both, items.select(*item, "item", words(F.col("item_text")).alias("asked")).dropDuplicates(item), item)
    bare = lambda word: F.regexp_replace(F.lower(word), r"[.,;:!?]+$", "")
    spot = lambda i: F.exists("found", lambda at: (at < i) & (i <= at + size))
    slots = F.filter(F.sequence(F.lit(1), F.size("item")), lambda i: _is_slot(F.get("item", i - 1)) & spot(i))
    values = F.array_distinct(
        F.transform(slots, lambda i: F.struct(bare(F.get("asked", i - 1)).alias("asked"), bare(F.get("said", i + F.col("shift") - 1)).alias("said")))
    )
    one_to_one = F.size(F.array_distinct(F.transform("values", lambda v: v["asked"]))) == F.size("values")
    consistent = both.withColumn("values", values).where(one_to_one)
    whole = F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("n_windows")
    found = consistent.groupBy("doc_id", *item).agg(whole.alias("share")).where(F.col("share") >= share)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
