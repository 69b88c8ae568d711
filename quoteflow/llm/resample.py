"""Importance resampling: draw the documents that look most like a target collection.

Documents and target texts are described by hashed word n-grams.  A bucket's gain says how much
more frequent it is in the target, a document's weight is the mean gain of its n-grams, and a
Gumbel term turns taking the highest scores into drawing without replacement.

An n-gram's bucket is its CRC-32.  Each text is scanned once and the CRC of every prefix kept;
the CRC of any n-gram then follows from two of them, as a shift over GF(2) cancels what came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .components import merge_join, stored
from .words import slices

BUCKETS = 10_000
LEAST_WORDS = 20
POLYNOMIAL = 0xEDB88320  # CRC-32, lowest bit first
# Upper-case letters become lower-case; other characters below 128 that are neither letters nor digits separate words.
NORMALISED = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)


@cache
def _byte_steps() -> np.ndarray:
    """What one more byte does to each low byte of a CRC."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(POLYNOMIAL), steps >> 1)
    return steps


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map over GF(2), given by its values for each of the four bytes of a number."""
    return (tables[0][values & 255] ^ tables[1][(values >> 8) & 255]
            ^ tables[2][(values >> 16) & 255] ^ tables[3][values >> 24])


@cache
def _shift(power: int) -> np.ndarray:
    """The map that appends ``2 ** power`` zero bytes."""
    if power:
        half = _shift(power - 1)
        return np.stack([_apply(half, table) for table in half])
    bytes_ = np.arange(256, dtype=np.uint32)
    values = np.stack([bytes_ << np.uint32(8 * place) for place in range(4)])
    return _byte_steps()[values & 255] ^ (values >> 8)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC after as many zero bytes as ``lengths`` says."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> power & 1)
        out[rows] = _apply(_shift(power), out[rows])
    return out


def ngram_crcs(text: bytes, longest: int = 1) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by one space."""
    words = text.translate(NORMALISED).split()
    if not words:
        return 0, np.zeros(0, np.uint32)
    pieces = [words[0], *(b" " + word for word in words[1:])]
    after = np.fromiter(accumulate(pieces, lambda crc, piece: crc32(piece, crc), initial=0), np.uint32, len(words) + 1)[1:]
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(words)))
    inner = after[:-1] ^ np.uint32(0xFFFFFFFF)
    before = np.r_[np.uint32(0), _byte_steps()[(inner ^ 32) & 255] ^ (inner >> 8) ^ np.uint32(0xFFFFFFFF)]
    starts = np.r_[0, ends[:-1] + 1]
    found = []
    for size in range(1, min(longest, len(words)) + 1):
        first, last = slice(None, len(words) - size + 1), slice(size - 1, None)
        found.append(after[last] ^ shifted(before[first], ends[last] - starts[first]))
    return len(words), np.concatenate(found)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for part in slices(batch):
        yield part, pc.fill_null(part["text"], "").cast(pa.binary()).to_pylist()


def _count(batches: Iterator[pa.RecordBatch], buckets: int, longest: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, texts in _texts(batch):
            for text in texts:
                counts += np.bincount(ngram_crcs(text, longest)[1] % np.uint32(buckets), minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``(bucket, n)``: how many n-grams of all texts fall into each bucket; empty buckets are absent."""
    counted = texts.select("text").mapInArrow(partial(_count, buckets=buckets, longest=longest), "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``(bucket, gain)`` for every bucket: 1000 times the logarithm of how much likelier it is in the target.

    One is added to every count, so unseen n-grams have a gain too.
    """
    every = corpus.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    both = every.join(bucket_counts(corpus, buckets, longest).withColumnRenamed("n", "s"), "bucket", "left")
    both = both.join(bucket_counts(target, buckets, longest).withColumnRenamed("n", "t"), "bucket", "left").fillna(0, ["s", "t"])
    everything = Window.partitionBy()  # one row for each bucket, so a single task holds them all
    both = both.withColumns({f"all_{side}": F.sum(side).over(everything) for side in "st"})
    more = lambda count, by: (F.col(count) + by).cast("double")
    ratio = more("t", 1) * more("all_s", buckets) / (more("s", 1) * more("all_t", buckets))
    return both.select("bucket", F.floor(F.ln(ratio) * 1000).alias("gain"))


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in _texts(batch):
            rows = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                n_words, crcs = ngram_crcs(text, longest)
                total = int(gains[crcs % np.uint32(len(gains))].sum())
                rows[:, i] = n_words, len(crcs), total // max(len(crcs), 1)
            columns = [part["doc_id"], *(pa.array(row) for row in rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])


def gumbel(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number, fixed by seed and id."""
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(F.ln(-F.ln((number.cast("double") + 0.5) / 4294967296.0)) * -1000)


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores of ``percent`` of the rows that are ``eligible``; others get NULL.

    Ranks count scores first, so no task ever sorts the whole table: whole numbers of a bounded range
    make a short list of distinct scores, and only equal ones are put in order of ``doc_id``.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    total = counts.agg(F.floor(F.sum("n") * percent / 100).alias("wanted"))
    ahead = counts.select("score", (upto - F.col("n")).alias("ahead")).join(F.broadcast(total)).where("ahead < wanted")
    drawn = scored.where("eligible").join(ahead, "score")
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "row"))
    drawn = drawn.select("row", "wanted", place.cast("long").alias("rank")).where("rank <= wanted").select("row", "rank")
    return merge_join(scored, drawn, "row", "left")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, buckets: int = BUCKETS, longest: int = 1,
             least_words: int = LEAST_WORDS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, by likeness to ``target(text)``.

    Returns for every row of ``docs(doc_id, text, ...)``: ``doc_id``, ``n_features`` (its n-grams),
    ``weight``, ``score`` and ``rank`` (1 for the highest score, NULL if not drawn; of equal scores the
    smaller ``doc_id`` comes first).  A NULL or empty text has no n-grams and the weight 0.  Rows with a
    repeated ``doc_id`` share its random number and are drawn one by one; a NULL ``doc_id`` counts as "".
    The gains, one number for each bucket, go through the driver.
    """
    values = np.zeros(buckets, np.int64)
    for row in bucket_gains(docs, target, buckets, longest).collect():
        values[row["bucket"]] = row["gain"]
    fields = [docs.schema["doc_id"], *(StructField(name, LongType()) for name in ("n_words", "n_features", "weight"))]
    weighed = docs.select("doc_id", "text").mapInArrow(partial(_weigh, gains=values, longest=longest), StructType(fields))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    scored = stored(weighed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_features", "weight",
        (F.col("weight") + gumbel(key, seed)).alias("score"), (F.col("n_words") >= least_words).alias("eligible"),
    ))
    return ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")
