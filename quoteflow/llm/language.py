"""Language identification with unigram models over a fixed vocabulary of word pieces."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import Words, slices

UNKNOWN = "und"
WORD_START = "▁"
PART = 32  # longer words are scored in parts of so many characters
FLOOR = 1e-7  # probability of a character that no piece covers
BASE = np.uint64(0x100000001B3)
BLOCK = 32_768


def _short(hashes: np.ndarray) -> np.ndarray:
    """Sixteen well-mixed bits of each hash, to rule most strings out with one look-up."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


class PieceModel:
    """Probabilities of lower-case word pieces in each language, and those of whole words.

    A word's probability sums those of all its segmentations into pieces, by the forward
    algorithm: the mass that reaches a character is the mass before each piece ending there
    times the piece's probability.  Many words are scored at once, position by position.
    """

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray, smoothing: float = 0.1):
        self.languages = languages
        chances = (counts + smoothing) / (counts.sum(axis=0) + smoothing * len(pieces))
        by_length: dict[int, list[tuple[int, int]]] = {}
        for i, piece in enumerate(pieces):
            value = np.uint64(0)
            with np.errstate(over="ignore"):
                for c in piece:
                    value = value * BASE + np.uint64(ord(c))
            by_length.setdefault(len(piece), []).append((int(value), i))
        self.tables = {}
        for length, rows in sorted(by_length.items()):
            rows.sort()
            keys = np.array([r[0] for r in rows], np.uint64)
            maybe = np.zeros(1 << 16, bool)
            maybe[_short(keys)] = True
            self.tables[length] = (maybe, keys, chances[[r[1] for r in rows]])

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Log-probability of each word (rows) in each language (columns)."""
        marked = pc.binary_join_element_wise(WORD_START, words, "")
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(marked)], marked), "")[0].as_py()
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = -(-lengths // PART)
        owner = np.repeat(np.arange(len(lengths)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = (np.cumsum(lengths) - lengths)[owner] + nth * PART
        sizes = np.minimum(lengths[owner] - nth * PART, PART)
        order = np.argsort(-sizes, kind="stable")
        scores = np.empty((len(owner), len(self.languages)))
        for at in range(0, len(order), BLOCK):
            rows = order[at : at + BLOCK]
            scores[rows] = self._forward(codes, starts[rows], sizes[rows])
        out = np.zeros((len(lengths), len(self.languages)))
        np.add.at(out, owner, scores) if len(owner) > len(lengths) else out.__setitem__(owner, scores)
        return out

    def _forward(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes`` must not increase, so the words that reach a position come first."""
        mass = [np.ones((len(starts), len(self.languages)))]
        hashes: list[np.ndarray] = []
        out = np.empty_like(mass[0])
        for end in range(1, int(sizes[0]) + 1):
            active = int(np.searchsorted(-sizes, -end, side="right"))
            letter = codes[starts[:active] + end - 1]
            hashes = [letter, *(h[:active] * BASE + letter for h in hashes[: max(self.tables) - 1])]
            reached = mass[end - 1][:active] * FLOOR
            for length, value in enumerate(hashes, 1):
                if length in self.tables:
                    maybe, keys, chances = self.tables[length]
                    hit = np.flatnonzero(maybe[_short(value)])
                    at = np.minimum(np.searchsorted(keys, value[hit]), len(keys) - 1)
                    same = keys[at] == value[hit]
                    hit, at = hit[same], at[same]
                    reached[hit] += mass[end - length][hit] * chances[at]
            mass.append(reached)
            done = sizes[:active] == end
            out[:active][done] = np.log(reached[done])
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its share of the probability of all languages."""
        words = Words(pc.utf8_lower(pc.fill_null(texts, "")))
        scores = self.word_scores(words.distinct)
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(words.counts)
        if len(filled):
            total[filled] = np.add.reduceat(scores[words.codes], (words.ends - words.counts)[filled], axis=0)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        letters = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.where(letters, share[np.arange(len(best)), best], 0.0)


def _vocabulary(path: str | None):
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def train_languages(labelled: DataFrame, vocabulary: str | None = None, max_docs: int = 2000) -> PieceModel | None:
    """Fit a :class:`PieceModel` to ``labelled(doc_id, text, lang)``.

    Learns from at most ``max_docs`` documents of each language, chosen by a hash of their
    ids.  Pieces are counted by Spark; the counts, one number for each piece and language, go
    to the driver.  ``vocabulary`` is the path of a sentencepiece model, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  Rows without text or
    language are left out; without any other rows the result is None.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= max_docs).select("doc_id", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = _vocabulary(vocabulary), {}
        for part in (part for batch in batches for part in slices(batch)):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                found.setdefault(lang, Counter()).update(encoder.encode(text.lower(), num_threads=1))
        for lang, pieces in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(pieces)), pa.array(list(pieces), pa.int32()), pa.array(list(pieces.values()), pa.int64())],
                names=["lang", "piece", "n"],
            )

    counted = (
        rows.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInArrow(count, "lang string, piece int, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    if not counted:
        return None
    encoder = _vocabulary(vocabulary)
    languages = sorted({r["lang"] for r in counted})
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((encoder.get_piece_size(), len(languages)))
    for r in counted:
        counts[r["piece"], column[r["lang"]]] = r["n"]
    plain = [i for i in range(len(counts)) if not (encoder.is_control(i) or encoder.is_unknown(i) or encoder.is_byte(i))]
    return PieceModel([encoder.id_to_piece(i) for i in plain], languages, counts[plain])


def identify_language(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs(text, ...)``.

    Whole texts are scored.  A NULL text and one without a letter are ``und`` with score 0, as
    is every text when there is no model.  All other columns are kept; earlier columns of the
    same two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, scores = shared.value.predict(part["text"])
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score"])

    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema)
