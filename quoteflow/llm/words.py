"""Words of many texts at once, as Arrow and numpy arrays, for functions that run in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000  # a slice's arrays of words and shingles take some twelve times as much


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``most`` bytes of text (one row at least).

    Memory then follows the longest text, not the number of rows Spark put in a batch.
    """
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


class Words:
    """Words of a slice of texts: ``codes`` number the distinct words in ``distinct``.

    Text ``i`` has the codes ``ends[i] - counts[i]`` to ``ends[i]``.  Words are runs of
    characters other than space and the control characters 9 to 13; NULL has none.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        real = codes != np.int64(pc.index(coded.dictionary, "").as_py())
        before = np.r_[0, np.cumsum(real)]
        bounds = before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        self.distinct, self.codes = coded.dictionary, codes[real]
        self.ends, self.counts = bounds[1:], np.diff(bounds)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that every output bit depends on every input bit."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes; longer windows are built by doubling."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    done, span, rest = None, words, size
    length, at = 1, 0  # span[i] covers the words from i to i + length
    while rest:
        if rest & 1:
            part = span[at:]
            done = mix(part, length) if done is None else mix(done[: len(part)] * np.uint64(3) + part[: len(done)], length)
            at += length
        rest >>= 1
        if rest:
            span = mix(span[:-length] * np.uint64(5) + span[length:], length)
            length *= 2
    return done[: len(words) - size + 1]
