"""Resampling against the same rules in plain Python; the texts are made up."""

import hashlib
import math
import random
import re
import zlib

from quoteflow.llm.resample import ngram_crcs, resample

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def grams(text, longest):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_ngrams_follow_from_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("aB9 zé-_\n", k=rng.randrange(60)))
        n_words, crcs = ngram_crcs(text.encode(), 4)
        assert n_words == len(words_of(text))
        assert crcs.tolist() == [zlib.crc32(gram.encode()) for gram in grams(text, 4)]


def plain_resample(docs, target, percent, buckets, longest, least, seed):
    bucket = lambda text: [zlib.crc32(gram.encode()) % buckets for gram in grams(text, longest)]
    s, t = [0] * buckets, [0] * buckets
    for _, text in docs:
        for b in bucket(text):
            s[b] += 1
    for text in target:
        for b in bucket(text):
            t[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        own = bucket(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        number = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32))), None])
    ready = sorted((row for row, (_, text) in zip(rows, docs) if len(words_of(text)) >= least), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(ready[: percent * len(ready) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def test_scores_and_ranks_equal_plain_python(spark):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choices(["Red", "blue", "green-ish", "été", "42"], k=rng.randrange(12)))
    docs = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "--")]
    target = ["red RED été", None, "42 green"]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    for longest in (1, 3):
        found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 50, longest, 4, 7)
        assert sorted(map(tuple, found.collect())) == plain_resample(docs, target, 30, 50, longest, 4, 7)


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b")] * 4 + [(None, "a b")], "doc_id long, text string")
    nothing = docs.limit(0)
    assert resample(nothing, docs).collect() == []
    found = resample(docs, nothing, percent=80, least_words=2).collect()
    assert len(found) == 5 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4]
