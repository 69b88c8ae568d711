"""Finding secrets in text: fixed patterns, and character models for random strings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms of secrets.  Kind, pattern, group whose length counts, least length.
ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KNOWN = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24))
RANDOM_KIND = "random"
# Strings that the character models judge: unbroken runs of 20 or more key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
CODES = 128  # ASCII; other characters share code 0


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, match), in code points.

    ``split`` gives the gaps between the matches, so positions follow from lengths.  Texts
    without a match cost one search.  Matches whose ``group`` is shorter than ``least`` are
    left out.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    shape = "array<struct<start:int,kind:string,end:int,match:string,size:int>>"

    def add(done: Column, row: Column) -> Column:
        at = done["at"] + row["gap"]
        end = at + F.char_length(row["match"])
        found = F.struct(
            at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), row["match"].alias("match"),
            F.char_length(row["counted"]).alias("size"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    rows = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"), counted.alias("counted")
    )
    rows = F.transform(rows, lambda r: F.struct(r["gap"].alias("gap"), r["match"].alias("match"), r["counted"].alias("counted")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("found"))
    found = F.aggregate(rows, start, add, lambda done: done["found"])
    found = F.filter(found, lambda s: s["size"] >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(shape))


def character_codes(text: Column) -> Column:
    """ASCII codes of the characters; everything else is 0."""
    code = lambda c: F.when(F.ascii(c) < CODES, F.ascii(c)).otherwise(0)
    return F.transform(F.split(text, ""), code)


def pair_codes(text: Column) -> Column:
    """Each character with the one before it, as ``previous * 128 + next``; the first follows code 0."""
    codes = character_codes(text)
    before = F.concat(F.array(F.lit(0)), codes)
    return F.zip_with(F.slice(before, F.lit(1), F.size(codes)), codes, lambda a, b: a * CODES + b)


def train_character_models(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Fit two first-order Markov models to ``samples(text, secret)`` and compare them.

    Returns, for each pair code, the logarithm of P(next | previous) in random strings over
    the same in ordinary identifiers: a table of 16,384 numbers at any number of samples.
    Counts are summed by Spark; ``smoothing`` is added to each.  NULL texts and labels are
    left out.  Without samples all ratios are 0.
    """
    pairs = samples.where("text is not null and secret is not null").select("secret", F.explode(pair_codes(F.col("text"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(
        F.count_if("secret").alias("random"), F.count_if(~F.col("secret")).alias("ordinary")
    )
    total = lambda c: F.sum(c).over(_previous())
    ratio = F.log(
        (F.col("random") + smoothing) / (total("random") + smoothing * CODES)
        / ((F.col("ordinary") + smoothing) / (total("ordinary") + smoothing * CODES))
    )
    table = [0.0] * (CODES * CODES)
    for pair, value in counts.select("pair", ratio).collect():
        table[pair] = value
    return table


def _previous():
    from pyspark.sql import Window

    return Window.partitionBy(F.floor(F.col("pair") / CODES))


def random_score(text: Column, model: Column) -> Column:
    """Mean log-likelihood ratio a character: above 0 the text looks more like a random string."""
    total = F.aggregate(pair_codes(text), F.lit(0.0), lambda s, p: s + F.element_at(model, p + 1))
    return total / F.greatest(F.char_length(text), F.lit(1))


def labelled_samples(docs: DataFrame, max_docs: int = 2000) -> DataFrame:
    """Training strings ``(text, secret)`` from at most ``max_docs`` documents.

    Ordinary samples are words of letters, digits, hyphens and underscores that hold no known
    secret.  Random samples are the known secrets, and digests of the same words written
    in base 64, hexadecimal and upper-case letters with digits, the alphabets of keys.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"))
    known = texts.select(F.explode(known_spans(F.col("text"))).alias("s")).select(
        F.regexp_extract("s.match", r"([A-Za-z0-9+/_.=-]+)$", 1).alias("text"), F.lit(True).alias("secret")
    )
    clean = reduce(lambda t, k: F.regexp_replace(t, k[1], " "), KNOWN, F.col("text"))
    words = (
        texts.select(F.explode(F.regexp_extract_all(clean, F.lit(r"(?<![^\s])[A-Za-z][A-Za-z0-9_-]{5,}(?![^\s.,;:!?])"), F.lit(0))).alias("text"))
        .distinct()
    )
    digest = F.unhex(F.sha2("text", 256))
    forms = F.array(
        F.base64(digest), F.sha2("text", 224), F.translate(F.upper(F.base64(digest)), "+/=", "")
    )
    made = words.where(F.pmod(F.xxhash64("text"), F.lit(8)) == 0).select(F.explode(forms).alias("text"), F.lit(True).alias("secret"))
    return words.select("text", F.lit(False).alias("secret")).unionByName(known).unionByName(made)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then in the order of ``KNOWN``."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KNOWN) for x in (k[0], i)])
    found = F.concat(*[spans(text, *k) for k in KNOWN])
    ranked = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.element_at(order, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(ranked), lambda r: r["span"])


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 0.5) -> DataFrame:
    """Secrets in each row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``known`` (spans of the known forms) and ``added`` (other strings
    whose mean log-likelihood ratio under ``model`` is above ``threshold``); spans are
    structs with ``start``, ``kind``, ``end`` (exclusive, code points) and ``match``.
    ``added`` never overlaps ``known``.  Whole texts are searched.  A NULL or empty text has
    no spans; rows that repeat a ``doc_id`` are each searched.
    """
    ratios = F.array(*[F.lit(float(x)) for x in model]) if len(model) <= 64 else F.from_json(
        F.lit("[" + ",".join(f"{x:.5f}" for x in model) + "]"), "array<double>"
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", known_spans(text).alias("known"), spans(text, RANDOM_KIND, CANDIDATE).alias("maybe"))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    added = F.filter("maybe", lambda s: apart(s) & (random_score(s["match"], ratios) > threshold))
    return found.select("doc_id", "known", added.alias("added"))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
