"""Toxicity of texts, judged by clauses that a weighted pattern grammar matches.

Words fall into a few classes: insults (patterns with weights, learned from labelled texts), threats,
persons they may aim at, negations and words that report speech.  Small finite-state
transducers read the classes one after another: each rewrites what it understands (an insult after "not" becomes a
denied insult, one after "said" a reported one) and hands the rest on.  Composed into one
machine, they turn each clause into events, and a text's events into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from .components import stored
from .words import Words, mix, slices, window_hashes, word_hashes

# Words that give an insult its context, in English, German, French and Spanish.
NEGATIONS = "not no never isn't aren't don't kein keine nicht nie pas jamais ni nunca".split()
REPORTS = "said says told wrote claimed quoted sagte sagt schrieb dit écrit dijo dice escribió".split()
PERSONS = "you your he she they him her them du dich ihr euch tu toi vous usted ustedes ellos".split()
ANNOUNCEMENTS = "will gonna shall should must werde wirst vais voy".split()
HARMS = "kill hurt beat burn shoot stab töten schlagen tuer frapper matar golpear".split()

OTHER, NEGATION, REPORT, PERSON, ANNOUNCEMENT, HARM, INSULT, END = range(8)
AIMED, DENIED, REPORTED, THREAT = range(8, 12)  # what the transducers write
EVENTS = [INSULT, AIMED, DENIED, REPORTED, THREAT]
SYMBOLS = 12
SCOPE = 3  # words that a negation or announcement reaches
MARKS = " \t\n\r\f\v.,;:!?…|\"'“”„«»()[]{}*_-"

Step = Callable[[int, int], tuple[int, int]]


def _countdown(state: int, symbol: int, starts: int) -> int:
    """Words left of the scope that ``starts`` opens."""
    return SCOPE if symbol == starts else 0 if symbol == END else max(state - 1, 0)


def _negation(state: int, symbol: int) -> tuple[int, int]:
    written = {INSULT: DENIED, HARM: OTHER}.get(symbol, symbol) if state else symbol
    return _countdown(state, symbol, NEGATION), written


def _threat(state: int, symbol: int) -> tuple[int, int]:
    return _countdown(state, symbol, ANNOUNCEMENT), (THREAT if state else OTHER) if symbol == HARM else symbol


def _target(state: int, symbol: int) -> tuple[int, int]:
    return int(symbol != END and (state or symbol == PERSON)), AIMED if state and symbol == INSULT else symbol


def _report(state: int, symbol: int) -> tuple[int, int]:
    quoted = state and symbol in (INSULT, AIMED, DENIED, THREAT)
    return int(symbol != END and (state or symbol == REPORT)), REPORTED if quoted else symbol


def compose(*machines: Step) -> tuple[np.ndarray, np.ndarray]:
    """One transducer that passes what each machine writes on to the next.

    Returns tables of the following state and the written symbol by ``[state, symbol]``; it starts in state 0.
    """
    numbers, following, written = {(0,) * len(machines): 0}, [], []
    for states in (queue := list(numbers)):
        following.append([]), written.append([])
        for symbol in range(SYMBOLS):
            reached = []
            for machine, state in zip(machines, states):
                state, symbol = machine(state, symbol)
                reached.append(state)
            if tuple(reached) not in numbers:
                numbers[tuple(reached)] = len(numbers)
                queue.append(tuple(reached))
            following[-1].append(numbers[tuple(reached)])
            written[-1].append(symbol)
    return np.array(following), np.array(written)


def _patterns(word: str) -> list[str]:
    """The word itself and its beginnings of three letters or more, which match longer words only."""
    return [word + "$", *(word[:n] + "+" for n in range(3, len(word)))]


def _plain(distinct: pa.Array) -> pa.Array:
    return pc.utf8_trim(distinct, characters=MARKS)


class ToxicityModel:
    """Insult patterns with weights, and how much each kind of event says about a text."""

    def __init__(self, insults: dict[str, float], weights: np.ndarray | None = None):
        self.insults = insults
        self.weights = weights
        self.following, self.written = (table.tolist() for table in compose(_negation, _threat, _target, _report))
        self.classes = {word: kind for kind, words in (
            (NEGATION, NEGATIONS), (REPORT, REPORTS), (PERSON, PERSONS), (ANNOUNCEMENT, ANNOUNCEMENTS), (HARM, HARMS)
        ) for word in words}
        self.stems = {pattern[:3] for pattern in insults}

    def _weight(self, word: str) -> float:
        """The greatest weight of a pattern that matches the word."""
        if word[:3] not in self.stems:
            return 0.0
        return max((self.insults.get(pattern, 0.0) for pattern in _patterns(word)), default=0.0)

    def events(self, texts: pa.Array) -> np.ndarray:
        """For each text (rows), a constant and the strength of each kind of event (columns)."""
        words = Words(pc.utf8_lower(pc.fill_null(texts, "")))
        plain = _plain(words.distinct).to_pylist()
        weights = np.fromiter(map(self._weight, plain), float, len(plain))
        kinds = np.fromiter((self.classes.get(word, OTHER) for word in plain), np.int64, len(plain))
        kinds[weights > 0] = INSULT
        ends = pc.match_substring_regex(words.distinct, r"[.!?…|]\W*$").to_numpy(zero_copy_only=False)
        stream, stops = kinds[words.codes], np.flatnonzero(ends[words.codes])
        stops = np.union1d(stops, words.ends[words.counts > 0] - 1)
        hits = np.flatnonzero((stream == INSULT) | (stream == HARM))
        found = np.zeros((len(texts), len(EVENTS)))
        for clause in np.unique(np.searchsorted(stops, hits)):  # other clauses write no events
            first, last = stops[clause - 1] + 1 if clause else 0, stops[clause] + 1
            row, state = np.searchsorted(words.ends, first, side="right"), 0
            for at, symbol in enumerate(stream[first:last].tolist(), first):
                event = self.written[state][symbol]
                state = self.following[state][symbol]
                if event in EVENTS:
                    found[row, EVENTS.index(event)] += weights[words.codes[at]] if symbol == INSULT else 1.0
        return np.column_stack([np.ones(len(texts)), np.log1p(found)])

    def fit(self, events: np.ndarray, toxic: np.ndarray, trust: float = 1.0) -> None:
        """Logistic regression from events to labels, drawn to a first guess where labels are few."""
        guess = np.array([-3.0, 3.0, 3.0, 1.0, 1.0, 3.0])
        pull = trust * np.array([0.01, 1, 1, 1, 1, 1])
        self.weights = guess.copy()
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(events @ self.weights, -30, 30)))
            slope = events.T @ (toxic - chance) - pull * (self.weights - guess)
            curve = (events * (chance * (1 - chance))[:, None]).T @ events + np.diag(pull)
            step = np.linalg.solve(curve, slope)
            self.weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.events(texts) @ self.weights, -30, 30)))


SKETCHES = [f"sketch{n}" for n in range(4)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hashes of five neighbouring words under several orders, which near copies mostly share."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part["text"])
            hashes = word_hashes(words.distinct)[words.codes]
            least = np.zeros((len(SKETCHES), part.num_rows), np.uint64)
            for i, (end, count) in enumerate(zip(words.ends, words.counts)):
                if count:
                    shingles = window_hashes(hashes[end - count : end], min(count, 5))
                    least[:, i] = [mix(shingles, salt).min() for salt in range(len(SKETCHES))]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(row.view(np.int64)) for row in least)], names=[*part.schema.names, *SKETCHES])


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold a word that each pattern matches."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = _plain(Words(pc.utf8_lower(pa.array([text.as_py()]))).distinct).to_pylist()
            counts[toxic].update({pattern for word in words for pattern in _patterns(word)})
    every = list(counts[0] | counts[1])
    columns = [pa.array([count[pattern] for pattern in every], pa.int64()) for count in counts]
    yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *columns], names=["pattern", "clean", "toxic"])


def _surprise(clean: F.Column, toxic: F.Column, n_clean: int, n_toxic: int) -> F.Column:
    """Log-likelihood ratio: how surely a pattern is more frequent in toxic texts than in others."""
    term = lambda n, share: F.when(n > 0, n * F.ln(n / ((clean + toxic) * share))).otherwise(0.0)
    share = n_toxic / (n_toxic + n_clean)
    return F.when(toxic / n_toxic > clean / n_clean, 2 * (term(toxic, share) + term(clean, 1 - share))).otherwise(0.0)


def strongest(patterns: dict[str, float]) -> set[str]:
    """Patterns such that none of their beginnings or continuations is surer; of equal ones, the longest."""
    order = lambda pattern: (patterns[pattern], len(pattern), pattern)
    kept = set()
    beaten: dict[str, tuple] = {}
    for pattern in sorted(patterns, key=order, reverse=True):
        stem = pattern[:-1]
        starts = [stem[:n] + "+" for n in range(3, len(stem))]
        if pattern not in beaten and not any(start in kept for start in starts):
            kept.add(pattern)
        beaten.update(dict.fromkeys(starts))
    return kept


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, surprise: float = 24.0) -> ToxicityModel | None:
    """Learn a :class:`ToxicityModel` from ``docs(doc_id, text, ...)`` and ``labels(doc_id, toxic, ...)`` with ``toxic`` 0 or 1.

    Learns from about ``max_docs`` texts of each label, chosen by a hash of their ids.  Three quarters of them
    give the patterns and their weights (those with a log-likelihood ratio of ``surprise`` or more), the
    others the meaning of events, so that chance patterns aren't trusted.  Only patterns and events of these
    texts go to the driver.  Rows without text or label are left out; without texts of both labels the result is None.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {row["toxic"]: row["n"] for row in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    draw = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    wanted = labels.where(draw(1) < F.when(F.col("toxic") == 1, max_docs / sizes[1]).otherwise(max_docs / sizes[0]))
    chosen = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    # Words of a text that has many copies would look like insults, or like harmless words.
    schema = StructType([*chosen.schema.fields, *(StructField(name, LongType()) for name in SKETCHES)])
    chosen = chosen.mapInArrow(_sketch, schema)
    for name in SKETCHES:
        chosen = chosen.dropDuplicates([name, "toxic"])
    chosen = stored(chosen.drop(*SKETCHES))
    for_patterns = chosen.where(draw(2) < 0.75)
    sizes = [for_patterns.where(F.col("toxic") == label).count() for label in (0, 1)]
    if not all(sizes):
        return None
    counted = for_patterns.select("text", "toxic").mapInArrow(_count_patterns, "pattern string, clean long, toxic long")
    counted = counted.groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    sure = _surprise(F.col("clean"), F.col("toxic"), *sizes)
    found = {row["pattern"]: row for row in counted.withColumn("sure", sure).where(F.col("sure") >= surprise).collect()}
    insults = {}
    for pattern in strongest({pattern: row["sure"] for pattern, row in found.items()}):
        shares = [(found[pattern][label] + 0.5) / (n + 1) for label, n in zip(("clean", "toxic"), sizes)]
        insults[pattern] = float(np.log(shares[1] / shares[0]))
    model = ToxicityModel(insults)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(list(model.events(part["text"]))), part["toxic"]], names=["events", "toxic"])

    rest = chosen.where(draw(2) >= 0.75).select("text", "toxic").mapInArrow(describe, "events array<double>, toxic int").collect()
    model.fit(np.array([row["events"] for row in rest]).reshape(-1, len(EVENTS) + 1), np.array([row["toxic"] for row in rest], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) to every row of ``docs(text, ...)``.

    Whole texts are scored; NULL counts as empty, and a text without events gets the same low score as an
    empty one.  Without a model every score is 0.  Other columns are kept; an earlier ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = [*part.columns, pa.array(shared.value.scores(part["text"]))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
