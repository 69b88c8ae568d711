"""Toxicity on texts made up for the test: nonsense insults among nonsense words."""

import random

import pyarrow as pa

from quoteflow.llm.toxicity import EVENTS, ToxicityModel, score_toxicity, strongest, train_toxicity

WORDS = [a + b + c for a in ("ta", "ri", "lo", "me") for b in ("ku", "san", "pi") for c in ("no", "ra", "de", "")]


def sentence(rng, *extra):
    words = rng.choices(WORDS, k=12)
    for word in extra:
        words.insert(rng.randrange(12), word)
    return " ".join(words) + "."


def test_grammar_tells_how_an_insult_is_used():
    model = ToxicityModel({"blork$": 1.0, "grum+": 2.0})
    seen = lambda text: {event for event, strength in zip(EVENTS, model.events(pa.array([text], pa.string()))[0, 1:]) if strength}
    insult, aimed, denied, reported, threat = EVENTS
    assert seen("A blork!") == {insult} and seen("what Grumness") == {insult} and seen("grum blorks") == set()
    assert seen("You are a blork") == {aimed}
    assert seen("not a blork") == {denied} and seen("not of this kind of blork") == {insult}
    assert seen("She said you blork") == {reported} and seen("She said so. Blork") == {insult}
    assert seen("I will hurt you") == {threat} and seen("they never hurt") == set() and seen("it may hurt") == set()
    assert seen(None) == seen("") == set()


def test_only_the_surest_pattern_of_a_word_stays():
    assert strongest({"blork$": 5.0, "blo+": 5.0, "blor+": 4.0}) == {"blork$"}
    assert strongest({"blo+": 9.0, "blorka$": 5.0, "blorke$": 4.0, "tam$": 1.0}) == {"blo+", "tam$"}


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        toxic = int(i % 3 == 0)
        insults = ["grum" + rng.choice(WORDS), rng.choice(["blork", "zwit"])] if toxic else []
        rows.append((i, " ".join([sentence(rng), sentence(rng, *insults), sentence(rng)]), toxic, "x"))
    # Copies of one toxic text must not turn its words into insults.
    rows += [(1000 + i, " ".join(WORDS[:9]) + " uniquely", 1, "x") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where("doc_id % 2 = 0"))
    assert {pattern[:3] for pattern in model.insults} == {"blo", "zwi", "gru"}
    held = score_toxicity(docs.where("doc_id % 2 = 1 and doc_id < 1000"), model).join(labels, "doc_id").collect()
    assert sum((row.score >= 0.7) == row.toxic for row in held) >= 0.97 * len(held)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "blork"), (2, "blork " * 50_000)], "doc_id long, text string")
    assert train_toxicity(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")) is None
    assert {row.score for row in score_toxicity(docs, None).collect()} == {0.0}
    model = ToxicityModel({"blork$": 5.0})
    model.fit(model.events(pa.array(["blork", "fine"])), [1.0, 0.0])
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] < 0.5 < scores[2] <= scores[3] <= 1
    assert score_toxicity(docs.limit(0), model).collect() == []
