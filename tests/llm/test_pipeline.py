"""All stages in a row, on a made-up corpus with one case for each stage."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from quoteflow.llm import packing

NOTICE = "Every page of this collection ends with the same friendly notice"


@pytest.fixture(scope="module")
def corpus():
    """Texts by id: forty clean ones in two invented languages, then a near copy, one without letters, and a leak."""
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(3, 9)))
    texts = {i: " ".join(word("aeioklmn" if i % 2 else "uyprstvz") for _ in range(60)) for i in range(40)}
    item = " ".join(word("aeioklmn") for _ in range(25))
    words = texts[3].split()
    texts |= {100: " ".join([*words[:30], "other", *words[31:]]), 101: "12 34 !", 102: f"{texts[5][:40]} {item} {word('klmno')}"}
    return texts, item


def test_each_stage_takes_effect_and_clean_texts_stay(spark, corpus, tmp_path):
    texts, item = corpus
    rows = [(i, f"{t}\n{NOTICE}" if i < 15 else t, "odd" if i % 2 else "even", "made up", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(pieces["doc_id"].unique()) == list(range(40))
    encoding = packing.byte_level_encoding(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    noticed = 0
    for i, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        text = encoding.decode(ids[:-1].tolist())
        noticed += NOTICE in text
        assert ids[-1] == packing.END_ID and text.replace(NOTICE, "").strip() == texts[i]
    assert noticed == 1  # the line stays where it stands first


def test_an_empty_corpus_gives_no_sequences(spark, corpus, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_variants_go_although_a_common_line_stands_before_them(spark):
    # Made-up lines: the codes DEF and DEG are one edit apart, and ABC, which is more common, is like neither.
    codes = ["ABC"] * 6 + ["DEF"] * 3 + ["DEG"] * 2
    rows = [(i, f"own words {i * 7919}\nThis archive was made by machine QRS{code}TU in the cellar of the library", 0) for i, code in enumerate(codes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    left = corpus_pipeline.remove_common_lines(spark, docs, "").collect()
    assert {r.doc_id for r in left if "archive" in r.text} == {0, 6}
