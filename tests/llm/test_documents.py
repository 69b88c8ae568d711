"""Operators on training text against plain Python statements of the same results."""

import hashlib
import os
import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteflow.llm import chat, contamination, exact, language, lines, neardup, packing, pages, repeats, secrets
from quoteflow.llm.components import connected_components, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, component long, keep_id string"  # two columns clash with results


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], DOC)


def sentence(start, count):
    return " ".join(f"w{start + i}" for i in range(count))


ODD = [None, "", "  \n\t", "a", "a", "word", "!?", "\x0b"]
LONG = sentence(0, 30_000)


def test_exact_duplicates_also_when_digests_collide(spark):
    texts = [*ODD, "a  b", "a\tb", "a b ", LONG, LONG]
    for digest in (F.md5, lambda c: F.lit("same")):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(documents(spark, texts), digest).collect()}
        plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
        assert got == {i: (plain.index(t), plain.count(t), plain.index(t) == i) for i, t in enumerate(plain)}


def test_chat_examples_train_each_reply_once(spark):
    # Made-up turns that hold the template's own marks and escapes.
    talk = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "\\<|turn|>\\"), (1, 2, "user", None), (1, 3, "assistant", "b\n"),
            (2, 0, "user", "x"), (None, None, None, "")]
    turns = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    examples = chat.chat_examples(turns)
    assert examples.where("conv_id = 1").count() == 2
    texts = [r[0] for r in examples.where("conv_id = 1").orderBy("example").select(chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars"))).collect()]
    assert texts == ["\\<|turn|>\\", "b\n"]
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars) for r in chat.chat_digest(examples).collect()}
    sha = lambda rows: hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert got == {1: (4, sha(talk[:4]), 12), 2: (1, sha(talk[4:5]), 0), None: (1, sha(talk[5:]), 0)}


def test_secrets_by_pattern_and_by_character_model(spark):
    key = "q7Rk2ZpX9vLm4TnB8sWd3HyC"  # made up for the test, as are all values below
    texts = [*ODD, "é token = abc123 and", f"see {key} here", "AKIA" + "B7" * 8 + " " + "0f" * 12, "secret: token: abcdefgh", "internationalisation-of-everything"]
    words = ["connection", "identifier", "transaction", "documentation", "internationalisation", "everything", "response_handler"] * 20
    random = [hashlib.sha256(str(i).encode()).hexdigest().upper()[:9] + key[i % 20 :] + key[::-1][i % 17 :] for i in range(80)]
    samples = spark.createDataFrame([(w, False) for w in words] + [(r, True) for r in random] + [(None, True)], "text string, secret boolean")
    found = secrets.find_secrets(documents(spark, texts), secrets.train_character_models(samples)).orderBy("doc_id")
    spans = [[f"{s.kind}:{s.start}:{s.end}" for s in (*r.known, *r.added)] for r in found.collect()]
    assert spans == [[]] * len(ODD) + [["assign:2:16"], ["random:4:28"], ["access:0:20", "hex:21:45"], [], []]


def test_packing_is_gapless_and_near_the_lower_bound(spark):
    marked = ["a <|endoftext|> b", "x<|endoftext|>", "<|endoftext|>  y", " <|endoftext|>\n<|endoftext|"]
    texts = [*ODD, *marked, *[sentence(i * 7, 3 + i * 13 % 900) for i in range(150)]]
    packed = packing.pack_pieces(packing.token_pieces(documents(spark, texts)), 1024).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, rows in packed.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.sort_values("piece").ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, packing.END_ID]
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 1024
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 1024) * 1.02 + 1


def check_near_duplicates(spark, texts):
    """Compare groups of near duplicates with a comparison of all pairs."""
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    top = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    for _ in texts:
        for i, j in links:
            top[i] = top[j] = min(top[i], top[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), top[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark):
    base = [sentence(1000 * k, 60) for k in range(4)]
    edited = [" ".join("x%d" % i if j == i else w for j, w in enumerate(b.split())) for b in base for i in range(2, 60, 6)]
    check_near_duplicates(spark, [*ODD, *base, *edited, base[0].upper(), LONG])


def test_stored_tables_leave_no_shuffled_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = shuffled()
    rows = stored(spark.range(1000).repartition(4, "id"))
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:  # files go in the background
        time.sleep(0.1)
    assert not shuffled() - before and rows.count() == 1000


def test_near_duplicates_that_agree_in_few_coordinates(spark):
    # Made-up words, chosen because these two texts agree in only 30 coordinates although 3 of their 4 shingles are the same.
    words = [f"{w}203850" for w in "one two three four five six seven eight".split()]
    check_near_duplicates(spark, [" ".join(words), " ".join(words[:-1])])


def test_signing_a_full_batch_takes_little_memory():
    texts = [sentence(i, 400) for i in range(7000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7000)), "text": texts})
    assert batch.nbytes > 15_000_000
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in neardup._signatures(iter([batch]))) == 7000
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_near_duplicates_in_a_group_of_copies_that_mostly_differ_too_much(spark):
    rng = np.random.default_rng(5)
    copies = []
    for i in range(150):
        words = sentence(0, 120).split()
        for place in rng.choice(120, rng.integers(1, 8), replace=False):
            words[place] = rng.choice(["", "the", f"y{i}"])
        copies.append(" ".join(words))
    check_near_duplicates(spark, copies)


def test_few_pairs_of_edited_copies_are_left_for_the_second_pass(spark, monkeypatch):
    # Made-up copies of one text; those with many edits are similar to few others.
    rng = np.random.default_rng(6)
    copies = [sentence(0, 150)]
    for i in range(400):
        words = copies[0].split()
        for place in rng.choice(150, rng.integers(1, 8), replace=False):
            words[place] = rng.choice(["the", f"y{i}"])
        copies.append(" ".join(words))
    left, find = [], neardup._open_pairs
    monkeypatch.setattr(neardup, "_open_pairs", lambda *args: left.append(find(*args)) or left[0])
    check_near_duplicates(spark, copies)
    assert left[0].count() < 3 * len(copies)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_windows_equal_brute_force(spark):
    shared = sentence(500, 50)
    texts = [*ODD, f"a b {shared} c", f"{shared} d", "z " * 40, sentence(0, 34), sentence(0, 34), sentence(900, 35), sentence(900, 35), LONG]
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = {}
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(documents(spark, texts)).collect()} == want


def test_repeats_keep_rows_without_an_id_of_their_own(spark):
    shared = sentence(500, 40)
    rows = [(None, "a b"), (None, f"c {shared}"), (1, f"{shared} d"), (1, "e"), (1, "e"), (2, shared), (2, shared), (3, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, (t or "").replace(shared, "").strip()) for i, t in rows]
    assert sorted(map(str, ((r.doc_id, r.kept) for r in found))) == sorted(map(str, want))


def test_questions_with_other_values_are_leaks_if_the_values_fit(spark):
    # Made-up questions; the second document exchanges values without keeping them apart.
    item = "If Anna buys 12 apples and Tom eats 5 of the 12 apples how many apples are left for Anna today"
    texts = [*ODD, "so " + item.replace("12", "30").replace("Anna", "Maria"), item.replace("the 12", "the 13").replace("for Anna", "for Eve"), LONG]
    items = spark.createDataFrame([(1, item, 0), (1, item, 0), (2, None, 0), (3, "a b", 0)], "item_id long, text string, doc_id int")
    found = contamination.benchmark_leaks(documents(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(len(ODD), 1)]


def test_questions_are_leaks_in_any_capitals(spark):
    # A made-up question, copied word by word.
    item = "On Monday morning Anna gave Tom 12 apples and in April Maria gave Peter 5 pears so how many did Tom get"
    texts = [item, item.lower(), item.upper(), item.title(), item.lower().replace("apples and in april", "old coins but")]
    found = contamination.benchmark_leaks(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.share) for r in found.collect()) == [(i, 1.0) for i in range(4)]


def test_common_lines_keep_their_first_place(spark):
    notice = "All rights reserved, see page number %d of this notice"
    texts = [None, "", *[f"text {i} of its own, long enough to count\n {notice % i}" for i in range(6)], "short\nshort"]
    left = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    want = {i: (t, 0) for i, t in enumerate(texts)}
    for i in range(3, 8):
        want[i] = ("", 2)
    assert left == want and lines.within_edits("kitten", "sitting", 3) and not lines.within_edits("kitten", "sitting", 2)


def test_short_lines_of_many_documents_go(spark):
    texts = [f"Share\n\nown {i}\n{'la' if i < 9 else 'lo'}\n{'ha' * (i == 3)}" for i in range(12)] + ["refrain\n" * 12]
    left = [r.text for r in lines.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], *[t.removeprefix("Share\n") for t in texts[1:]]]


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train_languages(docs.where("doc_id % 2 = 0"))
    found = language.identify_language(docs.where("doc_id % 2 = 1"), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = language.identify_language(documents(spark, [*ODD, LONG]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [not re.search("[a-z]", t or "") for t in [*ODD, LONG]]
    assert language.train_languages(docs.where("lang is null")) is None


def test_corpus_without_languages_keeps_its_texts(spark):
    docs = documents(spark, [*ODD, "é"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.lang) for r in kept] == [("a", None), ("a", None), ("word", None), ("é", None)]


def test_main_text_with_and_without_an_article(spark):
    # Made-up pages.
    menu = "<nav><a>Home</a></nav><div class='side-bar sidebar'>More</div>"
    page = f"<body>{menu}<article><h1>A &amp; B</h1><p>One<b> two<p>three<br>four<div class=comments>no</div></article><footer>f</footer>"
    plain = [(10 + i, "http://b.example/", f"<div id=top>Same words</div><div id=text>Text {i}</div><script>x='<p>'</script>") for i in range(9)]
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "x", "")] + plain
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two\nthree four", 2: "", 3: ""} | {10 + i: f"Text {i}" for i in range(9)}


def test_articles_and_their_headers_stay_whatever_their_names(spark):
    # Made-up pages; the second site has enough of them to tell its boilerplate.
    page = "<body class=has-sidebar><div class='wrap no-sidebar'><article class='post has-sidebar'><header class='entry-header'><h1>Title %d</h1></header>" \
           "<div class='share-text'>Text %d</div><div class='share-bar'>Share this</div></article></div></body>"
    rows = [(0, "http://a.example/", page % (0, 0))] + [(i, "http://b.example/", page % (i, i)) for i in range(1, 11)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Title 0\nText 0\nShare this"} | {i: f"Title {i}\nText {i}" for i in range(1, 11)}


@pytest.mark.parametrize("count", [1, 12])
def test_comments_and_adverts_go_wherever_they_stand(spark, count):
    # Made-up pages with comments in articles of their own and adverts between paragraphs.
    page = "<body class='comments-open'><article class='post no-comments'><p>Text %d</p><div class='ad-slot'>Buy %d</div><p>More</p>" \
           "<article class='comment odd'>Nested %d</article></article><section class='comments-area'><article class='comment-body'>Me too %d</article></section></body>"
    rows = [(i, "http://a.example/", page % (i, i, i, i)) for i in range(count)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}\nMore" for i in range(count)}


def test_pages_keep_their_text_on_a_site_with_many_copies(spark):
    # Made-up pages: 40 equal ones and 10 others.
    texts = ["Same"] * 40 + [f"Text {i}" for i in range(10)]
    rows = [(i, "http://a.example/", f"<div id=top>Our site</div><div id=text>{t}</div>") for i, t in enumerate(texts)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.text for r in found.collect()] == texts


@pytest.mark.parametrize("operator", [
    exact.exact_duplicates, packing.token_pieces, neardup.near_duplicates, repeats.remove_repeats, lines.drop_repeated_lines,
    lambda d: packing.pack_pieces(packing.token_pieces(d)),
])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_lines_go_only_for_a_similar_line_that_stays(spark):
    # Chains of single edits mustn't remove lines that differ by more.
    texts = [f"Exam question {i:02} asks for an answer\nown words {i * 7919}" for i in range(100)]
    left = lines.drop_repeated_lines(documents(spark, texts)).collect()
    gone = {r.doc_id for r in left if r.n_removed}
    near = {i for i in range(1, 100) if i < 10 or i % 10 == 0}
    assert gone == near


def test_variants_of_common_lines_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    letters = np.array(list("abcdefgh "))
    bases = ["".join(rng.choice(letters, 40)).replace(" ", "x") for _ in range(12)]
    rows = []
    for i in range(300):
        line = list(bases[i % 12])
        for _ in range(rng.integers(0, 3)):
            at = rng.integers(0, 40)
            line[at : at + rng.integers(0, 2)] = rng.choice(letters[:8], rng.integers(0, 2))
        rows.append("".join(line))
    counts = Counter(rows)
    order = sorted(counts, key=lambda line: (-counts[line], rows.index(line)))
    near = {x: {y for y in order[: order.index(x)] if lines.within_edits(x, y, 1)} for x in order}
    found = {r.doc_id: r.n_removed for r in lines.drop_repeated_lines(documents(spark, rows)).collect()}
    leaders = {line for line in order if not near[line]}
    for i, line in enumerate(rows):
        if found[i]:
            assert counts[line] > 1 or near[line]
        elif near[line] & leaders:  # a variant of a line that stays
            leader = min(near[line] & leaders, key=order.index)
            assert counts[leader] + sum(counts[x] for x in order if leader in near[x]) < 5


@pytest.mark.parametrize("edits, crowd", [(1, 2), (1, 8), (2, 8)])
def test_all_pairs_of_similar_lines_are_found(spark, edits, crowd):
    # Made-up variants of two lines, so that most share a half with many others.
    rng = np.random.default_rng(edits + crowd)
    found = {"a line that many have", "another line of theirs", *[f"a line that many hav{c}" for c in "abcdfghijklm"], *[f"a line{c} that many have" for c in "abcdfghijklm"]}
    while len(found) < 150:
        line = list(rng.choice(sorted(found)))
        at = rng.integers(0, len(line))
        line[at : at + rng.integers(0, 2)] = rng.choice(list("abc"), rng.integers(0, 2))
        found.add("".join(line))
    texts = dict(enumerate(sorted(found)))
    rows = spark.createDataFrame(list(texts.items()), "id long, line string")
    keys = F.array(*[key for key, _ in lines.segment_keys(F.col("line"), F.char_length("line"), edits)])
    links = lines.similar_lines(rows, rows.select("id", (-F.col("id")).alias("place"), keys.alias("keys")), edits, crowd).collect()
    want = [(a, b) for a in texts for b in texts if a < b and lines.within_edits(texts[a], texts[b], edits)]
    assert sorted((r.id, r.leader) for r in links) == want
