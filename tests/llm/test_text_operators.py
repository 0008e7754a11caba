"""Text operators against brute-force versions, round trips and held-out labels.

All texts, personal data and pages here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import uuid
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlane.llm import archive, html_text, language_model, mixing, nearest, ngram_join, personal, quality, tokens, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [(i, t, None, ["a", "b", None][i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 4, 9, 80, 200]))) for _ in range(60)]
    made += [made[3], made[4] + " more", made[5].upper(), made[9].replace("w1 ", "x ", 1)]
    return [*made, None, "", " \n\t", "same line\nsame line\n\nsame line", "word " * 3000, "é" * 500 + " # $ %"]


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_quality_measures_match_plain_python(spark, texts):
    rows = quality.measure(documents(spark, texts)).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert r.n_words == len(w) and r.word_chars == sum(map(len, w))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_clean_documents_of_a_failing_host_stay(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(i, "short", None, "bad", 5) for i in range(50)] + [(99, clean, None, "bad", 1)], DOCS)
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [99]


def test_limits_follow_the_record_of_the_host(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    texts = {"clean": clean, "some": clean + " #" * 17, "junk": clean + " #" * 60}
    hosts = {"good": ["clean"] * 40 + ["some", "junk"], "bad": ["clean"] * 3 + ["some"] + ["junk"] * 40}
    rows = [(i, texts[kind], kind, host, None) for i, (host, kind) in enumerate((h, k) for h, kinds in hosts.items() for k in kinds)]
    kept = Counter((r.source, r.lang) for r in quality.keep_good(spark.createDataFrame(rows, DOCS)).collect())
    assert kept == {("good", "clean"): 40, ("good", "some"): 1, ("bad", "clean"): 3}


def edited_copies():
    """Copies of one text with ever more changed words, copies of those, and shortened ones."""
    rng = random.Random(8)
    made = [[f"w{i}" for i in range(120)]]
    for i in range(260):
        words = list(made[0] if i % 3 else rng.choice(made))
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(400)}"
        made.append(words[: rng.choice([130, 130, 108, 97, 90])])
    rng.shuffle(made)
    return [" ".join(w) for w in made]


@pytest.mark.parametrize("kind", ["odd", "copies"])
def test_join_finds_the_components_of_all_pairs(spark, texts, kind):
    texts = texts if kind == "odd" else edited_copies()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = ngram_join.join_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_rows_do_not_link_different_documents(spark):
    words = lambda name, begin, end: [f"{name}{i}" for i in range(begin, end)]
    whole, start, end = words("w", 0, 1000), words("w", 0, 780) + words("x", 0, 220), words("y", 0, 220) + words("w", 220, 1000)
    other = [f"v{w}" for w in whole], [f"v{w}" for w in start], [f"v{w}" for w in end]
    # Document 1 is there twice; document 3 has two texts, each as far from document 4.
    rows = [(0, start), (1, whole), (1, whole), (3, other[1]), (3, other[2]), (4, other[0])]
    docs = spark.createDataFrame([(i, " ".join(w), None, None, None) for i, w in rows], DOCS)
    assert {(r.doc_id, r.component_id) for r in ngram_join.join_groups(docs).collect()} == {(i, i) for i, _ in rows}
    assert sorted(r.doc_id for r in ngram_join.keep_one(docs).collect()) == [0, 1, 3, 4]


def test_personal_data_is_found_and_masked(spark):
    texts = ["mail a@b.c_d@e.f or 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, tel +1 (375) 555-3132.", "300.1.1.1 and 4111 1111 1111 1112", None, ""]
    found = personal.detect(documents(spark, texts)).select("doc_id", personal.described(F.col("__base")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {0: "email:5:10,email:10:16,ip:20:27,ip:28:35", 1: "card:5:24,phone:30:47", 2: "", 3: "", 4: ""}
    masked = {r.doc_id: r.text for r in personal.redact(documents(spark, texts)).collect()}
    assert masked[1] == "card <card>, tel <phone>." and masked[3] is None and masked[4] == ""


def test_numbers_beyond_the_fixed_patterns_are_masked(spark):
    # Made-up numbers; the cards, the account and the passport belong to nobody.
    rng = random.Random(6)
    usual = [f"call {n} or +1 (375) 555-{n:04} or card 4111 1111 1111 1111 on 2024-01-{n % 28 + 1:02}, order {rng.randrange(10**7, 10**8)}" for n in range(300)]
    hidden = ["7536784127813050 4845168114407329", "4111 1111 1111 1111 5500 0000 0000 0004", "phone: 2125550123", "iban DE89370400440532013000", "iban: DE89 3704 0044 0532 0130 00", "passport C01X00T47"]
    masked = {r.doc_id: r.text for r in personal.redact(documents(spark, [f"so {h} it is" for h in hidden] + usual)).collect()}
    assert [masked[i] for i, h in enumerate(hidden) if re.search("[0-9]", masked[i])] == []
    assert all(re.search("2024-01-[0-9]{2}, order [0-9]{8}$", masked[i]) for i in range(len(hidden), len(masked)))


def test_personal_data_in_long_texts_keeps_its_places(spark):
    # Made-up numbers; enough of them to fill several blocks of matches and pieces of text.
    line = "call +49 30 1234567, card 23-4111 1111 1111 1111 or é 10.0.0.1 and x@y.org, 12 34\n"
    n = 700
    docs = spark.createDataFrame([(1, line), (2, line * n)], "doc_id long, text string")
    found = personal.detect(docs).select("doc_id", F.transform("__spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("s"))
    spans = {r.doc_id: [tuple(s) for s in r.s] for r in found.collect()}
    assert (line.index("4111"), line.index("4111") + 19, 4) in spans[1]
    assert sorted(spans[2]) == sorted((a + i * len(line), b + i * len(line), k) for i in range(n) for a, b, k in spans[1])
    masked = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert masked[2] == masked[1] * n and "4111" not in masked[1] and "x@y.org" not in masked[1]


def test_search_is_exact_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 40)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(4)]) for i in range(200)]
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [math.inf, 0.0, 0.0, 0.0]), (903, [math.nan, 0.0, 0.0, 0.0])]
    vectors = nearest.quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.top_k(vectors, vectors.filter("id % 20 = 0")).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    for q in range(0, 200, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores[:5]]


def test_search_does_not_broadcast_the_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 20)
    vectors = nearest.quantized(spark.range(60).selectExpr("id as vec_id", "array(id % 7 / 10d, id % 5 / 10d) as embedding"))
    plan = nearest.top_k(vectors, vectors.filter("id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [other" in plan and "BroadcastHashJoin [other" not in plan


def test_search_plan_does_not_grow_with_the_shards(spark, monkeypatch):
    vectors = nearest.quantized(spark.range(60).selectExpr("id as vec_id", "array(id % 7 / 10d, id % 5 / 10d) as embedding"))
    plans = []
    for rows in (30, 1):
        monkeypatch.setattr(nearest, "SHARD_ROWS", rows)
        plan = nearest.top_k(vectors, vectors.filter("id % 20 = 0"))._jdf.queryExecution().analyzed().toString()
        plans.append(len(plan.split(",")))
    assert plans[0] == plans[1]


def test_language_model_counts_are_exact_and_pairs_help(spark):
    rng = random.Random(3)
    texts = [" ".join(f"a{x} b{x}" for x in rng.choices(range(30), k=40)) for _ in range(80)] + [None, "A0 b0"]
    docs = documents(spark, texts)
    rows = language_model.score(docs, F.col("doc_id") % 4 != 0).collect()
    words = {i: [*(t or "").lower().split(), "\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == n and r.n_tokens == len(words[r.doc_id])
    held_out = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<header><h1>Site</h1></header><div class="cookie-notice">We use cookies to make the site better for you and all.</div>
    <div><h2>Title</h2><p>The story of the man who was in the house and did not want to leave is long &amp; old.</p><p>Yes.</p></div>
    <div id=comments><p>I think that this is the best of all the stories that I have read in my life.</p></div><footer>All rights</footer>"""
    assert html_text.main_text(page).split("\n")[-1] == "Yes." and "cookies" not in html_text.main_text(page)
    assert "I think" not in html_text.main_text(page) and "long & old" in html_text.main_text(page)
    assert html_text.main_text("<article>hi<p>there\n you") == "hi\nthere you" and html_text.main_text("") == ""


@pytest.mark.parametrize(
    "page",
    [
        "<body class='right-sidebar'><article><p>The story</p></article><div class=sidebar>more</div></body>",
        "<html class=has-banner><body><article class='post has-banner'>The story</article></body></html>",
        "<div class='layout sidebar-left'><div class=widget>more</div><main id=comments-open><p>The story</main></div>",
        "<div class='page comments-open'><article>The story</article></div><ol class=comments><li><article id=c1>I agree</article></ol>",
        "<article>The story<div class=comments><article>I agree</article></div></article>",
        "<body class=modal-open><div>The story</div><div id=comments><article class=comment>I agree</article></div>",
    ],
)
def test_names_on_the_layout_do_not_drop_the_article(page):
    story = "The story of the man who was in the house and did not want to leave"
    assert html_text.main_text(page.replace("The story", story)) == story


@pytest.mark.parametrize(
    "text",
    [
        "Вчера в городе открылась новая библиотека, где жители могут бесплатно брать книги, слушать лекции и работать за компьютером до позднего вечера каждый день.",
        "昨日、市内に新しい図書館が開館し、" * 10,
    ],
)
def test_articles_in_languages_without_known_stop_words_are_kept(text):
    links = "<div>" + "".join(f"<a href='/{i}'>Раздел {i}</a> " for i in range(9)) + "</div>"
    assert html_text.main_text(f"<body>{links}<h1>Новости</h1><p>{text}</p>{links}</body>").split("\n")[-1] == text


def test_long_attribute_values_stay_out_of_the_text():
    inner = '<p class=sidebar>no</p> > ' * 400
    page = f"""<div data-a='{inner}' data-b="{inner}"><article title="{inner}"><p>The story</p></article></div><p>around</p>"""
    assert html_text.main_text(page) == "The story"
    # Quotes that are never closed, or only by the next tag, end with their own tag.
    assert html_text.main_text(f"<article><p class='a>{'one ' * 2000}</p><p class=\"b>two</p><a href=\"x\">three</a>") == f"{'one ' * 2000}".strip() + "\ntwo\nthree"
    assert html_text.main_text("<article>1 <b and 2 <p>three") == "1 <b and 2\nthree"


def test_archives_give_back_every_payload(spark, out_dir, monkeypatch):
    monkeypatch.setattr(archive, "SEGMENT_CHARS", 10)
    pages = {1: "abc\r\n\r\ndef\r\n\r\r\n\r\n" * 9, 2: None, 3: "", 4: "é" * 30, 5: "\r\n", 6: "é" * 30, 7: "1234567\r\n\r\n"}
    folder = f"{out_dir}/{uuid.uuid4().hex}"
    archive.write_archives(spark.createDataFrame([(k, "u v", v) for k, v in pages.items()], "page_id long, url string, html string"), folder)
    data, owner = {}, {}
    for r in sorted(archive.read_archives(spark, folder).collect(), key=lambda r: (r.page_id, r.chunk)):
        data[r.page_id] = data.get(r.page_id, b"") + r.data
        owner[r.page_id] = r.refers_to
    assert owner == {1: None, 2: 3, 3: None, 4: 6, 5: None, 6: None, 7: None}
    assert all(data[owner[k] or k] == (v or "").encode() for k, v in pages.items())


def test_toxic_words_are_learned_from_positives_and_unlabelled(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(200)], k=60)) + (" Nastyword!" if i % 5 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(toxicity.sample(docs, labels))).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0 and r.doc_id < 400) for r in scored)
    assert toxicity.train(toxicity.sample(docs, labels.filter("toxic = 0"))).weights == {}


def test_mix_reaches_its_targets_within_the_cap(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), None, "a" if i % 10 else None, i) for i in range(3000)], DOCS)
    rows = mixing.placed(docs)
    drawn = mixing.draw(rows, mixing.source_plan(rows)).collect()
    for source in ("a", None):
        own = [r for r in drawn if r.source == source]
        assert all(r.taken <= 3 * r["__size"] and len(r["__shards"]) * r["__size"] == r.taken for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_tokens_match_the_public_library_and_decode_back(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = tokens.vocabulary(f.read())
    same = tiktoken.Encoding("test", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*texts, "ab" * 500, "漢字 😀 it's", "<|endoftext|>"]
    for r in tokens.decode(tokens.encode(documents(spark, texts), path), path).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == same.encode_ordinary(text) and bytes(r.data) == text.encode()


def test_language_model_mixes_on_small_tables_and_keeps_all_columns(spark):
    texts = ["one two one two three", "one two four", "one two one two", "five one two", None, ""]
    docs = documents(spark, texts).withColumnsRenamed({"lang": "group", "source": "train"}).withColumn("id", F.lit(1))
    rows = language_model.score(docs, F.lit(True)).collect()
    assert {r.doc_id for r in rows} == set(range(6)) and rows[0].train in ("a", "b", None)
    assert all(r.score > r.base_score for r in rows if r.doc_id < 4)
