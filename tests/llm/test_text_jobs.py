"""Text jobs on small rows made up for the tests, nulls, empty and repeated texts included."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import leaks, licences, mixture, neighbours, pages, personal, repeats, similar, tokens, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, digest string"


def _texts(n, seed=1, size=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, size))) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "extra") for i, t in enumerate(texts)], DOCUMENTS)


def _tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_store_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, "", " a", "a  b\n\nc ", "naïve  café <|endoftext|>", "don't stop\nnow", "x" * 5000, *_texts(60)]
    path = f"file://{tmp_path}/store"
    tokens.write_store(_documents(spark, texts), path, _tokenizer())
    rows = tokens.read_store(spark, path).orderBy("start").collect()
    plain, start = Tokenizer.from_file(_tokenizer()), 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    one = tokens.read_store(spark, path, tokens.read_index(spark, path).filter("doc_id = 5")).collect()
    assert [r.doc_id for r in one] == [5]


def test_encoding_pieces_equals_encoding_whole_texts():
    rng = random.Random(5)
    signs = ["'", "'s", "'ll", ",", ".", "%%%", "<|endoftext|>", "|>", "\n", " ", "\t", "\x01", "\x1c", "\u00a0", "\u0301", "é", "ñ", "ß", "×", "ª", "²", "12", "a", "The", "word", "Wort", "ЖЗ", "中文", "🙂", "_", "-"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += [" ".join(rng.choices(["it's", "end.\nNext", "señor,", "x<|endoftext|>,", "a's.", "(b)", "1,000", "'quoted'"], k=8)) for _ in range(2_000)]
    encoder = tokens.WordEncoder(_tokenizer())
    for _ in range(2):  # the second time from memory
        got = encoder.encode(pa.array([*texts, None]))
        want = encoder.tokenizer.encode_batch([*texts, ""], add_special_tokens=False)
        assert [ids.tolist() for ids in got] == [e.ids for e in want]


def test_empty_tables(spark, tmp_path):
    none = _documents(spark, ["a"]).filter("false")
    tokens.write_store(none, f"file://{tmp_path}/store", _tokenizer())
    assert tokens.read_store(spark, f"file://{tmp_path}/store").count() == 0
    assert similar.similar_documents(none).count() == 0
    assert repeats.drop_repeated_lines(none).count() == 0
    assert mixture.mix_documents(none).count() == 0
    assert personal.find_personal_data(none).count() == 0
    assert leaks.find_leaks(none, spark.createDataFrame([(1, "some words here")], "item_id long, text string")).count() == 0


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words)} if 0 < len(words) < size else set(zip(*(words[i:] for i in range(size))))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, size, percent):
    rng, texts = random.Random(3), [None, "", "one two", "One\ttwo", "one"]
    for text in _texts(12, seed=4, size=120):
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    sets = [_shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = similar.similar_documents(_documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_leaks_found_exact_and_reworded(spark):
    items = _texts(20, seed=5, size=40)
    items = [f"{t} {t[::-1]} question number {i}" for i, t in enumerate(items)]
    filler = _texts(80, seed=6)
    texts = [None, "", *filler, f"{filler[0]} {items[3]} {filler[1]}", " ".join(w for i, w in enumerate(items[7].split()) if i % 10 != 4)]
    found = leaks.find_leaks(_documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(texts) - 2, 3), (len(texts) - 1, 7)}


def test_leaks_of_long_items(spark):
    items = [" ".join(_texts(12, seed=20 + i, size=40))[:1400].rsplit(" ", 1)[0] for i in range(30)]
    filler = _texts(60, seed=6)
    texts = [*filler, *(f"{filler[i]} {item} {filler[i + 1]}" for i, item in enumerate(items))]
    found = leaks.find_leaks(_documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(60 + i, i) for i in range(30)}


def test_repeated_windows_go_but_the_first(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nz", "solo", "solo", None, ""]
    rows = {r.doc_id: r for r in repeats.drop_repeated_lines(_documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == ["a\nb\nc\nd", "x\ny", "a\nb\nz", "solo", "", None, ""]
    assert [rows[i].n_removed for i in range(5)] == [0, 4, 0, 0, 1]


def test_long_passages_go_between_own_lines(spark):
    long, half, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("long", 51), ("half", 30), ("other", 30)))
    texts = [f"a\n{long}\nb", f"c\n{long}\nd\n{half}\n{other}\ne", f"f\n{half}\n{other}\ng\n{half}\nh"]
    documents = _documents(spark, texts)
    rows = {r.doc_id: r.text for r in repeats.drop_repeated_lines(documents).collect()}
    assert rows == {0: texts[0], 1: f"c\nd\n{half}\n{other}\ne", 2: f"f\ng\n{half}\nh"}
    twice = repeats.drop_repeated_lines(documents.union(documents)).collect()
    assert sorted((r.doc_id, r.text) for r in twice) == sorted(2 * list(rows.items()))


def test_licences_in_any_spelling(spark):
    texts = ["Copyright 2020 A. Person\nreleased under the mit LICENCE", "Prose.\nLicensed under CC BY-NC 4.0.\nMore.", None, "license"]
    # Whole licences as files hold them: with a title, owners, and lines broken anywhere.
    for name in ("MIT", "ISC", "BSD-3-Clause"):
        body = licences.KNOWN[name][0].replace(" copyright ", "\ncopyright ").replace(" COPYRIGHT ", "\n * COPYRIGHT ")
        texts.append(f"{licences.TITLES[name][0]}\n\nCopyright (c) 2021, The Authors\nAll rights reserved.\n\n{body}\n")
    rows = {r.doc_id: r for r in licences.find_licences(_documents(spark, texts), licences.known_digests(spark)).collect()}
    assert [rows[i].license for i in range(7)] == ["MIT", None, None, None, "MIT", "ISC", "BSD-3-Clause"]
    assert [rows[i].notices for i in range(4)] == [["MIT"], ["CC-BY-NC-4.0"], [], []]


def test_long_licences_as_whole_documents(spark):
    with open(os.path.join(os.path.dirname(__file__), "data", "apache-2.0.txt")) as file:
        whole = file.read()
    # Paragraphs on one line each, save the appendix with its owner line.
    terms = whole.split("END OF TERMS AND CONDITIONS")[0]
    texts = [whole, "\n\n".join(" ".join(p.split()) for p in terms.split("\n\n")), whole[: len(whole) // 2]]
    rows = {r.doc_id: r.license for r in licences.find_licences(_documents(spark, texts), licences.known_digests(spark)).collect()}
    assert rows == {0: "Apache-2.0", 1: "Apache-2.0", 2: None}


def test_neighbours_against_all_pairs(spark):
    x = np.random.default_rng(2).standard_normal((600, 16)) * np.linspace(0.5, 2, 600)[:, None]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, vector array<double>")
    rows = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += sum((q, int(i)) in found for i in np.argsort(-score)[:10])
    assert len(rows) == 300 and hits >= 0.9 * 300


def test_main_text_of_a_host(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div class='content-%d'><h1>Title</h1><p>First &amp; <b>bold</b>\n text<br>here<p>Second</p></div>"
        "<div id=comments><p>Nice post</p></div><script>var a='</p>';</script><footer>&copy; me</footer></body></html>"
    )
    rows = [(i, "https://a.example/x", page % i) for i in range(3)] + [(3, None, None), (4, "x", "")]
    texts = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {0: "Title\nFirst & bold text here\nSecond", 1: texts[0], 2: texts[0], 3: "", 4: ""}


@pytest.mark.parametrize("outer", ["article", "div class='post'"])
def test_main_text_keeps_what_stands_beside_an_inner_container(outer):
    close = outer.split()[0]
    page = "<body><nav>Home</nav><{}><h1>Title</h1><p>Intro</p>{}<div class='share'>Share</div></{}><div class='side'>More</div></body>"
    inner = ("<div class='content'><p>Long text of the page</p></div>", "<ul><li>Long item of the page</li></ul>")
    for body, text in zip(inner, ("Long text of the page", "Long item of the page")):
        whole = page.format(outer, body, close)
        path, _ = pages.best_container(*pages.blocks(whole))
        assert pages.main_text(whole, ">".join(path)) == pages.main_text(whole, None) == f"Title\nIntro\n{text}"
    # A column of links beside the content stays out.
    columns = "<body><div class='a'><h1>Title</h1><div><p>Long text of the page</p></div></div><div class='b'><ul><li><a href='/'>Link</a></li></ul></div></body>"
    assert pages.main_text(columns, None) == "Title\nLong text of the page"


@pytest.mark.parametrize("tag", ["body class='has-sidebar'", "body class='search'", "article class='post comment-status-open'", "main id='side'", "div class='with-menu no-header comments-open'"])
def test_content_is_no_furniture_for_its_state(tag):
    page = f"<{tag}><p>Text</p><div class='sidebar'>More</div></{tag.split()[0]}>"
    assert pages.main_text(page, None) == "Text"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><header class='entry-header'><h1>Title</h1></header><p>Text</p></article>", "Title\nText"),
        ("<article><div class='post-header'><h1>Title</h1></div><p>Text</p></article>", "Title\nText"),
        ("<article><p>Text</p><section id='side-effects'><p>More</p></section></article>", "Text\nMore"),
        ("<html><head><title>Name</title><meta charset=utf-8><body><p>Text</p>", "Text"),
        ("<title>Name</title><p>Text", "Text"),
        ("<body><form action=/><nav>Menu</nav><h1>Title</h1><p>Text</p></form></body>", "Title\nText"),
        ("<body><p>Text of the page</p><form><p>Your name</p><input></form></body>", "Text of the page"),
        ("<article><p>Text</p><p class='advert'>Buy <b>now</b></p><p>More</p></article>", "Text\nMore"),
        ("<article><p title=it's>Text</p><p title=\"a > b\">More</p></article>", "Text\nMore"),
        ("<article><p>Text</p><div class='comment-list'><p>Nice</p></div><div class='share'>Share</div></article>", "Text"),
    ],
)
def test_main_text_keeps_whole_articles(page, text):
    path, _ = pages.best_container(*pages.blocks(page))
    assert pages.main_text(page, None) == pages.main_text(page, ">".join(path)) == text


@pytest.mark.parametrize("count", [2, 12, 22, 60, 150])
def test_small_tables_give_all_neighbours(spark, count):
    rng = np.random.default_rng(count)
    clustered = np.repeat(rng.standard_normal((5, 8)), count // 5 + 1, 0)[:count] + 1e-3 * rng.standard_normal((count, 8))
    for x in (rng.standard_normal((count, 8)), clustered):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
        found = {}
        for r in neighbours.nearest(vectors, vectors).collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert {len(set(near)) for near in found.values()} == {min(20, count - 1)} and len(found) == count
        products = x @ x.T
        np.fill_diagonal(products, -np.inf)
        best = np.argsort(-products, 1)[:, : min(20, count - 1)]
        assert np.mean([len(set(best[q]) & set(near)) / len(near) for q, near in found.items()]) >= 0.9


def test_toxicity_on_unseen_documents(spark):
    # "grumf" with changing endings stands for a toxic stem.
    rng, texts = random.Random(8), _texts(600, seed=9)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [f"{t} grumf{rng.choice('abcdefghij')}{rng.choice('abcdefghij')} {t[:20]}" if bad else t for t, bad in zip(texts, toxic)]
    documents = _documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i < 450], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()}
    assert sum((scores[i] >= 0.5) == toxic[i] for i in range(450, 600)) >= 140
    assert scores[600] == scores[601] < 0.5


def test_toxicity_is_the_same_whether_models_are_held_or_joined(spark, monkeypatch):
    # Made-up words; "grumf" stands for a toxic stem.
    rows = [(i, f"calm words nummer{i} über" + (f" grumf{chr(97 + i % 7)}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    labelled = spark.createDataFrame([*rows, (90, None, 0), (91, "", 0)], "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "neue grumfzz words"), (2, "日本語 calm"), (3, None), (4, "123 !")], "doc_id long, text string")

    def scores():
        return {r.doc_id: r.score for r in toxicity.score_toxicity(new, toxicity.fit_toxicity(labelled, labelled)).collect()}

    held = scores()
    monkeypatch.setattr(toxicity, "HELD_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 5)
    assert held == pytest.approx(scores(), abs=1e-9) and held[1] > 0.5 > held[2]


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up words stand for toxic ones; "grumf" is in the last few of many labelled documents only.
    ids = [r.id for r in spark.range(22_000).orderBy(F.xxhash64("id")).collect()]
    rng, words = random.Random(12), _texts(1, seed=13, size=60)[0].split()
    rows = [(i, " ".join([*rng.choices(words, k=6), *(["grumf"] if n >= 21_000 else ["blortz"] if n % 10 == 0 else [])]), int(n >= 21_000 or n % 10 == 0)) for n, i in enumerate(ids)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, " ".join([*words[:6], "grumf"])), (2, " ".join(words[:7]))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(new, toxicity.fit_toxicity(labelled, labelled)).collect()}
    assert scores[1] >= 0.5 > scores[2]


def test_mixture_meets_its_margins(spark):
    cells = spark.createDataFrame([(s, lang, 100 * (i + 1)) for i, s in enumerate("abc") for lang in ("en", "fr")], "source string, lang string, tokens long")
    shares = {"source": spark.createDataFrame([("a", 0.2), ("b", 0.3), ("c", 0.5)], "source string, share double"), "lang": spark.createDataFrame([("en", 0.6), ("fr", 0.4)], "lang string, share double")}
    kept = mixture.keep_probabilities(cells, shares, 0.5).join(cells, ["source", "lang"]).withColumn("kept", F.col("tokens") * F.col("probability"))
    for margin, table in shares.items():
        for r in kept.groupBy(margin).agg(F.sum("kept").alias("kept")).join(table, margin).collect():
            assert r.kept == pytest.approx(600 * r.share, rel=0.01)


def test_mixture_keeps_less_where_a_group_is_too_small(spark):
    cells = spark.createDataFrame([("a", "en", 100), ("a", "fr", 100), ("b", "en", 500), ("b", "fr", 300)], "source string, lang string, tokens long")
    shares = {"source": spark.createDataFrame([("a", 0.4), ("b", 0.6)], "source string, share double"), "lang": spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, share double")}
    rows = mixture.keep_probabilities(cells, shares, 0.8).join(cells, ["source", "lang"]).collect()
    # All 200 tokens of "a" are two fifths of 500.
    assert sum(r.tokens * r.probability for r in rows) == pytest.approx(500, rel=0.01)
    for r in rows:
        assert (r.source_reached, r.lang_reached) == pytest.approx((r.source_wanted, r.lang_wanted), abs=0.002)


def test_personal_data_by_plain_rules(spark):
    # Addresses and numbers made up for the test.
    texts = ["é mail a.b@c.example.org_d@e.fr now", "at 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111, 4111 1111 1111 1112", "call +1 (017) 555-7713.", None, "9" * 30_000]
    rows = {r.doc_id: r for r in personal.find_personal_data(_documents(spark, texts)).collect()}
    spans = [rows[i].spans for i in range(6)]
    # The second card number fails its check, so it is no card, but the trees report it as a number.
    assert spans[:5] == ["email:7:24,email:24:31", "ip:3:13", "card:5:24,number:26:45", "phone:5:22", ""]
    assert [(rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) for i in range(6)] == [(2, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_personal_data_trees_learn_from_all_candidates(spark, monkeypatch):
    weights, fit = [], personal.GBTClassifier.fit

    def weighing(self, rows):
        weights.append(rows.agg({self.getWeightCol(): "sum"}).first()[0])
        return fit(self, rows)

    monkeypatch.setattr(personal.GBTClassifier, "fit", weighing)
    # Numbers made up for the test; every other one counts as a card.
    found = spark.range(25_000).selectExpr(
        "id as row", "filter(array(struct(0 as start, 16 as end, 'card' as kind, 2 as place)), b -> id % 2 = 0) as base",
        "array(struct(0 as start, 16 as end, lpad(string(id), 16, if(id % 2 = 0, '4', '4-')) as value, '' as before)) as candidates",
    )
    personal.judged_candidates(found)
    assert 19_500 < weights[0] < 20_500
