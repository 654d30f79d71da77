"""Ranked search against a plain computation on made-up texts."""

import math
import random
import re
from collections import Counter

from fundlake.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ITEMS = "item_id long, text string, doc_id string"


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _plain(documents, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    holding = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            middle = 75 + 25 * sum(c.values()) * holding // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * middle))
                for t in _terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def _ranked(spark, documents, items, k):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string").repartition(3)
    found = ranking.rank_documents(docs, spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS), k)
    return sorted(map(tuple, found.collect()), key=str)


def test_ranks_equal_a_plain_computation(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé9", k=rng.randint(1, 3))) for _ in range(60)]
    texts = [rng.choice(" ,\n_").join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", "...", "A-a a", "word " * 30000, *texts[:30]]
    documents = [*enumerate(texts), (None, texts[3]), (7, texts[8])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(90, items[0][1] + " a a a"), (91, "unheard-of"), (92, None), (93, ""), (None, "word A"), (94, words[0].upper())]
    want = _plain(documents, items, 5)
    assert _ranked(spark, documents, [*items, items[2]], 5) == want
    # Few sums at once and several passes change nothing.
    monkeypatch.setattr(ranking, "SUMS", 100)
    monkeypatch.setattr(ranking, "PASS_BYTES", 300)
    assert _ranked(spark, documents, items, 5) == want


def test_nothing_to_rank(spark):
    assert _ranked(spark, [], [(1, "a b")], 5) == []
    assert _ranked(spark, [(1, "a b")], [], 5) == []


def test_common_sums_are_planned_once():
    plan = ranking.share_sums([b"the cat sat", b"the cat ran", b"The cat sat down", b"the the cat"])
    # "the cat", then "sat" and "ran" on it, "down" after "sat", and the item that repeats "the".
    assert len(set(plan.nodes)) == len(plan.nodes) < sum(len(ranking.terms(q)) for q in (b"the cat sat", b"the cat ran", b"The cat sat down", b"the the cat"))
    assert plan.nodes[plan.ends[2]][0] == plan.ends[0]
