"""Quality rules against plain counts on made-up texts."""

import random
import re
from collections import Counter

from fundlake.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b ", "é", " ", " ", "\n", "\t", "\x0b", "\r", "|", "#", "the ", "𝄞"], k=rng.randint(0, 120))) for _ in range(300)]
    long = " ".join(rng.choices("abcdefgh", k=40000))
    run = "one two three four five six seven eight"
    texts += [None, "", " \n ", run, f"{run} {run}", f"{run} nine {run}", "x " * 7, "x " * 8, "x " * 9, "x\n" * 50, long, f"{long} y {long}", "w" * 100000]
    docs = spark.createDataFrame([(i % 200, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, n_words string, row long")
    found = docs.select("row", rules.compile_rules().alias("j")).where("text is not null").select("row", "j.measures.*").collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(texts[r.row]), repr(texts[r.row][:80])
    judged = rules.judge_texts(docs)
    assert judged.count() == len(texts)
    assert judged.filter("n_words is null or kept is null").count() == 0
    assert rules.judge_texts(docs.filter("false")).count() == 0


def test_thresholds(spark):
    prose = "the cat and the dog of that house sat on a mat with you for as long as it was warm in there"
    texts = [prose, "the cat", f"{prose} ### *** $$$", "lorem ipsum " * 3 + prose.upper().replace("THE", "X"), f"{prose}\n" * 9, "qwx " * 5 + "zzk brr tkk " * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    broken = [r.broken for r in rules.judge_texts(docs).orderBy("doc_id").collect()]
    assert broken[0] == []
    assert broken[1] == ["n_words"]
    assert broken[2] == ["symbol_share"]
    assert broken[4] == ["repeat_word_share", "duplicate_line_share"]
    assert broken[5] == ["repeat_word_share", "stop_word_share"]
    own = rules.judge_texts(docs, [rules.Rule("n_lines", most=2), rules.Rule("n_words")]).orderBy("doc_id").collect()
    assert [r.kept for r in own] == [True, True, True, True, False, True]
    assert all(r.kept for r in rules.judge_texts(docs, []).collect())
