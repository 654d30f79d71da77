"""Toxicity scores from two letter models, one of toxic and one of ordinary words.

Both are Kneser-Ney models of the letters of a word. The probability of a letter
after its context comes from the class's own counts, less a discount; what the
discount frees goes to shorter contexts, whose counts both classes share. So a rare
expression, or a new ending of a known stem, is judged by what it has in common with
the rest, and where a class has seen nothing, the two models agree.

A word's evidence is the difference of its two log-likelihoods. A document's features
are its length and the mean evidence of all its words and of its strongest ones. A
logistic model, fitted on labelled documents that the letter models haven't seen, turns
them into a probability.

The letter models count all other labelled documents, so they grow with them. Up to a
checked size, workers hold them as sorted arrays and score every word where it is read.
Beyond it they stay in tables: workers hold the evidence of the most frequent words, and
all other words are looked up by joins, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, slices, staged, table

#: Letters of an n-gram, word boundaries included.
ORDER = 8
DISCOUNT = 0.9
#: Labelled documents for the logistic model's few weights, at most: those with the smallest hashes.
CALIBRATION_DOCUMENTS = 5_000
#: Entries of the letter models that workers hold, 16 bytes each, at most; larger models are joined.
HELD_ENTRIES = 16_000_000
#: Words whose evidence a worker remembers.
REMEMBERED_WORDS = 300_000
#: Means are taken over so many of a document's strongest words.
STRONGEST = (1, 4, 16)
#: The few contexts at a word's beginning, which many words share, are spread over so many keys.
SPREAD = 64

_WORD = re.compile(r"[^\W\d_]+")
#: N-grams of a word, one for each letter after the first boundary.
_GRAMS = f"explode(transform(sequence(2, length(word) + 2), e -> substring(concat('^', word, '$'), greatest(1, e - {ORDER - 1}), least({ORDER}, e))))"


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _word_counts(labelled: DataFrame) -> DataFrame:
    """In how many documents of each class a word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[dict, dict] = {}, {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for word in set(_words(text)):
                    counts[toxic][word] = counts[toxic].get(word, 0) + 1
            for toxic, found in enumerate(counts):
                yield pa.record_batch({"word": pa.array(found, pa.string()), "toxic": pa.array([toxic * n for n in found.values()], pa.int64()), "ordinary": pa.array([(1 - toxic) * n for n in found.values()], pa.int64())})

    counts = labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, ordinary long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _shared_probabilities(grams: DataFrame) -> DataFrame:
    """``backoff``, the probability of the last letter, for each n-gram's proper endings (``gram``)."""
    endings = grams.select(F.expr("explode(transform(sequence(2, length(gram)), n -> right(gram, n)))").alias("gram")).distinct()
    counts = endings.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    within = Window.partitionBy("context")
    counts = counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")).select(
        "gram", ((F.col("n") - DISCOUNT) / F.sum("n").over(within)).alias("own"), (DISCOUNT * F.count("*").over(within) / F.sum("n").over(within)).alias("rest")
    )
    counts = staged(counts, "shared")
    level = counts.filter("length(gram) = 1").select("gram", (F.col("own") + F.col("rest") / 64).alias("backoff"))
    levels = level
    for n in range(2, ORDER):
        shorter = level.select(F.col("gram").alias("ending"), F.col("backoff").alias("shorter"))
        level = counts.filter(F.length("gram") == n).withColumn("ending", F.expr("substring(gram, 2)")).join(shorter, "ending")
        level = staged(level.select("gram", (F.col("own") + F.col("rest") * F.col("shorter")).alias("backoff")), "level")
        levels = levels.unionByName(level)
    return levels


def letter_evidence(words: DataFrame) -> DataFrame:
    """``ln(P(letter | context, toxic) / P(letter | context, ordinary))`` per context.

    ``words`` has each word's documents per class. ``letters`` maps the letters seen
    after ``context`` to their evidence, ``unseen`` is that of all others; ``^`` and
    ``$`` stand for a word's ends.
    """
    grams = staged(words.select(F.expr(_GRAMS).alias("gram"), "toxic", "ordinary").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "grams")
    shared = _shared_probabilities(grams).withColumnRenamed("gram", "ending")
    known = grams.withColumn("ending", F.expr("substring(gram, 2)")).join(shared, "ending")
    sides = [f(F.col(side)).alias(f"{name}_{side}") for side in ("toxic", "ordinary") for name, f in (("total", F.sum), ("kinds", lambda c: F.sum((c > 0).cast("int"))))]
    contexts = known.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(*sides, F.collect_list(F.struct(F.expr("right(gram, 1)").alias("letter"), "toxic", "ordinary", "backoff")).alias("found"))
    for side in ("toxic", "ordinary"):
        contexts = contexts.withColumn(f"rest_{side}", F.expr(f"if(total_{side} = 0, 1D, {DISCOUNT}D * kinds_{side} / total_{side})"))
    own = {side: f"(if(x.{side} = 0, 0D, (x.{side} - {DISCOUNT}D) / total_{side}) + rest_{side} * x.backoff)" for side in ("toxic", "ordinary")}
    letters = F.expr(f"map_from_entries(transform(found, x -> struct(x.letter, ln({own['toxic']} / {own['ordinary']}))))")
    return contexts.select("context", letters.alias("letters"), F.log(F.col("rest_toxic") / F.col("rest_ordinary")).alias("unseen"))


def word_evidence(words: DataFrame, letters: DataFrame) -> DataFrame:
    """Each distinct ``word`` with its ``evidence``, the sum of its letters'."""
    places = words.select("word", F.expr(_GRAMS).alias("gram")).selectExpr("word", "left(gram, length(gram) - 1) context", "right(gram, 1) letter")
    places = places.withColumn("spread", F.expr(f"if(length(context) <= 2, pmod(xxhash64(word), {SPREAD}), 0)"))
    letters = letters.withColumn("spread", F.expr(f"explode(if(length(context) <= 2, sequence(0L, {SPREAD - 1}L), array(0L)))"))
    value = F.expr("coalesce(try_element_at(letters, letter), unseen, 0D)")
    return places.join(letters, ["context", "spread"], "left").groupBy("word").agg(F.sum(value).alias("evidence"))


def _frequent(words: DataFrame) -> DataFrame:
    """The words in most documents, at most ``REMEMBERED_WORDS``."""
    documents = F.col("toxic") + F.col("ordinary")
    least, total = 1, 0
    for r in sorted(words.groupBy(documents.alias("documents")).count().collect(), reverse=True):
        total += r["count"]
        if total > REMEMBERED_WORDS:
            least = r["documents"] + 1
            break
    return words.filter(documents >= least).select("word")


def _endings(words: list[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each character of ``words``, a hash of the up to ``longest`` characters that end there; and the words' starts."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    hashes = np.zeros(len(codes), np.uint64)
    for back in range(longest - 1, -1, -1):
        at = np.flatnonzero(place >= back)
        mixed = (hashes[at] + codes[at - back]) * np.uint64(0x9E3779B97F4A7C15)
        hashes[at] = mixed ^ (mixed >> np.uint64(29))
    return hashes, starts


class _Values:
    """Numbers by n-gram, held as sorted hashes."""

    def __init__(self, rows: DataFrame):
        """``rows`` has ``gram`` and ``value``; tasks hash the n-grams, so that only numbers are gathered."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    hashes, starts = _endings(batch["gram"].to_pylist(), ORDER)
                    last = np.append(starts[1:], len(hashes)) - 1
                    yield pa.record_batch({"hash": pa.array(hashes[last].view(np.int64)), "value": batch["value"]})

        table = rows.select("gram", "value").mapInArrow(hashed, "hash long, value double").toArrow()
        hashes = table["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], table["value"].to_numpy()[order]

    def get(self, hashes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], default)


class _HeldModels:
    """Evidence of any word, from the letter models in memory."""

    def __init__(self, letters: DataFrame):
        seen = letters.select("context", F.explode("letters").alias("letter", "value"))
        self.seen = _Values(seen.selectExpr("concat(context, letter) gram", "value"))
        self.unseen = _Values(letters.selectExpr("context gram", "unseen value"))

    def evidence(self, words: list[str]) -> np.ndarray:
        words = [f"^{word}$" for word in words]
        grams, starts = _endings(words, ORDER)
        contexts = np.roll(_endings(words, ORDER - 1)[0], 1)
        each = self.seen.get(grams, self.unseen.get(contexts, 0.0))
        each[starts] = 0
        return np.add.reduceat(each, starts)


class LetterModels:
    """The letters' evidence as a table, and in memory all of it or that of frequent words."""

    def __init__(self, labelled: DataFrame):
        words = staged(_word_counts(labelled), "words")
        self.letters = staged(letter_evidence(words), "evidence")
        entries = self.letters.agg(F.sum(F.size("letters") + 1)).first()[0] or 0
        self.whole = entries <= HELD_ENTRIES
        if self.whole:
            held = _HeldModels(self.letters)
        else:
            frequent = word_evidence(_frequent(words), self.letters).toArrow()
            held = dict(zip(frequent["word"].to_pylist(), frequent["evidence"].to_pylist()))
        self.held = labelled.sparkSession.sparkContext.broadcast(held)

    def _look_up(self, documents: DataFrame) -> DataFrame:
        """Per row: words, the sum and the strongest of the evidence held of them, and the words without."""
        shared, whole, strongest = self.held, self.whole, STRONGEST[-1]

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = {} if whole else shared.value
            for batch in (part for b in batches for part in slices(b)):
                texts = [_words(text) for text in batch["text"].to_pylist()]
                if whole:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                    new = list(set().union(*texts).difference(known))
                    if new:
                        known.update(zip(new, shared.value.evidence(new).tolist()))
                size, total, top, others = [], [], [], []
                for found in texts:
                    each = np.fromiter(map(known.get, found, repeat(np.nan)), float, len(found))
                    missing = np.isnan(each)
                    others.append([found[i] for i in np.flatnonzero(missing)])
                    each = each[~missing]
                    size.append(len(found))
                    total.append(each.sum())
                    top.append(np.partition(each, len(each) - strongest)[-strongest:] if len(each) > strongest else each)
                columns = [batch["doc_id"], pa.array(size, pa.int64()), pa.array(total, pa.float64()), pa.array(top, pa.list_(pa.float64())), pa.array(others, pa.list_(pa.string()))]
                yield pa.record_batch(columns, ["doc_id", "size", "total", "top", "others"])

        kind = documents.schema["doc_id"].dataType.simpleString()
        return documents.select("doc_id", "text").mapInArrow(look_up, f"doc_id {kind}, size long, total double, top array<double>, others array<string>")

    def _join_others(self, rows: DataFrame) -> DataFrame:
        """Add ``more``, the evidence of each row's ``others``."""
        rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
        others = rows.select("row", F.explode("others").alias("word"))
        evidence = staged(word_evidence(others.select("word").distinct(), self.letters), "others")
        others = others.join(evidence, "word").groupBy("row").agg(F.collect_list("evidence").alias("more"))
        return rows.join(others, "row", "left").withColumn("more", F.expr("coalesce(more, array())"))

    def features(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and the features ``x`` of every row; a text without words has zeros."""
        rows = self._look_up(documents)
        rows = rows.withColumn("more", F.expr("cast(array() as array<double>)")) if self.whole else self._join_others(rows)
        rows = rows.withColumn("top", F.expr("sort_array(concat(top, more), false)"))
        add = "aggregate({}, 0D, (a, b) -> a + b)".format
        means = ", ".join(f"{add(f'slice(top, 1, {n})')} / {n}" for n in STRONGEST)
        return rows.select("doc_id", F.expr(f"if(size = 0, array_repeat(0D, {2 + len(STRONGEST)}), array((total + {add('more')}) / size, ln(size), {means}))").alias("x"))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel:
    """Scores documents; :func:`fit_toxicity` makes one."""

    def __init__(self, letters: LetterModels, weights: np.ndarray):
        self.letters, self.weights = letters, weights


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) on ``documents``.

    Up to a quarter of the labelled documents, chosen by hash, fits the logistic
    model; the letter models count all others. Rows without a label or id are ignored.
    Without labels of both classes every text gets the one label there is, or 0.
    """
    prepare_workers(documents.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter("doc_id is not null and toxic in (0, 1)")
    part = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4))
    held_back = staged(labels.filter(part == 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_DOCUMENTS), "calibration")
    texts = documents.select("doc_id", "text")
    letters = LetterModels(texts.join(labels.join(F.broadcast(held_back.select("doc_id")), "doc_id", "left_anti"), "doc_id"))
    rows = letters.features(texts.join(F.broadcast(held_back.select("doc_id").distinct()), "doc_id", "left_semi")).join(F.broadcast(held_back), "doc_id").select("toxic", "x").collect()
    y = np.array([r.toxic for r in rows], float)
    if len(set(y)) == 2:
        return ToxicityModel(letters, _fit_logistic(np.array([r.x for r in rows]), y))
    return ToxicityModel(letters, np.array([0.0] * (2 + len(STRONGEST)) + [30.0 if y.any() else -30.0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, of every row; null and empty texts get one too."""
    prepare_workers(documents.sparkSession)
    *weights, constant = model.weights.tolist()
    total = sum((F.col("x")[i] * w for i, w in enumerate(weights)), F.lit(constant))
    return model.letters.features(documents).select("doc_id", (1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))).alias("score"))


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is never learned from."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = fit_toxicity(documents, labels.filter(~_held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
