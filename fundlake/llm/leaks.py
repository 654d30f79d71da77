"""Benchmark items that appear in documents, word for word or reworded.

1. Passages of all documents, the items and their passages of the same length become
   TF-IDF vectors over the words that items use. One pass multiplies the passages by a random sparse sign matrix;
   the singular vectors of that small product span the latent space (randomised SVD).
2. Passages whose latent vector has a high cosine with an item's, or with one of its passages', are candidates.
3. A candidate counts if, around the passage, the longest common subsequence of words covers most of the
   item, and of its answer. Items without an ``answer`` are judged by their last quarter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundlake.llm.common import prepare_workers, slices, table, text_bytes
from fundlake.llm.shingles import words

#: Words of half a passage. Passages are two halves long and overlap by one.
HALF = 12
FEATURES = 1 << 13
SKETCH_ROWS, RANK = 192, 128
COSINE = 0.6
#: Share of a candidate's words that passage and item must have in common at all.
SHARED = 0.6
COVERED, ANSWER_COVERED = 0.7, 0.5


class Vocabulary:
    """The items' words by hash, each with a feature and weight."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.may = np.zeros(1 << 16, bool)
        self.may[self.known & np.uint64(0xFFFF)] = True

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that items use, and their features."""
        at = np.flatnonzero(self.may[word & np.uint64(0xFFFF)]) if len(self.known) else np.zeros(0, np.int64)
        at = at[self.known[np.minimum(np.searchsorted(self.known, word[at]), len(self.known) - 1)] == word[at]]
        return at, (word[at] >> np.uint64(20)).astype(np.int64) % FEATURES


def _halves(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of half passages of each text, and the running total."""
    count = -(-np.diff(first) // HALF)
    return count, np.concatenate([[0], np.cumsum(count)])


def _half_of(at: np.ndarray, first: np.ndarray, start: np.ndarray) -> np.ndarray:
    text = np.searchsorted(first, at, "right") - 1
    return start[text] + (at - first[text]) // HALF


def latent_space(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """A latent vector for each feature, its weight by rarity included."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros((SKETCH_ROWS + 1) * FEATURES), 0
        for batch in (part for b in batches for part in slices(b)):
            word, first = words(*text_bytes(batch["text"]))
            count, start = _halves(first)
            at, feature = vocabulary.find(word)
            half = _half_of(at, first, start)
            # Each half's row of the sign matrix holds one entry, drawn from its own words.
            own = np.add.reduceat(np.append(word, np.uint64(0)), np.minimum(np.repeat(first[:-1], count) + (np.arange(start[-1]) - np.repeat(start[:-1], count)) * HALF, len(word))) if start[-1] else np.zeros(0, np.uint64)
            draw = own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            row, sign = (draw >> np.uint64(1)).astype(np.int64) % SKETCH_ROWS, 1.0 - 2.0 * (draw & np.uint64(1)).astype(float)
            total += np.bincount(row[half] * FEATURES + feature, sign[half], len(total))
            total[-FEATURES:] += np.bincount(feature, minlength=FEATURES)
            passages += int(start[-1])
        yield pa.record_batch({"row": pa.array(range(-1, SKETCH_ROWS + 1), pa.int32()), "sums": pa.array([np.full(1, passages, np.float64).tobytes(), *(r.tobytes() for r in total.reshape(-1, FEATURES).astype(np.float32))], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        kind = np.float64 if rows["row"][0].as_py() < 0 else np.float32
        total = sum(np.frombuffer(s.as_buffer(), kind).astype(np.float64) for s in rows["sums"])
        return pa.table({"row": rows["row"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    rows = documents.select("text").mapInArrow(sketch, "row int, sums binary").groupBy("row").applyInArrow(add, "row int, sums binary").collect()
    sums = {r.row: np.frombuffer(r.sums, np.float64) for r in rows}
    if not sums:
        return np.zeros((FEATURES, RANK), np.float32)
    weight = np.log1p(sums[-1][0] / (1 + sums[SKETCH_ROWS]))
    _, _, basis = np.linalg.svd(np.stack([sums[i] for i in range(SKETCH_ROWS)]) * weight, full_matrices=False)
    return (basis[:RANK].T * weight[:, None]).astype(np.float32, order="C")


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _passages(item: np.ndarray) -> list[np.ndarray]:
    """The item and, if it is longer than a passage, the fewest passages that cover it."""
    last = len(item) - 2 * HALF
    return [item, *(item[b : b + 2 * HALF] for b in np.linspace(0, last, -(-len(item) // (2 * HALF))).astype(int))] if last > 0 else [item]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold an item: ``doc_id``, ``item_id`` and ``covered``, the share of
    the item's words found in order.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; it is small enough
    for one machine. Items and documents without words match nothing.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    items = benchmark.select("item_id", "text", *(["answer"] if "answer" in benchmark.columns else [])).toArrow().combine_chunks()
    hashed = [words(*text_bytes(pa.array([t], pa.string())))[0] for t in items["text"].to_pylist()]
    answers = [words(*text_bytes(pa.array([t], pa.string())))[0] for t in items["answer"].to_pylist()] if "answer" in items.column_names else [h[:0] for h in hashed]
    answers = [(a if len(a) else h[-max(1, len(h) // 4) :]).tolist() for a, h in zip(answers, hashed)]
    ids = items["item_id"].to_pylist()
    vocabulary = Vocabulary(np.concatenate([*hashed, np.zeros(0, np.uint64)]))
    space = latent_space(documents, vocabulary)
    pieces = [(k, piece) for k, h in enumerate(hashed) for piece in _passages(h)]
    owner = np.array([k for k, _ in pieces], np.int64)
    vectors = np.zeros((len(pieces), RANK), np.float32)
    for vector, (_, piece) in zip(vectors, pieces):
        vector += space[vocabulary.find(piece)[1]].sum(0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    shared = spark.sparkContext.broadcast((vocabulary, space, vectors, owner, [h.tolist() for h in hashed], answers, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, space, vectors, owner, items, answers, ids = shared.value
        lengths, distinct = np.array(list(map(len, items))), list(map(set, items))
        member = np.zeros((len(items), FEATURES), bool)
        for row, item in zip(member, items):
            row[vocabulary.find(np.array(item, np.uint64))[1]] = True
        for batch in (part for b in batches for part in slices(b)):
            word, first = words(*text_bytes(batch["text"]))
            _, start = _halves(first)
            at, feature = vocabulary.find(word)
            found: dict[tuple[int, int], float] = {}
            if len(at):
                half = _half_of(at, first, start)
                begins = np.flatnonzero(np.diff(half, prepend=-1))
                latent = np.zeros((start[-1] + 1, RANK), np.float32)
                # First words of all halves, then second ones: far faster than half by half.
                # The halves with most words come first, so each step adds to the top rows.
                sizes = np.diff(begins, append=len(half))
                begins = begins[np.argsort(-sizes, kind="stable")]
                sums = space.take(feature[begins], axis=0)
                for nth in range(1, sizes.max()):
                    longer = begins[: np.count_nonzero(sizes > nth)]
                    sums[: len(longer)] += space.take(feature[longer + nth], axis=0)
                latent[half[begins]] = sums
                inner = np.ones(start[-1], bool)
                inner[start[1:][start[1:] > 0] - 1] = False
                latent[:-1][inner] += latent[1:][inner]
                latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
                passage, piece = np.divmod(np.flatnonzero(latent[:-1] @ vectors.T >= COSINE), max(1, len(vectors)))
                passage, item = np.divmod(np.unique(passage * len(items) + owner[piece]), max(1, len(items)))
                begin = np.searchsorted(half, passage)
                size = np.searchsorted(half, passage + 1 + inner[passage]) - begin
                each = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
                hits = np.bincount(np.repeat(np.arange(len(size)), size), member[np.repeat(item, size), feature[each]], len(size))
                likely = hits >= SHARED * np.minimum(size, COVERED * lengths[item])
                passage, item = passage[likely], item[likely]
                text = np.searchsorted(start, passage, "right") - 1
                all_words, bounds = word.tolist(), first.tolist()
                for p, k, t in zip(passage.tolist(), item.tolist(), text.tolist()):
                    if (t, k) in found:
                        continue
                    own, here = items[k], bounds[t] + (p - int(start[t])) * HALF
                    near = all_words[max(bounds[t], here - len(own)) : min(bounds[t + 1], here + 2 * HALF + len(own))]
                    # Words that occur at all bound the subsequence from above.
                    if own and len(distinct[k].intersection(near)) >= 0.5 * len(distinct[k]):
                        covered = _common(own, near) / len(own)
                        if covered >= COVERED and _common(answers[k], near) >= ANSWER_COVERED * len(answers[k]):
                            found[t, k] = covered
            keys = list(found)
            yield pa.record_batch([batch["doc_id"].take(pa.array([t for t, _ in keys], pa.int64())), pa.array([ids[k] for _, k in keys], pa.int64()), pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "covered"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, "doc_id long, item_id long, covered double")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that hold no benchmark item."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
