"""Ranked search of all documents for many queries at once, sharing what queries have in common.

Terms that the same queries hold form a shared set. Queries list their sets from the most to
the least shared, and lists that begin alike form a tree. For each document, every set's
weight is added up once, and every node of the tree once from the node above it, so that a
sum that many queries need is never computed twice. Tasks keep each query's best documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, slices, table, text_bytes

#: Query text that one pass over the documents serves.
PASS_BYTES = 8 << 20
#: Sums held at once: tree nodes times documents.
SUMS = 2_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


class SharedSums(NamedTuple):
    """How to add up many queries' scores: sets of terms first, then tree nodes in order."""

    vocabulary: dict[bytes, int]
    set_of: np.ndarray  # for each term, its set
    nodes: list[tuple[int, int, int]]  # node above (-1: none), set to add, how many times
    ends: np.ndarray  # for each query, the node with its score


def share_sums(queries: list[bytes]) -> SharedSums:
    """Plan the sums of ``queries``, each with at least one term."""
    holders = defaultdict(list)
    for number, query in enumerate(queries):
        for term, times in Counter(terms(query)).items():
            holders[term].append((number, times))
    sets: dict[tuple, int] = {}
    set_of = np.array([sets.setdefault(tuple(held), len(sets)) for held in holders.values()], np.int64)
    lists = defaultdict(list)
    for held, number in sorted(sets.items(), key=lambda s: (-len(s[0]), s[1])):
        for query, times in held:
            lists[query].append((number, times))
    tree: dict[tuple[int, int, int], int] = {}
    ends = []
    for query in range(len(queries)):
        node = -1
        for number, times in lists[query]:
            node = tree.setdefault((node, number, times), len(tree))
        ends.append(node)
    return SharedSums({t: i for i, t in enumerate(holders)}, set_of, list(tree), np.array(ends))


def _counted(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Terms of each text, and row, term and count of each of the vocabulary's terms in it."""
    raw, at = text_bytes(batch.column("text"))
    raw = raw.tobytes()
    lengths, found = [], []
    for start, end in zip(at[:-1], at[1:]):
        words = terms(raw[start:end])
        lengths.append(len(words))
        found.append(np.array([i for i in map(vocabulary.get, words) if i is not None], np.int64))
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    key, count = np.unique(rows * len(vocabulary) + np.concatenate(found), return_counts=True)
    return np.array(lengths), key // len(vocabulary), key % len(vocabulary), count


def _first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of each query with the highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], score[kept], ids[kept]


def _statistics(documents: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms, and for each of the vocabulary's terms the documents with it."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in slices(batch):
                lengths, _, term, _ = _counted(part, vocabulary)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += (lengths > 0).sum(), lengths.sum()
        yield pa.record_batch({"term": pa.array(np.arange(size + 2)), "total": pa.array(total)})

    sums = documents.select("text").mapInArrow(count, "term long, total long").groupBy("term").agg(F.sum("total").alias("total"))
    total = np.zeros(size + 2, np.int64)
    for row in sums.collect():
        total[row.term] = row.total
    return int(total[size]), int(total[size + 1]), total[:size]


def _search(documents: DataFrame, queries: list[tuple], k: int, schema: str) -> DataFrame:
    """Each task's best documents for each of ``queries``, pairs of id and text."""
    plan = share_sums([text for _, text in queries])
    with_terms, all_terms, holders = _statistics(documents, plan.vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    query_ids = pa.array([i for i, _ in queries])

    def sums(lengths: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Scores of all queries (rows) for a few documents (columns)."""
        middle = 75 + 25 * lengths * with_terms // max(all_terms, 1)
        part = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * middle[row]))
        # Whole numbers below 2**53, so sums of doubles are exact.
        shape = int(plan.set_of.max()) + 1, len(lengths)
        by_set = np.bincount(plan.set_of[term] * shape[1] + row, part, shape[0] * shape[1]).astype(np.int64).reshape(shape)
        nodes = np.empty((len(plan.nodes), len(lengths)), np.int64)
        for node, (above, number, times) in enumerate(plan.nodes):
            np.multiply(by_set[number], times, out=nodes[node])
            if above >= 0:
                nodes[node] += nodes[above]
        return nodes[plan.ends]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(queries), np.int64)
        width = max(1, SUMS // len(plan.nodes))
        for batch in batches:
            for part in slices(batch):
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                lengths, row, term, count = _counted(part, plan.vocabulary)
                for start in range(0, len(ids), width):
                    here = slice(*np.searchsorted(row, (start, start + width)))
                    scores = sums(lengths[start : start + width], row[here] - start, term[here], count[here])
                    query, column = np.nonzero(scores >= least[:, None])
                    found = query, scores[query, column], ids[start + column]
                    best = _first(*(np.concatenate(pair) for pair in zip(best, found)), k)
                    full = np.bincount(best[0], minlength=len(queries)) == k
                    last = np.searchsorted(best[0], np.arange(len(queries)), "right") - 1
                    least[full] = best[1][last[full]]
        if len(best[0]):
            query, score, ids = best
            yield pa.record_batch({"query": pa.array(query), "item_id": query_ids.take(pa.array(query)), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(score)})

    return documents.select("doc_id", "text").mapInArrow(search, schema)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each of ``items``, best first.

    ``documents`` has ``doc_id`` (whole numbers) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns don't matter. A term weighs more the fewer documents hold it,
    counts for less each time it repeats in a document, and for less in long documents; one
    that an item repeats counts each time. Equal scores rank by ``doc_id``, null last.
    Repeated documents all rank; equal items are one, and items that share only their id are
    ranked each on its own. Null and empty texts hold no terms and give no rows.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    queries = items.select("item_id", "text").distinct().filter("text rlike '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    schema = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    found = [spark.createDataFrame([], schema).withColumn("pass", F.lit(0))]
    for number in range(passes):
        block = queries.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        if block:
            found.append(_search(documents, [(row.item_id, row.text.encode()) for row in block], k, schema).withColumn("pass", F.lit(number)))
    best = Window.partitionBy("pass", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
