"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. All links are found, yet few pairs are compared:

1. Each set is ordered rarest n-gram first. Documents that reach the threshold
   must then share one of their first few n-grams (prefix filter), so only
   these are joined. Any fixed order gives the same links; counts of hashed
   n-grams over the whole corpus make it a good one.
2. Sizes (length filter), places of the shared n-gram (positional filter) and
   counts of n-grams by hash range (suffix filter) bound the possible overlap.
3. Documents with equal sets are one class and enter the join once.
4. Classes are first compared only with the most central class of each shared
   n-gram, the one that holds it earliest in its order. That connects a group of
   near copies by one pair per copy. Of the remaining pairs, only those whose
   classes are not connected yet can change the result, so only they are compared.

Step 4 replaces the list of all pairs, which grows with the square of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, slices, staged, table, text_bytes
from fundlake.llm.components import connected_components
from fundlake.llm.shingles import shingles, words

#: Hashed n-gram counts: 2**COUNT_BITS cells, sent in blocks.
COUNT_BITS = 20
BLOCK_BITS = 14
#: Hash ranges of the suffix filter.
RANGES = 16

SET_COLUMNS = "doc_id long, n long, digest binary, prefix array<long>, ranges array<short>"


def gram_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur in the corpus, by the top bits of their hash.

    The table has a fixed size; n-grams that share a cell share its count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in (part for b in batches for part in slices(b)):
            grams, _ = shingles(*words(*text_bytes(batch["text"])), size)
            total += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        blocks = total.astype(np.uint32).reshape(-1, 1 << BLOCK_BITS)
        yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int32()), "counts": pa.array([b.tobytes() for b in blocks], pa.binary())})

    def add(block: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.uint64) for c in block["counts"])
        return pa.table({"block": block["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    partial = documents.select("text").mapInArrow(count, "block int, counts binary")
    rows = partial.groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    total = np.zeros((1 << (COUNT_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint64)
    for r in rows:
        total[r.block] = np.frombuffer(r.counts, np.uint64)
    return total.ravel()


def gram_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, its rarest n-grams and counts by hash range.

    A text with fewer words than ``size`` has its word sequence as its only
    n-gram; null texts and texts without words have an empty set.
    """
    counts = documents.sparkSession.sparkContext.broadcast(gram_counts(documents, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            grams, first = shingles(*words(*text_bytes(batch["text"])), size)
            often = counts.value[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            rows = []
            for start, end in zip(first[:-1], first[1:]):
                own, at = np.unique(grams[start:end], return_index=True)
                least = -(-percent * len(own) // 100)
                order = np.lexsort((own, often[start:end][at]))[: len(own) - least + 1 if len(own) else 0]
                ranges = np.bincount((own >> np.uint64(60)).astype(np.int64), minlength=RANGES)
                rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), own[order].view(np.int64), np.minimum(ranges, 32767)))
            n, digest, prefix, ranges = zip(*rows)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(prefix, pa.list_(pa.int64())), pa.array(ranges, pa.list_(pa.int16()))],
                ["doc_id", "n", "digest", "prefix", "ranges"],
            )

    return documents.select("doc_id", "text").mapInArrow(describe, SET_COLUMNS)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and places of a shared n-gram leave room for enough overlap.

    Sound for the first n-gram that two sets share: all before it differ.
    """
    n, m, p, q = (F.col(c) for c in (f"{x}.n", f"{y}.n", f"{x}.place", f"{y}.place"))
    overlap = F.least(n - p, m - q)
    return (100 * overlap >= percent * (n + m - overlap)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def _verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts reach the threshold."""
    ranges = sets.select("doc_id", "n", "ranges")
    for side in "ab":
        pairs = pairs.join(ranges.toDF(side, f"n_{side}", f"ranges_{side}"), side)
    # Sets that differ in more n-grams than the threshold allows can't link.
    apart = F.expr("aggregate(zip_with(ranges_a, ranges_b, (x, y) -> abs(int(x) - int(y))), 0, (s, x) -> s + x)")
    pairs = staged(pairs.filter(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"), "pairs")
    texts = documents.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for batch in (part for b in batches for part in slices(b, "text_a")):
            grams, first = shingles(*words(*text_bytes(batch["text_a"])), size)
            links = []
            for i, (b, start, end) in enumerate(zip(batch["b"].to_pylist(), first[:-1], first[1:])):
                if b != known[0]:
                    known = b, np.unique(shingles(*words(*text_bytes(batch["text_b"].slice(i, 1))), size)[0])
                own = np.unique(grams[start:end])
                shared = len(own) + len(known[1]) - len(np.union1d(own, known[1]))
                links.append(100 * shared >= percent * (len(own) + len(known[1]) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    Needs unique ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the
    smallest ``doc_id`` reachable by links. Documents without words stand
    alone. Rows without a ``doc_id`` are returned with a null component.
    """
    prepare_workers(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = staged(gram_sets(documents, size, percent), "sets")
    known = sets.filter("n > 0 and doc_id is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("members"))
    members = staged(known.join(classes, "digest").select("doc_id", "class_id"), "members")

    grams = (
        known.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
        .select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("place", "gram"))
    )
    centres = grams.groupBy("gram").agg(F.count("*").alias("holders"), F.min(F.struct("place", "n", "id")).alias("centre")).filter("holders > 1")
    shared = staged(grams.join(centres.select("gram", "centre"), "gram"), "shared")
    near = (
        shared.alias("x").select("id", "n", "place", F.col("centre.id").alias("to"), F.col("centre.n").alias("m"), F.col("centre.place").alias("q"))
        .filter("id <> to")
        .filter(f"100 * least(n - place, m - q) >= {percent} * (n + m - least(n - place, m - q)) and 100 * least(n, m) >= {percent} * greatest(n, m)")
        .select(F.greatest("id", "to").alias("a"), F.least("id", "to").alias("b"))
        .distinct()
    )
    near = staged(near, "near")
    links = staged(_verified(near, known, documents, size, percent), "verified")
    linked = connected_components(links)

    # What is left: classes that share an n-gram but no component.
    part = shared.join(linked.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    middle = part.filter("id = centre.id").select("gram", F.col("part").alias("main"))
    outside = part.join(middle, "gram").filter("part <> main").select("gram", "id", "n", "place", "part", "main")
    outside = staged(outside, "outside")
    rest = (
        outside.alias("x")
        .join(part.join(outside.select("gram").distinct(), "gram", "left_semi").alias("y"), "gram")
        .filter("x.part <> y.part and (x.id > y.id or y.part = x.main)")
        .filter(_may_link("x", "y", percent))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
        .distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    rest = staged(rest, "rest")
    if not rest.isEmpty():
        linked = connected_components(staged(links.unionByName(_verified(rest, known, documents, size, percent)), "verified"))

    groups = members.join(linked.toDF("class_id", "component"), "class_id", "left").select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return (
        sets.select("doc_id", F.col("n").alias("n_shingles"))
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest ``doc_id``."""
    groups = similar_documents(documents, size, percent)
    dropped = groups.filter("component_id <> doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_documents(table(spark, root, "documents"), size=3, percent=90)
