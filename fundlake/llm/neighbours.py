"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Vectors are packed into blocks. In each block, every tree keeps a sorted array of long
hash strings, one bit per random hyperplane. A query descends to its longest matching
prefix in each tree, then all trees shorten their prefixes together until they hold enough
candidates, which are scored exactly. Blocks' best are merged per query, so no vector is
left out of the index and no task holds more than a pair of blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, staged, table

BLOCK_ROWS = 8192
TREES, BITS = 12, 48
#: Candidates that all trees of a block gather together, as a share of its rows.
GATHERED = 2.0


class PrefixForest:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = (vectors**2).sum(1)
        self.rounding = 1e-12 * np.sqrt(norms.max())
        # One more dimension makes all vectors equally long, so the largest product is the nearest.
        self.mean = vectors.mean(0)
        raised = np.column_stack([vectors - self.mean, np.sqrt(norms.max() - norms)])
        self.planes = np.random.default_rng(11).standard_normal((TREES, raised.shape[1], BITS))
        hashes = [self._strings(raised, p) for p in self.planes]
        self.orders = [np.argsort(h, kind="stable") for h in hashes]
        self.sorted = [h[o] for h, o in zip(hashes, self.orders)]

    @staticmethod
    def _strings(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (x @ planes > 0) @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        raised = np.column_stack([queries - self.mean, np.zeros(len(queries))])
        strings = [self._strings(raised, p) for p in self.planes]
        low, high = np.zeros((2, TREES, len(ids)), np.int64)
        open_ = np.ones(len(ids), bool)
        for dropped in range(BITS + 1):
            for t, (values, s) in enumerate(zip(self.sorted, strings)):
                start = s[open_] >> np.uint64(dropped) << np.uint64(dropped)
                low[t, open_] = np.searchsorted(values, start, "left")
                high[t, open_] = np.searchsorted(values, start + (np.uint64(1) << np.uint64(dropped)) - np.uint64(1), "right")
            # The widest tree's candidates are all different: the query itself and k more.
            open_ &= ((high - low).sum(0) < GATHERED * len(self.ids)) | ((high - low).max(0) < min(k + 1, len(self.ids)))
            if not open_.any():
                break
        for i, q in enumerate(ids):
            found = np.zeros(len(self.ids), bool)
            for order, a, b in zip(self.orders, low[:, i], high[:, i]):
                found[order[a:b]] = True
            at = np.flatnonzero(found & (self.ids != q))
            # A fast product leaves the few that can be among the best, with room for its rounding.
            near = self.vectors[at] @ queries[i]
            if len(at) > k:
                at = at[near >= np.partition(near, -k)[-k] - self.rounding * np.linalg.norm(queries[i])]
            score = (self.vectors[at] * queries[i]).sum(1)
            best = np.lexsort((self.ids[at], -score))[:k]
            yield int(q), self.ids[at][best], score[best]


def _packed(vectors: DataFrame, name: str, build: Callable[[np.ndarray, np.ndarray], object]) -> DataFrame:
    """One row for each block of vectors, with what ``build`` makes of its ids and vectors."""
    blocks = vectors.count() // BLOCK_ROWS + 1

    def pack(rows: pa.Table) -> pa.Table:
        x = rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return pa.table({name: pa.array([pickle.dumps(build(rows["vec_id"].to_numpy(), x))], pa.binary())})

    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return staged(keyed.groupBy("block").applyInArrow(pack, f"{name} binary"), name)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excluded.

    Both have ``vec_id`` and ``vector``, all of one length. Vectors that are null, zero or
    hold null or non-finite parts take no part. Ties go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usable = "vec_id is not null and vector is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    sides = [df.selectExpr("cast(vec_id as long) vec_id", "cast(vector as array<double>) vector").filter(usable) for df in (vectors, queries)]
    # Each block's forest is grown once and stored.
    base, asked = _packed(sides[0], "forest", PrefixForest), _packed(sides[1], "asked", lambda ids, x: (ids, x))
    # Blocks meet blocks: every query must see every part of the index.
    pairs = base.crossJoin(asked).repartition(max(1, base.count() * asked.count()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                forest, (ids, x) = (pickle.loads(batch[c][i].as_buffer()) for c in ("forest", "asked"))
                for q, near, score in forest.search(ids, x, k):
                    yield pa.record_batch({"query_id": pa.array(np.full(len(near), q)), "vec_id": pa.array(near), "score": pa.array(score)})

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth vector."""
    vectors = table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
