"""Exact top-k search by inner product over an impact-ordered index.

Vectors are indexed in blocks. A block keeps, for each dimension, postings in segments of equal
quantised component. For a query, a segment's impact is the most that its postings can add to a score.
Segments of all dimensions are processed by descending impact, a score level at a time. After each
level every vector has an upper bound: what it has gathered, plus the level's impact for each dimension
still open. Vectors whose bound stays below the k-th best exact score so far can't be members. All that
could still be members after the last level, or as soon as they are few, are scored exactly.

Every query meets every block, in tasks of one query block and one index block, and the best of the
blocks are ranked again. The index of a block is built once for each block of queries, which is large, so
vectors are rarely copied.

Defined results: vectors that are null or hold null or non-finite components take no part; where
vectors differ in length, absent components count as zero; repeated rows are candidates of their own;
ties go to the smaller id; a query never finds a row of its own id; of query rows with one id, the least
vector is searched, once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dualsite.llm.common import stored, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Components are quantised to multiples of 2 ** STEP_BITS.
STEP_BITS = 4
STEP = 2 ** STEP_BITS
#: Levels as shares of the greatest impact. More levels leave fewer vectors to score exactly.
LEVELS = (0.3, 0.15)
#: So few possible members, as a share, are scored exactly without processing the next level.
FEW = 0.03
INDEX_BLOCK, QUERY_BLOCK = 32_768, 50_000


class ImpactIndex:
    """Postings of one block of integer vectors, ordered by component within each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        steps = self.vectors >> STEP_BITS
        self.order = np.argsort(steps, axis=0, kind="stable").T.copy()
        self.steps = np.take_along_axis(steps.T, self.order, axis=1)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors of other ids, best first."""
        n, open_dims = len(self.ids), np.flatnonzero(query)
        weight = query[open_dims]
        slack = np.maximum(0, (STEP - 1) * weight)
        lowest, highest = self.steps[open_dims, 0], self.steps[open_dims, -1]
        top = np.maximum(STEP * weight * lowest, STEP * weight * highest) + slack
        greatest = int(top.max(initial=0))
        done = np.zeros(len(open_dims), np.int64)  # postings processed, from the impact-rich end
        gathered, seen = np.zeros(n), np.zeros(n, np.int64)
        others = self.ids != own_id
        possible = np.flatnonzero(others)
        for share in LEVELS:
            level = int(share * greatest)
            postings, impacts = [], []
            for i, dim in enumerate(open_dims):
                steps, w = self.steps[dim], int(weight[i])
                if w > 0:  # impact rises with the component
                    least = -((int(slack[i]) - level) // (STEP * w))
                    end = n - int(np.searchsorted(steps, least, side="left"))
                    part = slice(n - max(end, int(done[i])), n - int(done[i]))
                else:
                    end = int(np.searchsorted(steps, (int(slack[i]) - level) // (STEP * -w), side="right"))
                    part = slice(int(done[i]), max(end, int(done[i])))
                if part.start < part.stop:
                    postings.append(self.order[dim, part])
                    impacts.append(STEP * w * steps[part] + slack[i])
                    done[i] = max(end, done[i])
            if postings:
                at = np.concatenate(postings)
                gathered += np.bincount(at, np.concatenate(impacts), n)
                seen += np.bincount(at, minlength=n)
            bound = gathered + (len(open_dims) - seen) * level
            if len(possible) > k:
                best = possible[np.argpartition(-bound[possible], k - 1)[:k]]
                proven = (self.vectors[best] @ query).min()
                possible = possible[bound[possible] >= proven]
            if len(possible) <= max(k, FEW * n):
                break
        scores = self.vectors[possible] @ query
        ranked = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[ranked]], scores[ranked]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) over ``vectors`` (vec_id long, vector array<long>)."""
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n, n_queries = vectors.count(), queries.count()
    # At least one index block a core, so that small tables use them all.
    index_blocks = max(-(-n // INDEX_BLOCK), vectors.sparkSession.sparkContext.defaultParallelism)
    query_blocks = -(-n_queries // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, blocks: int, own: str, other_blocks: int, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return df.select("vec_id", "vector", block.alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(asked, indexed):
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(indexed):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py()
                        for t in (asked, indexed))
            index = ImpactIndex(np.asarray(indexed["vec_id"]), _matrix(indexed["vector"], width))
            for own_id, query in zip(np.asarray(asked["vec_id"]), _matrix(asked["vector"], width)):
                ids, scores = index.search(own_id, query, k)
                found["query_id"].append(np.full(len(ids), own_id))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate(parts) if parts else [], pa.int64())
                         for name, parts in found.items()})

    asked = dealt(queries, query_blocks, "query_block", index_blocks, "index_block")
    indexed = dealt(vectors, index_blocks, "index_block", query_blocks, "query_block")
    best = (asked.groupBy("query_block", "index_block")
            .cogroup(indexed.groupBy("query_block", "index_block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * x), without the incomplete vectors."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd)
            .select("vec_id", F.transform(parts, lambda x: F.floor(scale * x).cast("long")).alias("vector")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = stored(integer_vectors(table(spark, tables_dir, "embeddings"), 256), "vectors")
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
