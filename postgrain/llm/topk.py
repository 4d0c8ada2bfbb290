"""Exact top-k inner products by pivot tables.

Every vector stores its distances to a set of pivots.  For a query q and a
candidate x the triangle inequality gives |d(q, p) - d(x, p)| <= d(q, x) for
each pivot p; the largest of these lower bounds on the distance gives an upper
bound on the inner product, (|q|^2 + |x|^2 - bound^2) / 2.  Candidates are
evaluated in the order of their upper bounds until the k-th best score is above
all bounds that remain, so the result is exact.  Queries search in small groups,
which share the order and stop when no candidate can help any of them.

Vectors are compared in blocks: each block of queries meets each block of
candidates once, a task keeps the best k of the blocks it sees, and the tasks'
results are merged.  Components are scaled and rounded down to integers, so
scores are exact and ties go to the smaller id.

Vectors that are null, empty or of another length than most, or that hold null
or non-finite components, take no part; nor do rows without an id.  A query
isn't its own candidate, and rows that repeat an id are each a candidate of
other ids.  An empty table gives an empty result.  Scores are exact as long as
they fit 64 bits.

Each block of candidates is sent to every block of queries, so what is shuffled
grows with the product of both, by one copy of the table for `QUERY_BLOCK` queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgrain.llm.stage import read_table

#: Rows in a block of queries and in a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
PIVOTS = 16
#: Queries that search together, and candidates that they evaluate at once.
GROUP, STEP = 128, 2048
#: The score of no candidate.
_NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v): the usable vectors, each component as floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def score_bounds(norms: np.ndarray, distances: np.ndarray, row_norms: np.ndarray, row_distances: np.ndarray) -> np.ndarray:
    """Upper bounds on the inner products of every query with every row, from norms and pivot distances."""
    near, far = distances.astype(np.float32), row_distances.astype(np.float32)
    lower = np.zeros((len(near), len(far)), dtype=np.float32)
    for p in range(near.shape[1]):
        np.maximum(lower, np.abs(near[:, p, None] - far[None, :, p]), out=lower)
    # Rounding must not push a bound below a score; it grows with the distances.
    lower *= np.float32(1 - 1e-5)
    lower -= 1e-2 + np.float32(1e-6) * (near.max(axis=1)[:, None] + far.max(axis=1) + norms[:, None] + row_norms).astype(np.float32)
    np.maximum(lower, 0, out=lower)
    squares = norms[:, None] ** 2 + row_norms**2
    return (squares * (1 + 1e-12) - lower.astype(np.float64) ** 2) / 2 + 1


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers: doubles hold them up to 2^53, 64-bit integers beyond."""
    if np.abs(queries).max() * np.abs(rows).max() * queries.shape[1] < 2.0**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def keep_best(scores: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each line with their places; of equal scores, those with the smallest places."""
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    kept = scores > least
    level = scores == least
    wanted = k - kept.sum(axis=1)
    for line in np.flatnonzero(level.sum(axis=1) > wanted):
        tied = np.flatnonzero(level[line])
        level[line] = False
        level[line, tied[np.argsort(places[line, tied], kind="stable")[: wanted[line]]]] = True
    kept |= level
    return scores[kept].reshape(-1, k), places[kept].reshape(-1, k)


def search_block(asked: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of each query's k best candidates; both have (vec_id, v, distances)."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, rows, far = candidates["vec_id"].to_numpy(), np.stack(candidates["v"]), np.stack(candidates["distances"])
    norms = np.sqrt((rows**2).sum(axis=1))
    found = []
    for first in range(0, len(asked), GROUP):
        part = asked.iloc[first : first + GROUP]
        own, queries = part["vec_id"].to_numpy(), np.stack(part["v"])
        bounds = score_bounds(np.sqrt((queries**2).sum(axis=1)), np.stack(part["distances"]), norms, far)
        left = np.argsort(-bounds.max(axis=0), kind="stable")
        best = np.full((len(part), k), _NONE)
        places = np.zeros((len(part), k), dtype=np.int64)
        while len(left):
            now, left = left[:STEP], left[STEP:]
            scores = inner_products(queries, rows[now])
            scores[own[:, None] == ids[now]] = _NONE
            best, places = keep_best(np.concatenate([best, scores], axis=1),
                                     np.concatenate([places, np.broadcast_to(now, scores.shape)], axis=1), k)
            left = left[(bounds[:, left] >= best.min(axis=1)[:, None]).any(axis=0)]
        query, _ = kept = np.nonzero(best != _NONE)
        found.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[places[kept]], "score": best[kept]}))
    return pd.concat(found)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best rows of `vectors` (vec_id, v)."""
    width = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    vectors = vectors.join(F.broadcast(width.select("n")), F.size("v") == F.col("n"), "left_semi")
    sizes = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    query_blocks, blocks = (max(1, -(-n // size)) for n, size in zip(sizes[::-1], (QUERY_BLOCK, CANDIDATE_BLOCK)))
    # As many pivots as named, whatever the number of rows: the first by a hash of their ids.
    pivots = np.array([r.v for r in vectors.orderBy(F.xxhash64("vec_id"), "v").limit(PIVOTS).collect()])

    @F.pandas_udf("array<double>")
    def distances(v: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_distances(np.stack(v), pivots))) if len(v) else v

    vectors = vectors.select("vec_id", "v", distances("v").alias("distances"))
    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    candidates = numbered.select(F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"), "block",
                                 F.lit(False).alias("is_query"), "vec_id", "v", "distances")
    queries = vectors.where(is_query).select(
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"), "vec_id", "v",
        "distances")

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        asked, rows = pair[pair["is_query"]], pair[~pair["is_query"]]
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search_block(asked, rows, k)

    found = (candidates.unionAll(queries).groupBy("q", "block")
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector of `embeddings`."""
    return top_inner_products(whole_vectors(read_table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)
