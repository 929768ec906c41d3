"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors get one more coordinate that gives all the same length, so the largest
inner product is the smallest distance. A random rotation then spreads every
vector's weight evenly over its coordinates. Vectors are put into lists around
centroids. A query looks through the list nearest to it first; the k-th best
score found there goes with it as a bound to the other lists near it. How many
lists that takes is measured on a sample, so clustered vectors need few.

Within a list, distances grow column block by column block. After each block a
hypothesis test asks whether a candidate can still be nearer than the bound: as the
rotation is random, the share of a distance that lies in the columns read so far follows a beta
distribution. Candidates that fail are dropped, so most are read only in part. What
remains is scored exactly, in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir

#: Vectors and queries compared in one group at most; larger lists are split.
VECTORS_PER_GROUP, QUERIES_PER_GROUP = 20_000, 5_000
#: Columns read between two tests, and the chance that one test drops a candidate that is near enough.
COLUMN_BLOCK, MISTAKE = 8, 0.002
#: Sampled queries that measure how many lists a search needs.
TRIAL_QUERIES = 200
#: Vectors that the rotation and the centroids are fitted on.
FIT_SAMPLE = 20_000


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector of finite numbers that is not zero; of several lengths, the most frequent."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (length["length"] if length else 0))


def share_limits(width: int) -> np.ndarray:
    """For each column block, the share of a squared distance that the columns up to its end rarely exceed."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    limits = []
    for seen in range(COLUMN_BLOCK, width, COLUMN_BLOCK):
        density = (seen / 2 - 1) * np.log(grid) + ((width - seen) / 2 - 1) * np.log1p(-grid)
        total = np.cumsum(np.exp(density - density.max()))
        limits.append(grid[np.searchsorted(total, (1 - MISTAKE) * total[-1])])
    return np.array([*limits, 1.0])


class Index:
    """Rotation, centroids and the number of lists to search, fitted on a bounded sample; small enough for every task."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, k: int = 20, coverage: float = 0.95, seed: int = 5):
        random = np.random.default_rng(seed)
        self.longest = longest
        width = sample.shape[1] + 1
        self.rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.limits = share_limits(width)
        points = self.place(sample)
        self.centroids = points[random.permutation(len(points))[:lists]]
        for _ in range(12):
            near = self.order(points)[:, 0]
            for i in range(len(self.centroids)):
                if (near == i).any():
                    self.centroids[i] = points[near == i].mean(axis=0)
        self.probes = self._probes(sample, points, k, coverage, random)

    def _probes(self, sample, points, k: int, coverage: float, random) -> int:
        """Lists, nearest first, that hold this share of the k nearest of sampled queries.

        Neighbours in the whole table are nearer than those in a sample, so it needs no more lists.
        """
        trial = random.permutation(len(sample))[:TRIAL_QUERIES]
        scores = sample[trial] @ sample.T
        scores[np.arange(len(trial)), trial] = -np.inf
        best = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        if not best.size:
            return len(self.centroids)
        turn = np.argsort(self.order(self.place_queries(sample[trial])), axis=1)  # when a query comes to each list
        needed = np.take_along_axis(turn, self.order(points)[:, 0][best], axis=1)
        return int(np.quantile(needed, coverage, method="higher")) + 1

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors, extended to equal length and rotated."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]) @ self.rotation

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries, scaled to the same length (which changes no order) and rotated."""
        scaled = vectors / np.linalg.norm(vectors, axis=1)[:, None] * self.longest
        return np.hstack([scaled, np.zeros((len(vectors), 1))]) @ self.rotation

    def order(self, points: np.ndarray) -> np.ndarray:
        """Lists by distance from each point."""
        return np.argsort((self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T, axis=1, kind="stable")

    def bounds(self, scores: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Squared distances that belong to inner products with these queries; NaN, no score yet, is no bound."""
        squared = 2 * self.longest**2 - 2 * self.longest * scores / np.linalg.norm(vectors, axis=1)
        return np.where(np.isnan(squared), np.inf, squared)


def column_blocks(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each block of columns on its own, with the squared lengths of its rows."""
    parts = (np.ascontiguousarray(points[:, at : at + COLUMN_BLOCK]) for at in range(0, points.shape[1], COLUMN_BLOCK))
    return [(part, (part**2).sum(axis=1)) for part in parts]


def scan(query: np.ndarray, blocks: list, limits: np.ndarray, k: int, bound: float = np.inf) -> tuple[np.ndarray, int]:
    """Candidates that may be among the k nearest to `query` and within `bound`, a squared distance.

    Returns their positions and how many blocks of a candidate were read in all. Without a bound, the
    first candidates are read whole and set one.
    """
    size, slack = len(blocks[0][0]), 1e-9 * (query @ query)
    found, near, read, at, step = [], np.empty(0), 0, 0, size if np.isfinite(bound) else 4 * k
    while at < size:
        alive, distance = np.arange(at, min(size, at + step)), 0.0
        for i, ((part, squares), limit) in enumerate(zip(blocks, limits)):
            piece = query[i * COLUMN_BLOCK : (i + 1) * COLUMN_BLOCK]
            rows = slice(at, at + step) if i == 0 else alive
            distance = distance + squares[rows] - 2 * (part[rows] @ piece) + piece @ piece
            read += len(alive)
            stays = distance <= bound * limit + slack
            alive, distance = alive[stays], distance[stays]
        found.append(alive)
        near = np.sort(np.concatenate([near, distance]))[:k]
        if len(near) == k:
            bound = min(bound, near[-1])
        at, step = at + step, 4 * step
    return np.concatenate(found) if found else np.empty(0, np.int64), read


def _few_of_each(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions without the copies of a vector beyond its k + 1 smallest ids, which no result can hold."""
    rows = np.ascontiguousarray(points).view(np.dtype((np.void, points.shape[1] * points.itemsize))).ravel()
    _, same = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.concatenate([[True], same[order][1:] != same[order][:-1]])
    start = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return np.sort(order[np.arange(len(order)) - start <= k])


def _search_group(k: int, index):
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Queries against the vectors of one group of a list: each query's k best there."""
        parts = []
        if len(left) and len(right):
            vectors, ids = np.vstack(right["vector"].to_numpy()), right["vec_id"].to_numpy()
            few = _few_of_each(vectors, ids, k)
            vectors, ids = vectors[few], ids[few]
            blocks = column_blocks(index.value.place(vectors))
            originals = np.vstack(left["vector"].to_numpy())
            bounds = index.value.bounds(left["kth_score"].to_numpy(float), originals)
            for query_id, query, at, bound in zip(left["vec_id"], originals, index.value.place_queries(originals), bounds):
                keep, _ = scan(at, blocks, index.value.limits, k + 1, bound)
                keep = keep[ids[keep] != query_id]
                score = (vectors[keep] * query).sum(axis=1)
                best = np.lexsort((ids[keep], -score))[:k]
                parts.append((np.full(len(best), query_id), ids[keep][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            coverage: float = 0.95) -> DataFrame:
    """The k rows with the largest inner product for every row that `is_query` (over `vec_id`) selects.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id, a query never finds
    itself. Vectors that are NULL, zero or hold NULL or non-finite numbers take no part; an id repeated with
        """
    spark = vectors.sparkSession
    work = WorkDir(spark, "nearest")
    rows = work.write(usable(vectors, id_col, vector_col), "vectors")
    size, longest = rows.agg(F.count("*"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x))).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not size:
        return spark.createDataFrame([], empty)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).select("vector").toPandas()["vector"]
    lists = max(1, round(size**0.5 / 8))
    index = spark.sparkContext.broadcast(Index(np.vstack(sample.to_numpy()), float(longest) ** 0.5, lists, k, coverage))

    def assign(queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    place = index.value.place_queries if queries else index.value.place
                    near = index.value.order(place(flat))[:, : index.value.probes if queries else 1]
                    sizes = np.arange(batch.num_rows + 1, dtype=np.int32) * near.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(pa.array(sizes), pa.array(near.ravel()))],
                        names=["vec_id", "vector", "lists"])
        return run

    listed = lambda df, queries: df.mapInArrow(assign(queries), "vec_id long, vector array<double>, lists array<long>") \
        .select("vec_id", "vector", F.posexplode("lists").alias("turn", "list"))
    stored = work.write(listed(rows, False), "lists")
    asked = work.write(listed(rows.filter(is_query), True), "queries")
    sizes = work.write(stored.groupBy("list").agg(F.ceil(F.count("*") / VECTORS_PER_GROUP).alias("v_parts")), "sizes")

    def search(queries: DataFrame) -> DataFrame:
        """Queries against their lists. One with many vectors or queries is split; every part meets every part once."""
        parts = sizes.join(
            queries.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("q_parts")), "list")
        own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        right = stored.join(F.broadcast(parts), "list").withColumn("v", own("v_parts")).withColumn("q", every("q_parts"))
        left = queries.join(F.broadcast(parts), "list").withColumn("q", own("q_parts")).withColumn("v", every("v_parts"))
        keys = ("list", "v", "q")
        return left.select(*keys, "vec_id", "vector", "kth_score").groupBy(*keys).cogroup(
            right.select(*keys, "vec_id", "vector").groupBy(*keys)
        ).applyInPandas(_search_group(k, index), "query_id long, vec_id long, score double")

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    no_score = F.lit(None).cast("double")
    first = work.write(ranked(search(asked.filter("turn = 0").withColumn("kth_score", no_score))), "first")
    reached = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth_score"))
    others = search(asked.filter("turn > 0").join(reached, "vec_id", "left"))
    return ranked(first.drop("rank").union(others)).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")
