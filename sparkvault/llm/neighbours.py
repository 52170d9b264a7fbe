"""Approximate nearest neighbours by cosine, with stable projections and kd-trees.

Vectors are scaled to unit length and projected onto a few Gaussian directions. The squared distance
of two projections, divided by the true squared distance, follows a chi-square distribution. A query
therefore walks a kd-tree over the projections outwards, verifies what it meets with the true
cosine, and stops once a chi-square test says that anything further out is unlikely to be closer
than the neighbours it already has.

Candidates and queries are both dealt into blocks of bounded size, and every pair of blocks is one
group, so no task holds all vectors or all queries.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.frames import column

DIRECTIONS = 8
LEAF = 256
#: Rows per block. Each vector is sent once for every block of queries, so those are large too.
CANDIDATES = QUERIES = 16_384
#: Standard normal quantile of the chance that a true neighbour is met before the walk stops: 99 %.
CERTAINTY = 2.326


def reach(directions: int = DIRECTIONS, z: float = CERTAINTY) -> float:
    """The chi-square quantile for `directions` degrees of freedom (Wilson and Hilferty)."""
    return directions * (1 - 2 / (9 * directions) + z * math.sqrt(2 / (9 * directions))) ** 3


class ProjectionTree:
    """A kd-tree over projections. The vectors are kept in the order of its leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int):
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        self.places = (vectors / norms[:, None]) @ self.axes
        self.nodes: list[tuple] = []  # (low corner, high corner, slice of rows or None, left, right)
        self.order: list[np.ndarray] = []  # rows of each leaf
        self.filled = 0
        self.root = self.grow(np.arange(len(ids)))
        order = np.concatenate(self.order)
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]

    def grow(self, rows: np.ndarray) -> int:
        places = self.places[rows]
        low, high = places.min(axis=0), places.max(axis=0)
        if len(rows) <= LEAF:
            self.order.append(rows)
            self.nodes.append((low, high, slice(self.filled, self.filled + len(rows)), -1, -1))
            self.filled += len(rows)
        else:
            half = len(rows) // 2
            order = rows[np.argpartition(places[:, (high - low).argmax()], half)]
            left, right = self.grow(order[:half]), self.grow(order[half:])
            self.nodes.append((low, high, None, left, right))
        return len(self.nodes) - 1

    def nearest(self, own: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k best rows met, without those of id `own`."""
        norm = math.sqrt((vector * vector).sum())
        place = (vector / norm) @ self.axes
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        ahead, limit = [(0.0, self.root)], math.inf
        while ahead and ahead[0][0] <= limit:
            _, node = heapq.heappop(ahead)
            _, _, rows, *children = self.nodes[node]
            if rows is None:
                for child in children:
                    low, high = self.nodes[child][:2]
                    gap = np.maximum(np.maximum(low - place, place - high), 0)
                    heapq.heappush(ahead, (float(gap @ gap), child))
                continue
            # A fast product finds the rows that may be among the best; only these are scored exactly.
            rough = self.vectors[rows] @ vector / (self.norms[rows] * norm)
            least = scores[-1] - 1e-9 if len(ids) == k else -np.inf
            rows = rows.start + np.flatnonzero((rough >= least) & (self.ids[rows] != own))
            if not len(rows):
                continue
            cosine = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * norm)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, cosine])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:  # the k-th squared distance, with room for rounding between equal vectors
                limit = reach() * max(0.0, 2 - 2 * scores[-1]) + 1e-9
        return ids, scores


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       seed: int = 0) -> DataFrame:
    """(query_id, rank, key, score): the k nearest rows found for each row that the condition
    `is_query` selects, by cosine in double precision, ties to the smaller key.

    All other rows are candidates. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do null keys. A repeated key stands for its smallest vector. Only vectors of
    equal length are compared. Other columns are ignored; an empty table gives an empty result."""
    rows = vectors.select(
        column(vectors, key).cast("long").alias("id"), column(vectors, vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.filter(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    usable = usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn("size", F.size("vector"))
    count, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-count // CANDIDATES) or 1, -(-asking // QUERIES) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows with a block of their own, repeated for every block of the other side."""
        return df.select("size", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    candidates = dealt(usable, "block", blocks, "query_block", query_blocks)
    queries = dealt(usable.filter("asks"), "query_block", query_blocks, "block", blocks)

    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(known):
            tree = ProjectionTree(known["id"].to_numpy(), np.stack(known["vector"].to_numpy()).astype(np.float64), seed)
            for own, v in zip(asked["id"], asked["vector"]):
                ids, scores = tree.nearest(own, np.asarray(v, dtype=np.float64), k)
                found.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    group = ["size", "block", "query_block"]
    best = queries.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
