"""Approximate nearest neighbours by inner product, through collision counting.

Vectors are projected on random lines, and each projection of a block of
vectors is kept sorted. A query opens a window around its own projection on
every line; vectors close to it fall into most windows. Those that collide
with the query often enough are verified by their true inner product, and the
windows widen until the k-th best one found lies within the searched radius.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import stage_table

#: At most 255, so that collisions are counted in one byte.
LINES = 64
#: Half a window's width, in radii, and the share of lines on which a vector at
#: that radius then collides (normally distributed projections).
HALF_WIDTH, COLLIDES = 1.1, 0.7287
#: How many standard deviations fewer collisions a vector may have.
SLACK = 1.0
#: Rows of a block (on average; places in a block must fit in 16 bits), queries of a
#: task, and rows that give a query its first radius.
BLOCK_ROWS, QUERY_ROWS, SAMPLE_ROWS = 16_384, 1_024, 2_048


def usable(vector: Column) -> Column:
    """Whether a vector takes part: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Block:
    """A block of vectors with its sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.exact = ids[order], vectors[order]
        self.fast = self.exact.astype("f4")
        self.longest = longest
        rest = np.sqrt(np.maximum(0, longest**2 - (self.exact**2).sum(1)))
        rng = np.random.default_rng(len(vectors[0]))
        self.lines = rng.standard_normal((vectors.shape[1], LINES))
        flat = self.exact @ self.lines + rest[:, None] * rng.standard_normal(LINES)
        order = np.argsort(flat, axis=0)
        self.sorted = np.take_along_axis(flat, order, 0).T.copy()
        self.place = np.empty(self.sorted.shape, "u2")  # of each vector in each sorted line
        np.put_along_axis(self.place, order.T, np.arange(len(ids), dtype="u2")[None, :], 1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best found, ties to the smaller id."""
        n = len(self.ids)
        size = float(np.sqrt((query**2).sum()))
        scale = self.longest / size

        def radius(score: float) -> float:
            return sqrt(max(0.0, 2 * self.longest**2 - 2 * scale * score))

        fast = query.astype("f4")
        near = np.sort(self.fast[:SAMPLE_ROWS] @ fast)[::-1]
        r = radius(float(near[min(len(near) - 1, ceil((k + 1) * len(near) / n))])) + 1e-6 * self.longest
        at = (query * scale) @ self.lines
        least = LINES * COLLIDES - SLACK * sqrt(LINES * COLLIDES * (1 - COLLIDES))
        while True:
            start, end = (np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at + edge)], "u2")
                          for edge in (-HALF_WIDTH * r, HALF_WIDTH * r))
            inside = (self.place - start[:, None]) < (end - start)[:, None]  # unsigned: below the start wraps round
            met = np.flatnonzero(np.add.reduce(inside.view("u1"), axis=0, dtype="u1") >= least)
            met = met[self.ids[met] != own]
            score = self.fast.take(met, axis=0) @ fast
            everything = r >= 2 * self.longest
            if len(met) >= k:
                cut = np.partition(score, len(met) - k)[len(met) - k]
                if radius(float(cut)) <= r or everything:
                    met = met[score >= cut - 1e-5 * self.longest * size]
                    break
            if everything:
                met = np.flatnonzero(self.ids != own) if len(met) < k else met
                break
            r *= 1.15
        score = (self.exact[met] * query).sum(1)
        best = np.lexsort((self.ids[met], -score))[:k]
        return self.ids[met][best], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own
    id left out: ``query_id``, ``rank`` (from 1), the neighbour's id and
    ``score``, which is exact for every row returned.

    Equal scores rank by the smaller id. Vectors that are null, zero or hold
    null or non-finite components take no part, and a query meets vectors of
    its own length only. Rows that share an id are all searched;
    a query that is repeated is answered once.
    """
    def usable_rows(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"),
            F.size(vector_col).alias("dim"))

    index = stage_table(usable_rows(vectors), "vectors")
    asked = stage_table(usable_rows(queries).dropDuplicates(["id", "vec"]), "query-vectors")
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = index.agg(F.count("*"), F.max(norm)).first()
    blocks, groups = max(1, ceil(rows / BLOCK_ROWS)), max(1, ceil(asked.count() / QUERY_ROWS))
    spread = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("block", spread(blocks)).withColumn("part", each(groups))
    asked = asked.withColumn("part", spread(groups)).withColumn("block", each(blocks))

    def search(own: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(query):
            block = Block(own["id"].to_numpy(), np.stack(own["vec"].tolist()), longest)
            for i, q in zip(query["id"], query["vec"]):
                ids, scores = block.search(i, np.asarray(q, "f8"), k)
                out.append(pd.DataFrame({"query_id": i, "neighbour": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "neighbour": [], "score": []})

    keys = ["dim", "block", "part"]
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(
        search, "query_id long, neighbour long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("neighbour").alias(id_col), "score"))
