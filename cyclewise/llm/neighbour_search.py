"""Approximate nearest neighbours by learned partitions.

A bounded sample of vectors is joined to a neighbour graph, and the graph is cut
into balanced parts that separate few neighbours.  A small classifier
learns which parts a vector's neighbours lie in.  It places every vector in its most
probable part and sends a query to several; the vectors there
are ranked by their exact cosine.

Parts that hold many vectors are cut again, each by a classifier of its own that is
fitted to a bounded sample of the part, so parts stay small as the table grows.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.corpus import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The parts and the classifier are fitted on this many vectors at most.
SAMPLE_ROWS = 6000
PARTS, NEIGHBOURS = 16, 10
# A part with more vectors than this is cut into as many parts as bring them below it, up to MOST_PARTS.
PART_ROWS, MOST_PARTS = 1 << 16, 64
# Queries visit as many parts as it takes to meet this share of the held-out vectors' neighbours.
SHARE_FOUND, HELD_OUT = 0.96, 5
TRAINING_STEPS, HIDDEN = 400, 128
# Vectors and queries that one task compares at a time.
SLICE_ROWS, QUERY_ROWS = 8192, 256


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are missing, zero, or hold a missing or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")


def _unit(rows) -> np.ndarray:
    x = np.array([np.asarray(r, float) for r in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def balanced_parts(near: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph, one row of neighbours for each node, into parts of nearly equal size."""
    n = len(near)
    room = -(-n * 105 // (100 * parts))
    part = np.random.default_rng(0).permutation(n) % parts
    rows = np.repeat(np.arange(n), near.shape[1])
    for _ in range(30):
        ties = np.zeros((n, parts))
        np.add.at(ties, (rows, part[near.ravel()]), 1)
        np.add.at(ties, (near.ravel(), part[rows]), 1)
        wish = np.argsort(-ties, axis=1, kind="stable")
        used, moved = np.zeros(parts, int), part.copy()
        for node in np.argsort(-(np.take_along_axis(ties, wish[:, :1], 1)[:, 0] - ties.mean(axis=1)), kind="stable"):
            moved[node] = next(p for p in wish[node] if used[p] < room)
            used[moved[node]] += 1
        if (moved == part).all():
            break
        part = moved
    return part


class Router:
    """A network with one hidden layer that gives the probability of each part."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    @classmethod
    def trained(cls, vectors: np.ndarray, target: np.ndarray) -> Router:
        router = cls([])
        router._train(vectors, target)
        return router

    def _train(self, vectors: np.ndarray, target: np.ndarray) -> None:
        rng = np.random.default_rng(1)
        self.weights = [rng.normal(0, 1, (vectors.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, (HIDDEN, target.shape[1])), np.zeros(target.shape[1])]
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(0, len(vectors), min(1024, len(vectors)))
            x, hidden = vectors[batch], np.maximum(vectors[batch] @ self.weights[0] + self.weights[1], 0)
            error = (self._softmax(hidden) - target[batch]) / len(batch)
            back = (error @ self.weights[2].T) * (hidden > 0)
            for i, slope in enumerate((x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope**2
                self.weights[i] -= 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-8)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        x = hidden @ self.weights[2] + self.weights[3]
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return self._softmax(np.maximum(vectors @ self.weights[0] + self.weights[1], 0))


@dataclass
class Partitions:
    """A fitted router, how many parts a query visits, and the partitions of the parts that are cut again."""

    router: Router
    visits: int
    inner: dict[int, Partitions] = field(default_factory=dict)

    def route(self, unit: np.ndarray, visiting: bool) -> tuple[np.ndarray, np.ndarray]:
        """(row, part) for the part that each row belongs to or, if ``visiting``, for those that it visits."""
        order = np.argsort(-self.router.probabilities(unit), axis=1)[:, : self.visits if visiting else 1]
        rows, parts = np.repeat(np.arange(len(unit)), order.shape[1]), order.ravel()
        found = [(rows[keep := ~np.isin(parts, list(self.inner))], parts[keep] * (MOST_PARTS + 1))]
        for part, inner in self.inner.items():
            here = rows[parts == part]
            if len(here):
                row, deeper = inner.route(unit[here], visiting)
                found.append((here[row], part * (MOST_PARTS + 1) + 1 + deeper // (MOST_PARTS + 1)))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def fit_sample(unit: np.ndarray, parts: int) -> Partitions:
    """Partitions learned from unit vectors; fewer than ``parts`` if these are few."""
    parts = min(parts, len(unit) // (8 * NEIGHBOURS))
    if parts < 2:
        return Partitions(Router.trained(unit, np.ones((len(unit), 1))), 1)
    tried, unit = unit[::HELD_OUT], np.delete(unit, np.s_[::HELD_OUT], axis=0)
    cosine = unit.astype(np.float32) @ unit.T.astype(np.float32)
    np.fill_diagonal(cosine, -2)
    near = np.argpartition(-cosine, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    part = balanced_parts(near, parts)
    target = np.zeros((len(unit), parts))
    np.add.at(target, (np.repeat(np.arange(len(unit)), NEIGHBOURS), part[near.ravel()]), 1 / NEIGHBOURS)
    router = Router.trained(unit, target)

    place = router.probabilities(unit).argmax(axis=1)
    visit = np.argsort(np.argsort(-router.probabilities(tried), axis=1), axis=1)
    wanted = place[np.argpartition(-(tried @ unit.T), NEIGHBOURS, axis=1)[:, :NEIGHBOURS]]
    return Partitions(router, int(np.quantile(np.take_along_axis(visit, wanted, 1), SHARE_FOUND, method="higher")) + 1)


def _fit_part(part_rows: int):
    def fit_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id").head(SAMPLE_ROWS)
        fitted = fit_sample(_unit(rows["embedding"]), min(MOST_PARTS, -(-int(rows["vectors"].iloc[0]) // part_rows)))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "fitted": [pickle.dumps((fitted.router.weights, fitted.visits))]})
    return fit_part


def fit(vectors: DataFrame, size: int, sample: np.ndarray, part_rows: int = PART_ROWS) -> tuple[Partitions, DataFrame]:
    """Partitions fitted to a sample of unit vectors, with large parts cut again by what a sample of each teaches; and the vectors with their parts."""
    fitted = fit_sample(sample, PARTS)
    placed = _placed(vectors, fitted, size)
    counts = placed.groupBy("part").agg(F.count("*").alias("vectors")).where(F.col("vectors") > part_rows)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(float(SAMPLE_ROWS) * (1 << 30)) / F.col("vectors")
    learned = placed.join(F.broadcast(counts), "part").where(drawn).groupBy("part").applyInPandas(_fit_part(part_rows), "part int, fitted binary")
    # One small classifier for each of at most PARTS parts reaches the driver.
    for part, weights in learned.collect():
        weights, visits = pickle.loads(weights)
        fitted.inner[part // (MOST_PARTS + 1)] = Partitions(Router(weights), visits)
    return fitted, _placed(vectors, fitted, size) if fitted.inner else placed


def _place(fitted: Partitions, visiting: bool, sizes: dict[int, int], least: int):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            row, part = fitted.route(_unit(batch["embedding"]), visiting)
            if visiting:
                held = np.bincount(row, weights=[sizes.get(p, 0) for p in part], minlength=len(batch))
                short = np.flatnonzero(held < least)
                keep = ~np.isin(row, short)
                row = np.concatenate([row[keep], np.repeat(short, len(sizes))])
                part = np.concatenate([part[keep], np.tile(np.array(list(sizes), part.dtype), len(short))])
            yield batch.iloc[row].assign(part=part)
    return place


def _placed(rows: DataFrame, fitted: Partitions, size: int, visiting: bool = False, sizes: dict[int, int] | None = None, least: int = 0) -> DataFrame:
    """Rows with the part they belong to or, if ``visiting``, once for each part they visit.

    ``sizes`` has the number of vectors of each part.  A row whose parts hold fewer than ``least`` visits all.
    """
    return written(rows.where(F.size("embedding") == size).mapInPandas(_place(fitted, visiting, sizes or {}, least), "vec_id long, embedding array<double>, part int"), "placed")


def _compare(k: int):
    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(members):
            ids = members["vec_id"].to_numpy()
            x, q = (np.array([np.asarray(r, float) for r in f["embedding"]]) for f in (members, queries))
            x_norm, q_norm = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
            for start in range(0, len(q), QUERY_ROWS):
                block = slice(start, start + QUERY_ROWS)
                cosine = (q[block] @ x.T) / q_norm[block, None] / x_norm
                own_ids = queries["vec_id"].to_numpy()[block]
                cosine[own_ids[:, None] == ids] = -np.inf
                least = np.partition(cosine, -min(k, len(x)), axis=1)[:, -min(k, len(x))] - 1e-9
                for i, own in enumerate(own_ids):
                    near = np.nonzero((cosine[i] >= least[i]) & (ids != own))[0]
                    # Summed anew for each pair, so that equal vectors get equal scores.
                    score = (x[near] * q[start + i]).sum(axis=1) / (x_norm[near] * q_norm[start + i])
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return compare


def nearest(queries: DataFrame, vectors: DataFrame, k: int, part_rows: int = PART_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest found by cosine, ties to the smaller vec_id.

    Both tables hold vec_id and embedding.  A query is not its own
    neighbour.  Unusable vectors, and those with another number of components than
    most, take no part.  Any number of rows may fall into one part:
    it is compared in slices of bounded size.  A query visits further parts if those chosen hold
    too few vectors, so it gets ``k`` neighbours wherever there are as many.  Repeated rows of a vector
    are neighbours each; other columns are ignored.
    """
    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["embedding"]
    if sample.empty:
        return vectors.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    size = int(sample.map(len).mode()[0])
    fitted, members = fit(vectors, size, _unit(sample[sample.map(len) == size]), part_rows)

    def slices(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("part").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias(name))

    sizes = dict(members.groupBy("part").count().collect())
    asked = _placed(queries, fitted, size, True, sizes, k + 1)
    counts = F.broadcast(slices(members, "slices").join(slices(asked, "query_slices"), "part"))

    def dealt(rows: DataFrame, own: str, other: str, own_count: str, other_count: str) -> DataFrame:
        return (rows.join(counts, "part").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1))).select("part", "slice", "query_slice", "vec_id", "embedding"))

    key = ["part", "slice", "query_slice"]
    found = (dealt(asked, "query_slice", "slice", "query_slices", "slices").groupBy(*key)
             .cogroup(dealt(members, "slice", "query_slice", "slices", "query_slices").groupBy(*key))
             .applyInPandas(_compare(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
