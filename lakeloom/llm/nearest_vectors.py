"""Exact top-k search by inner product, as a join of Voronoi cells.

Pivots, a small sample of the vectors, cut the space into cells. Each cell is
summed up by its pivot, the largest distance of a member from it and its number of
members. A query is first compared with part of its own cell, which gives a k-th
score that its answer cannot fall below. By the summaries, no member ``x`` of a cell
with pivot ``p`` and radius ``r`` scores above ``q.p + |q| r``: the query is sent only
to cells whose bound reaches its k-th score, and solved there by matrix products.

Cells are cut into blocks of bounded size, as are the queries that visit them, so
equal vectors in any number are many blocks and never one large group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import written

PIVOTS = 64
#: Vectors of one block of a cell, and queries that meet it at once, about.
BLOCK = 4096
_HIT = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down.

    Rows whose ``embedding`` is NULL, empty or holds NULL, NaN or infinity are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where("embedding is not null and size(embedding) > 0").where(usable)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _best(k: int, width: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best vectors of a block for each of its queries, ties to smaller ids."""

    def solve(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(data) and len(queries):
            data = data.sort_values("vec_id")
            ids = data["vec_id"].to_numpy()
            vectors = _matrix(data["vector"], width).T
            for start in range(0, len(queries), 512):
                part = queries.iloc[start : start + 512]
                own = part["query_id"].to_numpy()
                scores = _matrix(part["vector"], width) @ vectors
                scores[ids[None, :] == own[:, None]] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, order, axis=1)
                held = np.isfinite(top)
                rows = {"query_id": np.repeat(own, held.sum(axis=1)), "vec_id": ids[order][held], "score": top[held]}
                found.append(pd.DataFrame(rows).astype("int64"))
        return pd.concat(found) if found else pd.DataFrame({n: pd.Series(dtype="int64") for n in ("query_id", "vec_id", "score")})

    return solve


def _solve(data: DataFrame, visits: DataFrame, k: int, width: int) -> DataFrame:
    """Best vectors of each visited block: ``data`` and ``visits`` share ``cell`` and ``block``.

    Where many queries visit a block, they come in parts, each with the block's vectors.
    """
    crowds = visits.groupBy("cell", "block").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("parts"))
    data = data.join(crowds, ["cell", "block"]).withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), "parts")))
    visits = visits.join(crowds, ["cell", "block"]).withColumn("part", F.pmod(F.xxhash64("query_id"), "parts") + 1)
    keys = ["cell", "block", "part"]
    left = data.select(*keys, "vec_id", "vector").groupBy(*keys)
    return left.cogroup(visits.select(*keys, "query_id", "vector").groupBy(*keys)).applyInPandas(_best(k, width), _HIT)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, its own row left out.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A
    query with fewer than ``k`` others gets them all. Vectors of unequal length are
    compared over the components that both have; rows that repeat a ``vec_id`` count
    as one row each.
    """
    shape = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    centers = [row[0] for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()]
    center = _matrix(pd.Series(centers or [[0]], dtype=object), shape)

    def distances(rows: pd.Series) -> np.ndarray:
        matrix = _matrix(rows, shape)
        square = (matrix**2).sum(axis=1)[:, None] + (center**2).sum(axis=1) - 2 * matrix @ center.T
        return np.sqrt(np.maximum(square, 0))

    @F.pandas_udf("cell int, distance double")
    def nearest(rows: pd.Series) -> pd.DataFrame:
        away = distances(rows)
        return pd.DataFrame({"cell": away.argmin(axis=1).astype("int32"), "distance": away.min(axis=1)})

    placed = vectors.withColumn("near", nearest("vector")).select("vec_id", "vector", "near.cell", "near.distance")
    placed = written(placed, "vector-cells")
    summary = placed.groupBy("cell").agg(F.count("*").alias("members"), F.max("distance").alias("radius"))
    cells = summary.orderBy("cell").collect()
    sizes = {row["cell"]: -(-row["members"] // BLOCK) for row in cells}
    numbers = np.array([row["cell"] for row in cells], np.int64)
    radius = np.array([row["radius"] for row in cells])
    blocks = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)) if sizes else F.lit(None).cast("map<int,int>")
    data = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(blocks, F.col("cell"))))

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").withColumn("cell", nearest("vector")["cell"])
    home = asked.where(F.element_at(blocks, F.col("cell")).isNotNull()).withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.element_at(blocks, F.col("cell")))
    )
    floor = _solve(data, home, k, shape).groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("low"))
    floor = floor.where(F.col("found") >= k).select("query_id", "low")

    @F.pandas_udf("array<int>")
    def reached(rows: pd.Series, low: pd.Series) -> pd.Series:
        matrix = _matrix(rows, shape)
        bound = matrix @ center[numbers].T + np.sqrt((matrix**2).sum(axis=1))[:, None] * radius
        inside = bound + 1e-6 * (1 + np.abs(bound)) >= low.fillna(-np.inf).to_numpy(float)[:, None]
        return pd.Series([numbers[row].tolist() for row in inside])

    visits = (
        asked.drop("cell")
        .join(floor, "query_id", "left")
        .withColumn("cell", F.explode(reached("vector", "low")))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (F.element_at(blocks, F.col("cell")) - 1).cast("long"))))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = _solve(data, visits, k, shape).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
