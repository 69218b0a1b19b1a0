"""Exact k-nearest-neighbour search over feature arrays.

The reference rows lie in cells of about ``TILE`` rows.  The cells are cut at medians along
the directions in which a sample of the rows differs most, and each cell knows the box that
its rows fill in these directions.  A query is first compared with the rows of its own
cell.  Its ``k``-th best distance there bounds what can still matter: another cell is
searched only if its box lies within the bound.  A distance along a few directions is never
longer than the whole one, so nothing is missed, whatever the sample looked like.

Inside a cell, one matrix product tells which rows may be near enough, and only their
distances are summed exactly.  Of reference rows with equal features only the first ``k`` by
id can be among the nearest, and queries with equal features are answered once.  A crowded
cell is cut into tiles, each a group of its own that returns every query's best ``k``, so it
is spread over many tasks and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

#: Reference rows in a cell, and rows or queries in a tile, on average; fewer if they hold more than ``TILE_VALUES`` numbers.
TILE, TILE_VALUES = 16_384, 1 << 22
#: Rows for each cell in the sample that the cells are cut by, and the numbers it holds at most.
SAMPLE_ROWS, SAMPLE_VALUES = 256, 1 << 21
#: Directions along which boxes are measured.
DIRECTIONS = 16
QUERY_CHUNK = 64
#: What rounding can add to a distance, relative to the lengths of the vectors.
SLACK = 1e-9


class Cells(NamedTuple):
    """A full binary tree of cuts; under node ``i`` lie the nodes ``2i + 1`` and ``2i + 2``, and under the last ones the cells."""

    directions: np.ndarray
    axis: np.ndarray
    border: np.ndarray

    def of(self, places: np.ndarray) -> np.ndarray:
        """The cell of each row of ``places``, which are measured along ``directions``."""
        node = np.zeros(len(places), dtype=np.int64)
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (places[np.arange(len(places)), self.axis[node]] > self.border[node])
        return (node - len(self.axis)).astype(np.int32)


def _cut(sample: np.ndarray, depth: int) -> Cells:
    """Cells from halving the sample ``depth`` times, each part along the direction in which it is widest."""
    # A few extreme rows must not decide along what the others are told apart.
    usual = np.clip(sample, *np.percentile(sample, [1, 99], axis=0))
    directions = np.linalg.svd(usual - usual.mean(axis=0), full_matrices=False)[2][:DIRECTIONS].T
    parts, axis, border = [sample @ directions], [], []
    for node in range(2 ** depth - 1):
        part = parts[node] if len(parts[node]) else np.zeros((1, directions.shape[1]))
        axis.append(int(np.argmax(np.subtract(*np.percentile(part, [90, 10], axis=0)))))
        border.append(float(np.median(part[:, axis[-1]])))
        above = part[:, axis[-1]] > border[-1]
        parts += [part[~above], part[above]]
    return Cells(directions, np.array(axis), np.array(border))


def _cells(rows: DataFrame, n_rows: int, width: int, tile: int, seed: int) -> Cells | None:
    """Cells of about ``tile`` rows; None if one holds them all."""
    depth = round(np.log2(max(n_rows / tile, 1)))
    if not depth:
        return None
    share = min(SAMPLE_ROWS << depth, SAMPLE_VALUES // width + 1) / n_rows
    few = F.pmod(F.xxhash64(F.lit(seed), "nid"), F.lit(1 << 20)) <= int(min(share, 1) * (1 << 20))
    sample = rows.where(few).select("rx").toPandas()["rx"]
    return _cut(np.stack(sample.to_numpy()), depth) if len(sample) else None


def _with_cell(df: DataFrame, features: str, cells: Cells | None) -> DataFrame:
    if cells is None:
        return df.withColumn("cell", F.lit(0))

    @F.pandas_udf("int")
    def cell(x: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(x.to_numpy()) @ cells.directions) if len(x) else [], dtype="int32")

    return df.withColumn("cell", cell(features))


def _boxes(rows: DataFrame, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest place of the rows of each cell along each direction; an empty cell is out of reach."""
    def extremes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["rx"].to_numpy())
                places, slack = x @ cells.directions, SLACK * np.sqrt((x * x).sum(axis=1))[:, None]
                for cell, own in batch.groupby("cell").indices.items():
                    yield pd.DataFrame({"cell": cell, "axis": np.arange(places.shape[1]),
                                        "low": (places - slack)[own].min(axis=0), "high": (places + slack)[own].max(axis=0)})

    low, high = np.full((2, len(cells.axis) + 1, cells.directions.shape[1]), np.inf)
    for cell, axis, least, most in (rows.select("cell", "rx").mapInPandas(extremes, "cell int, axis int, low double, high double")
                                    .groupBy("cell", "axis").agg(F.min("low"), F.max("high")).collect()):
        low[cell, axis], high[cell, axis] = least, most
    return low, high


def _further_cells(queries: DataFrame, rows: DataFrame, cells: Cells) -> DataFrame:
    """``queries`` once for each cell but their own that may hold rows within their squared distance ``limit``."""
    low, high = _boxes(rows, cells)

    @F.pandas_udf("array<int>")
    def further(qx: pd.Series, own: pd.Series, limit: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(qx), 1024):
            q = np.stack(qx[at:at + 1024].to_numpy())
            places, slack = q @ cells.directions, SLACK * np.sqrt((q * q).sum(axis=1))[:, None]
            away = np.zeros((len(q), len(low)))
            for place, least, most in zip(places.T[:, :, None], low.T, high.T):
                away += np.maximum(np.maximum(least - place, place - most) - slack, 0) ** 2
            near = (away * (1 - SLACK) <= limit[at:at + 1024].to_numpy()[:, None]) & np.isfinite(low[:, 0])
            near[np.arange(len(q)), own[at:at + 1024]] = False
            found += [np.flatnonzero(row).astype(np.int32) for row in near]
        return pd.Series(found, dtype=object)

    return queries.withColumn("cell", F.explode(further("qx", "cell", "limit")))


def _tile_scorer(k: int):
    """Scores one tile: for every query its best ``k`` reference rows (by dist2, then id) within its ``limit``.

    Squared distances are summed coordinate by coordinate, left to right.
    """
    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({c: [] for c in ("query", "nid", "nlabel", "dist2")})]
        if len(queries) and len(rows):
            x, nid, label = np.stack(rows["rx"].to_numpy()), rows["nid"].to_numpy(), rows["nlabel"].to_numpy()
            columns = x.T.copy()
            # With -2 q and 1 as the other factor, the product is the squared distance without the square of q.
            factor = np.vstack([columns, (x * x).sum(axis=1) * (1 - SLACK)])

            def distances(q: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
                dist2 = np.zeros(len(i))
                for asked, column in zip(q.T, columns):
                    diff = asked[i] - column[j]
                    dist2 += diff * diff
                return dist2

            for at in range(0, len(queries), QUERY_CHUNK):
                asked = queries.iloc[at:at + QUERY_CHUNK]
                q, limit = np.stack(asked["qx"].to_numpy()), asked["limit"].to_numpy(dtype=float, copy=True)
                least = np.column_stack([-2 * q, np.ones(len(q))]) @ factor
                free = np.flatnonzero(np.isinf(limit))
                if len(free) and len(x) > k:  # the farthest of any k rows bounds the k-th best
                    some = np.argpartition(least[free], k - 1, axis=1)[:, :k]
                    limit[free] = distances(q, np.repeat(free, k), some.ravel()).reshape(-1, k).max(axis=1)
                near = least <= (limit - (q * q).sum(axis=1) * (1 - SLACK))[:, None]
                i, j = np.divmod(np.flatnonzero(near), len(x))
                dist2 = distances(q, i, j)
                order = np.lexsort((nid[j], dist2, i))
                i, j, dist2 = i[order], j[order], dist2[order]
                best = np.arange(len(i)) - np.searchsorted(i, i) < k
                parts.append(pd.DataFrame({"query": asked["query"].to_numpy()[i[best]], "nid": nid[j[best]],
                                           "nlabel": label[j[best]], "dist2": dist2[best]}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return score


def _search(queries: DataFrame, rows: DataFrame, k: int, tile: int) -> DataFrame:
    """(query, nid, nlabel, dist2): the best ``k`` rows of every tile that queries and rows of one ``cell`` share."""
    sizes = [df.groupBy("cell").agg(F.greatest(F.round(F.count("*") / tile), F.lit(1)).cast("bigint").alias(n))
             for df, n in ((queries, "q_n"), (rows, "r_n"))]
    tiles = sizes[0].join(sizes[1], "cell").checkpoint()

    def dealt(df: DataFrame, by: str, own: str, other: str) -> DataFrame:
        return (df.join(tiles, "cell").withColumn(own, F.pmod(F.xxhash64(by), F.col(f"{own}_n")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_n") - 1))).drop("q_n", "r_n"))

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    keys = ["cell", "q", "r"]
    return (dealt(queries.select("cell", "query", "qx", "limit"), "query", "q", "r").groupBy(*keys)
            .cogroup(dealt(rows.select("cell", "nid", "nlabel", "rx"), "nid", "r", "q").groupBy(*keys))
            .applyInPandas(_tile_scorer(k), f"query bigint, nid {types['nid']}, nlabel {types['nlabel']}, dist2 double"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query").orderBy("dist2", "nid")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def exact_knn(queries: DataFrame, reference: DataFrame, k: int, features: str = "x",
              key: str = "id", label: str = "label", seed: int = 7) -> DataFrame:
    """(qid, nid, nlabel, dist2, rank) for the exact ``k`` nearest reference rows of each query.

    ``queries`` and ``reference`` hold ``key`` and an ``array<double>``
    ``features`` column; ``reference`` also holds ``label``.  Fewer than
    ``k`` rows come back only when the reference set is smaller than ``k``.
    Equal distances are ranked by smaller id.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    same = Window.partitionBy("rx").orderBy("nid")
    rows = (reference.select(F.col(key).alias("nid"), F.col(label).alias("nlabel"), F.col(features).alias("rx"))
            .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k).drop("copy").checkpoint())
    asked = queries.select(F.col(key).alias("qid"), F.col(features).alias("qx")).checkpoint()
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("rx")), F.lit(0))).first()
    tile = min(TILE, TILE_VALUES // max(width, 1) + 1)
    cells = _cells(rows, n_rows, width, tile, seed)
    rows = _with_cell(rows, "rx", cells).checkpoint()
    points = asked.select("qx").distinct().withColumns({"query": F.monotonically_increasing_id(), "limit": F.lit(float("inf"))})
    points = _with_cell(points, "qx", cells).checkpoint()
    best = _ranked(_search(points, rows, k, tile), k)
    if cells is not None:
        best = best.checkpoint()
        limits = best.where(F.col("rank") == k).select("query", F.col("dist2").alias("nearer"))
        bounded = points.join(limits, "query", "left").withColumn("limit", F.coalesce("nearer", "limit")).drop("nearer")
        others = _further_cells(bounded, rows, cells).checkpoint()
        best = _ranked(best.drop("rank").unionByName(_search(others, rows, k, tile)), k)
    return asked.join(points.select("qx", "query"), "qx").join(best, "query").select("qid", "nid", "nlabel", "dist2", "rank")


def vote(neighbours: DataFrame, queries: DataFrame, key: str = "id", label: str = "label") -> DataFrame:
    """(id, label, score, prediction): share of churned neighbours, churn when above one half."""
    per = neighbours.groupBy("qid").agg(F.avg((F.col("nlabel") == 1).cast("double")).alias("score"))
    return (queries.select(key, label).join(per.withColumnRenamed("qid", key), key, "left")
            .select(key, F.col(label).cast("double").alias("label"), "score",
                    F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")))
