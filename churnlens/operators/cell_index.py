"""Approximate nearest neighbours from an index of cells around learned centres.

The reference rows lie in cells, each around a centre, and a query is compared only with
the rows of the cells whose centres are nearest to it.  There are two levels.  Large cells
divide the work between tasks; inside each, a task makes small cells and visits them, the
nearest first, until it has seen ``CANDIDATES`` rows.  So the number of distances per query
has a fixed bound, however many reference rows there are.

Of reference rows with equal features only the first ``k`` by id can be among the nearest,
so only those are indexed, and queries with equal features are answered once.  No cell
fills up with copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

#: Reference rows in a large cell, on average.
LARGE_CELL = 8_192
#: Large cells that a query looks into.
PROBES = 4
#: Reference rows in a small cell, on average.
SMALL_CELL = 16
#: Rows a query is compared with in all: half of them in the nearest large cell, a quarter in the next, and so on.
CANDIDATES = 512
#: Distances between rows and centres that a task holds at a time.
DISTANCES = 1 << 21
#: Rows per centre that the centres of large cells are fitted on.
FIT_ROWS = 64


def row_parts(n_rows: int, n_centres: int) -> list[slice]:
    """Stretches of rows whose distances to all centres are held at a time."""
    step = max(1, DISTANCES // n_centres)
    return [slice(at, at + step) for at in range(0, n_rows, step)]


def _nearest(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` nearest centres of each row, the nearest first."""
    size = (centres * centres).sum(axis=1)
    return np.concatenate([np.argsort(size - 2 * (x[part] @ centres.T), axis=1, kind="stable")[:, :n]
                           for part in row_parts(len(x), len(centres))])


def large_cells(reference: DataFrame, n_rows: int, seed: int) -> np.ndarray:
    """Centres of the large cells, fitted on a sample whose size follows their number."""
    k = -(-n_rows // LARGE_CELL)
    share = min(1.0, 1.5 * k * FIT_ROWS / max(n_rows, 1))
    few = F.pmod(F.xxhash64(F.lit(seed), "nid"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = reference.where(few).select(array_to_vector("rx").alias("features"))
    if k < 2:
        return np.zeros((1, 1))
    model = KMeans(k=k, seed=seed, maxIter=5, initMode="random").fit(sample)
    return np.stack(model.clusterCenters())


def cells_of(df: DataFrame, features: str, centres: np.ndarray, n: int) -> DataFrame:
    """``df`` with one row for each of the ``n`` nearest large cells, as ``cell``; ``probe`` counts them from 0."""
    if len(centres) == 1:
        return df.withColumns({"probe": F.lit(0), "cell": F.lit(0)})

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(list(_nearest(np.stack(x.to_numpy()), centres, n).astype(np.int32)) if len(x) else [], dtype=object)

    return df.select("*", F.posexplode(nearest(features)).alias("probe", "cell"))


def _small_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of small cells, the rows in order of their cell, and where each cell starts (and the last ends)."""
    centres = x[::SMALL_CELL]
    for _ in range(2):  # moves each centre to the middle of its rows, then deals the rows again
        filled, cell = np.unique(_nearest(x, centres, 1)[:, 0], return_inverse=True)
        sums = np.zeros((len(filled), x.shape[1]))
        np.add.at(sums, cell, x)
        centres = sums / np.bincount(cell)[:, None]
    return centres, np.argsort(cell, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(cell))])


def _searcher(k: int, candidates: int, probes: int):
    """Compares the queries of one large cell with their part of ``candidates`` among its rows."""
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = {"qx": [], "nid": [], "nlabel": [], "dist2": [], "n_compared": []}
        if len(queries) and len(rows):
            rows = rows.sort_values("place")
            x, nid, label = np.stack(rows["rx"].to_numpy()), rows["nid"].to_numpy(), rows["nlabel"].to_numpy()
            centres, order, starts = _small_cells(x)
            sizes = np.diff(starts)
            wanted = min(len(centres), candidates)
            for at in range(0, len(queries), 1024):
                part = np.stack(queries["qx"][at:at + 1024].to_numpy())
                rooms = candidates >> np.minimum(queries["probe"][at:at + 1024].to_numpy() + 1, probes - 1)
                for q, near, room in zip(part, _nearest(part, centres, wanted), rooms):
                    # The nearest cell always counts, even if it alone has more rows.
                    visited = near[:max(1, np.searchsorted(np.cumsum(sizes[near]), room, side="right"))]
                    seen = np.concatenate([order[starts[c]:starts[c + 1]] for c in visited])[:max(room, k)]
                    away = ((x[seen] - q) ** 2).sum(axis=1)
                    best = np.lexsort((nid[seen], away))[:k]
                    out["qx"] += [q] * len(best)
                    out["nid"] += nid[seen[best]].tolist()
                    out["nlabel"] += label[seen[best]].tolist()
                    out["dist2"] += away[best].tolist()
                    out["n_compared"] += [len(seen)] + [0] * (len(best) - 1)
        return pd.DataFrame(out)

    return search


def approx_knn(queries: DataFrame, reference: DataFrame, k: int, features: str = "x", key: str = "id",
               label: str = "label", seed: int = 7) -> DataFrame:
    """(qid, nid, nlabel, dist2, rank, n_compared): about the ``k`` nearest reference rows of each query.

    ``queries`` and ``reference`` hold ``key`` and an ``array<double>`` column ``features``;
    ``reference`` also holds ``label``.  ``n_compared`` is the number of rows that the query
    was compared with, at most ``CANDIDATES``.  With no more reference rows than that the
    result is exact.  Equal distances are ranked by smaller id.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    types = {c: reference.schema[c].dataType.simpleString() for c in (key, label)}
    same = Window.partitionBy("rx").orderBy("nid")
    ref = (reference.select(F.col(key).alias("nid"), F.col(label).alias("nlabel"), F.col(features).alias("rx"))
           .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k).drop("copy")
           .withColumn("place", F.xxhash64(F.lit(seed), "nid")).checkpoint())
    asked = queries.select(F.col(key).alias("qid"), F.col(features).alias("qx")).checkpoint()
    centres = large_cells(ref, ref.count(), seed)
    probes = min(PROBES, len(centres))
    found = (cells_of(asked.select("qx").distinct(), "qx", centres, probes).groupBy("cell")
             .cogroup(cells_of(ref, "rx", centres, 1).groupBy("cell"))
             .applyInPandas(_searcher(k, CANDIDATES, probes),
                            f"qx array<double>, nid {types[key]}, nlabel {types[label]}, dist2 double, n_compared bigint"))
    nearest = Window.partitionBy("qx").orderBy("dist2", "nid")
    best = (found.withColumn("rank", F.row_number().over(nearest))
            .withColumn("n_compared", F.sum("n_compared").over(Window.partitionBy("qx"))).where(F.col("rank") <= k))
    return asked.join(best, "qx").select("qid", "nid", "nlabel", "dist2", "rank", "n_compared")
