"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

The score of a row is its inner product with the anchor.  Anchors are clustered by
direction.  A cluster shares one list of candidates, sorted by the highest score that any
member could give them: a row at angle a from the cluster's centre is at least a - w from
a member, if w is the widest angle between centre and members.  Each member walks down the
list and stops when no later row can be among its best, so no possible result is missed.

The list is sorted in blocks of candidates, which tasks work off side by side.  What
they find is ranked together at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm.tables import stored

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many percent of its positive.
PERCENT = 80
#: Vector components are multiplied by this and rounded down, which makes scores exact.
SCALE = 256
#: Anchors the cluster centres are fitted on, at most; all anchors are then assigned.
FIT_ANCHORS = 100_000
MAX_CLUSTERS = 256
#: Candidates whose list is sorted in one task, and searches that walk it there.
BLOCK_ROWS = 16_384
BLOCK_SEARCHES = 8_192
#: Candidates between two looks at whether a search is over.
STRIDE = 1_024
#: What rounding can add to a bound, relative to its size.
SLACK = 1e-6

FOUND = "anchor_id bigint, positive_id bigint, id bigint, score bigint"


def usable_rows(rows: DataFrame, row_id: str, label: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, label, x): rows with an id, a label and a vector of finite numbers, as whole numbers."""
    numbers = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(numbers, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    return (rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad)
            .select(F.col(row_id).cast("bigint").alias("id"), F.col(label).alias("label"),
                    F.transform(numbers, lambda v: F.floor(v * scale)).alias("x")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; short ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number rows."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:  # doubles hold every sum exactly, and multiply far faster
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of rows, and the rows at length 1 (zero rows stay zero)."""
    x = x.astype(np.float64)
    length = np.sqrt((x * x).sum(axis=1))
    return length, x / np.where(length > 0, length, 1)[:, None]


def _walk(members: dict[str, np.ndarray], rows: dict[str, np.ndarray], k: int, same_label: bool) -> list[np.ndarray]:
    """(member, row, score) of each member's best ``k`` rows within its limits, with all ties of the last."""
    length, direction = _unit(members["x"])
    centre = _unit(direction.sum(axis=0)[None, :])[1][0]
    width = np.arccos(np.clip(direction @ centre, -1, 1)).max() if centre.any() else math.pi
    row_length, row_direction = _unit(rows["x"])
    away = np.arccos(np.clip(row_direction @ centre, -1, 1)) if centre.any() else np.zeros(len(row_length))
    bound = row_length * np.cos(np.maximum(away - width, 0))
    order = np.argsort(-bound, kind="stable")
    bound = bound[order]

    walking = np.arange(len(length))
    best = np.full((len(length), k), np.iinfo(np.int64).min)
    found = []
    for at in range(0, len(order), STRIDE):
        # A member is done when its k-th best, or the least it accepts, is out of reach.
        least = np.maximum(best[walking, 0], members["low"][walking]).astype(np.float64)
        reach = length[walking] * bound[at]
        walking = walking[reach + SLACK * (length[walking] * row_length.max() + 1) >= least]
        if not len(walking):
            break
        part = order[at:at + STRIDE]
        score = _scores(members["x"][walking], rows["x"][part])
        fits = (members["label"][walking, None] == rows["label"][None, part]) == same_label
        fits &= (score >= members["low"][walking, None]) & (score <= members["high"][walking, None])
        fits &= members["id"][walking, None] != rows["id"][None, part]
        fits &= score >= best[walking, :1]
        kept = np.concatenate([best[walking], np.where(fits, score, np.iinfo(np.int64).min)], axis=1)
        best[walking] = np.sort(np.partition(kept, kept.shape[1] - k, axis=1)[:, -k:], axis=1)
        member, row = np.nonzero(fits & (score >= best[walking, :1]))
        found.append(np.stack([walking[member], part[row], score[member, row]]))
    if not found:
        return [np.zeros(0, dtype=np.int64)] * 3
    member, row, score = np.concatenate(found, axis=1)
    last = score >= best[member, 0]
    return [member[last], row[last], score[last]]


def _searcher(k: int, same_label: bool):
    def search(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(searches) and len(rows):
            width = max(map(len, [*searches["x"], *rows["x"]]))
            labels = pd.factorize(pd.concat([searches["label"], rows["label"]]))[0]
            listed = {"x": _matrix(rows["x"], width), "id": rows["id"].to_numpy(), "label": labels[len(searches):]}
            searches = searches.assign(label=labels[:len(searches)])
            for _, cluster in searches.groupby("cluster"):
                members = {c: cluster[c].to_numpy() for c in ("id", "label", "low", "high")}
                member, row, score = _walk(members | {"x": _matrix(cluster["x"], width)}, listed, k, same_label)
                hits = pd.DataFrame({"anchor_id": members["id"][member], "positive_id": cluster["positive_id"].to_numpy()[member],
                                     "id": listed["id"][row], "score": score})
                hits = hits.sort_values(["score", "id"], ascending=[False, True])
                out.append(hits.groupby(["anchor_id", "positive_id"]).head(k))
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})

    return search


def _search(searches: DataFrame, rows: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """Best ``k`` rows of each search with their ``rank``; every group of searches meets every block of rows."""
    groups = searches.agg(F.max("group")).first()[0]
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    met = F.explode(F.sequence(F.lit(0), F.lit(groups or 0)))
    found = (searches.withColumn("block", blocks).groupBy("group", "block")
             .cogroup(rows.withColumn("group", met).groupBy("group", "block"))
             .applyInPandas(_searcher(k, same_label), FOUND))
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def clustered(anchors: DataFrame, n_anchors: int) -> DataFrame:
    """Anchors with the ``cluster`` of their direction and a ``group`` of whole clusters, or of part of a large one."""
    size = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    width = anchors.agg(F.max(F.size("x"))).first()[0]
    filled = F.transform(F.sequence(F.lit(0), F.lit(max(width, 1) - 1)),
                         lambda i: F.coalesce(F.get("x", i) / F.greatest(size, F.lit(1.0)), F.lit(0.0)))
    placed = anchors.withColumn("features", array_to_vector(filled))
    sample = placed.where(F.pmod(F.xxhash64("id"), F.lit(1 + n_anchors // FIT_ANCHORS)) == 0)
    k = min(MAX_CLUSTERS, max(2, math.isqrt(n_anchors)))
    model = KMeans(k=k, maxIter=5, seed=1, initMode="random", predictionCol="cluster").fit(sample if n_anchors > FIT_ANCHORS else placed)
    placed = stored(model.transform(placed).drop("features"), "clustered_anchors")

    first, parts, group, filling = [0] * k, [1] * k, 0, 0
    capacity = BLOCK_SEARCHES // POSITIVES
    for cluster, n in placed.groupBy("cluster").count().orderBy("cluster").collect():
        if filling and filling + n > capacity:
            group, filling = group + 1, 0
        first[cluster], parts[cluster] = group, math.ceil(n / capacity)
        group, filling = group + parts[cluster] - 1, filling + n if parts[cluster] == 1 else capacity
    at = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("cluster") + 1)
    return placed.withColumn("group", at(first) + F.pmod(F.xxhash64("id"), at(parts)).cast("int"))


def hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = PERCENT) -> DataFrame:
    """For each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` best other rows of its label.  The negatives
    of a positive are the ``negatives`` best rows of other labels that score at most as high as
    the positive and at least ``percent`` percent of that.  Equal scores are ranked by smaller id.

    ``is_anchor`` may use the columns ``id`` and ``label``.  Rows without id, label or vector,
    or with a null or non-finite component, take no part.  Vectors of different length are
    compared as if the shorter ones ended in zeros.  Ids should be unique: a row that repeats
    an anchor's id is never its positive.  Other columns are not read.
    """
    rows = stored(usable_rows(rows, row_id, label, vector), "whole_number_vectors")
    n_rows = rows.count()
    n_blocks = 1 + n_rows // BLOCK_ROWS
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    anchors = rows.where(is_anchor).drop("block")
    n_anchors = anchors.count()
    if not n_anchors:
        return rows.limit(0).select(*[F.lit(0).cast(t).alias(c) for c, t in [
            ("anchor_id", "bigint"), ("positive_id", "bigint"), ("rank", "int"), ("negative_id", "bigint"),
            ("positive_score", "bigint"), ("negative_score", "bigint")]])
    anchors = clustered(anchors, n_anchors)
    limits = [F.lit(v).cast("bigint") for v in (-(1 << 62), 1 << 62)]
    own = anchors.withColumns({"positive_id": F.lit(-1).cast("bigint"), "low": limits[0], "high": limits[1]})
    near = stored(_search(own, rows, n_blocks, positives, True)
                  .select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("high")), "positives")
    # Whole-number division rounds down from 0 up; a positive below 0 has no negatives either way.
    pairs = near.withColumn("low", F.expr(f"({percent} * high + 99) div 100")).join(anchors, "id")
    return (_search(pairs, rows, n_blocks, negatives, False)
            .join(near.select(F.col("id").alias("anchor_id"), "positive_id", F.col("high").alias("positive_score")),
                  ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
