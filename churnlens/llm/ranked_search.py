"""The highest-scoring documents for each of many queries, by weighted terms.

Queries share terms, and a term adds the same amount to a document's score whatever
the query.  So sets of terms that several queries share are looked for first.  For a
slice of documents the sum over each such set is computed once, from smaller sets, and
every query adds up the few largest sets that make up its terms.

Documents are read twice: once to count the queries' terms in them, kept as a small
table of numbers, and once, from that table, to score them.  Every task keeps the best
documents of each query, and these are ranked together at the end.  Queries are worked
off in groups of bounded text length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm.tables import read_table, small_batches, stored

TOP = 10
#: Characters of queries that are searched for together.
GROUP_CHARS = 4 << 20
#: Numbers held at a time while documents are scored.
CELLS = 1 << 22
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


@dataclass
class SharedSums:
    """How to add up the terms of several queries.

    The first ``n_terms`` nodes are terms.  ``steps`` holds arrays (node, left, right):
    each node is the sum of two earlier ones, and the nodes of one array don't depend on
    each other.  A query is the sum of its ``nodes`` from its place in ``starts`` on.
    """

    n_terms: int
    n_nodes: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    nodes: np.ndarray
    starts: np.ndarray


def shared_sums(queries: list[list[int]], n_terms: int) -> SharedSums:
    """Find term sets that queries (lists of distinct terms, none empty) share.

    Terms are put in order of frequency, so that shared ones lie side by side.  Two
    neighbours that occur in more than one query become a node, which can be part of a
    larger one in the next round, until no two neighbours are shared.
    """
    often = Counter(t for q in queries for t in q)
    queries = [sorted(q, key=lambda t: (-often[t], t)) for q in queries]
    n_nodes, steps = n_terms, []
    while True:
        pairs = Counter(p for q in queries for p in zip(q, q[1:]))
        made: dict[tuple[int, int], int] = {}
        for q in queries:
            at, out = 0, []
            while at < len(q):
                pair = tuple(q[at:at + 2])
                if pairs.get(pair, 0) > 1:
                    out.append(made.setdefault(pair, n_nodes + len(made)))
                    at += 2
                else:
                    out.append(q[at])
                    at += 1
            q[:] = out
        if not made:
            break
        steps.append((np.array(list(made.values())), *np.array(list(made)).T))
        n_nodes += len(made)
    sizes = [len(q) for q in queries]
    return SharedSums(n_terms, n_nodes, steps, np.array([t for q in queries for t in q]),
                      np.cumsum([0, *sizes[:-1]]))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Per document: ``doc_id``, its number of terms ``n``, and numbers and counts of those in ``vocabulary``."""
    size = len(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for found in map(terms, batch["text"]):
                known = np.array([t for t in map(vocabulary.get, found) if t is not None], dtype=np.int64)
                times = np.bincount(known, minlength=size) if len(known) > size else None
                number, many = np.unique(known, return_counts=True) if times is None else (
                    np.flatnonzero(times), times[times > 0])
                lengths.append(len(found))
                numbers.append(number)
                counts.append(many)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": lengths, "terms": numbers, "counts": counts})

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each query: highest score first, then smallest document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < top
    return query[keep], doc[keep], score[keep]


def _scorer(sums: SharedSums, weights: np.ndarray, n_docs: int, n_all: int, top: int):
    """Keeps the best documents of each query over all batches of a task."""
    width = max(16, CELLS // (sums.n_nodes + len(sums.nodes)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        bar = np.zeros(len(sums.starts), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch[at:at + width]
                doc = part["doc_id"].to_numpy(dtype=np.int64)
                row = np.repeat(np.arange(len(part)), [len(t) for t in part["terms"]])
                term, times = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "counts"))
                length = 10 + 90 * part["n"].to_numpy(dtype=np.int64) * n_docs // n_all
                total = np.zeros((sums.n_nodes, len(part)), dtype=np.int64)
                total[term, row] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
                for node, left, right in sums.steps:
                    total[node] = total[left] + total[right]
                scores = np.add.reduceat(total[sums.nodes], sums.starts, axis=0)
                query, place = np.nonzero((scores > 0) & (scores >= bar[:, None]))
                found = query, doc[place], scores[query, place]
                best = _best(*(np.concatenate(both) for both in zip(best, found)), top)
                full = np.bincount(best[0], minlength=len(bar)) == top
                last = np.searchsorted(best[0], np.arange(len(bar)), side="right") - 1
                bar[full] = best[2][last[full]]
        yield pd.DataFrame(dict(zip(("query", "doc_id", "score"), best)))

    return score


def _search(docs: DataFrame, queries: list[list[bytes]], doc_id: str, text: str, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each query that every task found."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}
    index = stored(term_counts(docs, vocabulary, doc_id, text), "query_terms")
    n_docs, n_all = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    seen = {r.term: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * seen.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], dtype=np.int64)
    sums = shared_sums([[vocabulary[t] for t in q] for q in queries], len(vocabulary))
    return index.where("doc_id is not null and size(terms) > 0").mapInPandas(
        _scorer(sums, weights, n_docs, max(n_all, 1), top), "query int, doc_id bigint, score bigint")


def top_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                  query_id: str = "item_id", query_text: str = "text", group_chars: int = GROUP_CHARS) -> DataFrame:
    """(query id, rank, doc_id, score): the ``top`` documents of each query with a score above 0.

    A term weighs more the fewer documents have it, and counts for less in long
    documents.  Equal scores are ranked by smaller id.  Null and empty texts have no
    terms: such a document is never found, such a query finds nothing.  Repeated query rows
    are answered once; different queries under one id are ranked apart.  Documents without an
    id count in the statistics but are never found; repeated document rows are ranked each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    n_groups = 1 + (asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) // group_chars
    found = None
    for group in range(n_groups):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_groups)) == group).collect()
        rows = [(r.id, q) for r in rows if (q := sorted(set(terms(r.text))))]
        if rows:
            ids = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)],
                                        f"query int, id {asked.schema['id'].dataType.simpleString()}")
            best = _search(docs, [q for _, q in rows], doc_id, text, top).join(F.broadcast(ids), "query")
            best = best.withColumn("group", F.lit(group))
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = asked.select("id", *[F.lit(0).cast(t).alias(c) for c, t in
                                     [("group", "int"), ("query", "int"), ("doc_id", "bigint"), ("score", "bigint")]]).limit(0)
    order = W.partitionBy("group", "query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("id").alias(query_id), "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
