"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's 64-bit fingerprint has a bit set where more than half of the hashes
of its word shingles have it set.  Documents whose fingerprints differ in at most
``DISTANCE`` bits are linked, and everything linked directly or through others is
one group.

To find all links, a fingerprint is cut into seven segments.  At most four differing
bits leave at least three segments equal, and for one of the combinations in
``LAYOUT`` two segments are equal and two others together differ in at most one
bit.  Each combination gives keys from the equal segments and the nearby Golay
codewords of the other two; fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.llm.components import groups_within
from churnlens.llm.golay import codeword_keys
from churnlens.llm.tables import read_table, stored, text_key

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: First bit and width of the seven segments.
SEGMENTS = [(0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9)]
#: Two equal segments, and two that together differ in at most one bit.
LAYOUT = [
    (0, 1, 2, 3), (0, 1, 4, 6), (0, 2, 4, 5), (0, 3, 1, 4), (0, 3, 5, 6), (0, 4, 5, 6),
    (1, 2, 5, 6), (1, 3, 4, 5), (1, 4, 2, 6), (1, 5, 0, 4), (2, 3, 0, 1), (2, 3, 4, 5),
    (2, 6, 0, 4), (3, 6, 1, 4), (3, 6, 2, 5), (4, 5, 2, 3), (5, 6, 0, 4), (5, 6, 1, 2),
]


def simhash(text: str, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text's word shingles; 0 if it has no words."""
    words = text.encode().lower().split()
    line = b" ".join(words)
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    ends = ends[-n:].tolist()
    total = np.zeros(64, dtype=np.int64)
    for a in range(0, n, 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], SEED)
                           for s, e in zip(starts[a:a + 65_536], ends[a:a + 65_536])], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n, bitorder="little").tobytes(), "little")


def fingerprints(shingle: int = SHINGLE):
    """Column function: a text's fingerprint as a signed 64-bit number; null counts as empty."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [simhash(t or "", shingle) for t in texts]
            yield pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return F.pandas_udf(of, "bigint").asNondeterministic()


@F.pandas_udf(T.ArrayType(T.LongType()))
def fuzzy_keys(fingerprint: pd.Series) -> pd.Series:
    """All keys of a fingerprint; two fingerprints within ``DISTANCE`` bits share at least one."""
    bits = fingerprint.to_numpy(dtype=np.int64).view(np.uint64)
    part = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = []
    for i, (same, equal, low, high) in enumerate(LAYOUT):
        near = codeword_keys(part[low] | part[high] << SEGMENTS[low][1])
        keys.append(np.where(near < 0, -1, (i << 32 | part[same][:, None] << 22 | part[equal][:, None] << 12) + near))
    return pd.Series([row[row >= 0] for row in np.concatenate(keys, axis=1)])


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id``, ``text_key`` and ``fp``; and each distinct ``fp`` with its smallest id and its group.

    A group's name, ``component``, is one of its fingerprints, so no two groups share it.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                              fingerprints(shingle)(text).alias("fp")), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = groups_within(distinct, fuzzy_keys("fp"), DISTANCE).withColumnRenamed("node", "fp")
    return rows, distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE) -> DataFrame:
    """Every row's id, ``text_key``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows stay and share a group; null ids are never the smallest, so a
    group without any id has a null ``component_id``.  Groups that share their
    smallest id share their ``component_id``.  Other columns are not read.
    """
    rows, placed = _grouped(docs, doc_id, text, shingle)
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return (rows.join(ids, "fp")
            .select("doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Repeats of that row go too.  If a group has no id at all, the row with the
    smallest text key stays.  Ids need not be unique: unrelated texts under one id
    are groups of their own.
    """
    rows, placed = _grouped(docs, doc_id, text, shingle)
    first = (rows.join(placed.select("fp", "component"), "fp").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("m"))
             .select(F.col("m.doc_id").alias("_id"), F.col("m.text_key").alias("_key")))
    # The texts' keys stand beside the rows, not among their columns, which may have any name.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("own_id"),
                        text_key(F.col(text)).alias("own_key"))
    return (keyed.join(stored(first, "kept_documents"), (F.col("own_key") == F.col("_key")) & F.col("own_id").eqNullSafe(F.col("_id")),
                       "left_semi").dropDuplicates(["own_id", "own_key"]).select("row.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates, itself included."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint", "component_id")
