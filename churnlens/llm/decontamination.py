"""Finds passages of benchmark items in training documents by winnowing.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
A shared passage is a window of ``GUARANTEE`` consecutive words of an item that
also stands in a document.  Of every ``GUARANTEE - GRAM + 1`` consecutive word
grams, both sides keep the one with the smallest hash, so each shared window has
at least one kept gram in common.  Kept grams are joined on their hash, and each
hit is extended by comparing the words around it, so hash collisions never count.

Items with fewer words than a window, which winnowing cannot guarantee, are
looked up as whole grams of their own length.

Before the join, a document's grams are tested against a bit table of the
benchmark's hashes.  Its size is fixed; if it fills up, more grams reach the
join, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm import bytehash as bh
from churnlens.llm.tables import read_table, stored, text_key

GUARANTEE = 10
GRAM = 5
#: Slots of the bit table: 2 MB when sent to the executors.
BITS = 1 << 24

WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[ord("0"):ord("9") + 1] = WORD_BYTE[ord("a"):ord("z") + 1] = WORD_BYTE[0x80:] = True

GRAMS = "struct<n_words: bigint, grams: array<struct<size: int, hash: bigint, pos: bigint, words: array<string>>>>"


def _winnowed(grams: np.ndarray, owner: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest gram hash in every run of grams that spans ``GUARANTEE`` words of one text."""
    if len(grams) < span:
        return np.zeros(0, dtype=np.int64)
    view = np.lib.stride_tricks.sliding_window_view(grams, span)
    first = np.arange(len(view))
    inside = owner[:len(view)] == owner[GUARANTEE - 1:GUARANTEE - 1 + len(view)]
    kept = np.zeros(len(grams), dtype=bool)
    kept[(first + view.argmin(axis=1))[inside]] = True
    return np.flatnonzero(kept)


def _grams_of(texts: list[bytes], bits: np.ndarray | None, short: list[int]) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts and kept grams of each text.

    ``bits``: keep only grams whose slot is set; None (for items) keeps all.
    ``short``: lengths of whole grams to look up; for items, each text shorter
    than a window gives itself instead.
    """
    data, begin = bh.joined(texts)
    starts, ends = bh.runs(WORD_BYTE[data])
    codes = bh.range_hashes(bh.prefix_sums(bh.BYTE_CODES[data]), starts, ends)
    owner = np.searchsorted(begin, starts, side="right") - 1
    first = np.searchsorted(starts, begin)
    counts = np.diff(first)
    sums = bh.prefix_sums(codes)
    found: list[list[dict]] = [[] for _ in texts]

    def words(a: int, b: int, lo: int, hi: int, pad: str) -> list[str]:
        return [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") if lo <= i < hi else pad
                for i in range(a, b)]

    def keep(size: int, where: np.ndarray, hashes: np.ndarray) -> None:
        if bits is not None:
            slot = (hashes & np.uint64(BITS - 1)).astype(np.int64)
            hit = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
            where, hashes = where[hit], hashes[hit]
        pad = "" if bits is None else "\x00"
        for i, h in zip(where.tolist(), hashes.view(np.int64).tolist()):
            d = owner[i]
            lo, hi = first[d], first[d + 1]
            around = words(i, i + size, lo, hi, pad) if size < GUARANTEE else words(
                i - GUARANTEE + GRAM, i + GUARANTEE, lo, hi, pad)
            found[d].append({"size": size, "hash": h, "pos": int(i - lo), "words": around})

    grams = bh.window_hashes(sums, GRAM)
    where = _winnowed(grams, owner, GUARANTEE - GRAM + 1)
    keep(GUARANTEE, where, grams[where])
    for size in range(1, GUARANTEE) if bits is None else short:
        grams = bh.window_hashes(sums, size)
        i = np.arange(len(grams))
        inside = owner[:len(grams)] == owner[size - 1:size - 1 + len(grams)]
        if bits is None:
            inside &= counts[owner[:len(grams)]] == size
        keep(size, i[inside], grams[inside])
    return counts, found


def _grams(bits=None, short=()):
    """Column function: word count and kept grams of a text."""
    lengths = list(short)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            raw = [b"" if t is None else t.encode().lower() for t in texts]
            counts, grams = [], []
            for _, part in bh.blocks(raw):
                c, g = _grams_of(part, None if bits is None else np.frombuffer(bits.value, np.uint8), lengths)
                counts.extend(c.tolist())
                grams.extend(g)
            yield pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "grams": pd.Series(grams, dtype=object)})

    return F.pandas_udf(of, GRAMS).asNondeterministic()


def item_grams(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Kept grams of the benchmark items with the words around them."""
    return (benchmark.select(F.col(item_id).alias("item"), _grams()(text).alias("g"))
            .select("item", F.explode("g.grams").alias("g")).select("item", "g.size", "g.hash", "g.words").distinct())


def _bit_table(items: DataFrame) -> bytes:
    """Bit table of the hashes, merged on the executors; at most BITS / 8 bytes reach the driver."""
    slot = F.col("hash").bitwiseAND(BITS - 1)
    rows = (items.groupBy(F.bitmap_bucket_number(slot + 1).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")).collect())
    table = bytearray(BITS // 8)
    for r in rows:
        table[(r["part"] - 1) * 4096:r["part"] * 4096] = r["bits"]
    return bytes(table)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text, plus what it shares with the benchmark.

    Added columns: ``text_key``, ``n_words``, ``n_hit`` (words inside a shared
    window), ``items`` (ids of the items with shared windows, as strings in
    order), ``spans`` (shared runs of words, as start and end).  Columns of these
    names in ``docs`` are replaced.  Null and empty texts have no words, and hits
    of null or repeated items count once per id (a null id counts as no item).
    Repeated rows each get their own result; empty tables give empty or
    clean results.
    """
    spark = docs.sparkSession
    items = stored(item_grams(benchmark, item_id, item_text), "benchmark_grams")
    bits = spark.sparkContext.broadcast(_bit_table(items))
    short = [r[0] for r in items.where(F.col("size") < GUARANTEE).select("size").distinct().collect()]
    added = ["text_key", "n_words", "n_hit", "items", "spans"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {text.lower(), *added}]
    base = stored(docs.select(*rest, text_key(F.col(text)).alias("text_key"), _grams(bits, short)(text).alias("_g"))
                  .withColumn("_row", F.monotonically_increasing_id()), "document_grams")

    left = base.select("_row", F.explode("_g.grams").alias("g")).select(
        "_row", "g.size", "g.hash", "g.pos", F.col("g.words").alias("doc_words"))
    met = left.join(items, ["size", "hash"])
    shift = GUARANTEE - GRAM
    whole = F.when((F.col("size") < GUARANTEE) & (F.col("doc_words") == F.col("words")), F.array(F.col("pos")))
    windows = F.filter(F.array(*[
        F.when(F.slice("doc_words", s + 1, GUARANTEE) == F.slice("words", s + 1, GUARANTEE), F.col("pos") - shift + s)
        for s in range(shift + 1)]), lambda x: x.isNotNull())
    hits = (met.withColumn("start", F.explode(F.when(F.col("size") == GUARANTEE, windows).otherwise(whole)))
            .select("_row", "item", "start", (F.col("start") + F.col("size")).alias("end")))

    order = W.partitionBy("_row").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    runs = (hits.select("_row", "start", "end").distinct()
            .withColumn("new", F.when(reach >= F.col("start"), 0).otherwise(1))
            .withColumn("run", F.sum("new").over(order))
            .groupBy("_row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("_row").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                 F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    names = (hits.select("_row", F.col("item").cast("string").alias("item")).distinct()
             .groupBy("_row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    keep = [F.col(f"`{c}`") for c in base.columns if c not in ("_row", "_g")]
    return (base.join(runs.join(names, "_row"), "_row", "left")
            .select(*keep, F.col("_g.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that share a passage with a benchmark item; columns stay as they are."""
    keyed = docs.withColumn("_key", text_key(F.col(text)))
    found = benchmark_overlap(docs.select(text), benchmark, text).where("n_hit > 0").select(F.col("text_key").alias("_hit"))
    return keyed.join(stored(found.distinct(), "contaminated_texts"), F.col("_key") == F.col("_hit"), "left_anti").drop("_key")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words shared with benchmark items, and a digest of the ids of those items."""
    found = benchmark_overlap(read_table(spark, folder, "documents").select("doc_id", "text"),
                              read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
