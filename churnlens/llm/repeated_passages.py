"""Removes passages that occur more than once in a collection, byte by byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else
goes.  Sorting the suffixes that start at every byte would multiply the input
many times, so only suffixes that can matter are sorted:

1. Of the grams inside each string of ``LENGTH`` bytes, the one with the smallest
   hash is its anchor, about one per 170 bytes.  Equal strings have equal anchors
   at the same place, so strings around an anchor gram that occurs once are unique.
2. The text around repeated anchors is dealt out by range of the anchor suffix's
   first bytes (Spark samples the splitters) and sorted.  Equal anchors share a
   partition, so nothing has to be compared across its borders.
3. Inside a partition, all strings around an anchor are sorted by a hash of their
   bytes, and equal neighbours mark each other as repeated.
4. Text around an anchor that occurs very often, such as a line that thousands of
   documents share, would fill one partition.  It is counted instead, in ever
   smaller pieces, so that equal pieces combine before they are exchanged.
5. The marked ranges of each text are merged and cut out.

Which anchors are repeated, and which very often, is kept in bit tables that grow with
their number, up to ``MOST_BITS``.  If they fill up, more text is sorted or counted than
needed, and the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bytehash as bh
from churnlens.llm.tables import read_table, stored, text_key

LENGTH = 400
GRAM = 64
#: Slots of each bit table for every repeated anchor, rounded up to a power of two.
SLOTS_EACH = 8
#: Fewest and most slots of a bit table: 128 kB and 128 MB when sent to the executors.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
#: Text around anchors that occur more often than this is counted in pieces, not sorted in one partition.
CROWD = 256
#: A piece is common if it is more than one in so many; there are fewer common pieces than this.
COMMON = 10_000
#: Parts into which a piece is cut when equal and unequal text follow from the same middle.
CUTS = 8
#: Longer texts are searched in overlapping parts of this many bytes.
PART_BYTES = 1 << 22
#: Bytes of text whose strings are sorted together, if no single anchor needs more.
SORTED_BYTES = 1 << 19
#: Bytes of text whose anchors are searched together.
BLOCK_BYTES = 1 << 19
PLACE_BITS = np.uint64(24)

AROUND = ("head binary, anchor bigint, a bigint, b bigint, start bigint, around binary, "
          "place bigint, crowded boolean")


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Blocks of texts: their numbers, where each part begins in its text, and the parts."""
    cut = [(i, at, text[at:at + PART_BYTES + length - 1]) for i, text in enumerate(texts)
           for at in range(0, max(1, len(text) - length + 1), PART_BYTES)]
    for first, block in bh.blocks((part for _, _, part in cut), BLOCK_BYTES):
        numbers, begins, _ = zip(*cut[first:first + len(block)])
        yield list(numbers), list(begins), block


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, from running minima of blocks of that size."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def find_anchors(block: list[bytes], length: int = LENGTH, gram: int = GRAM):
    """Anchors of all strings of ``length`` bytes inside the texts of a block.

    Arrays by anchor: its text's number, hash and place, and the first and last
    start of the strings it stands for, all within that text.
    """
    data, begin = bh.joined(block)
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none, none, none
    hashes = bh.window_hashes(bh.prefix_sums(bh.BYTE_CODES[data]), gram)
    places = np.arange(len(hashes), dtype=np.uint64)
    low = _window_minimum(hashes >> PLACE_BITS << PLACE_BITS | places, length - gram + 1)
    anchor = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    starts = np.arange(len(anchor))
    owner = np.repeat(np.arange(len(block)), np.diff(begin))[:len(anchor)]
    inside = starts + length < begin[owner + 1]
    new = np.diff(anchor, prepend=-1) != 0
    new[1:] |= inside[1:] & ~inside[:-1]
    first = np.flatnonzero(new & inside)
    last_inside = begin[owner[first] + 1] - length - 1
    change = np.append(np.flatnonzero(new), len(anchor))
    last = np.minimum(change[np.searchsorted(change, first, side="right")] - 1, last_inside)
    text = owner[first]
    return text, hashes[anchor[first]], anchor[first] - begin[text], first - begin[text], last - begin[text]


def anchors_of(length: int, gram: int):
    """Column function: the anchor hashes of a text."""
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            raw = [(t or "").encode() for t in texts]
            found: list[list[np.ndarray]] = [[] for _ in raw]
            for numbers, _, block in _parts(raw, length):
                text, hashes, *_ = find_anchors(block, length, gram)
                for number, own in zip(numbers, np.split(hashes, np.searchsorted(text, np.arange(1, len(block))))):
                    found[number].append(own.view(np.int64))
            yield pd.Series([np.concatenate(x) if x else np.zeros(0, np.int64) for x in found])

    return F.pandas_udf(of, "array<bigint>").asNondeterministic()


def _repeated_bits(hashes: DataFrame, crowd: int) -> tuple[bytes, bytes]:
    """Bit tables of the hashes that occur more than once, and more than ``crowd`` times.

    At most MOST_BITS / 4 bytes reach the driver.
    """
    often = stored(hashes.groupBy("hash").count().where("count > 1"), "frequent_anchors")
    size = min(max(1 << (SLOTS_EACH * often.count()).bit_length(), LEAST_BITS), MOST_BITS)
    slot = F.col("hash").bitwiseAND(size - 1) + 1
    place = F.bitmap_bit_position(slot)
    parts = (often.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(place).alias("repeated"),
                  F.bitmap_construct_agg(F.when(F.col("count") > crowd, place)).alias("crowded")))
    repeated, crowded = bytearray(size // 8), bytearray(size // 8)
    for r in parts.toLocalIterator():
        here = slice((r["part"] - 1) * 4096, r["part"] * 4096)
        repeated[here], crowded[here] = r["repeated"], r["crowded"]
    return bytes(repeated), bytes(crowded)


def _around_repeated(docs: DataFrame, bits, length: int, gram: int) -> DataFrame:
    """The text around each repeated anchor.  Of equal texts, a partition gives the first two."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, crowded = (np.frombuffer(table, np.uint8) for table in bits.value)
        met: Counter = Counter()
        for batch in (part for whole in batches for part in bh.slices(whole)):
            keys, texts = [], []
            for a, b, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                met[a, b] += 1
                if text and met[a, b] <= 2:
                    keys.append((a, b))
                    texts.append(text.encode())
            for numbers, begins, block in _parts(texts, length):
                text, hashes, place, first, last = find_anchors(block, length, gram)
                slot = (hashes & np.uint64(8 * len(repeated) - 1)).astype(np.int64)
                byte, bit = slot >> 3, (slot & 7).astype(np.uint8)
                hit = np.flatnonzero(repeated[byte] >> bit & 1)
                many = (crowded[byte] >> bit & 1).astype(bool)
                rows = [(block[t][p:p + 8], h, *keys[numbers[t]], begins[t] + f, block[t][f:e + length], begins[t] + p, m)
                        for t, h, p, f, e, m in zip(*(x[hit].tolist() for x in (
                            text, hashes.view(np.int64), place, first, last, many)))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.binary(), *[pa.int64()] * 4, pa.binary(), pa.int64(), pa.bool_()]
    names = [part.split()[0] for part in AROUND.split(", ")]
    return docs.mapInArrow(cut, AROUND)


def repeated_starts(around: list[bytes], anchors: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text around an anchor, which starts have a string that occurs again under the same anchor."""
    data = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.array([len(x) for x in around])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    counts = sizes - length + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(around)), counts)
    starts = np.arange(first[-1]) - first[owner] + begin[owner]
    hashes = bh.window_hashes(bh.prefix_sums(bh.BYTE_CODES[data]), length)[starts]
    order = np.argsort(hashes)
    ordered, under = hashes[order], anchors[owner[order]]
    equal = (ordered[1:] == ordered[:-1]) & (under[1:] == under[:-1])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    return np.split(again, first[1:-1])


def _repeated_ranges(length: int):
    """Partition function: ranges of repeated bytes from rows sorted by anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            marks = repeated_starts([r[4] for r in rows], np.array([r[0] for r in rows]), length)
            out = [(a, b, start + int(i), start + int(j) - 1 + length)
                   for (_, a, b, start, _), mark in zip(rows, marks) for i, j in zip(*bh.runs(mark))]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], names=["a", "b", "start", "end"])

        held, size = [], 0
        for batch in (part for whole in batches for part in bh.slices(whole)):
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if size >= SORTED_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield found(held)

    return search


def _pieces(around: DataFrame, size: int, length: int, gram: int) -> DataFrame:
    """Cut texts around anchors into pieces that hold up to ``size`` strings each.

    Strings are dealt to pieces by their distance from the anchor.  ``middle`` stands
    for the bytes that all strings of a piece have in common, ``whole`` for all its
    bytes: equal strings lie in pieces of equal ``middle``.
    """
    back = F.col("place") - F.col("start")  # distance of the first string; the last one is the nearest
    near = back - (F.octet_length("around") - length)
    low = F.col("piece") * size
    high = F.least(low + size - 1, F.lit(length - gram))
    begin = F.greatest(F.lit(0), back - high)
    end = back - F.greatest(near, low) + length

    def cut(begin: Column, end: Column) -> Column:
        return F.col("around").substr((begin + 1).cast("int"), (end - begin).cast("int"))

    return (around.withColumn("piece", F.explode(F.sequence(F.floor(near / size), F.floor(back / size))))
            .select("anchor", "a", "b", "place", (F.col("start") + begin).alias("start"), cut(begin, end).alias("around"),
                    F.xxhash64("anchor", "piece", cut(back - low, back - high + length)).alias("middle"))
            .withColumn("whole", F.xxhash64(F.lit(1), "around")))


def _repeated_pieces(pieces: DataFrame, kinds: DataFrame) -> DataFrame:
    """The ``pieces`` whose kind occurs more than once.

    The few common kinds are found where their pieces lie.  Their pieces take part in the join
    of all others with a number of their own, which spreads them and matches nothing.
    """
    kind = ["middle", "whole"]
    common = kinds.where(F.col("n") * COMMON > kinds.agg(F.sum("n")).scalar()).where("n > 1").select(*kind, F.lit(True).alias("common"))
    spread = F.when(F.col("common"), F.xxhash64("a", "b", "start")).otherwise(F.lit(0))
    # Always 0, but not as a constant, which Spark would drop from the keys of the join.
    again = kinds.where("n > 1").select(*kind, F.pmod("n", F.lit(1).cast("bigint")).alias("spread"), F.lit(True).alias("again"))
    return (pieces.select(*kind, "a", "b", "start", "end").join(F.broadcast(common), kind, "left").withColumn("spread", spread)
            .join(again, [*kind, "spread"], "left").where("common or again"))


def _crowded_ranges(around: DataFrame, length: int, gram: int) -> DataFrame:
    """Ranges of repeated bytes around anchors that occur very often.

    A piece that occurs twice is repeated as a whole.  Where different pieces have the
    same middle, one of each kind is cut into smaller pieces, down to single strings.
    """
    size, found = length - gram + 1, []
    while True:
        pieces = _pieces(around, size, length, gram)
        row = F.struct("anchor", "a", "b", "place", "start", "around")
        kinds = stored(pieces.groupBy("middle", "whole").agg(F.count("*").alias("n"), F.first(row).alias("row")), "passage_pieces")
        found.append(_repeated_pieces(pieces.withColumn("end", F.col("start") + F.octet_length("around")), kinds)
                     .select("a", "b", "start", "end"))
        if size == 1:
            return reduce(DataFrame.union, found)
        mixed = kinds.groupBy("middle").count().where("count > 1").select("middle")
        around = stored(kinds.join(mixed, "middle").select("row.*"), "passage_pieces")
        size = -(-size // CUTS)


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, spans):
        raw, kept, end, n = (text or "").encode(), [], 0, 0
        for r in [] if ranges is None else ranges:
            n += r["start"] > end or not n
            if r["start"] > end:
                kept.append(raw[end:r["start"]])
            end = max(end, r["end"])
        kept.append(raw[end:])
        left = b"".join(kept)
        rows.append((len(raw), len(raw) - len(left), n, left))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH, gram: int = GRAM,
                    crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining UTF-8 bytes.

    Columns of these names are replaced.  A cut may fall inside a character, so
    ``kept`` is binary.  Null counts as empty; texts shorter than ``length`` stay
    whole; repeated rows of at least that length are removed entirely, each of them.
    """
    spark = docs.sparkSession
    hashes = docs.select(F.explode(anchors_of(length, gram)(text)).alias("hash"))
    bits = spark.sparkContext.broadcast(_repeated_bits(hashes, crowd))
    keyed = docs.select(text_key(F.col(text)).alias("k"), F.col(text).alias("text")).select("k.a", "k.b", "text")
    around = stored(_around_repeated(keyed, bits, length, gram), "repeated_anchors")
    ranges = (around.where("not crowded").repartitionByRange("head", "anchor").sortWithinPartitions("anchor")
              .select("anchor", "a", "b", "start", "around")
              .mapInArrow(_repeated_ranges(length), "a bigint, b bigint, start bigint, end bigint"))
    crowded = around.where("crowded")
    if not crowded.isEmpty():
        ranges = ranges.union(_crowded_ranges(crowded, length, gram))
    spans = ranges.distinct().groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    spans = stored(spans.select(F.struct("a", "b").alias("_key"), "_spans"), "repeated_ranges")
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    without = F.pandas_udf(_without, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").asNondeterministic()
    joined = docs.withColumn("_key", text_key(F.col(text))).join(spans, "_key", "left")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    cut = without(F.when(F.col("_spans").isNotNull(), F.col(text)), F.col("_spans"))  # only texts with repeats travel
    untouched = F.struct(F.octet_length(whole).cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
                         F.lit(0).cast("bigint").alias("n_spans"), whole.alias("kept"))
    return joined.select(*rest, "_spans", untouched.alias("_u"), cut.alias("_w")).select(
        *rest, *[F.when(F.col("_spans").isNull(), F.col(f"_u.{c}")).otherwise(F.col(f"_w.{c}")).alias(c) for c in added])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    cleaned = remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
