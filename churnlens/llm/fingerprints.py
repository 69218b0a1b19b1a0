"""Document fingerprints by weighted SimHash, in DataFrame operations only.

A text's terms are its pairs of neighbouring words, lower-cased; the last word
stands alone.  Each term's 64-bit hash votes for or against every bit of the
fingerprint, with the number of letters in the term as its weight, so that long,
telling words count for more.  A bit is set if the votes for it outweigh those
against.

All fingerprints within ``RADIUS`` bits of each other are found with permuted block
tables: of six blocks of bits, at most three can differ, so two such fingerprints
agree on some choice of three whole blocks.  There is one table for each choice,
keyed by those blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import groups_within
from churnlens.llm.tables import text_key

BITS = 64
RADIUS = 3
#: First bit and width of the blocks.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]


def with_fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",)) -> DataFrame:
    """``docs`` with each text column replaced by ``<column>_fp``, its fingerprint as a signed 64-bit number.

    Null counts as empty; texts without words have fingerprint 0; equal texts have
    equal fingerprints.  Repeated rows all stay.  Columns of the new names are
    replaced; others may have any type that Spark can group by.
    """
    replaced = {c.lower() for c in texts} | {f"{c}_fp".lower() for c in texts}
    names = [c for c in docs.columns if c.lower() not in replaced]
    rest = [F.col(f"`{c}`") for c in names]
    whole = F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in texts])
    rows = docs.select(*rest, F.struct(*[text_key(F.col(f"`{c}`")) for c in texts]).alias("_key"),
                       F.posexplode(whole).alias("_which", "_text"))
    words = F.split(F.trim(F.lower("_text")), r"\s+")
    rows = rows.select(*rest, "_key", "_which", words.alias("_words"))
    pairs = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.size("_words")).alias("b"))
    terms = rows.select(*rest, "_key", "_which", F.posexplode(pairs).alias("_at", "_pair")).select(
        *rest, "_key", "_which", "_at", F.xxhash64("_pair.a", "_pair.b").alias("_hash"),
        (F.length("_pair.a") + F.coalesce(F.length("_pair.b"), F.lit(0))).cast("bigint").alias("_weight"))

    # Repeated rows vote together, which changes no majority; their first terms tell how many they are.
    votes = terms.groupBy(*rest, "_key", "_which").agg(
        F.count_if(F.col("_at") == 0).alias("_copies"), F.sum("_weight").alias("_all"),
        *[F.sum(F.getbit("_hash", F.lit(i)) * F.col("_weight")).alias(f"_v{i}") for i in range(BITS)])
    bits = [F.when(2 * F.col(f"_v{i}") > F.col("_all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
            for i in range(BITS)]
    prints = votes.select(*rest, "_key", "_which", "_copies", _either(bits).alias("_fp"))
    merged = prints.groupBy(*rest, "_key").agg(
        F.max("_copies").alias("_copies"),
        *[F.max(F.when(F.col("_which") == i, F.col("_fp"))).alias(f"{c}_fp") for i, c in enumerate(texts)])
    repeated = merged.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in names], *[f"{c}_fp" for c in texts])


def _either(bits: list[Column]) -> Column:
    """Bitwise or of all columns, as a shallow tree."""
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])] + bits[len(bits) - len(bits) % 2:]
    return bits[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_keys(fingerprint: Column) -> Column:
    """A fingerprint's key in each table; fingerprints within ``RADIUS`` bits share at least one."""
    keys = []
    for table, chosen in enumerate(combinations(BLOCKS, len(BLOCKS) - RADIUS)):
        key, used = F.lit(table).cast("bigint"), 5
        for at, width in chosen:
            block = F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1))
            key = key.bitwiseOR(F.shiftleft(block, used))
            used += width
        keys.append(key)
    return F.array(*keys)


def near_fingerprints(prints: DataFrame, fingerprint: str = "text_fp", doc_id: str = "doc_id") -> DataFrame:
    """Every distinct fingerprint (``fp``) and ``near_id``, the smallest id that it reaches.

    Steps lead between fingerprints that differ in at most ``RADIUS`` bits.  Null ids
    are never the smallest.
    """
    distinct = prints.groupBy(F.col(fingerprint).alias("fp")).agg(F.min(doc_id).alias("first_id"))
    groups = groups_within(distinct, block_keys(F.col("fp")), RADIUS).withColumnRenamed("node", "fp")
    placed = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("near_id"))
    return placed.select("fp", "component").join(smallest, "component").select("fp", "near_id")
