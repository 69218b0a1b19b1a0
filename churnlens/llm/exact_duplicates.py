"""Documents with equal texts, found through an extendible-hash index.

Texts are equal when they are identical without ASCII white space.  A 64-bit hash
of that text is its key, and a bucket owns all keys with the same leading bits.  A
bucket with too many rows is split by one more bit, which doubles the directory of
leading bits; one task then reads each bucket, puts rows with equal hashes side by
side and compares their texts byte by byte.

A text with very many copies can't be split by its hash.  Its rows are counted
where they lie and only one row per task and text is moved.

Everything runs as DataFrame operations.  Hashes and directory are written to the
shared folder, so a lost executor repeats no more than the step it was in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm.tables import read_table, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Rows that a bucket holds before it is split.
BUCKET_ROWS = 4096
#: Leading bits that the directory tells apart at most; it then has 262,144 slots.
MAX_DEPTH = 18
#: A text is common if more than one row in so many has it, so there are fewer common texts than this.
COMMON = 10_000


def plain_text(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth)


def directory(keys: DataFrame, depth: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(slot, bucket) for every slot in use: the first ``depth`` bits of a hash, and the bucket that owns them.

    ``keys`` has one row per ``hash`` with its number of rows ``n``.  All hashes start
    in one bucket.  Every bucket with more than ``bucket_rows`` rows is split in two by
    the next bit, as long as there is one.  A bucket's number is a 1 followed by the
    bits that its hashes share.
    """
    slots = keys.groupBy(_slot(depth).alias("slot")).agg(F.sum("n").alias("n"))
    prefixes = (slots.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))))
                .withColumn("prefix", F.expr(f"shiftright(slot, {depth} - bits)")))
    overfull = prefixes.groupBy("bits", "prefix").agg(F.sum("n").alias("rows")).where(F.col("rows") > bucket_rows)
    split = prefixes.join(overfull, ["bits", "prefix"]).groupBy("slot").agg((F.max("bits") + 1).alias("bits"))
    return (slots.join(split, "slot", "left").withColumn("bits", F.coalesce("bits", F.lit(0)))
            .select("slot", F.expr(f"shiftright(slot, {depth} - bits) + shiftleft(1L, bits)").alias("bucket")))


def equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the longest original stays, in code points, then the smallest id;
    ``keep_id`` is its id and ``kept`` marks it.  Null texts equal empty ones.  A null id
    comes after all others.  Ids should be unique: rows that repeat the id of the row that
    stays are marked with it.  Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), plain_text(F.col(text)).alias("plain"),
                       F.coalesce(F.char_length(text), F.lit(0)).alias("n_chars")).withColumn("hash", F.xxhash64("plain"))
    keys = stored(rows.groupBy("hash").agg(F.count("*").alias("n")), "text_hashes")
    total = keys.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > max(bucket_rows / 4, total / COMMON)
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(8 * total / bucket_rows + 1))))
    slots = stored(directory(keys.where(~is_common), depth, bucket_rows), "hash_directory")
    common = F.broadcast(keys.where(is_common).select("hash"))

    same = W.partitionBy("bucket", "hash", "plain").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id")).rowsBetween(
        W.unboundedPreceding, W.unboundedFollowing)
    rare = (rows.join(common, "hash", "left_anti").withColumn("slot", _slot(depth)).join(F.broadcast(slots), "slot")
            .select("bucket", "hash", "plain", "n_chars", "doc_id").repartition("bucket")
            .select("doc_id", F.first("doc_id").over(same).alias("keep_id"),
                    F.count(F.lit(1)).over(same).alias("group_size"), F.sha2("plain", 256).alias("text_sha256")))

    often = rows.join(common, "hash", "left_semi")
    lengths = often.groupBy("hash", "plain", "n_chars").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    longest = F.max_by("first_id", "n_chars")
    groups = lengths.groupBy("hash", "plain").agg(longest.alias("keep_id"), F.sum("n").alias("group_size"))
    groups = stored(groups.select(F.sha2("plain", 256).alias("text_sha256"), "keep_id", "group_size"), "common_texts")
    counted = (often.select("doc_id", F.sha2("plain", 256).alias("text_sha256")).join(F.broadcast(groups), "text_sha256")
               .select("doc_id", "keep_id", "group_size", "text_sha256"))
    return rare.unionByName(counted).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays of those with its text, and how many there are."""
    return equal_texts(read_table(spark, folder, "documents"))
