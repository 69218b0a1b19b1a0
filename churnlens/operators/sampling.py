"""Deterministic splits and sampling.

Random choices are functions of ``(seed, key)`` only, never of partitioning,
task order or cluster size, so every rerun and every recomputation after a
lost executor gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

_U52 = float(2 ** 52)


def hash_uniform(seed, key) -> Column:
    """Uniform [0, 1) value from the first 52 bits of md5('<seed>-<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("-", F.lit(str(seed)), k.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return bits / F.lit(_U52)


def hash_split(df: DataFrame, fraction: float, seed, key: str = "id",
               held_out: str = "holdout", rest: str = "train") -> DataFrame:
    """Add ``part``: ``held_out`` with probability ``fraction`` per key, else ``rest``."""
    part = F.when(hash_uniform(seed, key) < F.lit(fraction), F.lit(held_out)).otherwise(F.lit(rest))
    return df.withColumn("part", part)


def ordered_positions(df: DataFrame, key: str = "id") -> DataFrame:
    """Add ``pos``: the 0-based rank of each (unique) ``key`` in ascending order.

    A range-partitioned sort, a per-partition row counter and a small table
    of partition offsets; no single-partition window over the data.  The
    sorted rows are checkpointed to the shared folder first, so positions
    stay stable if a stage is recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(key)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("pos", (F.col("_off") + local).cast("bigint"))
            .drop("_part", "_mid", "_off"))


def ordered_split(df: DataFrame, fraction: float = 0.8, key: str = "id") -> DataFrame:
    """(…, pos, part): the first ``floor(fraction * n)`` keys in order are 'train', the rest 'validation'."""
    ranked = ordered_positions(df, key)
    n = df.select(F.count(F.lit(1))).scalar()
    border = F.floor(n * F.lit(fraction))
    return ranked.withColumn(
        "part", F.when(F.col("pos") < border, F.lit("train")).otherwise(F.lit("validation")))


def bootstrap_draws(pool: DataFrame, n_batches: int = 100, batch_size: int = 100,
                    seed: int = 0, index_col: str = "idx", key: str = "id") -> DataFrame:
    """(batch_no, pos, id): uniform draws with replacement from ``pool``.

    ``pool`` holds ``key`` and a dense 0-based ``index_col``.  Draw ``i``
    takes index ``pmod(xxhash64(seed, i), n)``; the join to the pool is an
    equi-join on that index.
    """
    n_pool = pool.count()
    if n_pool == 0:
        raise ValueError("empty pool")
    spark = pool.sparkSession
    draws = spark.range(n_batches * batch_size).select(
        (F.col("id") / batch_size).cast("int").alias("batch_no"),
        (F.col("id") % batch_size).cast("int").alias("pos"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n_pool)).alias(index_col))
    return draws.join(pool.select(key, index_col), index_col).select("batch_no", "pos", key)
