"""Reading the text tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import new_work_dir


#: Bytes of rows that reach Python at a time.
BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of ``BATCH_BYTES`` at most, unless the session has smaller ones.

    Texts differ in length a thousandfold, so a limit on the number of rows alone
    does not bound a worker's memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(re.match("[0-9]*", spark.conf.get(setting))[0] or 0) > BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    small_batches(df.sparkSession)
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text: equal texts, and in practice only they, share a key.  Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from (by a checksum of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
