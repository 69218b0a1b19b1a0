"""Sinks: image tables, submission CSV, leaderboard TSV and model folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vec", T.ArrayType(T.IntegerType())),
])


def write_image_table(vectors: DataFrame, path: str) -> None:
    """Store (id, vec array<int>) images as parquet for later training jobs."""
    vectors.select("id", F.col("vec").cast("array<int>")).write.mode("errorifexists").parquet(path)


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an image table written by :func:`write_image_table`."""
    return spark.read.schema(IMAGE_SCHEMA).parquet(path)


def write_submission_csv(predictions: DataFrame, path: str, id_col: str = "id",
                         label_col: str = "prediction") -> None:
    """Submission CSV: header ``"id","churned"``, every field quoted, label as text like '1.0'."""
    (predictions.select(F.col(id_col).cast("string").alias("id"),
                        F.col(label_col).cast("double").cast("string").alias("churned"))
     .write.option("header", True).option("quoteAll", True).mode("errorifexists").csv(path))


def read_submission_csv(spark: SparkSession, path: str) -> DataFrame:
    """A submission CSV read back as text columns."""
    schema = "id string, churned string"
    return spark.read.schema(schema).option("header", True).csv(path)


def write_leaderboard_tsv(predictions: DataFrame, path: str, id_col: str = "id",
                          label_col: str = "prediction") -> None:
    """Tab-separated export with header ``id  churned`` and 0/1 labels."""
    (predictions.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("churned"))
     .write.option("header", True).option("sep", "\t").mode("errorifexists").csv(path))


def read_leaderboard_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A leaderboard export read back with typed columns."""
    return (spark.read.schema("id bigint, churned int").option("header", True)
            .option("sep", "\t").csv(path))
