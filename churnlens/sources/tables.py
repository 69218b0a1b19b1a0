"""Typed readers for the subscriber exports and the usage logs.

Raw exports come as parquet (the default) or CSV with a header.  Every
reader applies an explicit schema; CSV columns are matched by name, not by
position.  ``distinct_*`` helpers remove exact repeated rows, which the
exports contain (re-sent batches, repeated user rows).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("enforceSchema", False)
               .option("mode", "PERMISSIVE").csv(path))
        cols = []
        for field in schema.fields:
            if field.name in raw.columns:
                src = F.col(f"`{field.name}`")
                if isinstance(field.dataType, type(schemas.USAGE["end_use_date"].dataType)):
                    cols.append(F.try_to_timestamp(src).cast(field.dataType).alias(field.name))
                else:
                    cols.append(src.try_cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    raise ValueError(f"unsupported format {fmt!r}")


def read_users(spark: SparkSession, path: str, labelled: bool = True,
               fmt: str = "parquet") -> DataFrame:
    """A user export as stored: id, two date texts, device, [churned], row_no."""
    return _read(spark, path, schemas.TRAIN_USERS if labelled else schemas.TEST_USERS, fmt)


def read_usage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A usage log as stored: one row per use of an editing feature."""
    return _read(spark, path, schemas.USAGE, fmt)


def distinct_users(users: DataFrame) -> DataFrame:
    """User rows without the row-number artefact, exact repeats once."""
    return users.drop("row_no").distinct()


def distinct_usage(usage: DataFrame, *derived: str) -> DataFrame:
    """Usage rows with exact repeats (re-sent batches) counted once.

    ``derived`` names columns to keep that follow from the others, such as the day of use.

    The shuffle hashes whole rows, so a hot account is spread over all
    partitions here; map-side partial aggregation removes most repeats
    before the exchange.
    """
    return usage.select(*schemas.USAGE_COLUMNS, *derived).distinct()


@dataclass
class ChurnTables:
    """The four raw tables of one data folder."""

    train_users: DataFrame
    train_usage: DataFrame
    test_users: DataFrame
    test_usage: DataFrame


def load_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> ChurnTables:
    """Read ``train_users``, ``train_usage``, ``test_users`` and ``test_usage``."""
    ext = "parquet" if fmt == "parquet" else "csv"
    folder = folder.rstrip("/")
    return ChurnTables(
        train_users=read_users(spark, f"{folder}/train_users.{ext}", True, fmt),
        train_usage=read_usage(spark, f"{folder}/train_usage.{ext}", fmt),
        test_users=read_users(spark, f"{folder}/test_users.{ext}", False, fmt),
        test_usage=read_usage(spark, f"{folder}/test_usage.{ext}", fmt),
    )
