"""Explicit schemas of the raw exports and logs (no inference at read)."""

from pyspark.sql import types as T

TRAIN_USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("installation_date", T.StringType()),
    T.StructField("subscription_date", T.StringType()),
    T.StructField("initial_device", T.StringType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
])

TEST_USERS = T.StructType([f for f in TRAIN_USERS.fields if f.name != "churned"])

USAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("usage_duration", T.DoubleType()),
    T.StructField("end_use_date", T.TimestampNTZType()),
    T.StructField("accepted", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

USAGE_COLUMNS = [f.name for f in USAGE.fields]
