"""Editing sessions: uses of one account with no long pause between them.

Sessions are found inside each day of an account first, so a busy account is spread over
many tasks, and there are as many tasks as the number of rows asks for.  What was found in
the days of an account is then numbered in order of time, where a session that goes on past
midnight becomes one.  Pauses limit how many sessions a day can hold, however busy the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import micros_between
from churnlens.sources.tables import distinct_usage

MINUTE_US = 60_000_000
#: Rows that a task sorts at a time, on average.
TASK_ROWS = 1_000_000


def usage_sessions(usage: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session, numbered from 1 within each id; exact repeats of a usage row count once.

    A pause of more than ``gap_minutes`` starts a new session.  ``total_duration`` is 0 if a
    session has no known duration.
    """
    paused = lambda start, end: micros_between(start, end) > gap_minutes * MINUTE_US
    tasks = max(usage.count() // TASK_ROWS + 1, int(usage.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Repeats share their account and day, so they are removed where the sessions of that day are found.
    rows = distinct_usage(usage.withColumn("day", F.to_date("end_use_date")).repartition(tasks, "id", "day"), "day")

    inside = Window.partitionBy("id", "day").orderBy("end_use_date")
    opens = F.coalesce(paused(F.lag("end_use_date").over(inside), "end_use_date"), F.lit(False)).cast("int")
    pieces = (rows.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(inside))
              .groupBy("id", "day", "nth")
              .agg(F.collect_set("feature_name").alias("features"), F.min("end_use_date").alias("started"),
                   F.max("end_use_date").alias("ended"), F.count("*").alias("n_uses"),
                   F.count_if(F.col("accepted") == 1).alias("n_accepted"), F.sum("usage_duration").alias("total_duration")))

    pauses = Window.partitionBy("id").orderBy("started")
    new = F.coalesce(paused(F.lag("ended").over(pauses), "started"), F.lit(True)).cast("int")
    features = F.array_distinct(F.flatten(F.collect_list("features")))
    totals = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_uses").alias("n_uses"),
              F.sum("n_accepted").alias("n_accepted"), F.sum("total_duration").alias("total_duration")]
    sessions = (pieces.withColumn("new", new).withColumn("session_no", F.sum("new").over(pauses))
                .groupBy("id", "session_no").agg(F.size(features).cast("bigint").alias("n_features"), *totals))
    return sessions.select("id", "session_no", "started", "ended", "n_uses", "n_features", "n_accepted",
                           F.coalesce("total_duration", F.lit(0.0)).alias("total_duration"))
