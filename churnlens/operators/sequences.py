"""Which feature follows which: neighbouring uses in time, and churn predicted from them.

An account's uses are put in order across partitions: rows are sorted by account and time
in ranges, so a busy account lies in several of them.  Neighbours are found inside each
range; where an account goes on in the next one, the last row of one range and the first
of the next are a pair too.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

ORDER = ["id", "end_use_date", "logged_at", "feature_name"]


def neighbour_pairs(usage: DataFrame) -> DataFrame:
    """(id, a, b, n): how often an id uses feature ``b`` directly after ``a``.

    ``usage`` holds distinct rows with a feature name.  Rows are ordered by time of use,
    then of arrival, then by name.
    """
    ensure_checkpoint_dir(usage.sparkSession)
    placed = (usage.select(*ORDER).repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("part", "id").orderBy(*ORDER[1:])
    pairs = placed.select("id", F.lag("feature_name").over(inside).alias("a"), F.col("feature_name").alias("b"))

    row = F.struct(*ORDER)
    ends = placed.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("part")))  # one row for each partition
    across = ends.where("before.id = first.id").select("first.id", F.col("before.feature_name").alias("a"),
                                                       F.col("first.feature_name").alias("b"))
    return pairs.where("a is not null").unionByName(across).groupBy("id", "a", "b").agg(F.count("*").alias("n"))


def churn_by_sequence(train: DataFrame, labels: DataFrame, test: DataFrame) -> DataFrame:
    """(id, n_pairs, p_churn, churned) for every id of ``test`` with a named row.

    For churned and for kept subscribers (``labels``: id, churned) the chance of the next
    feature given the last is learned from ``train``, with one added to every count.  The
    class under which a test id's sequence is likelier wins.  Names that ``train`` lacks are
    left out of the sequences.  Both tables hold distinct usage rows.
    """
    train, test = (t.where("feature_name is not null") for t in (train, test))
    names = train.select("feature_name").distinct()
    n_names = names.select(F.count(F.lit(1))).scalar()
    known = labels.select("id", "churned").distinct()
    sizes = known.join(train.select("id").distinct(), "id", "left_semi").agg(
        *[F.count_if(F.col("churned") == c).alias(f"ids_{c}") for c in (0, 1)])

    classes = [F.sum(F.when(F.col("churned") == c, F.col("n")).otherwise(0)).alias(f"n_{c}") for c in (0, 1)]
    steps = neighbour_pairs(train).join(known, "id").groupBy("a", "b").agg(*classes).checkpoint()
    starts = steps.groupBy("a").agg(*[F.sum(f"n_{c}").alias(f"from_{c}") for c in (0, 1)])

    pairs = neighbour_pairs(test.join(names, "feature_name", "left_semi"))
    count = lambda column: F.coalesce(F.col(column), F.lit(0))
    scored = pairs.join(steps, ["a", "b"], "left").join(starts, "a", "left").withColumn("names", n_names)
    sums = [F.sum(F.col("n") * (F.log(count(f"n_{c}") + 1) - F.log(count(f"from_{c}") + F.col("names")))).alias(f"s_{c}")
            for c in (0, 1)]
    per_id = scored.groupBy("id").agg(F.sum("n").alias("n_pairs"), *sums)

    prior = lambda c: F.when(sizes.select(f"ids_{c}").scalar() > 0, F.log(sizes.select(f"ids_{c}").scalar())).otherwise(-math.inf)
    rows = test.select("id").distinct().join(per_id, "id", "left").withColumns({f"prior_{c}": prior(c) for c in (0, 1)})
    more = (F.col("prior_1") - F.col("prior_0")) + (count("s_1") - count("s_0"))
    return (rows.withColumn("more", F.when(F.isnan(more), 0.0).otherwise(more))
            .select("id", count("n_pairs").alias("n_pairs"), (1 / (1 + F.exp(-F.col("more")))).alias("p_churn"),
                    (F.col("more") > 0).cast("int").alias("churned")))
