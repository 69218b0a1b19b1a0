"""Sets of features that many subscribers use, and how churn among their users compares.

Sets grow by one name at a time.  A row holds a set, the names that its users also use and
that may still be added, and how many users that is.  Users who agree in both are one row,
so the work depends on the frequent names and sets, hardly on the number of users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def feature_sets_by_churn(usage: DataFrame, labels: DataFrame, min_percent: int = 30) -> DataFrame:
    """Every set of two or more features that at least ``min_percent`` of the users have all used.

    ``labels`` holds one (id, churned) row per subscriber; those with a named usage row are the users.
    """
    ensure_checkpoint_dir(usage.sparkSession)
    counts = [F.sum("n").alias("n"), F.sum("churned").alias("churned")]
    used = (usage.where("feature_name is not null").select("id", "feature_name").distinct()
            .join(labels.select("id", "churned"), "id"))
    all_users = used.select("id", "churned").distinct().agg(
        F.count("*").alias("n_all"), F.sum("churned").alias("churned_all")).checkpoint()
    enough = F.col("n") * 100 >= all_users.select("n_all").scalar() * min_percent

    frequent = used.groupBy("feature_name").agg(F.count("*").alias("n")).where(enough).select("feature_name")
    rows = (used.join(frequent, "feature_name").groupBy("id", "churned")
            .agg(F.sort_array(F.collect_list("feature_name")).alias("others"))
            .groupBy("others").agg(F.count("*").alias("n"), F.sum("churned").alias("churned"))
            .withColumn("features", F.array().cast("array<string>")))
    found = []
    while True:
        grown = rows.select("features", "others", F.posexplode("others").alias("at", "name"), "n", "churned").select(
            F.array_append("features", F.col("name")).alias("features"),
            F.slice("others", F.col("at") + 2, F.size("others")).alias("others"), "n", "churned")
        grown = grown.groupBy("features", "others").agg(*counts).checkpoint()
        sets = grown.groupBy("features").agg(*counts).where(enough).checkpoint()
        found.append(sets)
        if sets.isEmpty():
            break
        rows = grown.join(sets.select("features"), "features")

    rate = F.col("churned") / F.col("n")
    return (reduce(DataFrame.unionByName, found).where(F.size("features") > 1).join(F.broadcast(all_users))
            .select("features", F.col("n").alias("n_users"), (F.col("n") / F.col("n_all")).alias("share"),
                    F.col("churned").alias("n_churned"), rate.alias("churn_rate"),
                    F.try_divide(rate, F.col("churned_all") / F.col("n_all")).alias("lift")))
