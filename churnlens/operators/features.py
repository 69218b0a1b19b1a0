"""Per-user feature tables built from the usage log and the subscriber export.

Two feature sets exist:

* the random-forest set: feature-use counts, mean acceptance, label,
  install-to-subscription gap in 30-day months, mean usage duration and the
  busiest day since subscription;
* the notebook set: feature-use counts, mean acceptance, label and the
  install-to-subscription gap in days.

Feature-use counts are a ``map<string,bigint>`` over a fixed vocabulary:
the distinct non-null feature names of the training log.  The vocabulary is
fixed once, kept with the model, and reused to score other users, so test
features always line up with training features.

Plan shape: the log is deduplicated once, joined to the users' subscription
dates (the rows of busy accounts stay spread over all partitions), and pre-aggregated to an
``(id, feature_name, day_idx)`` grain.  All per-user columns are then
computed from that much smaller grain in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import nearest_days
from churnlens.operators.users import typed_users
from churnlens.sources.tables import distinct_usage

# An account is busy if it has more than one usage row in so many; there are fewer busy accounts than this.
BUSY = 1_000


def vocabulary_table(usage: DataFrame) -> DataFrame:
    """One row with the distinct non-null feature names as array ``names``, in code-point order."""
    return usage.agg(F.sort_array(F.collect_set("feature_name")).alias("names"))


def vocabulary(usage: DataFrame) -> Column:
    """The names of :func:`vocabulary_table` as a value to use in queries; it never leaves the executors."""
    return vocabulary_table(usage).scalar()


def with_names(df: DataFrame, vocab: Column) -> DataFrame:
    """``df`` with the vocabulary in every row, as the columns below need it; only its reference is repeated."""
    return df.withColumn("_names", vocab)


def dense_counts(counts: str) -> Column:
    """``map<string,bigint>`` with every name of :func:`with_names`, 0 where the column ``counts`` has none."""
    return F.map_from_arrays("_names", _count_values(counts))


def _count_values(counts: str) -> Column:
    return F.transform("_names", lambda k: F.coalesce(F.try_element_at(counts, k), F.lit(0).cast("bigint")))


def busy_accounts(usage: DataFrame) -> DataFrame:
    """Ids with more than one usage row in ``BUSY``, so fewer than ``BUSY`` ids."""
    counts = usage.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") * BUSY > counts.agg(F.sum("n")).scalar()).select("id")


def with_subscription(usage: DataFrame, users: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Usage rows with their user's ``subscription_date``, null when the id is absent from ``users``.

    ``users`` must hold one row per id.  One account can hold a tenth of all usage.  The
    few busy accounts get their date where their rows lie, and take part in the join of
    all others with a part number beside the id, which spreads them and matches nothing.
    ``busy`` holds their ids if they are known.
    """
    busy = (busy_accounts(usage) if busy is None else busy).withColumn("_busy", F.lit(True))
    dates = F.broadcast(busy.join(users.select("id", F.col("subscription_date").alias("_date")), "id", "left"))
    part = F.when(F.col("_busy"), F.xxhash64("feature_name", "end_use_date")).otherwise(F.lit(0))
    # Always 0, but not as a constant, which Spark would drop from the keys of the join.
    others = users.select("id", "subscription_date", F.pmod("id", F.lit(1).cast("bigint")).alias("_part"))
    return (usage.join(dates, "id", "left").withColumn("_part", part).join(others, ["id", "_part"], "left")
            .withColumn("subscription_date", F.when(F.col("_busy"), F.col("_date")).otherwise(F.col("subscription_date")))
            .drop("_part", "_busy", "_date"))


def with_day_idx(usage: DataFrame, users: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Usage rows with ``day_idx`` = nearest whole days since the user's subscription.

    Null when the id is absent from ``users`` or its subscription date is
    null.
    """
    return (with_subscription(usage, users, busy)
            .withColumn("day_idx", nearest_days("subscription_date", "end_use_date"))
            .drop("subscription_date"))


def usage_grain(usage: DataFrame, users: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Deduplicated usage aggregated to (id, feature_name, day_idx).

    Carries row counts and the sums and non-null counts of ``accepted`` and
    ``usage_duration``, so means at any coarser grain stay exact (never a
    mean of means), and grains of disjoint row sets can be merged by adding.
    """
    return (with_day_idx(usage, users, busy)
            .groupBy("id", "feature_name", "day_idx")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("accepted").alias("acc_sum"),
                 F.count("accepted").alias("acc_n"),
                 F.sum("usage_duration").alias("dur_sum"),
                 F.count("usage_duration").alias("dur_n")))


def sparse_feature_counts(grain: DataFrame) -> DataFrame:
    """(id, counts) with a sparse name -> count map of the id's named rows.

    One row per id with at least one non-null feature name.
    """
    named = grain.where(F.col("feature_name").isNotNull())
    return named.groupBy("id", "feature_name").agg(F.sum("n").alias("n")).groupBy("id").agg(_name_counts(None).alias("counts"))


def _name_counts(vocab: Column | None) -> Column:
    """The sparse name -> count map of the named rows in a group; with ``vocab`` of those names only."""
    known = F.col("feature_name").isNotNull() if vocab is None else F.array_contains(vocab, F.col("feature_name"))
    return F.map_from_entries(F.collect_list(F.when(known, F.struct("feature_name", "n"))))


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(n)).cast("double")


def busiest_days(grain: DataFrame) -> DataFrame:
    """(id, busiest_day_events, busiest_day_idx): the largest row count on one day_idx.

    Ties go to the smallest day_idx; rows with null day_idx are skipped.
    """
    per_day = (grain.where(F.col("day_idx").isNotNull())
               .groupBy("id", "day_idx").agg(F.sum("n").alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("day_idx")).alias("neg_day")))
    return (per_day.groupBy("id").agg(best.alias("b"))
            .select("id", F.col("b.n").alias("busiest_day_events"),
                    (-F.col("b.neg_day")).alias("busiest_day_idx")))


def user_gap(users: DataFrame, ids: DataFrame, gap_col: str, labelled: bool) -> DataFrame:
    """Label and install gap per id; gap 0 when a date is missing, null when the id is absent."""
    cols = [F.col("id"), F.lit(True).alias("_known"), F.col(gap_col).alias("_gap")]
    if labelled:
        cols.append(F.col("churned").cast("double").alias("churned"))
    joined = ids.join(users.select(*cols), "id", "left")
    delta = F.when(F.col("_known"), F.coalesce(F.col("_gap"), F.lit(0).cast("bigint")))
    return joined.withColumn("delta_date", delta.cast("bigint")).drop("_known", "_gap")


def rf_features(usage_raw: DataFrame, users_raw: DataFrame, vocab: Column,
                labelled: bool = True) -> DataFrame:
    """Random-forest feature table, one row per id with a named usage row.

    Columns: id, feature_counts, accepted, [churned], delta_date (months),
    usage_duration, busiest_day_events.
    """
    usage = distinct_usage(usage_raw)
    users = typed_users(users_raw)
    # Which accounts are busy only decides how rows are spread, so repeats need not be removed for that.
    grain = usage_grain(usage, users, busy_accounts(usage_raw))
    # Counts by name and by day come from one pass, so the log is shuffled once and not for each of them.
    sums = (grain.groupingSets([["id", "feature_name"], ["id", "day_idx"]], "id", "feature_name", "day_idx")
            .agg(F.grouping("feature_name").alias("by_day"), *[F.sum(c).alias(c) for c in ("n", "acc_sum", "acc_n", "dur_sum", "dur_n")]))
    on_day = (F.col("by_day") == 1) & F.col("day_idx").isNotNull()
    by_name = [F.when(F.col("by_day") == 0, F.col(c)).alias(c) for c in ("acc_sum", "acc_n", "dur_sum", "dur_n")]
    table = (sums.select("id", "feature_name", "n", F.when(on_day, F.col("n")).alias("day_n"), *by_name)
             .groupBy("id").agg(_name_counts(None if labelled else vocab).alias("counts"), F.count("feature_name").alias("_named"),
                                _mean("acc_sum", "acc_n").alias("accepted"), _mean("dur_sum", "dur_n").alias("usage_duration"),
                                F.max("day_n").alias("busiest_day_events"))
             .where("_named > 0").drop("_named"))
    table = user_gap(users, table, "install_months", labelled)
    cols = ["id", dense_counts("counts").alias("feature_counts"), "accepted"]
    if labelled:
        cols.append("churned")
    cols += ["delta_date", "usage_duration", "busiest_day_events"]
    return with_names(table, vocab).select(*cols)


def eda_features(usage_raw: DataFrame, users_raw: DataFrame, vocab: Column,
                 labelled: bool = True) -> DataFrame:
    """Notebook feature table: id, feature_counts, accepted, [churned], delta_date (days)."""
    usage = distinct_usage(usage_raw)
    users = typed_users(users_raw)
    grain = (usage.groupBy("id", "feature_name")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("accepted").alias("acc_sum"),
                  F.count("accepted").alias("acc_n")))
    table = (grain.groupBy("id").agg(_name_counts(None if labelled else vocab).alias("counts"), F.count("feature_name").alias("_named"),
                                     _mean("acc_sum", "acc_n").alias("accepted"))
             .where("_named > 0").drop("_named"))
    table = user_gap(users, table, "install_days", labelled)
    cols = ["id", dense_counts("counts").alias("feature_counts"), "accepted"]
    if labelled:
        cols.append("churned")
    cols.append("delta_date")
    return with_names(table, vocab).select(*cols)


def feature_vector(extra: list[str]) -> Column:
    """Dense ``array<double>``: ``feature_counts`` in the order of :func:`with_names`, then ``extra`` columns; nulls as 0."""
    # Looking up every name costs far more than reading the values of a map that already has these names in order.
    in_order = F.map_keys("feature_counts") == F.col("_names")
    counts = F.when(in_order, F.map_values("feature_counts")).otherwise(_count_values("feature_counts"))
    return F.concat(F.transform(counts, lambda n: n.cast("double")),
                    F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in extra]))
