"""Day-by-feature usage images of users' first week after subscription.

A user's image has one row per day slot (0..6 after the subscription day;
day 7 is folded onto slot 6 and, when present, replaces day 6) and one
column per vocabulary feature, ordered by first appearance.  A cell holds
``floor(255 * share)`` where share is the feature's part of that day's
total usage duration.  The network input keeps the first ten features and
pads the image to 30 x 10 with zeros.

Images are built per user from bounded pieces (at most 7 x |V| cells per
user), so a hot account costs no more than any other user once its rows are
aggregated to (id, day, feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMAGE_DAYS = 7          # slots 0..6 hold the first week
IMAGE_HEIGHT = 30       # padded network input height
IMAGE_WIDTH = 10        # features kept in the network input


def feature_vocab(usage: DataFrame) -> DataFrame:
    """(feature_name, first_seen, feature_ord, n_rows) over distinct usage rows.

    ``feature_ord`` ranks names by first use, ties by code-point order.  The
    ranking window runs over the vocabulary only.
    """
    per = (usage.where(F.col("feature_name").isNotNull())
           .groupBy("feature_name")
           .agg(F.min("end_use_date").alias("first_seen"), F.count(F.lit(1)).alias("n_rows")))
    rank = F.row_number().over(Window.orderBy("first_seen", "feature_name")) - 1
    return per.select("feature_name", "first_seen", rank.cast("int").alias("feature_ord"), "n_rows")


def daily_grain(usage: DataFrame) -> DataFrame:
    """(id, day, feature_name, duration, n): usage duration and rows per user, day and feature.

    feature_name may be null; such rows count toward the day's total only.
    """
    return (usage.groupBy("id", F.to_date("end_use_date").alias("day"), "feature_name")
            .agg(F.coalesce(F.sum("usage_duration"), F.lit(0.0)).alias("duration"),
                 F.count(F.lit(1)).alias("n")))


def daily_duration(grain: DataFrame) -> DataFrame:
    """(id, day, total_duration, n) from the daily grain."""
    return grain.groupBy("id", "day").agg(F.sum("duration").alias("total_duration"),
                                          F.sum("n").alias("n"))


def daily_feature_duration(grain: DataFrame) -> DataFrame:
    """(id, day, feature_name, duration) for named features."""
    return grain.where(F.col("feature_name").isNotNull()).select("id", "day", "feature_name", "duration")


def daily_feature_share(grain: DataFrame) -> DataFrame:
    """(id, day, feature_name, share): a feature's part of the day's total duration.

    The day total is a window sum over the (id, day) partition of the
    pre-aggregated grain: at most one row per feature, so bounded per day.
    Null when the total is 0.
    """
    total = F.sum("duration").over(Window.partitionBy("id", "day"))
    return (grain.withColumn("total", total)
            .where(F.col("feature_name").isNotNull())
            .select("id", "day", "feature_name",
                    F.when(F.col("total") != 0, F.col("duration") / F.col("total")).alias("share")))


def image_users(users: DataFrame, usage: DataFrame) -> DataFrame:
    """(id, sub_day) of users with a parseable subscription date and some usage."""
    return (users.where(F.col("subscription_date").isNotNull())
            .select("id", F.to_date("subscription_date").alias("sub_day"))
            .join(usage.select("id").distinct(), "id", "left_semi"))


def active_user_days(usage: DataFrame) -> DataFrame:
    """Distinct (id, day) pairs of use."""
    return usage.select("id", F.to_date("end_use_date").alias("day")).distinct()


def day_slots(days: DataFrame, subs: DataFrame) -> DataFrame:
    """(id, day, gap, slot) for active days 0..7 after the subscription day; 7 goes to slot 6."""
    gap = F.datediff("day", "sub_day")
    return (days.join(subs.select("id", "sub_day"), "id")
            .withColumn("gap", gap.cast("int"))
            .where(F.col("gap").between(0, IMAGE_DAYS))
            .select("id", "day", "gap",
                    F.when(F.col("gap") == IMAGE_DAYS, IMAGE_DAYS - 1)
                    .otherwise(F.col("gap")).cast("int").alias("slot")))


def slot_cells(slots: DataFrame, shares: DataFrame, vocab: DataFrame) -> DataFrame:
    """(id, slot, feature_ord, intensity) for the cells that have a share.

    The day that fills a slot is its latest day (gap 7 beats gap 6).
    """
    winners = slots.groupBy("id", "slot").agg(F.max("day").alias("day"))
    return (winners.join(shares, ["id", "day"])
            .join(vocab.select("feature_name", "feature_ord"), "feature_name")
            .select("id", "slot", "feature_ord",
                    F.coalesce(F.floor(F.col("share") * 255), F.lit(0)).cast("bigint").alias("intensity")))


def _cell_vector(users: DataFrame, cells: DataFrame, width: int, height: int,
                 cell_filter=None) -> DataFrame:
    """(id, vec): a row-major ``height x width`` intensity array per user, 0 where absent."""
    if cell_filter is not None:
        cells = cells.where(cell_filter)
    keyed = cells.select("id", (F.col("slot") * width + F.col("feature_ord")).alias("k"), "intensity")
    per_user = keyed.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "intensity"))).alias("cells"))
    joined = users.select("id").join(per_user, "id", "left")
    vec = F.transform(F.sequence(F.lit(0), F.lit(width * height - 1)),
                      lambda i: F.coalesce(F.try_element_at(F.col("cells"), i), F.lit(0)).cast("bigint"))
    return joined.select("id", vec.alias("vec"))


def dense_image(users: DataFrame, cells: DataFrame, vocab_size: int) -> DataFrame:
    """(id, slot, feature_ord, intensity) for every image user, slot 0..6 and vocabulary feature."""
    if vocab_size == 0:
        return cells.limit(0)
    vecs = _cell_vector(users, cells, vocab_size, IMAGE_DAYS)
    return vecs.select("id", F.posexplode("vec").alias("pos", "v")).select(
        "id", (F.col("pos") / vocab_size).cast("int").alias("slot"),
        (F.col("pos") % vocab_size).cast("int").alias("feature_ord"),
        F.col("v").cast("bigint").alias("intensity"))


def image_vectors(users: DataFrame, cells: DataFrame) -> DataFrame:
    """(id, vec array<bigint>): the 30 x 10 network image, flattened row-major."""
    return _cell_vector(users, cells, IMAGE_WIDTH, IMAGE_HEIGHT,
                        F.col("feature_ord") < IMAGE_WIDTH)


def storable(vectors: DataFrame) -> DataFrame:
    """Images as array<int>; an intensity beyond that type's range becomes its nearest limit.

    Only days whose durations all but cancel out have such intensities.
    """
    low, high = F.lit(-(1 << 31)).cast("bigint"), F.lit((1 << 31) - 1).cast("bigint")
    return vectors.withColumn("vec", F.transform("vec", lambda v: F.greatest(low, F.least(high, v)).cast("int")))


def image_cells(vectors: DataFrame) -> DataFrame:
    """Explode flat images into (id, slot, feature_ord, intensity)."""
    return vectors.select("id", F.posexplode("vec").alias("pos", "v")).select(
        "id", (F.col("pos") / IMAGE_WIDTH).cast("int").alias("slot"),
        (F.col("pos") % IMAGE_WIDTH).cast("int").alias("feature_ord"),
        F.col("v").cast("bigint").alias("intensity"))
