"""Daily share and image jobs against their reference SQL, plus image laws."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import images as im
from churnlens.plans import images as jobs

NAMES = [
    "feature_vocab", "daily_duration", "daily_feature_duration", "daily_feature_share",
    "day_slot", "day_slot_mod30", "user_image_dense", "user_image", "user_image_one",
    "image_store", "image_labels",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_image_has_300_cells(spark, folder):
    img = jobs.user_image(spark, folder)
    assert img.groupBy("id").count().where(F.col("count") != 300).count() == 0


def test_shares_sum_to_one_without_unnamed_rows(spark, folder):
    from churnlens.operators import images as im
    from churnlens.sources.tables import distinct_usage, load_folder
    usage = distinct_usage(load_folder(spark, folder).train_usage)
    grain = im.daily_grain(usage)
    unnamed = grain.where(F.col("feature_name").isNull()).select("id", "day")
    shares = im.daily_feature_share(grain).join(unnamed, ["id", "day"], "left_anti")
    sums = shares.groupBy("id", "day").agg(F.sum("share").alias("s")).where(F.col("s").isNotNull())
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_durations_that_all_but_cancel_out(spark):
    cells = spark.createDataFrame([(1, 0, 0, 10 ** 17), (1, 0, 1, -10 ** 17), (1, 1, 0, 5)],
                                  "id long, slot int, feature_ord int, intensity long")
    vectors = im.image_vectors(cells.select("id").distinct(), cells)
    assert vectors.first()["vec"][:2] == [10 ** 17, -10 ** 17]
    assert im.storable(vectors).first()["vec"][:2] == [2 ** 31 - 1, -2 ** 31]
