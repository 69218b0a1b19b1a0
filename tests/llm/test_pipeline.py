import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_clean_documents(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept[name] = docs.count()
    assert kept["language"] >= kept["near duplicates"] > kept["benchmark passages"] == kept["secrets"] > 0
    last = docs.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).where("n % doc_tokens <> 0")
    assert last.count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "a plain sentence", None), (2, "größe", None), (3, "12 + 3", None), (4, "", None), (5, None, None),
                                  (6, "文", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6]
    numbers = docs.where("doc_id = 3").withColumn("lang", F.lit("en"))
    assert corpus_pipeline.with_known_language(spark, docs.where("doc_id <> 3").union(numbers), "").count() == 3
