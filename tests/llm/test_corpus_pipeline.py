"""The corpus pipeline as a whole: what each stage must remove and keep."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_remove_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, total = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0.8 * total < docs.count() <= total
    final = corpus_pipeline.run(spark, folder)
    assert final.where("not exact").count() == 0
    assert final.count() == docs.count()
