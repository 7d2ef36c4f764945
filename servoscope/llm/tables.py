"""Reading document tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..config import configure, work_dir


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for jobs over long texts: Python workers get them in batches of at most 1,000."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the data folder, which may lie in any store that Spark reads."""
    return prepare(spark).read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    The result no longer depends on executors that held its inputs, and
    every later use reads the same rows instead of computing them again.
    """
    path = work_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
