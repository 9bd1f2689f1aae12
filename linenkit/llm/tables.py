"""Reading columns safely and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.session import apply_required_conf, checkpoint_dir


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes, so that very long texts don't add up."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def text_of(column: str) -> Column:
    """A text column with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared checkpoint folder, so that every executor sees what is written there."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

