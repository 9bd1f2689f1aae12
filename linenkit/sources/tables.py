"""Reading and writing the site's tables.

Every table has a fixed schema. A table that does not exist yet reads as an
empty DataFrame with that schema, as the site creates its tables on first use.
The request and login logs may hold exact copies of a row (same ``seq``);
``distinct_requests`` keeps one row per ``seq`` with a partial aggregation,
so even a very large group of copies is combined map-side before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linenkit.session import apply_required_conf, checkpoint_dir

SCHEMAS = {
    "http_requests": (
        "seq BIGINT, ts TIMESTAMP, method STRING, url STRING, origin STRING, cookie STRING, "
        "api_key STRING, client_ip STRING, forwarded_for STRING, body STRING"
    ),
    "rental_orders": (
        "id STRING, order_no STRING, status STRING, rent_status STRING, data STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP, created_seq BIGINT"
    ),
    "feedback": "id STRING, type STRING, data STRING, created_at TIMESTAMP, created_seq BIGINT",
    "admin_store": "key STRING, data STRING, updated_at TIMESTAMP",
    "login_attempts": (
        "seq BIGINT, ts TIMESTAMP, url STRING, origin STRING, client_ip STRING, "
        "forwarded_for STRING, body_ok BOOLEAN, password_ok BOOLEAN"
    ),
}


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder", "file" or None if there is nothing, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(target):
        return None
    return "folder" if files.getFileStatus(target).isDirectory() else "file"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema; a missing table reads as empty, a missing folder is an error.

    Also applies the session settings the operators rely on (UTC time, JSON
    objects whose repeated keys keep the last value), so jobs give the same
    answers in a session configured elsewhere.
    """
    apply_required_conf(spark)
    schema = SCHEMAS.get(name)
    path = table_path(location, name)
    if schema and path_kind(spark, path) is None:
        if path_kind(spark, location) is None:
            raise FileNotFoundError(location)
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``seq``: rows equal in ``seq`` are copies of one request."""
    return log.dropDuplicates(["seq"])


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    return distinct_requests(read_table(spark, location, "http_requests"))


def read_logins(spark: SparkSession, location: str) -> DataFrame:
    return distinct_requests(read_table(spark, location, "login_attempts"))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared checkpoint folder, so that every executor sees what is written there."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write a table snapshot to a new folder and return its path.

    Snapshots never overwrite the folder they were read from: each write goes
    to ``<location>/<name>.parquet`` only when that folder does not exist yet,
    else to a fresh ``<name>-<id>.parquet`` beside it.
    """
    path = table_path(location, name)
    if path_kind(df.sparkSession, path):
        path = f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}.parquet"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
