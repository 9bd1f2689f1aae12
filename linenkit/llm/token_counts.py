"""Token counts that are computed once per distinct text and tokenizer version, and remembered in a table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.encoding import encoder, tokenizer_path
from linenkit.llm.tables import fresh_folder, read, small_batches, text_of

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT, tokenizer STRING"
CONTEXT_LIMIT = 512


def tokenizer_version(name: str) -> str:
    with open(tokenizer_path(name), "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: `id_column`, n_bytes, n_tokens.

    `cache` is the folder of a Parquet table (made on first use) with one count per SHA-256 digest
    of a text and tokenizer file. Only texts without a stored count are encoded, each distinct text
    once, and their counts are appended. A null text counts as empty; rows with repeated or null
    ids each keep their own row; other columns of `docs` are ignored. The result reads the cache,
    so the folder has to stay while the result is in use.
    """
    spark = docs.sparkSession
    small_batches(spark)
    version = tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    texts = docs.select(F.col(id_column), text_of(text_column).alias("text"))
    digest = F.unhex(F.sha2(F.col("text"), 256)).alias("digest")
    distinct = texts.select(digest, "text").groupBy("digest").agg(F.any_value("text").alias("text"))
    misses = distinct.join(_counts(spark, cache, version), "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            ids = encode.encode(batch.column("text").to_pylist())
            counts = pa.array([len(x) // encode.dtype.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    (misses.mapInArrow(encode, "digest BINARY, n_tokens BIGINT").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    return (texts.select(id_column, F.octet_length("text").cast("long").alias("n_bytes"), digest)
            .join(_counts(spark, cache, version), "digest", "left").select(id_column, "n_bytes", "n_tokens"))


def _counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; jobs that ran at once may have stored the same text twice."""
    table = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(read(spark, location, "documents"), "byte_bpe_50k.json", fresh_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
