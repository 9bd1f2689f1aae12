"""Prepares a corpus for training: filters documents, removes repeats and packs what remains into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm import decontamination, packing, repeated_lines, simhash, toxicity
from linenkit.llm.tables import read, stored

TOKENIZER, END_OF_TEXT = "byte_bpe_50k.json", 50256


def unused(name: str, docs: DataFrame) -> str:
    """A column name that `docs` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that score below the threshold. The score learns from the labels of two thirds of the ids."""
    model, score = toxicity.fit_on_labels(docs, read(spark, location, "labels")), unused("toxicity", docs)
    return toxicity.with_toxicity(docs, model, score_column=score).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return simhash.first_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents without what an earlier one has, also those of which nothing is left; their n_chars follows the text."""
    own = unused("removed_before", docs)  # the operator calls the spans that it removes `removed`
    kept = repeated_lines.remove_repeats(docs.withColumnRenamed("removed", own)).drop("removed").withColumnRenamed(own, "removed")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, read(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pieces of documents and their places in sequences of tokens."""
    return packing.pack(docs, TOKENIZER, END_OF_TEXT)


#: Steps in order; each gets what the one before has written.
STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All documents of the folder `location` through all steps, to packed pieces of token sequences."""
    docs = read(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
