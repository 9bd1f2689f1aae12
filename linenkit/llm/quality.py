"""Quality rules: fixed limits, and outliers among the texts of the same language and source."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored, text_of

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5
#: Statistics per text whose joint distribution is judged, made roughly normal, and the least spread assumed in each.
SHAPE = {
    "length": ("log1p(n_words)", 0.3),
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.05),
    "symbols": ("log1p(100 * n_symbols / (word_chars + 1))", 0.3),
    "dup_lines": ("log1p(n_dup_lines)", 0.5),
    "repeats": ("log1p(100 * n_repeat_words / (n_words + 1))", 1.0),
}
#: Share of each group that its estimates rest on, and how often they are refined.
CORE, STEPS = 0.75, 3
#: Squared distance beyond which a text is an outlier; five normal statistics exceed it once in a hundred million texts.
LIMIT = 45.0
#: Groups with fewer texts are judged with their language, or all texts.
LEAST_GROUP = 50


def repeated_words(words: list[str]) -> int:
    """Words inside windows of five words that occur twice or more in the text, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == n:
        return 0
    numbers: dict[tuple, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in windows])
    repeated = np.bincount(ids)[ids] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[WINDOW:] -= repeated
    return int(np.count_nonzero(np.cumsum(covered)))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The values of COUNTS; words are what stands between ASCII white space."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def with_counts(docs: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """The columns `keys` of every row and the counts of its text."""
    small_batches(docs.sparkSession)
    rows = docs.select(*keys, text_of(text_column).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(text) for text in batch.column("_text").to_pylist()]
            columns = zip(*counts) if counts else [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *(pa.array(c, pa.int64()) for c in columns)],
                                             [*keys, *COUNTS])

    kept = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(run, f"{kept}, {', '.join(f'{c} BIGINT' for c in COUNTS)}")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns `mean` and `inverse` (rows one after another) of a row's group."""
    off = [F.col(n) - F.col("mean")[i] for i, n in enumerate(names)]
    return reduce(Column.__add__, (off[i] * off[j] * F.col("inverse")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))))


def _invert(groups: DataFrame, names: list[str]) -> DataFrame:
    """One row per group with its mean and inverse covariance, from the sums of values and products."""
    floor = np.diag([SHAPE[n][1] ** 2 for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(names)
        for batch in batches:
            means, inverses = [], []
            for n, sums, products in zip(*(batch.column(c).to_pylist() for c in ("n", "sums", "products"))):
                mean = np.array(sums) / n
                spread = np.array(products).reshape(size, size) / n - np.outer(mean, mean)
                means.append(mean.tolist())
                # The core of a normal distribution is narrower than the whole.
                inverses.append(np.linalg.inv(spread * 1.5 + floor).ravel().tolist())
            kind = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(means, kind), pa.array(inverses, kind)],
                                             ["group", "mean", "inverse"])

    return groups.mapInArrow(run, "group STRING, mean ARRAY<DOUBLE>, inverse ARRAY<DOUBLE>")


def outlier_distances(rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds `distance`: how far each row lies from the bulk of its `group`, as a squared Mahalanobis distance.

    Means and covariances are those of the CORE share of each group with the smallest determinant, as
    found by concentration: from medians and typical deviations on, each step keeps the rows that are
    nearest so far and estimates anew. All rows of a group count in every step.
    """
    vector = [F.col(n) for n in names]
    medians = rows.groupBy("group").agg(F.array(*[F.percentile_approx(n, 0.5, 1000) for n in names]).alias("mean"))
    off = [F.percentile_approx(F.abs(F.col(n) - F.col("mean")[i]), 0.5, 1000) for i, n in enumerate(names)]
    spread = [F.pow(1.4826 * x, 2) + SHAPE[n][1] ** 2 for x, n in zip(off, names)]
    diagonal = [1 / spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))]
    estimates = rows.join(medians, "group").groupBy("group").agg(F.first("mean").alias("mean"), F.array(*diagonal).alias("inverse"))
    for _ in range(STEPS):
        measured = rows.join(stored(estimates, "estimates"), "group").withColumn("distance", _distance(names))
        cuts = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("cut"))
        core = measured.join(cuts, "group").where("distance <= cut")
        sums = core.groupBy("group").agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in vector]).alias("sums"),
                                         F.array(*[F.sum(a * b) for a in vector for b in vector]).alias("products"))
        estimates = _invert(sums, names)
    return rows.join(stored(estimates, "estimates"), "group").withColumn("distance", _distance(names)).drop("mean", "inverse")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          source_column: str = "source") -> DataFrame:
    """`id_column`, the counts of COUNTS, base_failed, distance and kept for every row of `docs`.

    A text fails the base rules with fewer than 10 words, or with over a fifth of its words in repeated
    windows. Of the others, those are kept that lie within LIMIT of the bulk of texts of their
    language and source; groups of fewer than LEAST_GROUP texts are judged with their language, and languages of
    so few with all texts. Null texts are empty and fail. Null languages and sources are groups of their own.
    """
    keys = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"), F.col(text_column).alias("text"))
    counts = with_counts(keys, ["id", "lang", "source"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = stored(counts.withColumn("base_failed", failed), "text-counts")
    passed = counts.where("NOT base_failed")
    by_source = passed.groupBy("lang", "source").count()
    by_lang = by_source.groupBy("lang").agg(F.sum("count").alias("lang_count"))
    group = (F.when(F.col("count") >= LEAST_GROUP, F.to_json(F.array("lang", "source")))
             .when(F.col("lang_count") >= LEAST_GROUP, F.to_json(F.array("lang"))).otherwise("[]"))
    groups = by_source.join(by_lang, "lang").select("lang", "source", group.alias("group"))
    shaped = passed.join(groups, ["lang", "source"]).select("id", *COUNTS, "group", *[F.expr(value).alias(n) for n, (value, _) in SHAPE.items()])
    measured = outlier_distances(stored(shaped, "text-shapes"), list(SHAPE))
    return (measured.select("id", *COUNTS, F.lit(False).alias("base_failed"), "distance", (F.col("distance") <= LIMIT).alias("kept"))
            .union(counts.where("base_failed").select("id", *COUNTS, "base_failed", F.lit(None).cast("double"), F.lit(False)))
            .withColumnRenamed("id", id_column))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    return judge(read(spark, location, "documents"))
