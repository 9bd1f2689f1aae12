"""Toxicity scores from many weak signals whose reliability is estimated rather than assumed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored, text_of

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that can be terms; they catch inflected forms. A whole word ends with END.
STEMS, END = (4, 5, 6, 7), "$"
#: Labelled rows to learn from, about; a term needs MIN_ROWS toxic ones.
MAX_ROWS, MAX_TERMS, MIN_ROWS = 20_000, 200, 5
THRESHOLD = 0.7


def terms_of(word: str) -> list[str]:
    return [word + END, *(word[:n] for n in STEMS if len(word) >= n)]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, from votes (rows by voters; 1, -1, or 0 to abstain).

    The model has a mean vote per class for each voter, its accuracy, and one covariance of all
    votes, so that voters who err together don't count twice. Fitted by expectation maximisation from
    the first guess `start`.
    """
    p = start.astype(float)
    for _ in range(rounds):
        share = np.clip(p.mean(), 1e-6, 1 - 1e-6)
        means = np.stack([(w @ votes) / max(w.sum(), 1e-9) for w in (1 - p, p)])
        spread = sum(((votes - m) * w[:, None]).T @ (votes - m) for m, w in zip(means, (1 - p, p))) / len(votes)
        weights = np.linalg.solve(spread + 0.01 * np.eye(votes.shape[1]), means[1] - means[0])
        logit = votes @ weights - weights @ means.mean(axis=0) + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return p


def linear_fit(features: np.ndarray, p: np.ndarray, penalty: float = 0.2, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton's method; the last one is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + ridge, x.T @ (p - q) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.array([-30.0]))

    def __post_init__(self):
        self.places = {term: i for i, term in enumerate(self.terms)}
        self.known: dict[str, int | None] = {}

    def _place(self, word: str) -> int | None:
        return next((self.places[t] for t in terms_of(word) if t in self.places), None)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How often each term occurs in each text, and the number of words."""
        if len(self.known) > 300_000:
            self.known.clear()
        hits, sizes = np.zeros((len(texts), len(self.terms))), np.zeros(len(texts))
        for row, text in enumerate(texts):
            words = WORD.findall(text.lower())
            sizes[row] = len(words)
            for word in set(words).difference(self.known):
                self.known[word] = self._place(word)
            for place, n in Counter(map(self.known.__getitem__, words)).items():
                if place is not None:
                    hits[row, place] = n
        return hits, sizes

    @staticmethod
    def features(hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each term's presence, and how many terms and hits there are, for themselves and for the length of the text."""
        total, distinct = hits.sum(axis=1), (hits > 0).sum(axis=1)
        dense = 100 * total / np.maximum(sizes, 20)
        return np.column_stack([hits > 0, np.log1p(total), np.log1p(distinct), np.log1p(dense), distinct > 1])

    @staticmethod
    def votes(hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Lexicon voters speak up where their term occurs; pattern voters judge number and density of hits."""
        total, distinct = hits.sum(axis=1), (hits > 0).sum(axis=1)
        dense = 100 * total / np.maximum(sizes, 20)
        patterns = [np.where(total == 0, -1, 0), np.where(distinct > 1, 1, -1), np.where(dense > 0.5, 1, -1),
                    np.where(total > 2, 1, 0)]
        return np.column_stack([hits > 0, *patterns]).astype(float)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not self.terms:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.features(*self.counts(texts)) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _find_terms(rows: DataFrame) -> list[str]:
    """Words and word beginnings that set the rows with label 1 apart, none of them the beginning of another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            terms = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update({term for word in set(WORD.findall(text.lower())) for term in terms_of(word)})
                if sum(map(len, counts)) > 500_000:
                    yield counted()
        yield counted()

    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    odds = lambda name, label: (F.col(name) + 0.5) / (F.lit(sizes.get(label, 0)) - F.col(name) + 0.5)
    # The log odds ratio, less twice its standard error.
    surely = F.log(odds("toxic", 1) / odds("clean", 0)) - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (rows.mapInArrow(run, "term STRING, clean BIGINT, toxic BIGINT").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= MIN_ROWS)
             .withColumn("surely", surely).where("surely > 1").orderBy(F.desc("surely"), F.desc(F.length("term")), "term")
             .limit(10 * MAX_TERMS).collect())
    terms: list[str] = []
    for row in found:
        term = row.term
        if len(terms) < MAX_TERMS and not any(term.startswith(t) or t.startswith(term.rstrip(END)) for t in terms):
            terms.append(term)
    return terms


def sampled(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """`text` and `label` (0 or 1) of about MAX_ROWS labelled documents, chosen by a hash of their ids.

    Ids are chosen from the labels alone, so texts are read once and only those chosen are kept. An id with several
    labels is positive if one of them is; of several documents with one id, one is taken. Null ids and labels are left out.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("int").alias("label"))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(max(known.count(), 1))) < MAX_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("text", "label"), "labelled-texts")


def fit(rows: DataFrame) -> ToxicityModel:
    """Learns from the columns `text` and `label` (0 or 1), all of whose rows pass through the driver as numbers; see `sampled`.

    Terms that set rows with label 1 apart become voters, beside voters on their number and density. The given
    labels only tell where to begin: how accurate each voter is and how voters depend on each other follows from their
    votes, and so does the probability that a row is toxic. A linear classifier then learns these probabilities
    from the text alone, so single wrong labels don't mislead it. Without any toxic row, every text scores 0.
    """
    small_batches(rows.sparkSession)
    terms = _find_terms(rows)
    if not terms:
        return ToxicityModel()
    model = ToxicityModel(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, sizes = model.counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(hits.tolist(), pa.list_(pa.float64())), pa.array(sizes), batch.column("label")],
                                             ["hits", "size", "label"])

    table = rows.select("text", "label").mapInArrow(run, "hits ARRAY<DOUBLE>, size DOUBLE, label INT").toPandas()
    hits, sizes, label = np.array(table["hits"].tolist()), table["size"].to_numpy(), table["label"].to_numpy()
    p = label_model(model.votes(hits, sizes), label)
    return ToxicityModel(terms, linear_fit(model.features(hits, sizes), p))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """All rows and columns of `docs` and the toxicity of their text from 0 to 1 as `score_column`, which replaces one of that name.

    Null texts score as empty ones do.
    """
    small_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != score_column]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("whole"), text_of(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("whole"), pa.array(scores)], ["whole", "score"])

    scored = rows.mapInArrow(run, f"whole {rows.schema['whole'].dataType.simpleString()}, score DOUBLE")
    return scored.select(*[F.col("whole")[c].alias(c) for c in names], F.col("score").alias(score_column))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training: a third of all ids, by their checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit(sampled(docs, labels.where(~held_out())))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, fit_on_labels(docs, read(spark, location, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
