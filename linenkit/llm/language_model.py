"""Log-probabilities of whole texts under a small neural language model of the corpus itself."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored, text_of

#: The token that ends a text; no word is empty.
END = b""
#: A word has vectors of its own if it occurs at least the square root of all tokens, divided by this, times.
#: So the model's vocabulary grows with the corpus, about as that root.
RARITY = 50
#: The most frequent words are outputs of the first softmax themselves; all words without vectors share buckets by their first two bytes.
HEAD, BUCKETS = 64, 32
#: Words whose counts every task knows, beside all words with vectors; those of rarer words are joined.
COMMON_WORDS = 200_000
SIZE, BEFORE, NOISE = 16, 3, 48
BATCH, RATE, START = 2048, 0.1, 1.0
#: Share of the training texts in each round; a round's tasks start from the mean of the round before.
ROUNDS = (0.05, 1.0)


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*text.lower().split(), END]


@dataclass
class Vocabulary:
    """Common words by falling count, how many of them have vectors, and how the rest is spread over buckets.

    Units are the words with vectors, then the buckets. A first softmax chooses among the HEAD most frequent words, groups of
    words of like frequency and the buckets; a second one chooses a group's word, so no token is compared with all words.
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    bucket_counts: np.ndarray
    bucket_words: np.ndarray

    def __post_init__(self):
        self.place = {word: i for i, word in enumerate(self.words)}
        self.head = min(HEAD, self.own)
        self.members = self.own - self.head
        self.width = max(1, int(2 * np.sqrt(self.members)))
        groups = -(-self.members // self.width)
        self.units = np.array([i if i < self.own else self.bucket(w) for i, w in enumerate(self.words)], np.int64)
        self.outputs = np.concatenate([np.arange(self.head), self.head + np.arange(self.members) // self.width,
                                       self.head + groups + np.arange(BUCKETS)])
        counts = np.concatenate([self.counts[:self.own], self.bucket_counts]) + 1.0
        self.shares = np.bincount(self.outputs, counts) / counts.sum()
        self.member_shares = counts[self.head:self.own] / max(1.0, counts[self.head:self.own].sum())
        self.output_sums, self.member_sums = np.cumsum(self.shares), np.cumsum(self.member_shares)

    def bucket(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[:2]) % BUCKETS

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's unit and place among the common words, or -1."""
        get = self.place.get
        place = np.array([get(word, -1) for word in words])
        units = self.units[place] if len(self.words) else np.zeros(len(words), np.int64)
        rare = np.flatnonzero(place < 0)
        units[rare] = [self.bucket(words[i]) for i in rare.tolist()]
        return units, place


@dataclass
class LogBilinear:
    """Predicts a token's unit from the `BEFORE` units before it and the mean of all before it in the text.

    The last row of `inputs` stands for the space before a text, the last column of `outputs` and `members` is a bias. `mix`
    weighs the places before a token and, in its last row, the mean.
    """

    inputs: np.ndarray
    outputs: np.ndarray
    members: np.ndarray
    mix: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> LogBilinear:
        rng = np.random.default_rng(0)
        draw = lambda rows: rng.normal(0, 0.1, (rows, SIZE)).astype(np.float32)
        biased = lambda shares: np.column_stack([draw(len(shares)), np.log(shares).astype(np.float32)])
        return cls(draw(len(vocabulary.outputs) + 1), biased(vocabulary.shares), biased(vocabulary.member_shares),
                   np.full((BEFORE + 1, SIZE), 0.5, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.outputs, self.members, self.mix]

    def context(self, units: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units before each token, and the mean input of its text so far. `place`: tokens before it in its text."""
        before = np.full((BEFORE, len(units)), len(self.inputs) - 1)
        for i, row in enumerate(before, 1):
            row[i:] = units[:-i]
            row[place < i] = len(self.inputs) - 1
        total = np.zeros((SIZE, len(units) + 1))
        np.cumsum(self.inputs[units].T, axis=1, dtype=np.float64, out=total[:, 1:])
        starts = np.flatnonzero(place == 0)
        mean = total[:, :-1] - np.repeat(total[:, starts], np.diff(np.append(starts, len(units))), axis=1)
        mean /= np.maximum(place, 1)
        return before, np.ascontiguousarray(mean.T, dtype=np.float32)

    def hidden(self, before: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """What the context says, with a last column of ones for the bias."""
        out = np.ones((len(mean), SIZE + 1), np.float32)
        out[:, :-1] = sum(self.inputs[b] * m for b, m in zip(before, self.mix)) + mean * self.mix[-1]
        return out

    def log_probabilities(self, units: np.ndarray, place: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """Natural logarithm of each token's unit's probability, over all units one."""
        hidden, out = self.hidden(*self.context(units, place)), np.empty(len(units))
        step, outputs = 256, vocabulary.outputs[units]  # so few rows of scores stay in a core's own cache
        for a in range(0, len(units), step):
            out[a:a + step] = _log_softmax(hidden[a:a + step], self.outputs, outputs[a:a + step])
        inside = np.flatnonzero((units >= vocabulary.head) & (units < vocabulary.own))
        inside = inside[np.argsort(outputs[inside], kind="stable")]
        member = units[inside] - vocabulary.head
        ends = np.flatnonzero(np.diff(member // vocabulary.width, append=-1)) + 1
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            first = member[a] // vocabulary.width * vocabulary.width
            out[inside[a:b]] += _log_softmax(hidden[inside[a:b]], self.members[first:first + vocabulary.width], member[a:b] - first)
        return out

    def train(self, units: np.ndarray, place: np.ndarray, vocabulary: Vocabulary, sums: list[np.ndarray], rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation: tell each token from NOISE ones drawn by frequency. `sums`: squared gradients so far."""
        before, mean = self.context(units, place)
        for a in range(0, len(units), BATCH):
            near, far, true = before[:, a:a + BATCH], mean[a:a + BATCH], units[a:a + BATCH]
            hidden = self.hidden(near, far)
            to_hidden = _contrast(self.outputs, sums[1], hidden, vocabulary.outputs[true], vocabulary.shares, vocabulary.output_sums, rng)
            inside = np.flatnonzero((true >= vocabulary.head) & (true < vocabulary.own))
            if len(inside):
                to_hidden[inside] += _contrast(self.members, sums[2], hidden[inside], true[inside] - vocabulary.head, vocabulary.member_shares,
                                               vocabulary.member_sums, rng)
            mix = np.stack([*((to_hidden * self.inputs[b]).sum(axis=0) for b in near), (to_hidden * far).sum(axis=0)])
            _descend(self.inputs, sums[0], near.ravel(), (to_hidden * self.mix[:-1, None]).reshape(-1, SIZE))
            _descend(self.mix, sums[3], np.arange(BEFORE + 1), mix)


def _log_softmax(hidden: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    scores = hidden @ vectors.T
    if scores.max() > 30:  # else no sum can overflow
        scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores) @ np.ones(len(vectors), np.float32))


def _contrast(vectors: np.ndarray, sums: np.ndarray, hidden: np.ndarray, true: np.ndarray, shares: np.ndarray, share_sums: np.ndarray,
              rng: np.random.Generator) -> np.ndarray:
    """Moves the vectors of true outputs and of noise apart; returns the gradient of `hidden` without its bias."""
    noise = np.minimum(np.searchsorted(share_sums, rng.random(NOISE), side="right"), len(shares) - 1)  # the last sum may fall short of one
    log_noise = np.log(NOISE * shares[np.concatenate([true, noise])]).astype(np.float32)
    sigmoid = lambda x: 0.5 * np.tanh(0.5 * x) + 0.5
    right, wrong = vectors[true], vectors[noise]
    off_right = sigmoid(np.einsum("ij,ij->i", hidden, right) - log_noise[:len(true)]) - 1
    off_wrong = sigmoid(hidden @ wrong.T - log_noise[len(true):])
    to_hidden = off_right[:, None] * right + off_wrong @ wrong
    _descend(vectors, sums, np.concatenate([true, noise]), np.concatenate([off_right[:, None] * hidden, off_wrong.T @ hidden]))
    return to_hidden[:, :-1]


def _descend(part: np.ndarray, sums: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """A step against the gradient of the given rows, which may repeat; the more a row has moved, the shorter."""
    order, slot, width = np.arange(len(rows)), np.empty(len(part), np.int64), part.shape[1]
    slot[rows] = order  # one of a row's places wins, and stands for all of them
    winner = slot[rows]
    kept = winner == order
    found, at = rows[kept], (np.cumsum(kept) - 1)[winner]
    step = np.bincount((at[:, None] * width + np.arange(width)).ravel(), gradient.ravel(), len(found) * width).reshape(-1, width)
    total = sums[found] + step * step
    sums[found] = total
    part[found] -= (RATE * step / np.sqrt(total + START)).astype(np.float32)


def _texts_by_size(batches: Iterator[pa.RecordBatch], words: int = 20_000) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of the batches with their tokens, of about `words` tokens each."""
    for batch in batches:
        start, group, size = 0, [], 0
        for row, text in enumerate(batch.column("text").to_pylist()):
            group.append(tokens(text))
            size += len(group[-1])
            if size >= words or row == batch.num_rows - 1:
                yield batch.slice(start, len(group)), group
                start, group, size = row + 1, [], 0


def _places(texts: list[list[bytes]]) -> np.ndarray:
    lengths = np.array([len(t) for t in texts])
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token (word, n) occurs in the column `text`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for _, group in _texts_by_size(batches):
            for words in group:
                counts.update(words)
            if len(counts) > 500_000:
                yield counted()
        yield counted()

    return texts.mapInArrow(run, "word BINARY, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    frequent = F.col("n") >= np.sqrt(total) / RARITY
    own = counts.where(frequent).count()
    common = counts.orderBy(F.desc("n"), "word").limit(max(own, COMMON_WORDS)).toArrow()
    buckets = np.zeros((2, BUCKETS))
    for row in (counts.where(~frequent).groupBy((F.crc32(F.substring("word", 1, 2)) % BUCKETS).alias("bucket"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()):
        buckets[:, row.bucket] = row.n, row.words
    return Vocabulary([bytes(w) for w in common["word"].to_pylist()], common["n"].to_numpy(), own, *buckets)


def fit(texts: DataFrame, vocabulary: Broadcast[Vocabulary]) -> LogBilinear:
    """Trains on all of `texts`: each task on its own. A vector of the model is the mean of the tasks' vectors, weighted by how much each learned about it.

    A task returns only the vectors of words that it met, so what is shuffled grows with the texts, not with tasks times words.
    """
    context, model = texts.sparkSession.sparkContext, LogBilinear.start(vocabulary.value)
    names = [f"v{i}" for i in range(SIZE + 1)]
    for share in ROUNDS:
        start = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], start: Broadcast[LogBilinear] = start) -> Iterator[pa.RecordBatch]:
            own = LogBilinear(*(part.copy() for part in start.value.parts()))
            sums = [np.zeros(part.shape, np.float32) for part in own.parts()]
            rng = np.random.default_rng(TaskContext.get().partitionId())
            for _, group in _texts_by_size(batches):
                units, _ = vocabulary.value.read([word for words in group for word in words])
                own.train(units, _places(group), vocabulary.value, sums, rng)
            for number, (part, total) in enumerate(zip(own.parts(), sums)):
                learned = total.sum(axis=1)
                rows = np.flatnonzero(learned)
                values = np.zeros((SIZE + 1, len(rows)), np.float32)
                values[:part.shape[1]] = part[rows].T
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), number)), pa.array(rows), pa.array(learned[rows]), *map(pa.array, values)],
                                                 ["part", "at", "learned", *names])

        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(1000)) < int(1000 * share))
        means = (rows.mapInArrow(run, "part BIGINT, at BIGINT, learned FLOAT, " + ", ".join(f"{name} FLOAT" for name in names)).groupBy("part", "at")
                 .agg(*((F.sum(F.col(name) * F.col("learned")) / F.sum("learned")).cast("float").alias(name) for name in names)).toArrow())
        number, at, values = means["part"].to_numpy(), means["at"].to_numpy(), np.column_stack([means[name].to_numpy() for name in names])
        for i, part in enumerate(model.parts()):
            part[at[number == i]] = values[number == i, :part.shape[1]]
    return model


def score(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of every text after learning from the rows that meet the condition `training`.

    Columns: `id_column`, n_tokens, n_known (tokens that training texts have), train_tokens, base_score (log10
    probability by smoothed word counts) and score (by the neural model). The model has vectors for every word that is
    frequent enough (see RARITY), and for buckets of all others; within a bucket, words count by their
    frequency, with room for one unknown word. Null texts are empty and hold the end alone. Rows
    with repeated or null ids are scored one by one; null counts as not meeting the condition.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learn = rows.where("training").select("text")
    counts = stored(count_words(learn), "word-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    known = docs.sparkSession.sparkContext.broadcast(_vocabulary(counts, total))
    trained = docs.sparkSession.sparkContext.broadcast(fit(learn, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        log_count = np.log10(vocabulary.counts + 0.5)
        in_bucket = np.concatenate([np.zeros(vocabulary.own), np.log10(vocabulary.bucket_counts + 0.5 * (vocabulary.bucket_words + 1))])
        key = TaskContext.get().partitionId() << 33
        for batch, group in _texts_by_size(batches):
            words = [word for text in group for word in text]
            units, place = vocabulary.read(words)
            starts = np.cumsum([0, *(len(t) for t in group)])
            common = place >= 0
            logs = np.append(log_count, 0.0)[place]
            neural = trained.value.log_probabilities(units, _places(group), vocabulary) / np.log(10) - in_bucket[units] + np.where(units >= vocabulary.own, logs, 0)
            rare = [[words[i] for i in (np.flatnonzero(~common[a:b]) + a).tolist()] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            add = lambda values: pa.array(np.add.reduceat(values, starts[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(group)) + key), batch.column("id"), pa.array(np.diff(starts)), add(common.astype(np.int64)), add(logs),
                 add(neural), pa.array(rare, pa.list_(pa.binary()))], ["key", "id", "n_tokens", "n_common", "logs", "neural", "rare"])
            key += len(group)

    kind = rows.schema["id"].dataType.simpleString()
    scored = stored(rows.select("id", "text").mapInArrow(
        run, f"key BIGINT, id {kind}, n_tokens BIGINT, n_common BIGINT, logs DOUBLE, neural DOUBLE, rare ARRAY<BINARY>"), "text-scores")
    found = F.coalesce("n", F.lit(0))
    rest = (scored.select("key", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("key")
            .agg(F.sum(F.log10(found + 0.5)).alias("rare_logs"), F.count("n").alias("n_rare")))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rest, "key", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("neural") + rare_logs).alias("score"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely every document is to a model of four fifths of the corpus."""
    scored = score(read(spark, location, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
