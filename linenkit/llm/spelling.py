"""Spelling variants: words one edit apart, each tied to the far more frequent word that it is most likely meant to be."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linenkit.llm.tables import small_batches, stored, text_of

MIN_LETTERS, MIN_COUNT, TIMES = 7, 2, 10
#: Letters are counted in so many slots, by code point. The letters a to z have one each.
SLOTS = 64
#: Words in one matrix.
BLOCK = 2048
#: Words that a task counts before it hands them on.
HELD = 500_000


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, text_column: str = "text") -> DataFrame:
    """The words of all texts with their number of occurrences, `word` and `n`.

    Words are runs of Latin letters (A to Z, and U+00C0 to U+00FF) with `min_letters` or more, A to Z
    lower-cased. Those with fewer than `min_count` occurrences are left out. Null and empty texts have none.
    """
    small_batches(docs.sparkSession)
    letters = re.compile(rf"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(letters.findall(text.lower().decode()))
                if len(counts) > HELD:
                    yield counted()
        yield counted()

    texts = docs.select(text_of(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(run, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_groups(words: DataFrame) -> np.ndarray:
    """Deals the slots out to groups of about equal use, more groups for more words; gives each slot's group."""
    use = np.zeros(SLOTS, np.int64)
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy((F.ascii("letter") % SLOTS).alias("slot")).count()
    for row in letters.collect():
        use[row["slot"]] = row["count"]
    load = np.zeros(max(1, round(math.log10(words.count() + 1))))
    groups = np.zeros(SLOTS, np.int64)
    for slot in np.argsort(-use, kind="stable"):
        groups[slot] = load.argmin()
        load[groups[slot]] += use[slot]
    return groups


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each slot's letters occur in each word. Words are in Latin-1, a byte for each letter."""
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    slot = np.frombuffer(b"".join(words), np.uint8) % SLOTS
    return np.bincount(row * SLOTS + slot, minlength=len(words) * SLOTS).reshape(-1, SLOTS)


def letters_of(words: list[bytes]) -> np.ndarray:
    """Words as a matrix of letters, filled up with zeros."""
    return np.array(words, np.bytes_).view(np.uint8).reshape(len(words), -1)


class Block:
    """Words with what comparing them takes."""

    def __init__(self, joined: str):
        text = joined.encode("latin-1")
        words, self.words = text.split(b"\n"), joined.split("\n")
        self.letters, self.reversed = letters_of(words), letters_of(text[::-1].split(b"\n")[::-1])
        self.lengths = np.array([len(word) for word in words])
        self.counts = letter_counts(words).astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.counts, self.counts)[:, None]

    def one_edit(self, i: np.ndarray, other: Block, j: np.ndarray) -> np.ndarray:
        """Whether words i of this block and j of the other differ by one inserted, deleted or replaced letter."""
        longest = np.maximum(self.lengths[i], other.lengths[j])
        width = min(self.letters.shape[1], other.letters.shape[1])
        shared = np.zeros(len(i), np.int64)
        for a, b in ((self.letters, other.letters), (self.reversed, other.reversed)):
            differs = np.ones((len(i), width + 1), bool)
            np.not_equal(a[i, :width], b[j, :width], out=differs[:, :width])
            shared += differs.argmax(axis=1)
        return (shared >= longest - 1) & (np.abs(self.lengths[i] - other.lengths[j]) <= 1)

    def near(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of words one edit apart; within one block, each pair once.

        One edit moves the letter counts by a squared distance of at most two. One matrix product gives these distances.
        """
        ones = np.ones_like
        own = np.hstack([self.counts, self.norms, ones(self.norms)])
        theirs = np.hstack([-2 * other.counts, ones(other.norms), other.norms])
        i, j = np.divmod(np.flatnonzero(own @ theirs.T <= 2), len(other.words))
        if other is self:
            i, j = i[i < j], j[i < j]
        found = [self.one_edit(i[at:at + 100_000], other, j[at:at + 100_000]) for at in range(0, len(i), 100_000)]
        edited = np.concatenate([np.empty(0, bool), *found])
        return i[edited], j[edited]


def near_words(words: DataFrame) -> DataFrame:
    """Every `word` with each word `near` it, one edit apart, and that word's `n`. `words`: distinct words of Latin letters, and n.

    Words stand in blocks by how many letters of each group they have, which also fixes their length. An edit
    changes one group's number by one, or two in opposite ways, so a block is compared with few others, and no pair is lost.
    """
    small_batches(words.sparkSession)
    groups = letter_groups(words)
    n_groups = int(groups.max()) + 1
    weights = [1 << (48 // n_groups * k) for k in range(n_groups)]
    by_slot = np.array(weights)[groups]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            keys = letter_counts([word.encode("latin-1") for word in found]) @ by_slot
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *batch.columns], ["key", "word", "n"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for up to BLOCK words with one key; the rows come sorted by it."""
        key, part, held = None, 0, []

        def block() -> pa.RecordBatch:
            joined = "\n".join(word for word, _ in held)
            return pa.RecordBatch.from_pylist([{"key": key, "part": part, "words": joined, "counts": [n for _, n in held]}], schema)

        for batch in batches:
            for now, *word in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (now != key or len(held) == BLOCK):
                    yield block()
                    part, held = (part + 1 if now == key else 0), []
                key = now
                held.append(word)
        if held:
            yield block()

    schema = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("words", pa.string()), ("counts", pa.list_(pa.int64()))])
    blocks = stored(words.select("word", "n").mapInArrow(keyed, "key BIGINT, word STRING, n BIGINT").repartition("key").sortWithinPartitions("key")
                    .mapInArrow(packed, "key BIGINT, part INT, words STRING, counts ARRAY<BIGINT>"), "word-blocks")
    steps = [0, *weights, *(a - b for a in weights for b in weights if a > b)]
    visits = blocks.select(F.explode(F.array([F.col("key") - s for s in steps])).alias("at"),
                           F.struct("key", "part", "words", "counts").alias("visit"))
    # Comparing takes far longer than its bytes suggest, so the number of partitions is fixed.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = blocks.repartition(tasks, "key").join(visits.repartition(tasks, "at"), F.col("key") == F.col("at")).where("visit.key <> key OR visit.part >= part")

    def pairs(home: Block, home_n: list[int], visit: Block, visit_n: list[int]) -> pa.RecordBatch:
        i, j = home.near(visit)
        a, b = pa.array(home.words).take(pa.array(i)), pa.array(visit.words).take(pa.array(j))
        n = np.concatenate([np.array(visit_n)[j], np.array(home_n)[i]])
        return pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]), pa.concat_arrays([b, a]), pa.array(n, pa.int64())], ["word", "near", "n"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by home, whose visitors are compared with it together."""
        text, home, home_n, held, held_n = None, None, [], [], []
        for batch in batches:
            for own, own_n, their, their_n in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (own != text or len(held_n) > BLOCK):
                    yield pairs(home, home_n, Block("\n".join(held)), held_n)
                    held, held_n = [], []
                if own != text:
                    text, home, home_n = own, Block(own), own_n
                if their == own:
                    yield pairs(home, home_n, home, home_n)
                else:
                    held.append(their)
                    held_n += their_n
        if held:
            yield pairs(home, home_n, Block("\n".join(held)), held_n)

    both = met.sortWithinPartitions("key", "part").select(
        "words", "counts", F.col("visit.words").alias("their_words"), F.col("visit.counts").alias("their_counts"))
    return both.mapInArrow(compared, "word STRING, near STRING, n BIGINT")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Every row of `words` (distinct `word`, `n`) with its form and root: word, form, root, n, n_near, form_n.

    n_near counts the words one edit away. The form is the most frequent of them (the first in code-point
    order among equals) if it occurs at least `times` as often as the word, else null. The root is
    where following forms ends, the word itself without one.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    kept = form_n >= times * F.col("n")
    tied = stored(words.join(best, "word", "left").select(
        "word", F.when(kept, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(kept, form_n).alias("form_n")), "word-forms")
    # Each form is `times` as frequent, so chains are short; each round doubles the way that is known.
    roots = tied.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = tied.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(times, 2))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return tied.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The words of all texts of `docs` with the words that they are variants of; see `count_words` and `group_variants`."""
    return group_variants(count_words(docs, text_column=text_column))
