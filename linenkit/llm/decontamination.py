"""Finds benchmark passages in training documents, also where a few words were changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, text_of

#: Which neighbouring words a seed compares. A changed word spoils a window only for seeds that compare it. Wherever the changes
#: lie, at least one seed meets in any 13 words or more of which 80 % are equal.
SEEDS = ("1101111", "111010011", "1110010000101")
#: Benchmark text, in bytes, that a task holds at a time.
BLOCK_BYTES = 16 << 20


class Passages:
    """An index of benchmark passages by the hashes of their seeded windows."""

    def __init__(self, items: list[tuple[object, str]], share: float, least: int):
        self.items = [(key, words) for key, text in items if len(words := text.lower().split()) >= least]
        self.share, self.least = share, least
        self.numbers: dict[str, int] = {}
        for _, words in self.items:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.words = [np.array([self.numbers[w] for w in words]) for _, words in self.items]
        rng = np.random.default_rng(0)
        self.codes = rng.integers(1 << 63, size=len(self.numbers) + 1, dtype=np.uint64)
        self.codes[0] = 0
        self.factors = rng.integers(1 << 62, size=max(map(len, SEEDS)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.seeds = []
        windows = [self._windows(words) for words in self.words]
        for seed in range(len(SEEDS)):
            hashes = [of_seed[seed] for of_seed in windows]
            places = [np.stack([np.full(len(h), item), np.arange(len(h))]) for item, h in enumerate(hashes)]
            hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
            order = np.argsort(hashes, kind="stable")
            # Most windows of a text are in no passage; their hashes' first bits tell so without a search.
            bits = min(24, max(10, len(hashes).bit_length() + 6))
            shift, begun = np.uint64(64 - bits), np.zeros(1 << bits, bool)
            begun[hashes >> shift] = True
            self.seeds.append((shift, begun, hashes[order], np.concatenate([*places, np.empty((2, 0), int)], axis=1)[:, order]))

    def _windows(self, words: np.ndarray) -> list[np.ndarray]:
        """For each seed one hash per window of its length; short texts are as if followed by unknown words."""
        out = []
        for seed in SEEDS:
            codes = self.codes[np.append(words, np.zeros(max(0, len(seed) - len(words)), words.dtype))]
            count = len(codes) - len(seed) + 1
            out.append(reduce(np.add, (codes[place:place + count] * self.factors[place] for place, used in enumerate(seed) if used == "1")))
        return out

    def find(self, text: str) -> list[tuple[object, int, int, int]]:
        """Passages in a text: item, first word, words, and how many of them are equal."""
        words = np.fromiter(map(self.numbers.get, text.lower().split(), repeat(0)), np.int64)
        # Fewer known words in a row than a seed compares can't make a hit.
        if np.count_nonzero(words) < min(self.least, 6):
            return []
        aligned = set()
        for own, (shift, begun, hashes, places) in zip(self._windows(words), self.seeds):
            near = np.flatnonzero(begun[own >> shift] & (own != 0))
            first, last = np.searchsorted(hashes, own[near]), np.searchsorted(hashes, own[near], side="right")
            hit = last > first
            for at, low, high in zip(near[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                for item, place in places[:, low:high].T.tolist():
                    aligned.add((item, at - place))
        out = []
        for item, start in aligned:
            own = self.words[item]
            low, high = max(0, start), min(len(words), start + len(own))
            equal = np.flatnonzero(words[low:high] == own[low - start:high - start])
            span = self._overlap(equal, min(len(own), self.least))
            if span:
                out.append((self.items[item][0], low + span[0], span[1] - span[0], span[2]))
        return sorted(out, key=lambda x: x[1:])

    def _overlap(self, equal: np.ndarray, least: int) -> tuple[int, int, int] | None:
        """The longest stretch of `least` words or more from one equal word to another with `share` of its words equal."""
        best = None
        for i in range(len(equal)):
            count = np.arange(1, len(equal) - i + 1)
            length = equal[i:] - equal[i] + 1
            good = np.flatnonzero((length >= least) & (count >= self.share * length))
            if len(good) and (best is None or length[good[-1]] > best[1] - best[0]):
                best = int(equal[i]), int(equal[i] + length[good[-1]]), int(count[good[-1]])
        return best


def _blocks(benchmark: DataFrame, item_column: str, passage_column: str) -> Iterator[tuple[list[tuple[object, str]], pa.DataType]]:
    """The distinct passages in blocks of about BLOCK_BYTES, and the type of their ids."""
    items = benchmark.select(F.col(item_column).alias("item"), text_of(passage_column).alias("text")).distinct()
    count = -(-(items.agg(F.sum(F.octet_length("text")).alias("size")).first().size or 0) // BLOCK_BYTES)
    for i in range(count):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == i).toArrow()
        yield list(zip(block["item"].to_pylist(), block["text"].to_pylist())), block.schema.field("item").type


def find_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 13, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", passage_column: str = "text") -> DataFrame:
    """One row per benchmark passage found in a document: `id_column`, `item_column`, first_word, n_words, n_equal.

    Words are compared without case. Windows meet where all words are equal that one of
    a few fixed masks looks at; around each meeting, a stretch of `least` words or more of which a
    `share` is equal makes a find. No such stretch is missed at the default limits or stricter ones; lower limits can miss some. Shorter passages and null texts are never found; rows with equal or null
    ids are searched one by one. Tasks hold BLOCK_BYTES of benchmark at a time; a larger benchmark is searched block by
    block, each in a pass of its own over the documents.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    names = ["id", "item", "first_word", "n_words", "n_equal"]
    schema = f"id {kinds[0]}, item {kinds[1]}, first_word BIGINT, n_words BIGINT, n_equal BIGINT"

    def search(passages: list[tuple[object, str]], item_type: pa.DataType) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Passages(passages, share, least)
            for batch in batches:
                found = [(row, *hit) for row, text in enumerate(batch.column("text").to_pylist()) for hit in index.find(text)]
                rows, keys, *numbers = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int32())), pa.array(keys, item_type),
                                                  *(pa.array(x, pa.int64()) for x in numbers)], names)

        return texts.mapInArrow(run, schema)

    found = [search(*block) for block in _blocks(benchmark, item_column, passage_column)]
    result = reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
    return result.withColumnsRenamed({"id": id_column, "item": item_column})


def without_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least: int = 13, text_column: str = "text",
                     item_column: str = "item_id", passage_column: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_passages` finds nothing."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), text_of(text_column).alias("text"))
    for passages, _ in _blocks(benchmark, item_column, passage_column):
        def run(batches: Iterator[pa.RecordBatch], passages: list[tuple[object, str]] = passages) -> Iterator[pa.RecordBatch]:
            index = Passages(passages, share, least)
            for batch in batches:
                yield batch.filter(pa.array([not index.find(text) for text in batch.column("text").to_pylist()], pa.bool_()))

        rows = rows.mapInArrow(run, rows.schema)
    return rows.select(*[F.col("whole")[c].alias(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(read(spark, location, "documents"), read(spark, location, "benchmark"))
