"""Token ids of a corpus in one long run, with document boundaries in Elias-Fano code.

The format is a Parquet table whose rows are blocks of consecutive documents: their ids as one run
of little-endian integers of the narrowest width that holds the vocabulary, and the boundaries
between them. Blocks are ordered by (part, block).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linenkit.llm.encoding import encoder
from linenkit.llm.tables import fresh_folder, read, small_batches, text_of

#: Tokens after which a block ends; a longer document has a block of its own.
BLOCK_TOKENS = 2_000_000
#: One in so many boundaries has its place in the high bits stored, from where select scans on.
SAMPLE = 256


@dataclass
class Boundaries:
    """A rising sequence of integers from 0: low bits side by side, high bits in unary."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, np.int64)
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(len(values), low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, count: int) -> np.ndarray:
        start, end = first * self.low_bits, (first + count) * self.low_bits
        data = np.frombuffer(self.low, np.uint8)[start // 8:-(-end // 8)]
        bits = np.unpackbits(data, bitorder="little")[start % 8:start % 8 + end - start]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, without decoding those far from it."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        data, left = np.frombuffer(self.high, np.uint8), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(data[byte:byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                return ((byte * 8 + skip + int(ones[left]) - i) << self.low_bits) + int(self._low(i, 1)[0])
            left, byte, skip = left - len(ones), byte + 64, 0

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._low(0, self.count)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, end it with `end_id` and write all ids to the new folder `path` in order of the id column.

    Null ids come first; rows with the same id follow in an order fixed by their texts. Null texts
    are empty and hold the end id alone. An empty table gives an empty file set.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["part", "block", "before", "n_tokens", "width", "doc_ids", "ids", "count", "low_bits", "low", "high", "samples"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        width = encode.dtype.itemsize
        end = np.array(end_id, encode.dtype).tobytes()
        block = before = size = 0
        keys, data = [], []

        def finished(id_type: pa.DataType) -> pa.RecordBatch:
            bounds = Boundaries.of(np.cumsum([0, *(len(x) // width for x in data)]))
            row = [part, block, before, size, width, keys, b"".join(data), bounds.count, bounds.low_bits, bounds.low,
                   bounds.high, bounds.samples]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(id_type), pa.binary(),
                     pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in batches:
            ids = batch.column("doc_id")
            for key, tokens in zip(ids.to_pylist(), encode.encode(batch.column("text").to_pylist())):
                keys.append(key)
                data.append(tokens + end)
                size += len(data[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield finished(ids.type)
                    block, before, size, keys, data = block + 1, before + size, 0, [], []
        if keys:
            yield finished(ids.type)

    schema = (f"part INT, block INT, before BIGINT, n_tokens BIGINT, width INT, doc_ids ARRAY<{kind}>, ids BINARY, "
              "count INT, low_bits INT, low BINARY, high BINARY, samples BINARY")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(run, schema)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document: `id_column`, start (ids of all documents before it), n_tokens, ids (little-endian 32-bit)."""
    small_batches(spark)
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sums = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per written part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                value = {name: row.column(name)[0] for name in row.schema.names}
                one = {name: x.as_py() for name, x in value.items() if name != "doc_ids"}
                bounds = Boundaries(*(one[k] for k in ("count", "low_bits", "low", "high", "samples"))).all()
                ids = np.frombuffer(one["ids"], f"<u{one['width']}").astype("<u4").tobytes()
                spans = [ids[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [value["doc_ids"].values, pa.array(bounds[:-1] + one["before"] + one["part_start"]),
                     pa.array(np.diff(bounds)), pa.array(spans, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, "part").mapInArrow(run, f"doc_id {kind}, start BIGINT, n_tokens BIGINT, ids BINARY")
            .withColumnRenamed("doc_id", id_column))


def token_file_index(spark: SparkSession, location: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies; a checksum stands for its ids."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read(spark, location, "documents"), path, "byte_bpe_50k.json", end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
