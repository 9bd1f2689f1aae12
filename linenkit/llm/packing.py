"""Packing of tokenized documents into training sequences of equal length and similar cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.encoding import encoder
from linenkit.llm.tables import read, small_batches, text_of

#: Tokens that are packed together; bounds a task's memory and leaves one sequence in about a thousand part-filled.
GROUP_TOKENS = 2_000_000


def assign(lengths: list[int], capacity: int, quadratic: float) -> list[tuple[int, int, int, int]]:
    """Places documents of `lengths` tokens into as few sequences as can hold them.

    Returns pieces (document, start in the document, length, sequence) in the order in which they
    enter their sequences. A document's cost is its length plus `quadratic` times its square, as
    attention grows with the square. Stretches of `capacity` tokens fill sequences of their own;
    what remains goes, longest first, to the cheapest sequence with room for it. If none has
    room, the document is cut to fill the emptiest one. Ties go to the earlier document and sequence.
    """
    pieces, rest, used = [], [], 0
    for doc, length in enumerate(lengths):
        full = length - length % capacity
        for start in range(0, full, capacity):
            pieces.append((doc, start, capacity, used))
            used += 1
        if length > full:
            rest.append((length - full, doc, full))
    total = sum(length for length, _, _ in rest)
    room = np.full(-(-total // capacity), capacity)
    cost = np.zeros(len(room))
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            open_cost = np.where(room >= length, cost, np.inf)
            to = int(open_cost.argmin())
            if open_cost[to] == np.inf:
                to = int(room.argmax())
            size = min(length, int(room[to]))
            pieces.append((doc, start, size, used + to))
            room[to] -= size
            cost[to] += size + quadratic * size * size
            start, length = start + size, length - size
    return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, quadratic: float = 1 / 6144,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, end it with `end_id` and pack all ids into sequences of at most `capacity` ids.

    One row per piece: `id_column`, start (ids of the document before it), length, ids (little-endian
    32-bit integers), doc_tokens, sequence_id and offset in that sequence. Each task packs its own
    documents in groups of about GROUP_TOKENS, so nothing is shuffled; `quadratic` defaults to the
    attention share of a model 1,024 wide. Null texts are empty and hold the end id alone; rows with
    repeated or null ids are packed as documents of their own; no rows give no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        group: list[tuple[object, np.ndarray]] = []
        size = 0

        def packed(id_type: pa.DataType) -> pa.RecordBatch:
            nonlocal next_id
            pieces = assign([len(ids) for _, ids in group], capacity, quadratic)
            filled: dict[int, int] = {}
            rows = []
            for doc, start, length, sequence in pieces:
                key, ids = group[doc]
                offset = filled.get(sequence, 0)
                filled[sequence] = offset + length
                data = ids[start:start + length].astype("<u4").tobytes()
                rows.append((key, start, length, data, len(ids), next_id + sequence, offset))
            next_id += len(filled)
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

        for batch in batches:
            keys = batch.column("doc_id")
            for key, ids in zip(keys.to_pylist(), encode.encode(batch.column("text").to_pylist())):
                group.append((key, np.append(np.frombuffer(ids, encode.dtype), np.array(end_id, encode.dtype))))
                size += len(group[-1][1])
                if size >= GROUP_TOKENS:
                    yield packed(keys.type)
                    group, size = [], 0
        if group:
            yield packed(keys.type)

    schema = (f"doc_id {kind}, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
              "sequence_id BIGINT, offset BIGINT")
    return texts.mapInArrow(run, schema).withColumnRenamed("doc_id", id_column)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens; a checksum stands for each piece's ids."""
    pieces = pack(read(spark, location, "documents"), "byte_bpe_50k.json", end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
