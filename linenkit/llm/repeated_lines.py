"""Removal of sentences and lines that repeat across a corpus."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored, text_of

#: Where a unit ends: the end of a line, or white space after a sentence.
BREAK = re.compile(r"\s*\n\s*|(?<=[.!?])\s+")
WORD = re.compile(r"\S+")
#: Sentences with so many spaces or more are cut, in pieces of about PIECE words.
LONG, PIECE = 20, 12
HALVES = struct.Struct("<qq")


def _ends(text: str) -> Iterator[int]:
    """Where units end. Long sentences are cut after words chosen by their hash, so copies are cut alike wherever they begin."""
    start = 0
    for end in [*(found.end() for found in BREAK.finditer(text)), len(text)]:
        if text.count(" ", start, end) >= LONG:
            yield from (word.end() for word in WORD.finditer(text, start, end)
                        if zlib.crc32(word[0].lower().encode()) % PIECE == 0 and word.end() < end)
        yield end
        start = end


def units(text: str) -> list[tuple[int, int, int, int, int]]:
    """The lines and sentences of a text: start, end, words and a 128-bit digest in two halves.

    A unit reaches to the start of the next one, so units cover the text without gaps. The
    digest ignores case and differences in white space; units without words are left out.
    """
    out, start = [], 0
    for end in _ends(text):
        words = text[start:end].lower().split()
        if words:
            high, low = HALVES.unpack(xxhash.xxh3_128_digest(" ".join(words).encode()))
            out.append((start, end, len(words), high, low))
        start = end
    return out


def joined_units(found: list[tuple[int, int, int, int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """Neighbouring units under `min_words` words, joined from each one on until they have so many: first unit and digest."""
    out, first, count = [], 0, 0
    for place, unit in enumerate(found):
        if unit[2] >= min_words:
            first, count = place + 1, 0
            continue
        count += unit[2]
        while count >= min_words:
            out.append((first, *HALVES.unpack(xxhash.xxh3_128_digest(b"".join(HALVES.pack(*x[3:]) for x in found[first:place + 1])))))
            count -= found[first][2]
            first += 1
    return out


def repeated_spans(text: str, later: set[int], min_words: int) -> list[tuple[int, int]]:
    """Joins neighbouring repeated units of a text to spans (start, end), and leaves out those without `min_words` words that repeat together.

    `later` holds the places of units, and after them of joined units, that an earlier document has; what this text has twice is a repeat too.
    """
    found = units(text)
    short = joined_units(found, min_words)
    seen, repeated = set(), []
    for place, digest in enumerate([*(unit[3:] for unit in found), *(unit[1:] for unit in short)]):
        repeated.append(place in later or digest in seen)
        seen.add(digest)
    enough = {first for (first, *_), again in zip(short, repeated[len(found):]) if again}
    spans, run, long = [], None, False
    for place, (start, end, words, *_) in enumerate(found):
        if repeated[place]:
            run, long = (run[0] if run else start, end), long or words >= min_words or place in enough
        else:
            if long:
                spans.append(run)
            run, long = None, False
    return [*spans, run] if long else spans


def remove_repeats(docs: DataFrame, min_words: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with repeated text removed, and `removed`: the spans taken out.

    Units are lines, sentences and pieces of long sentences. The copy of a unit in the row with the smallest id stays, at its
    first place there; all others are repeats. A run of repeats is removed if one of them has at
    least `min_words` words, or if neighbours that have so many together are repeated in the same order. Short phrases that
    texts share by chance stay. Spans count characters of the
    original text from 0, end excluded. Null texts stay null; a text that is a copy throughout
    becomes empty. Rows with the same id rank alike and keep what they share; null ids rank last.
    """
    small_batches(docs.sparkSession)
    key = [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")]
    texts = docs.select(*key, text_of(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                seen = set()
                found = units(text)
                for place, (high, low) in enumerate([*(unit[3:] for unit in found), *(unit[1:] for unit in joined_units(found, min_words))]):
                    if (high, low) not in seen:
                        seen.add((high, low))
                        rows.append(row)
                        first.append((place, high, low))
            places, highs, lows = zip(*first) if first else ((), (), ())
            rows = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("version").take(rows), pa.array(places, pa.int32()),
                 pa.array(highs, pa.int64()), pa.array(lows, pa.int64())], ["id", "version", "place", "high", "low"])

    # Written once, since both the search for shared units and the join with them read it.
    found = stored(texts.mapInArrow(split, f"id {kind}, version BIGINT, place INT, high BIGINT, low BIGINT"), "text-units")
    shared = found.groupBy("high", "low").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = (found.join(shared, ["high", "low"]).where("first IS NOT NULL AND (id IS NULL OR id > first)")
             .groupBy("id", "version").agg(F.collect_set("place").alias("later")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, later in zip(batch.column("text").to_pylist(), batch.column("later").to_pylist()):
                spans = repeated_spans(text or "", set(later or ()), min_words)
                starts = [0, *(end for _, end in spans)]
                ends = [*(start for start, _ in spans), len(text or "")]
                texts.append(None if text is None else "".join(text[a:b] for a, b in zip(starts, ends)) if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("whole"), pa.array(texts, pa.string()), pa.array(removed, spans_type)],
                                             ["whole", "text", "removed"])

    others = [c for c in docs.columns if c not in (text_column, "removed")]
    whole = F.struct(*[F.col(f"`{c}`") for c in others])
    rows = docs.select(*key, whole.alias("whole"), F.col(text_column).cast("string").alias("text"))
    joined = rows.join(later.withColumnsRenamed({"id": "later_id", "version": "later_version"}),
                       F.col("id").eqNullSafe(F.col("later_id")) & (F.col("version") == F.col("later_version")), "left")
    cleaned = joined.select("whole", "text", "later").mapInArrow(
        clean, f"whole {joined.schema['whole'].dataType.simpleString()}, text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
    columns = [F.col("text").alias(c) if c == text_column else F.col("whole")[c].alias(c) for c in docs.columns if c != "removed"]
    return cleaned.select(*columns, "removed")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return remove_repeats(read(spark, location, "documents")).select("doc_id", "text", "removed")
