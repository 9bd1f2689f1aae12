"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.components import components
from linenkit.llm.tables import read, small_batches, stored, text_of

SEED = 42
#: Length of the perfect code whose words serve as anchors; every 15-bit number is within one bit of one.
CODE_BITS = 15
#: Fingerprints at home in one anchor that one task compares; an anchor with more is split.
HOMES = 10_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the shingles of `words` words of a UTF-8 text, A-Z lower-cased; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.append(0, ends[:-1] + 1)[:max(1, len(tokens) - words + 1)]
    ends = ends[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """`id_column` and fingerprint (the 64 bits as a signed integer) of every row."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint BIGINT")


def _code() -> tuple[np.ndarray, np.ndarray]:
    """For every 15-bit number: its nearest code word, and all code words within two bits (repeated up to eight)."""
    numbers = np.arange(1 << CODE_BITS)
    places = np.arange(1, CODE_BITS + 1)
    syndrome = np.bitwise_xor.reduce(np.where((numbers[:, None] >> (places - 1)) & 1, places, 0), axis=1)
    flip = np.append(0, 1 << np.arange(CODE_BITS))  # by place; a code word has syndrome 0 and needs no change
    nearest = numbers ^ flip[syndrome]
    near = [np.where(syndrome == 0, nearest, numbers ^ flip[place] ^ flip[place ^ syndrome]) for place in range(CODE_BITS + 1)]
    return nearest, np.sort(np.stack(near, axis=1), axis=1)[:, ::2]


def anchors(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors at which fingerprints have to meet: index into `fingerprints`, anchor, and whether it is the home there.

    The 64 bits are cut into distance // 2 + 1 blocks, so two fingerprints within `distance` bits
    differ by at most one bit in some block. Anchors of a block are the words of a perfect code on
    15 of its bits with any values of the others. Each fingerprint is at home at the nearest
    anchor (within one bit) and visits every anchor within one bit more, so of two that differ by one bit,
    one meets the other at its home.
    """
    blocks = distance // 2 + 1
    nearest, near = _code()
    edges = np.linspace(0, 64, blocks + 1).round().astype(int)
    rows, keys, homes = [], [], []
    index = np.arange(len(fingerprints))
    for block, (low, high) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        part = (fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        code, free = (part & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64), part >> np.uint64(CODE_BITS)

        def add(which: np.ndarray, word: np.ndarray, rest: np.ndarray, home: np.ndarray) -> None:
            value = (rest << np.uint64(CODE_BITS)) | word.astype(np.uint64)
            rows.append(which)
            keys.append(value * np.uint64(blocks) + np.uint64(block))
            homes.append(home)

        for k in range(near.shape[1]):
            word = near[code, k]
            new = (near[code, k - 1] != word) if k else np.ones(len(word), bool)
            add(index[new], word[new], free[new], (word == nearest[code])[new])
        for bit in range(high - low - CODE_BITS):
            unset = (free >> np.uint64(bit)) & np.uint64(1) == 0
            add(index[unset], nearest[code][unset], free[unset] | np.uint64(1 << bit), np.zeros(unset.sum(), bool))
    return np.concatenate(rows), np.concatenate(keys).view(np.int64), np.concatenate(homes)


def _spanning(homes: np.ndarray, visits: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that is within `distance` at one anchor, at most one for each fingerprint."""
    nodes, place = np.unique(np.concatenate([homes, visits]), return_inverse=True)
    label = np.arange(len(nodes))
    out = []
    for i, home in zip(place[:len(homes)].tolist(), homes):
        near = np.flatnonzero(np.bitwise_count(nodes ^ home) <= distance)
        groups = np.unique(label[near])
        if len(groups) > 1:
            out.append((np.full(len(groups) - 1, nodes[groups[0]]), nodes[groups[1:]]))
            label[np.isin(label, groups)] = groups[0]
    return out


def _links(batches: Iterator[pa.RecordBatch], distance: int, small: int = 256) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one anchor and part; the rows come sorted by these."""
    held: list[pa.RecordBatch] = []

    def linked(table: pa.Table) -> pa.RecordBatch:
        key = np.stack([table[c].to_numpy() for c in ("anchor", "part")])
        home, prints = table["home"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))) if len(home) else np.empty(0, int)
        sizes = np.diff(np.append(starts, len(home)))
        n_homes = np.add.reduceat(home.astype(np.int64), starts) if len(home) else sizes
        large = n_homes * sizes > small * small
        out = []
        for start, size in zip(starts[large].tolist(), sizes[large].tolist()):
            own, at = prints[start:start + size], home[start:start + size]
            out += _spanning(own[at], own, distance)
        group = np.repeat(np.arange(len(starts)), sizes)
        hosts = np.flatnonzero(home & ~large[group]) if len(home) else np.empty(0, int)
        count = sizes[group[hosts]]
        guests = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[group[hosts]], count)
        a, b = prints[np.repeat(hosts, count)], prints[guests]
        near = (a != b) & (np.bitwise_count(a ^ b) <= distance)
        out.append((a[near], b[near]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        last = [batch.column(c)[batch.num_rows - 1] for c in ("anchor", "part")]
        same = np.logical_and(*(batch.column(c).to_numpy() == x.as_py() for c, x in zip(("anchor", "part"), last)))
        start = batch.num_rows - int(same.sum())  # of the run that may go on in the next batch
        if start or held and [held[-1].column(c)[0] for c in ("anchor", "part")] != last:
            yield linked(pa.Table.from_batches([*held, batch.slice(0, start)]))
            held = []
        held.append(batch.slice(start))
    if held:
        yield linked(pa.Table.from_batches(held))


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of the column `fingerprint` within `distance` bits of each other."""
    if not 0 <= distance <= 7:
        raise ValueError("distance must be from 0 to 7 bits")

    def visits(only_homes: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 10_000):
                    prints = batch.column("fingerprint").to_numpy()[start:start + 10_000]
                    row, anchor, home = anchors(prints.view(np.uint64), distance)
                    if only_homes:
                        row, anchor, home = row[home], anchor[home], home[home]
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[row]), pa.array(home)],
                                                     ["anchor", "fingerprint", "home"])
        return run

    schema = "anchor BIGINT, fingerprint BIGINT, home BOOLEAN"
    homes = fingerprints.mapInArrow(visits(True), schema).groupBy("anchor").count()
    crowded = homes.where(F.col("count") > HOMES).select("anchor", F.ceil(F.col("count") / HOMES).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("fingerprint"), parts))
    # Homes are dealt out over the parts of a crowded anchor; visitors go to each part.
    dealt = (fingerprints.mapInArrow(visits(False), schema).join(crowded, "anchor", "left")
             .select("anchor", "fingerprint", "home", own[0].alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("anchor", "part", "fingerprint", (F.col("home") & (F.col("own") == F.col("part"))).alias("home")))
    return (dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(lambda batches: _links(batches, distance), "a BIGINT, b BIGINT"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """`id_column`, fingerprint (16 hex digits) and component_id of every row of `docs`.

    Fingerprints of shingles of `words` words link at `distance` or fewer differing bits, and
    component_id is the smallest id reachable over links. Texts that are null or hold no words have
    fingerprint zero and link like any other. Copies meet as one fingerprint, however many there are. Rows with
    null ids get the smallest id of their component, or null if it has none.
    """
    rows = stored(with_fingerprint(docs, words, id_column, text_column), "fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    found = components(near_links(firsts.select("fingerprint"), distance))
    joined = firsts.join(found, firsts["fingerprint"] == found["node"]).select("fingerprint", "root", "first")
    lowest = joined.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = joined.join(lowest, "root").select("fingerprint", "lowest")
    of = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component_id"))
    return rows.join(of, "fingerprint").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose id is the smallest in its group of near-copies. Rows that share an id, null included, stay or go together."""
    groups = near_duplicates(docs, words, distance, id_column, text_column)
    first = groups.where(F.col("component_id").eqNullSafe(F.col(id_column))).select(F.col(id_column).alias("first_id")).distinct()
    return docs.join(first, docs[id_column].eqNullSafe(first["first_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates(read(spark, location, "documents"))
