"""Near-duplicate documents by SimHash and anchor points.

A fingerprint has one bit per majority of its shingles' hashes.  Two documents are
linked when their fingerprints differ in at most ``MAX_BITS`` bits.

Finding these pairs without comparing all: the anchors are the codewords of a covering
code, three Golay codes side by side, and every value of 23 bits lies within
``RADIUS`` bits of a Golay codeword.  A fingerprint is copied to all anchors within
that radius plus ``max_bits / 2``, about 120 of 2^36.  No pair is missed: half way
between two fingerprints lies a value within ``max_bits / 2`` of both, and the anchor
nearest to it has copies of both.  Only fingerprints at the same anchor are compared,
and each anchor passes on a spanning forest instead of all pairs, so large groups of
near copies stay small.

Odd rows: null and wordless texts have fingerprint zero and are linked like any
other; a null id never names a component while another id is there; repeated rows
share a component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.components import connected_components
from linkwright.llm.textops import (map_arrow, materialize, row_keys, shielded, slices,
                                    text_bytes)

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one anchor that a task compares at a time.
BLOCK = 4096
#: Fingerprints that a task copies to their anchors.
COPIED = 1 << 16
PIECE = 1 << 20
#: The binary Golay code: bits of a codeword, check bits among them, generator polynomial
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and covering radius.
LENGTH, CHECKS, GENERATOR, RADIUS = 23, 11, 0b110001110101, 3
#: First bit and number of bits of each block of a fingerprint.
BLOCKS = ((0, 22), (22, 21), (43, 21))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        part = hashes[at:at + 255].astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        total += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0,
                               dtype=np.uint8)
    return total


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = text_bytes(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    ends, digest = ends[width - 1:].tolist(), xxhash.xxh64_intdigest
    total = np.zeros(64, np.int64)
    for at in range(0, len(ends), PIECE):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])]
        total += _bit_counts(np.array(part, np.uint64))
    return int(((2 * total > len(ends)).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum())


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE,
                    name: str = "fingerprint") -> DataFrame:
    """Replace the text of every row by its fingerprint, a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            marks = np.array([fingerprint(t, shingle) for t in part.column(text).to_pylist()],
                             np.uint64).view(np.int64)
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + [pa.array(marks)],
                                             [part.schema.names[i] for i in keep] + [name])

    fields = [f for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                                          + [f"`{name}` long"]))


class Anchors:
    """The codewords near a fingerprint.

    Each of the three ``BLOCKS`` of a fingerprint, filled up with zeros to 23 bits, differs
    from a codeword by an error with the same remainder by the code's generator, so errors
    are kept by remainder, the lightest first.  What an error weighs beyond ``RADIUS`` is
    taken from a reach that the three blocks share.
    """

    def __init__(self, max_bits: int):
        self.reach = (max_bits + 1) // 2
        errors = np.array([sum(1 << i for i in bits) for weight in range(RADIUS + self.reach + 1)
                           for bits in combinations(range(LENGTH), weight)], np.int64)
        beyond = np.maximum(np.bitwise_count(errors).astype(np.int64) - RADIUS, 0)
        rest = self.remainder(errors)
        order = np.lexsort((beyond, rest))
        self.errors, self.beyond = errors[order], beyond[order]
        steps = self.reach + 1
        counts = np.bincount(rest * steps + beyond, minlength=(1 << CHECKS) * steps).reshape(-1, steps)
        self.within = np.cumsum(counts, axis=1)
        self.first = np.cumsum(self.within[:, -1]) - self.within[:, -1]

    @staticmethod
    def remainder(values: np.ndarray) -> np.ndarray:
        rest = values.copy()
        for i in range(LENGTH - 1, CHECKS - 1, -1):
            rest ^= (rest >> i & 1) * (GENERATOR << i - CHECKS)
        return rest

    def near(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``marks``, anchor) of every copy."""
        at, anchor = np.arange(len(marks)), np.zeros(len(marks), np.int64)
        left = np.full(len(marks), self.reach)
        for low, width in BLOCKS:
            value = (marks >> np.uint64(low)).astype(np.int64) & (1 << width) - 1
            rest = self.remainder(value)[at]
            copies = self.within[rest, left]
            source = np.repeat(np.arange(len(at)), copies)
            error = np.arange(len(source)) + (self.first[rest] - np.cumsum(copies) + copies)[source]
            at = at[source]
            # The first bits of a codeword determine the others.
            anchor = anchor[source] << LENGTH - CHECKS | (value[at] ^ self.errors[error]) >> CHECKS
            left = left[source] - self.beyond[error]
        return at, anchor


def _copy_to_anchors(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(max_bits)
        for batch in batches:
            marks = batch.column(0).to_numpy()
            for start in range(0, len(marks), BLOCK):
                part = marks[start:start + BLOCK]
                at, anchor = anchors.near(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[at])], ["anchor", "mark"])

    return run


def spanning_forest(marks: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Link every fingerprint to the first of its component: (root, members)."""
    out, rest = [], np.unique(marks)
    while len(rest) > 1:
        root, frontier, rest, found = rest[0], rest[:1], rest[1:], []
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            step = max(1, PIECE // len(rest))
            for at in range(0, len(frontier), step):
                apart = np.bitwise_count(frontier[at:at + step, None] ^ rest[None, :])
                near |= (apart <= max_bits).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            found.append(frontier)
        if found and sum(map(len, found)):
            out.append((root, np.concatenate(found)))
    return out


class _Links:
    """Rows (u, v) of links, or (run, block, v) of fingerprints whose run is too long."""

    def __init__(self):
        self.rows: list[tuple[np.ndarray, ...]] = []

    def add(self, u, v: np.ndarray, run=0, block: int = -1) -> None:
        self.rows.append((np.broadcast_to(np.uint64(u) if np.isscalar(u) else u, v.shape), v,
                          np.full(v.shape, run, np.int64), np.full(v.shape, block, np.int64)))

    def batch(self) -> pa.RecordBatch:
        u, v, run, block = (np.concatenate(x) for x in zip(*self.rows))
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64)),
                                           pa.array(run), pa.array(block)], ["u", "v", "run", "block"])


def _compare_runs(max_bits: int, limit: int):
    """Compare the fingerprints of each anchor in rows sorted by anchor.

    A run of more than ``limit`` rows is compared in blocks, whose rows are also passed on
    so that the blocks can meet each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, held, held_key, block = _Links(), [], None, 0

        def finish(last: bool) -> None:
            nonlocal held, block
            marks = np.concatenate(held) if held else np.zeros(0, np.uint64)
            while len(marks) > limit or last and len(marks) and (block or len(marks) > 1):
                part, marks = marks[:limit], marks[limit:]
                for root, members in spanning_forest(part, max_bits):
                    links.add(root, members)
                if block or len(marks):
                    links.add(0, part, held_key, block)
                    block += 1
            held = [] if last else [marks]
            if last:
                block = 0

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            marks = batch.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts = np.concatenate(([0], cuts))
            sizes = np.diff(np.concatenate((starts, [len(keys)])))
            if keys[0] != held_key:
                finish(True)
            # Runs of two inside the batch are most of those with any neighbour.
            inner = (np.arange(len(starts)) > 0) & (np.arange(len(starts)) < len(starts) - 1)
            two = starts[(sizes == 2) & inner]
            near = np.bitwise_count(marks[two] ^ marks[two + 1]) <= max_bits
            if near.any():
                links.add(marks[two[near]], marks[two[near] + 1])
            for i in np.flatnonzero(((sizes > 2) | ~inner)):
                a, b = starts[i], starts[i] + sizes[i]
                if keys[a] != held_key:
                    finish(True)
                    held_key = keys[a]
                held.append(marks[a:b])
                finish(False)
            if links.rows:
                yield links.batch()
        finish(True)
        if links.rows:
            yield links.batch()

    return run


def _compare_blocks(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        marks = table["v"].to_numpy().view(np.uint64)
        u, v = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for root, members in spanning_forest(marks, max_bits):
            u.append(np.full(len(members), root, np.uint64))
            v.append(members)
        return pa.table([np.concatenate(u).view(np.int64), np.concatenate(v).view(np.int64)], ["u", "v"])

    return run


def link_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, limit: int = BLOCK) -> DataFrame:
    """(u, v): links that connect all fingerprints within ``max_bits`` of each other.

    ``marks`` has one column of distinct fingerprints and must be materialized.
    """
    # Copies take over a hundred times the room of their fingerprints, so few of these go to a task.
    tasks = max(marks.sparkSession.sparkContext.defaultParallelism, math.ceil(marks.count() / COPIED))
    at_anchor = (map_arrow(marks.repartition(tasks, marks.columns[0]), _copy_to_anchors(max_bits),
                           "anchor long, mark long")
                 .repartition("anchor").sortWithinPartitions("anchor"))
    found = materialize(map_arrow(at_anchor, _compare_runs(max_bits, limit),
                                  "u long, v long, run long, block long"))
    long_runs = found.where("block >= 0")
    blocks = long_runs.groupBy("run").agg(F.max("block").alias("last"))
    tiles = (long_runs.join(blocks, "run")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
             .where("other <> block")
             .select("run", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                     "v"))
    met = tiles.groupBy("run", "a", "b").applyInArrow(_compare_blocks(max_bits), "u long, v long")
    return found.where("block < 0").select("u", "v").unionByName(met)


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root): the group of linked fingerprints that each one belongs to."""
    marks = materialize(marked.select("fingerprint").distinct())
    roots = connected_components(link_fingerprints(marks, max_bits))
    return (marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id, the least id that links reach, of every row."""
    marked = materialize(add_fingerprint(docs.select(F.col(doc_id).alias("doc_id"),
                                                     F.col(text).alias("text")), "text", shingle))
    ids = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = materialize(ids.join(_groups(marked, max_bits), "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near copies: that with the least id, its columns unchanged."""
    plain = shielded(docs, text=text, doc_id=doc_id)
    keyed = plain.withColumns(dict(zip(("key", "check"), row_keys(F.col("doc_id"), F.col("text")))))
    marked = materialize(add_fingerprint(keyed.select("doc_id", "key", "check", "text"), "text", shingle))
    rank = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "key", "check")
    first = marked.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    kept = (first.join(_groups(marked, max_bits), "fingerprint").groupBy("root")
            .agg(F.min("first").alias("first")).select("first.key", "first.check"))
    return (keyed.join(kept, ["key", "check"], "left_semi").dropDuplicates(["key", "check"])
            .select(*plain.columns).toDF(*docs.columns))
