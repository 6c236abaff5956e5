"""Removal of passages that other documents already hold.

Texts fall into units: lines, cut further after sentence ends, so that a passage is
found wherever a line takes it up.  Units are normalised (case, white space) and hashed,
short ones together with their neighbours; each digest belongs to its earliest occurrence
by document id and position.  Runs of later occurrences with ``MIN_WORDS`` words or more
in all are cut out, and their offsets in the original text are kept.  A unit that doesn't
repeat ends a run, however short it is.

Odd rows: null texts stay null; null ids rank after all others; rows equal in both id
and text count as one document and are treated alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize, shielded, slices

MIN_WORDS = 25
#: Shorter units are compared together with their neighbours.
UNIT_WORDS = 4
_UNIT_END = re.compile(r"\n+|(?<=[.!?])[ \t\r]+|(?<=[。！？])[ \t\r]*")
#: Letters of scripts without spaces between words; so many at most count as one word.
_UNSPACED = {r"\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff": 2,
             r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff": 4}
_HAS_UNSPACED = re.compile(f"[{''.join(_UNSPACED)}]")
_WORD = re.compile("|".join([f"[{s}]{{1,{n}}}" for s, n in _UNSPACED.items()] + [rf"[^\s{''.join(_UNSPACED)}]+"]))
REMOVED = "array<struct<start:int,end:int,first_doc_id:long>>"


def count_words(text: str) -> int:
    """Words by white space, and by length where a script has no spaces between them."""
    if text.isascii() or not _HAS_UNSPACED.search(text):
        return len(text.split())
    return sum(1 for _ in _WORD.finditer(text))


def unit_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every unit that has words, without the white space between them."""
    spans, at = [], 0
    for gap in _UNIT_END.finditer(text):
        if gap.start() > at and not text[at:gap.start()].isspace():
            spans.append((at, gap.start()))
        at = gap.end()
    if at < len(text) and not text[at:].isspace():
        spans.append((at, len(text)))
    return spans


def windows(sizes: list[int]) -> list[tuple[int, int]]:
    """First and last unit of every window to compare, given the words of each unit.

    A unit of ``UNIT_WORDS`` words is a window of its own.  A shorter one is taken with the
    units after it, and with those before it, until the words suffice: so it is found at
    either end of a passage too.  A text with fewer words is one window.
    """
    found, last = {}, len(sizes) - 1
    for i, size in enumerate(sizes):
        a = b = i
        words = size
        while words < UNIT_WORDS and b < last:
            b += 1
            words += sizes[b]
        if words >= UNIT_WORDS:
            found[i, b] = None
        words = size
        while words < UNIT_WORDS and a > 0:
            a -= 1
            words += sizes[a]
        if words >= UNIT_WORDS:
            found[a, i] = None
    return list(found) or [(0, last)] * bool(sizes)


def unit_digests(text: str | None) -> tuple[list[int], list[int]]:
    """Places and signed 64-bit digests of all windows of a text.

    A place is the first unit times ``UNIT_WORDS`` plus the number of units that follow it.
    """
    units = [" ".join(text[a:b].lower().split()) for a, b in unit_spans(text or "")]
    places, digests = [], []
    for a, b in windows([count_words(u) for u in units]):
        places.append(a * UNIT_WORDS + b - a)
        digests.append(xxhash.xxh3_64_intdigest(" ".join(units[a:b + 1])) - (1 << 63))
    return places, digests


def cut_repeats(text: str, repeats: dict[int, int], min_words: int) -> tuple[str, list[dict]]:
    """Cut runs of repeated units out of ``text``; ``repeats``: place -> first document."""
    spans, first = unit_spans(text), {}
    for place in sorted(repeats):
        unit, more = divmod(place, UNIT_WORDS)
        for i in range(unit, unit + more + 1):
            first.setdefault(i, repeats[place])
    runs: list[list[int]] = []
    for i in sorted(first):
        if runs and runs[-1][-1] == i - 1:
            runs[-1].append(i)
        else:
            runs.append([i])
    kept, removed, at = [], [], 0
    for run in runs:
        a, b = spans[run[0]][0], spans[run[-1]][1]
        if count_words(text[a:b]) >= min_words:
            kept.append(text[at:a])
            removed.append({"start": a, "end": b, "first_doc_id": first[run[0]]})
            at = b
    return "".join(kept) + text[at:], removed


def _units(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, place, digest) of every window of (doc_id, mark, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [unit_digests(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("mark"),
                 pa.array([p for p, _ in found], pa.list_(pa.int32())),
                 pa.array([d for _, d in found], pa.list_(pa.int64()))],
                ["doc_id", "mark", "places", "digests"])

    lists = map_arrow(docs, run, "doc_id long, mark int, places array<int>, digests array<long>")
    return (lists.select("doc_id", "mark", F.explode(F.arrays_zip("places", "digests")).alias("u"))
            .select("doc_id", "mark", F.col("u.places").alias("place"), F.col("u.digests").alias("digest")))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   min_words: int = MIN_WORDS, removed: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed``: their offsets.

    A column that is already called ``removed`` is replaced.
    """
    docs = docs.drop(removed)
    plain = shielded(docs, text=text, doc_id=doc_id)
    key = F.col("doc_id").cast("long")
    units = _units(plain.select(key.alias("doc_id"), F.hash("text").alias("mark"), "text"))
    rank = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "mark", "place")
    shared = materialize(units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("digest", "first"))
    later = (units.join(shared, "digest").where(rank != F.col("first"))
             .groupBy(F.col("doc_id").alias("id"), "mark")
             .agg(F.collect_set(F.struct("place", F.col("first.doc_id").alias("first_doc_id"))).alias("repeats")))
    joined = (plain.join(later, key.eqNullSafe(F.col("id")) & (F.hash("text") == F.col("mark")),
                         "left").select(*plain.columns, "repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            cut = [(t, []) if not t or not r else
                   cut_repeats(t, {x["place"]: x["first_doc_id"] for x in r}, min_words)
                   for t, r in zip(part.column("text").to_pylist(), part.column("repeats").to_pylist())]
            columns = {n: part.column(n) for n in part.schema.names if n != "repeats"}
            columns["text"] = pa.array([t for t, _ in cut], pa.string())
            columns["removed"] = pa.array([r for _, r in cut], pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64())])))
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields)
    return map_arrow(joined, run, f"{schema}, removed {REMOVED}").toDF(*docs.columns, removed)
