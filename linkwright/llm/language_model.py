"""Interpolated modified Kneser-Ney bigram model over a corpus of any size.

Training counts words and pairs in two shuffles of packed arrays.  Words are dealt by
ranges of their hash into shards; each shard keeps its part of the model as one file of
sorted hash arrays in the session's checkpoint folder, which every worker maps into
memory.  The pairs of a frequent first word are split over several shards by the hash of
the next word, so that a shard's size doesn't grow with the corpus.  The driver holds one
line of figures per shard and per split word.

Within a context, the next word is known by the first 40 bits of its hash.

Odd rows: null and empty texts consist of the end token alone; repeated rows count as
often as they occur.  A model of no text at all gives every token the same chance.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize, slices, word_indices
from linkwright.session import scratch_path

SHARD_BYTES = 16_000_000
SLICE_BYTES = 10_000_000
#: Text to look for frequent words in: so much, and more for every shard.
SAMPLE_BYTES, SAMPLE_SHARD_BYTES = 2_000_000, 4_000
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
_CODE = np.uint64(24)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: The arrays of a shard in the order in which its file holds them.
PARTS = (("contexts", np.uint64, 1), ("followers", np.uint32, 4), ("pairs", np.uint64, 1),
         ("pair_counts", np.uint32, 1), ("words", np.uint64, 1), ("word_counts", np.uint32, 1))


class Split(NamedTuple):
    """Sorted hashes of the contexts whose pairs lie in several parts, and how many parts."""

    contexts: np.ndarray
    parts: np.ndarray


class Model(NamedTuple):
    """Figures of a trained model and the files of its shards."""

    tokens: int
    distinct: int
    pair_kinds: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    #: How many words follow that many different words: 1, 2, and 3 or more.
    word_classes: tuple[int, int, int]
    shards: tuple[tuple[str, str, int, int, int], ...]
    split: Split
    #: For each split context what ``followers`` holds for the others.
    split_followers: np.ndarray


def _mix(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = (context ^ (context >> np.uint64(32))) * _A + (word >> _CODE) * _B
    return (key ^ (key >> np.uint64(29))) * _A


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _places(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted keys, and where."""
    if not len(keys):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, at


def _pair_shard(context: np.ndarray, word: np.ndarray, split: Split, shards: int) -> np.ndarray:
    """The shards of pairs: that of the context, or of the part that the next word falls into."""
    hit, at = _places(split.contexts, context)
    part = np.zeros(len(context), np.uint64)
    part[hit] = (word[hit] >> np.uint64(32)) * split.parts[at[hit]] >> np.uint64(32)
    return _shard(context + part * _B, shards)


def _pack(codes: np.ndarray) -> bytes:
    return np.ascontiguousarray(codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def token_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a slice's distinct tokens; per token its number, the one before it, its text.

    The last two distinct tokens are the end of a text and the start before it.
    """
    words, at, ends = word_indices(column, fold=True)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(w) for w in words.to_pylist()] + [int(END), int(START)], np.uint64)
    texts, n = len(column), len(hashes)
    row = np.repeat(np.arange(texts), np.diff(ends) + 1)
    tokens = np.full(len(row), n - 2, np.int64)
    tokens[np.arange(len(at)) + np.repeat(np.arange(texts), np.diff(ends))] = at
    before = np.concatenate(([n - 1], tokens[:-1]))
    before[before == n - 2] = n - 1
    return hashes, tokens, before, row


def _sample_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        hashes, _, before, _ = token_pairs(part.column("text"))
        times = np.bincount(before, minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[times > 0].view(np.int64)), pa.array(times[times > 0])],
                                         ["context", "n"])


def find_frequent(texts: DataFrame, size: int, shards: int) -> Split:
    """Contexts with more than half a shard's share of all pairs, by a sample of the texts.

    The sample only decides where pairs are kept, never what is counted.
    """
    if shards == 1:
        return Split(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    sample = texts.sample(min(1.0, (SAMPLE_BYTES + SAMPLE_SHARD_BYTES * shards) / size), 7)
    counts = materialize(map_arrow(sample, _sample_contexts, "context long, n long")
                         .groupBy("context").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    rows = counts.where(F.col("n") * 2 * shards > total).collect()  # fewer than two a shard
    contexts = np.array([r.context for r in rows], np.int64).view(np.uint64)
    parts = np.array([-(-r.n * 2 * shards // total) for r in rows], np.uint64)
    order = np.argsort(contexts)
    return Split(contexts[order], parts[order])


def _count_slices(shards: int, split: Split):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, tokens, before, _ = token_pairs(part.column("text"))
            home = _shard(hashes, shards)
            pairs, counts = np.unique(before * len(hashes) + tokens, return_counts=True)
            context, word = pairs // len(hashes), pairs % len(hashes)
            at = _pair_shard(hashes[context], hashes[word], split, shards)
            order = np.argsort(at, kind="stable")
            at, context, word, counts = at[order], context[order], word[order], counts[order].astype(np.uint32)
            first = np.flatnonzero((np.diff(context, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
            runs = np.diff(first, append=len(context)).astype(np.uint32)
            seen = np.bincount(tokens, minlength=len(hashes))
            words = np.argsort(home, kind="stable")
            words = words[seen[words] > 0]
            here = np.unique(np.concatenate((at[first], home[words])))
            cuts = [(np.searchsorted(x, here), np.searchsorted(x, here, side="right"))
                    for x in (at, at[first], home[words])]
            columns: list[list[bytes]] = [[] for _ in range(6)]
            for i in range(len(here)):
                p, c, w = (slice(a[i], b[i]) for a, b in cuts)
                for out, data in zip(columns, (
                        hashes[context[first[c]]].tobytes(), runs[c].tobytes(),
                        _pack(hashes[word[p]] >> _CODE), counts[p].tobytes(),
                        hashes[words[w]].tobytes(), seen[words[w]].astype(np.uint32).tobytes())):
                    out.append(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(here, pa.int32())] + [pa.array(c, pa.binary()) for c in columns],
                ["shard", "contexts", "runs", "codes", "counts", "words", "word_counts"])

    return run


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _grouped(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their counts and a place of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(keys) else counts
    return keys[first], sums, order[first]


def _classes(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _build_shard(folder: str, shards: int, split: Split):
    """Write the sorted arrays of one shard; pass on how many contexts each word follows."""
    def run(table: pa.Table) -> pa.Table:
        runs = _joined(table["runs"], np.uint32)
        context = np.repeat(_joined(table["contexts"], np.uint64), runs)
        codes = np.concatenate([_unpack(b) for b in table["codes"].to_pylist()])
        pairs, counts, at = _grouped(_mix(context, codes << _CODE), _joined(table["counts"], np.uint32))
        contexts, which = np.unique(context[at], return_inverse=True)
        followers = np.stack([np.bincount(which, counts, len(contexts))] + [
            np.bincount(which[np.minimum(counts, 3) == k], minlength=len(contexts))
            for k in (1, 2, 3)], axis=1)
        partial = _places(split.contexts, contexts)[0]
        told = np.column_stack((contexts[partial].view(np.int64), followers[partial].astype(np.int64))).tolist()
        words, seen, _ = _grouped(_joined(table["words"], np.uint64), _joined(table["word_counts"], np.uint32))
        path = f"{folder}/{uuid.uuid4().hex}"
        _write(path, (contexts, followers.astype(np.uint32), pairs, counts.astype(np.uint32), words,
                      seen.astype(np.uint32)))
        after, times = np.unique(codes[at], return_counts=True)
        home = _shard(after << _CODE, shards)
        cuts = np.flatnonzero(np.diff(home, prepend=-1))
        shard = table["shard"][0].as_py()
        figures = [len(contexts), len(pairs), len(words), int(seen.sum()), *_classes(counts)]
        # The first row tells of the shard itself, the others of words in all shards.
        return pa.table([
            pa.array([shard, *home[cuts].tolist()], pa.int32()), pa.array([path] + [None] * len(cuts), pa.string()),
            pa.array([figures] + [None] * len(cuts), pa.list_(pa.int64())),
            pa.array([None] + [_pack(c) for c in np.split(after, cuts[1:])][:len(cuts)], pa.binary()),
            pa.array([None] + [c.astype(np.uint32).tobytes() for c in np.split(times, cuts[1:])][:len(cuts)],
                     pa.binary()),
            pa.array([told] + [None] * len(cuts), pa.list_(pa.list_(pa.int64())))],
            ["shard", "path", "figures", "codes", "times", "split"])

    return run


def _count_contexts(folder: str):
    """Write for every word of a shard after how many different words it occurs."""
    def run(table: pa.Table) -> pa.Table:
        own = [(p, f) for p, f in zip(table["path"].to_pylist(), table["figures"].to_pylist()) if p]
        if not own:  # every word that follows another has been counted as a word
            raise ValueError("a shard of the model has no words")
        (path, figures), = own
        told = table.filter(pc.is_valid(table["codes"]))
        words = open_arrays(path, tuple(figures[:3]))["words"]
        codes = np.concatenate([np.zeros(0, np.uint64)] + [_unpack(b) for b in told["codes"].to_pylist()])
        codes, times, _ = _grouped(codes, _joined(told["times"], np.uint32))
        at = np.minimum(np.searchsorted(codes, words >> _CODE), max(0, len(codes) - 1))
        after = times[at] if len(codes) else np.zeros(len(words), np.int64)
        target = f"{folder}/{uuid.uuid4().hex}"
        _write(target, (after.astype(np.uint32),))
        classes = _classes(after) + [int((after > 2).sum())]
        return pa.table([pa.array([table["shard"][0].as_py()], pa.int32()), [path], [target],
                         pa.array([figures], pa.list_(pa.int64())), pa.array([classes], pa.list_(pa.int64()))],
                        ["shard", "path", "after_path", "figures", "classes"])

    return run


def _mounted(path: str) -> str | None:
    """The path of a file that this machine's file system holds; else null."""
    if found := re.match(r"file:/*(/.*)", path):
        return found[1]
    return None if re.match(r"\w+:", path) else path


def _write(path: str, arrays: tuple[np.ndarray, ...]) -> None:
    if local := _mounted(path):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as file:
            for x in arrays:
                file.write(np.ascontiguousarray(x).data)
        return
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    with system.open_output_stream(inner) as file:
        for x in arrays:
            file.write(np.ascontiguousarray(x).tobytes())


def _open(path: str) -> np.ndarray:
    """The bytes of a file: mapped where the folder is mounted, else read."""
    if local := _mounted(path):
        return np.memmap(local, np.uint8, "r") if os.path.getsize(local) else np.zeros(0, np.uint8)
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_file(inner) as file:
        return np.frombuffer(file.read(), np.uint8)


def open_arrays(path: str, sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    data, at, out = _open(path), 0, {}
    for (name, kind, width), n in zip(PARTS, np.repeat(sizes, 2)):
        end = at + int(n) * width * np.dtype(kind).itemsize
        out[name] = data[at:end].view(kind).reshape((-1, width) if width > 1 else -1)
        at = end
    return out


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts of counts 1, 2, and 3 or more."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [k - (k + 1) * y * b / a if a else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(min(max(d, 0.1), k - 0.1) for d, k in zip(raw, (1, 2, 3)))


def train(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> Model:
    """Count the texts of ``docs`` and write the model."""
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    folder = scratch_path(docs.sparkSession, "bigrams")
    split = find_frequent(texts, size, shards)
    counted = map_arrow(texts, _count_slices(shards, split), "shard int, contexts binary, runs binary, codes binary, "
                                                      "counts binary, words binary, word_counts binary")
    built = materialize(counted.groupBy("shard").applyInArrow(
        _build_shard(folder, shards, split),
        "shard int, path string, figures array<long>, codes binary, times binary, split array<array<long>>"))
    followers = np.zeros((len(split.contexts), 4), np.int64)
    if len(followers):
        sums = (built.select(F.explode("split").alias("s")).groupBy(F.col("s")[0].alias("context"))
                .agg(*[F.sum(F.col("s")[i]) for i in range(1, 5)]).collect())  # one row a split context
        told = np.array([tuple(r) for r in sums], np.int64).reshape(-1, 5)
        followers[np.searchsorted(split.contexts, told[:, 0].copy().view(np.uint64))] = told[:, 1:]
    rows = built.drop("split").groupBy("shard").applyInArrow(
        _count_contexts(folder), "shard int, path string, after_path string, figures array<long>, "
                                 "classes array<long>").orderBy("shard").collect()  # one row a shard
    figures = np.array([r.figures for r in rows], np.int64).reshape(-1, 8).sum(axis=0).tolist()
    classes = np.array([r.classes for r in rows], np.int64).reshape(-1, 5).sum(axis=0).tolist()
    parts: list = [("", "", 0, 0, 0)] * shards
    for r in rows:
        parts[r.shard] = (r.path, r.after_path, *r.figures[:3])
    return Model(figures[3], figures[2], figures[1], discounts(*figures[4:]), discounts(*classes[:4]),
                 (classes[0], classes[1], classes[4]), tuple(parts), split, followers)


class Scorer:
    """Looks up words and pairs in the mapped shards of a model."""

    def __init__(self, model: Model):
        self.model = model
        self.shard = lru_cache(None)(self._open_shard)

    def _open_shard(self, i: int) -> dict[str, np.ndarray] | None:
        path, after, *sizes = self.model.shards[i]
        return {**open_arrays(path, tuple(sizes)), "after": _open(after).view(np.uint32)} if path else None

    def _find(self, home: np.ndarray, keys: np.ndarray, name: str, values: tuple[str, ...]):
        """Values of the keys in their shards, zero where a key is absent."""
        out = None
        order = np.argsort(home, kind="stable")
        for chosen in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            arrays = self.shard(int(home[chosen[0]])) if len(chosen) else None
            if arrays is None or not len(arrays[name]):
                continue
            chosen = chosen[np.argsort(keys[chosen])]
            at = np.minimum(np.searchsorted(arrays[name], keys[chosen]), len(arrays[name]) - 1)
            hit = arrays[name][at] == keys[chosen]
            found = [arrays[v][at[hit]] for v in values]
            if out is None:
                out = [np.zeros((len(keys), *f.shape[1:])) for f in found]
            for o, f in zip(out, found):
                o[chosen[hit]] = f
        return out

    def score(self, column: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 by smoothed word counts, log10 by the model."""
        m, n = self.model, len(column)
        hashes, tokens, before, row = token_pairs(column)
        home = _shard(hashes, len(m.shards))
        counts, after = self._find(home, hashes, "words", ("word_counts", "after")) or np.zeros((2, len(hashes)))
        base = np.log10((counts + 1) / (m.tokens + m.distinct + 1))
        word = 1 / (m.distinct + 1)
        if m.pair_kinds:
            spare = np.dot(m.word_discounts, m.word_classes) / m.pair_kinds
            word = (np.maximum(after - _discount(after, m.word_discounts), 0) / m.pair_kinds + spare * word)
        word = np.broadcast_to(word, len(hashes))
        pairs, which = np.unique(before * len(hashes) + tokens, return_inverse=True)
        context, last = pairs // len(hashes), pairs % len(hashes)
        chance = word[last]
        found = self._find(home, hashes, "contexts", ("followers",))
        followers = found[0] if found else np.zeros((len(hashes), 4))
        hit, at = _places(m.split.contexts, hashes)
        followers[hit] = m.split_followers[at[hit]]
        total, *kinds = followers.T
        spare = np.dot(m.pair_discounts, kinds) / np.maximum(total, 1)
        at = _pair_shard(hashes[context], hashes[last], m.split, len(m.shards))
        together = self._find(at, _mix(hashes[context], hashes[last]), "pairs", ("pair_counts",))
        seen = together[0] if together else np.zeros(len(pairs))
        chance = np.where(total[context] > 0,
                          np.maximum(seen - _discount(seen, m.pair_discounts), 0)
                          / np.maximum(total[context], 1) + spare[context] * chance, chance)
        return [np.bincount(row, minlength=n), np.bincount(row, counts[tokens] > 0, n).astype(np.int64),
                np.bincount(row, base[tokens], n), np.bincount(row, np.log10(chance)[which], n)]


def _discount(counts: np.ndarray, by_class: tuple[float, ...]) -> np.ndarray:
    return np.array((0.0, *by_class))[np.minimum(counts, 3).astype(np.int64)]


def add_scores(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text of every row by n_tokens, n_known, base_score and score.

    The perplexity of a text is 10 ** (-score / n_tokens).  Columns that already have
    these names are replaced.
    """
    docs = docs.drop(*{"n_tokens", "n_known", "base_score", "score"} - {text})
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Model(*shared.value))
        for part in slices(batches, text, SLICE_BYTES):
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in keep] + [pa.array(x) for x in scorer.score(part.column(text))],
                [part.schema.names[i] for i in keep] + ["n_tokens", "n_known", "base_score", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join(
        fields + ["n_tokens long", "n_known long", "base_score double", "score double"]))
