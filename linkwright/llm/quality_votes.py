"""Quality scores by the votes of the nearest labelled texts.

Texts become latent-semantic vectors: weighted counts of their words, of the shapes of
words, of immediate repeats and of length, projected on the main axes of a labelled sample.
The shapes tell junk of any wording, the words tell texts of equal form apart.  The
sample's vectors are broadcast, the exact cosine of every text with every one of them is
taken in blocks, and the nearest vote with their similarity as weight.

Odd rows: null and empty texts have the vector of length zero and are scored like any
other; repeated rows score alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize, slices, word_indices

#: Hashed terms for shapes and for words, and the weight of the words.
TERMS = 1024
WORD_TERMS = 512
WORD_SHARE = 0.2
AXES = 48
NEIGHBOURS = 15
#: The most labelled texts that vote; sharpness of the weights.
MAX_LABELLED = 4000
SHARPNESS = 8
_SHAPE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b >= 128 or 97 <= b <= 122 else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+")


class Voters(NamedTuple):
    """Term weights, axes, unit vectors of the labelled texts and their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _term(name: bytes) -> int:
    return xxhash.xxh3_64_intdigest(name) % TERMS


def term_counts(column: pa.Array) -> np.ndarray:
    """Damped counts of the terms of every text, one row each."""
    words, at, ends = word_indices(column)
    shapes = [_RUN.sub(rb"\1\1", w.encode().translate(_SHAPE)) for w in words.to_pylist()]
    known = {s: _term(s) for s in set(shapes)}
    terms = np.array([known[s] for s in shapes], np.int64)
    sizes = np.diff(ends)
    row = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(row * TERMS + terms[at] if len(at) else row,
                         minlength=len(sizes) * TERMS).reshape(-1, TERMS).astype(np.float32)
    again = np.flatnonzero((at[1:] == at[:-1]) & (row[1:] == row[:-1])) + 1
    counts[:, _term(b" again")] += np.bincount(row[again], minlength=len(sizes))
    counts /= np.maximum(sizes, 1)[:, None]
    long = np.array([_term(b" length %d" % n) for n in range(8)])
    counts = np.sqrt(counts)
    counts[np.arange(len(sizes)), long[np.minimum(np.log2(sizes + 1).astype(int), 7)]] += 0.1
    names = np.array([xxhash.xxh3_64_intdigest(w.lower()) % WORD_TERMS for w in words.to_pylist()], np.int64)
    own = np.bincount(row * WORD_TERMS + names[at] if len(at) else row,
                      minlength=len(sizes) * WORD_TERMS).reshape(-1, WORD_TERMS).astype(np.float32)
    return np.hstack([counts, WORD_SHARE * np.sqrt(own / np.maximum(sizes, 1)[:, None])])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_voters(counts: np.ndarray, labels: np.ndarray, axes: int = AXES) -> Voters:
    """Latent-semantic space of labelled texts: idf weights and the main singular axes."""
    held = np.count_nonzero(counts, axis=0)
    weights = np.log((1 + len(counts)) / (1 + held)).astype(np.float32) + 1
    rows = _unit(counts * weights)
    _, vectors = np.linalg.eigh(rows.T @ rows)
    main = vectors[:, ::-1][:, :axes].astype(np.float32)
    return Voters(weights, main, _unit(rows @ main), labels.astype(np.float32))


def vote(voters: Voters, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Mean label of the nearest labelled texts, weighted by similarity."""
    if not len(voters.labels):
        return np.full(len(counts), 0.5)
    near = _unit(_unit(counts * voters.weights) @ voters.axes) @ voters.vectors.T
    k = min(neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** SHARPNESS
    return (weight * voters.labels[best]).sum(axis=1) / weight.sum(axis=1)


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  max_labelled: int = MAX_LABELLED) -> Voters:
    """Choose at most ``max_labelled`` rows of ``labels`` (doc_id, label) and fit on their texts."""
    chosen = materialize(labels.where("doc_id is not null and label is not null")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Only the counts of the terms come back, as many numbers for every text.
    table = add_terms(texts.join(F.broadcast(chosen), "doc_id"), "text").orderBy("doc_id").toArrow()
    counts = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float16).reshape(-1, TERMS + WORD_TERMS)
    return fit_voters(counts.astype(np.float32), table["label"].to_numpy())


def add_terms(docs: DataFrame, text: str) -> DataFrame:
    """Replace the text of every row by its term counts, as bytes of half-precision numbers."""
    return _replace_text(docs, text, "terms", "binary", lambda column: pa.array(
        [row.tobytes() for row in term_counts(column).astype(np.float16)], pa.binary()))


def add_quality(docs: DataFrame, voters: Voters, text: str = "text", name: str = "score") -> DataFrame:
    """Replace the text of every row, and any column ``name``, by its quality between 0 and 1."""
    docs = docs.drop(*{name} - {text})
    shared = docs.sparkSession.sparkContext.broadcast(tuple(voters))
    return _replace_text(docs, text, name, "double",
                         lambda column: pa.array(vote(Voters(*shared.value), term_counts(column))))


def _replace_text(docs: DataFrame, text: str, name: str, kind: str, of) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            values = [of(part.slice(i, 1000).column(text)) for i in range(0, part.num_rows, 1000)]
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in keep] + [pa.concat_arrays(values)],
                [part.schema.names[i] for i in keep] + [name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join(fields + [f"`{name}` {kind}"]))
