"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Texts that nobody marked aren't clean, so they can't serve as negatives.  The
non-negative positive-unlabelled risk uses them as they are: with the class prior p, the
loss on negatives is that on unlabelled texts less p times that on positives, held at
zero or more so that a flexible model doesn't drive it below.

A text is its set of distinct words; each word counts by itself and by its beginning,
which joins inflected forms.  The score of a word is found once per slice.

Odd rows: null and empty texts get the score of a text without words; repeated rows
score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize, slices, word_indices

WIDTH = 1 << 18
STEM = 4
#: A feature counts if so many of the toxic texts have it, and so many times the share that
#: other texts do; rarer ones would only single out texts.
LIFT = 2
LEAST_TEXTS = 3
LEAST_SHARE = 0.01
#: The most toxic and unlabelled texts that the classifier is fitted on.
MAX_POSITIVES = 3000
MAX_UNLABELLED = 12_000


def word_features(words: list[str]) -> np.ndarray:
    """Two hashed features of every word: the word and its beginning."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([(digest(w) % WIDTH, digest("^" + w[:STEM]) % WIDTH) for w in words],
                    np.int32).reshape(-1, 2)


def distinct_words(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a slice, and pairs (text, word) without repeats."""
    words, at, ends = word_indices(column)
    plain = pc.utf8_trim(pc.utf8_lower(words), ".,;:!?\"'()[]*#%$&|").dictionary_encode()
    n = max(1, len(plain.dictionary))
    rows = np.repeat(np.arange(len(column)), np.diff(ends))
    pairs = np.unique(rows * n + plain.indices.to_numpy()[at])
    return plain.dictionary.to_pylist(), pairs // n, pairs % n


def add_features(docs: DataFrame, text: str, name: str = "features") -> DataFrame:
    """Replace the text of every row by the hashed features of its distinct words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words, row, word = distinct_words(part.column(text))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)) * 2
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                             pa.array(word_features(words)[word].ravel()))
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + [lists],
                                             [part.schema.names[i] for i in keep] + [name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join(fields + [f"`{name}` array<int>"]))


def _sums(weights: np.ndarray, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(weights[features])))[ends])


def risk_slopes(p: np.ndarray, mine: np.ndarray, prior: float) -> np.ndarray:
    """How the non-negative risk changes with the log odds of every text.

    ``p`` are the chances given to the texts, of which ``mine`` are known positives and the
    others unlabelled.  The risk of the negatives is that of the unlabelled texts less the
    positives' share of it; once it falls below zero, the step goes back up instead.
    """
    loss = -np.log(np.maximum(1 - p, 1e-12))  # of taking a text for a negative
    negative = loss[~mine].mean() - prior * loss[mine].mean()
    # Slopes of the logistic loss: p - 1 as a positive, p as a negative.
    slope = np.where(mine, prior * (p - 1) / mine.sum(), 0.0)
    share = np.where(mine, -prior * p / mine.sum(), p / (~mine).sum())
    return slope + share if negative >= 0 else -share


def fit_non_negative(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                     rounds: int = 60, batches: int = 8, rate: float = 0.05, decay: float = 3e-4,
                     seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the non-negative risk, by Adam on mini-batches."""
    random = np.random.default_rng(seed)
    held, everywhere = (np.bincount(np.concatenate([np.unique(r) for r in rows]), minlength=WIDTH)
                        for rows in (positives, unlabelled))
    telling = ((held >= max(LEAST_TEXTS, LEAST_SHARE * len(positives)))
               & (held / len(positives) >= LIFT * everywhere / len(unlabelled)))
    positives, unlabelled = ([r[telling[r]] for r in rows] for rows in (positives, unlabelled))
    state = np.zeros((3, WIDTH + 1))  # weights, first and second moments; the offset is last
    state[0, -1] = np.log(prior / (1 - prior))
    step = 0
    for _ in range(rounds):
        for chosen, others in zip(np.array_split(random.permutation(len(positives)), batches),
                                  np.array_split(random.permutation(len(unlabelled)), batches)):
            if not len(chosen) or not len(others):
                continue
            rows = [positives[i] for i in chosen] + [unlabelled[i] for i in others]
            ends = np.cumsum([0] + [len(r) for r in rows])
            features = np.concatenate(rows)
            p = 1 / (1 + np.exp(-np.clip(_sums(state[0], features, ends) + state[0, -1], -30, 30)))
            mine = np.arange(len(rows)) < len(chosen)
            slope = risk_slopes(p, mine, prior)
            gradient = np.bincount(features, np.repeat(slope, np.diff(ends)), WIDTH + 1)
            gradient[-1] = slope.sum()
            gradient[:-1] += decay * state[0, :-1]
            step += 1
            state[1] += 0.1 * (gradient - state[1])
            state[2] += 0.01 * (gradient ** 2 - state[2])
            state[0] -= rate * (state[1] / (1 - 0.9 ** step)) / (
                np.sqrt(state[2] / (1 - 0.99 ** step)) + 1e-6)
    return state[0, :-1].astype(np.float32), float(state[0, -1])


def _chosen(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` ids, the same in every run."""
    return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_toxicity(docs: DataFrame, marks: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 max_positives: int = MAX_POSITIVES,
                 max_unlabelled: int = MAX_UNLABELLED) -> tuple[np.ndarray, float]:
    """Fit on ``docs``, the texts to learn from, and ``marks``: (doc_id, toxic) of some of them.

    Marks of 1 give the positives; all other texts serve unlabelled.  The class prior is
    the share of 1 among the marks.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prior = marks.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = _chosen(marks.where("toxic = 1").select("doc_id"), max_positives).withColumn("mine", F.lit(True))
    other = _chosen(texts.select("doc_id"), max_unlabelled).withColumn("mine", F.lit(False))
    sample = materialize(toxic.unionByName(other))  # at most as long as both bounds together
    table = add_features(texts.join(F.broadcast(sample), "doc_id"), "text").select("mine", "features").toArrow()
    rows = [x.values.to_numpy() for x in table["features"]]
    mine = table["mine"].to_pylist()
    positives, unlabelled = ([r for r, m in zip(rows, mine) if m is kind] for kind in (True, False))
    prior = min(max(prior, 1e-4), 0.5)
    if not positives or not unlabelled:
        return np.zeros(WIDTH, np.float32), float(np.log(prior / (1 - prior)))
    return fit_non_negative(positives, unlabelled, prior)


def add_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text",
                 name: str = "score") -> DataFrame:
    """Replace the text of every row, and any column ``name``, by the chance that it is toxic."""
    docs = docs.drop(*{name} - {text})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for part in slices(batches, text):
            words, row, word = distinct_words(part.column(text))
            worth = weights[word_features(words)].sum(axis=1, dtype=np.float64)
            total = np.bincount(row, worth[word], part.num_rows) + offset
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + [pa.array(score)],
                                             [part.schema.names[i] for i in keep] + [name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join(fields + [f"`{name}` double"]))
