"""Runs of words that repeat with a period, found with a dictionary of basic factors.

Boilerplate loops and degenerate generated text repeat a phrase over and over.  A run
is a longest stretch of words in which every word equals the one a period further on.

Every stretch of 1, 2, 4, 8, ... words (a basic factor) gets a number, equal stretches
the same one; the numbers of a length follow from those of half the length.  Inside a
run of period q, each factor of at least q words comes again exactly q words later, so
the successors of a run's factors form an arithmetic progression with difference q.
Progressions whose difference is at most the factor's length propose a period; each
period has one such length, so that no run is proposed twice.  Stretches that
occur once drop out before the next length, which leaves little to do in prose.

``find_runs`` lists the runs of texts, ``collapse_runs`` also keeps only one period of
each in the text.

Odd rows: null and empty texts have no runs; repeated rows are treated alike; other
columns pass unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkwright.llm.textops import map_arrow, shielded, slices, word_indices

MIN_WORDS = 24
MIN_PERIODS = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every key, equal keys alike, and how often each key occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.cumsum(new) - 1
    names = np.empty(len(keys), np.int64)
    names[order] = rank
    return names, np.diff(np.append(np.flatnonzero(new), len(keys)))[names]


def periodic_runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order, over several texts.

    ``words`` has the word numbers of all texts in a row, text t from ``ends[t]`` to
    ``ends[t + 1]``; starts count from the beginning of the text.
    """
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    at = np.arange(len(words))
    names = words.astype(np.int64) + text * (int(words.max(initial=0)) + 1)
    size, found = 1, []
    while len(at):
        names, times = _numbered(names)
        again = times > 1
        at, names = at[again], names[again]
        if not len(at):
            break
        # Successors: positions in the order of their names, then of the text.
        order = np.argsort(names, kind="stable")
        apart = np.zeros(len(at), np.int64)
        same = names[order][1:] == names[order][:-1]
        apart[order[:-1][same]] = np.diff(at[order])[same]
        # Smaller differences were proposed by shorter factors.
        steady = np.flatnonzero((apart > size // 2) & (apart <= size))
        if len(steady):
            cuts = np.flatnonzero((np.diff(at[steady]) != 1) | (np.diff(apart[steady]) != 0)) + 1
            first = np.concatenate(([0], cuts))
            last = np.concatenate((cuts, [len(steady)])) - 1
            start, period = at[steady[first]], apart[steady[first]]
            length = at[steady[last]] + period + size - start
            long = length >= np.maximum(min_words, min_periods * period)
            found.append(np.stack([start, length, period], axis=1)[long])
        # A factor of twice the length is a pair of factors that both come again.
        second = np.minimum(np.searchsorted(at, at + size), len(at) - 1)
        both = (at[second] == at + size) & (text[at[second]] == text[at])
        names = names[both] * (int(names.max()) + 1) + names[second[both]]
        at, size = at[both], 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    owner = text[runs[:, 0]]
    runs = np.column_stack([owner, runs[:, 0] - ends[owner], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _kept(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words stay when each run keeps its first period only."""
    change = np.zeros(ends[-1] + 1, np.int64)
    begin = ends[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


def _search(collapse: bool, min_words: int, min_periods: int):
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = part.column("text")
            distinct, numbers, ends = word_indices(texts)
            runs = periodic_runs(numbers, ends, min_words, min_periods)
            counts = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
            columns = {n: part.column(i) for i, n in enumerate(part.schema.names)}
            if collapse:
                stay = _kept(runs, ends)
                left = np.concatenate(([0], np.cumsum(stay)))[ends]
                words = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), distinct.take(pa.array(numbers[stay])))
                joined = pc.binary_join(words, " ")
                columns["text"] = pc.if_else(texts.is_valid(), joined, pa.scalar(None, joined.type))
            rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(kind.value_type))
            columns["runs"] = pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), rows)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _add_runs(docs: DataFrame, text: str, out: str, collapse: bool, min_words: int, min_periods: int) -> DataFrame:
    if out in docs.columns:
        raise ValueError(f"there is a column {out} already")
    plain = shielded(docs, text=text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields), f"runs {RUNS}"])
    return map_arrow(plain, _search(collapse, min_words, min_periods), schema).toDF(*docs.columns, out)


def find_runs(docs: DataFrame, text: str = "text", out: str = "runs", min_words: int = MIN_WORDS,
              min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add the runs of every text: first word (from 0), words and period, by first word.

    Runs have at least ``min_words`` words and ``min_periods`` periods; the period is the
    smallest that the run has.
    """
    return _add_runs(docs, text, out, False, min_words, min_periods)


def collapse_runs(docs: DataFrame, text: str = "text", out: str = "runs", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """As ``find_runs``, with texts reduced to the words that no run repeats.

    The words that stay are joined by single spaces.
    """
    return _add_runs(docs, text, out, True, min_words, min_periods)
