"""Periodic runs against their definition, on made-up texts."""

import random

import numpy as np
import pytest

from linkwright.llm import periodic


def plain_runs(words: list, min_words: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            smaller = any(all(words[i] == words[i + r] for i in range(at, at + length - r)) for r in range(1, q))
            if end > at and length >= max(min_words, 3 * q) and not smaller:
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(r: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < r.choice((0, 40, 120)):
        block = [f"w{r.randrange(r.choice((1, 2, 5)))}" for _ in range(r.randrange(1, 14))]
        words += (block * r.choice((1, 3, 6)))[:r.randrange(1, 70)]
    return words


@pytest.mark.parametrize("least", [1, 24])
def test_runs_by_definition(least):
    r = random.Random(least)
    for _ in range(150):
        texts = [made_up(r) for _ in range(3)]
        ends = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        numbers = np.array([int(w[1:]) for t in texts for w in t], np.int64)
        assert list(map(tuple, periodic.periodic_runs(numbers, ends, least).tolist())) == \
            [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t, least)]


def test_texts_keep_one_period(spark, odd_docs):
    r = random.Random(5)
    texts = {100 + i: made_up(r) for i in range(40)}
    docs = odd_docs.unionByName(spark.createDataFrame([(i, "\n ".join(t)) for i, t in texts.items()], "doc_id long, text string"),
                                allowMissingColumns=True)
    rows = periodic.collapse_runs(docs).collect()
    assert len(rows) == 49
    for x in rows:
        if x.doc_id in texts:
            words, runs = texts[x.doc_id], plain_runs(texts[x.doc_id])
            assert [tuple(y) for y in x.runs] == runs
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert x.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    found = periodic.find_runs(docs)
    assert found.columns == [*docs.columns, "runs"] and {x.text for x in found.collect()} >= {None, "", " \n\t "}
    assert periodic.find_runs(docs.limit(0)).count() == 0
