"""What each edit mode does to labelled text pairs, on made-up rows."""

import pytest
from linkwright.operators import learn as LR
from linkwright.plans import matching
ROWS = 200


def sides(i: int) -> tuple[str, str]:
    """Two made-up sides that share words; the other words end in the name of their side."""
    def side(k: str) -> str:
        return (f"COL title VAL name{i}{k} shared-{i} plain{k} one{k} second{k} COL price VAL {100 + i}.5{k} "
                f"COL maker VAL acme{i % 7} corp{k}")
    return side("L"), side("R")


def removed(before: list[str], after: list[str]) -> list[str] | None:
    """The tokens that are missing in ``after``; None if it isn't a part of ``before`` in order."""
    gone, rest = [], iter(after + [None])
    want = next(rest)
    for t in before:
        if t == want:
            want = next(rest)
        else:
            gone.append(t)
    return gone if want is None else None


def attributes(tokens: list[str]) -> dict[str, list[str]]:
    return {part.split()[0]: part.split()[2:] for part in " ".join(tokens).split("COL ")[1:]}


def test_grid_computes_features_once_for_all_sizes(spark, data_root, monkeypatch):
    calls, features = [], LR.text_pair_features
    monkeypatch.setattr(LR, "text_pair_features", lambda *args: calls.append(args) or features(*args))
    rows = matching.ablation_grid(spark, f"{data_root}/sf0.001", augments=(None,), tags=(False,)).collect()
    assert [r.train_size for r in rows] == [0.5, 1.0] and all(0 <= r.test_f1 <= 1 for r in rows)
    assert len(calls) == 2


def test_features_parse_each_side_once(spark):
    pairs = spark.createDataFrame([("COL name VAL Red Car COL year VAL 1999", "COL Name VAL red car COL year VAL 2001")],
                                  "left_text string, right_text string")
    found = LR.text_pair_features(pairs)
    row = found.first()
    assert sorted(row._terms) == sorted(["s:name", "s:red", "s:car", "s:year", "d:1999", "d:2001", "eq:name", "ne:year"])
    assert (row._jaccard, row._ndiff) == (4 / 6, 2.0)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 2
