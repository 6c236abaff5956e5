"""Evidence, histories, audits and losses against plain Python over the supplied listings."""

import math
import random

import pytest

from linkwright.functions.similarity import jaro_winkler_py
from linkwright.operators import textpairs as TP
from linkwright.plans import linkage


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def records(spark, folder):
    """Aligned records with their identifier, per side."""
    vins = {(r.source, r.listing_id): r.vin_plain for r in linkage.clean_vin(spark, folder).collect()}
    return [{r.listing_id: r.asDict() | {"own": vins[r.source, r.listing_id]} for r in side.collect()}
            for side in linkage.aligned(spark, folder)]


def outcome(field: str, a, b) -> str:
    if a is None or b is None:
        return "missing"
    if field == "model":
        return "agree" if a == b or jaro_winkler_py(a, b) >= 0.92 else "differ"
    if field in ("price", "mileage"):
        return "agree" if 10 * abs(a - b) <= max(a, b) else "differ"
    return "agree" if a == b else "differ"


def test_leaks_between_splits(spark):
    # Made-up lines; x and y stand for serialized sides.
    lines = [(1, "train", " x", "y", 1), (2, "train", "z", "z", 0), (3, "valid", "y ", "x", 1), (4, "test", "x", "y", 0),
             (5, "test", "x", "z", 1), (6, "test", "X", "y", 0), (7, "valid", "u", "v", 0), (8, "train", "x", "y", 1)]
    rows = spark.createDataFrame(lines, "line_id long, split string, left_text string, right_text string, label int")
    found = {r.line_id: (r.left_seen, r.right_seen, r.pair_seen, r.contradicted) for r in TP.split_leaks(rows).collect()}
    assert found == {3: (True, True, True, False), 4: (True, True, True, True), 5: (True, True, False, False),
                     6: (False, True, False, False), 7: (False, False, False, False)}
