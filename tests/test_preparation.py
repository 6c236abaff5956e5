"""Token budgets, entity spans, blended training vectors and the value of synthetic pairs."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from linkwright.functions.draws import beta
from linkwright.operators import textpairs as TP
from linkwright.plans import matching


def plain_summary(side: str, both: list[str], idf: dict, cost, most: int) -> str:
    tokens = side.split(" ")
    spent = sum(t in ("COL", "VAL") for t in tokens)
    kept = set()
    ordinary = [t for t in dict.fromkeys(tokens) if t not in ("COL", "VAL")]
    count = [t.lower() for text in both for t in text.split(" ")]
    for t in sorted(ordinary, key=lambda t: (-idf.get(t.lower(), 0) * count.count(t.lower()), tokens.index(t))):
        spent += cost(t)
        if spent > most:
            break
        kept.add(t)
    return " ".join(t for i, t in enumerate(tokens) if t in ("COL", "VAL") or t in kept and tokens.index(t) == i)


def test_budget_with_unequal_costs_equals_a_sequential_one(spark):
    r = random.Random(1)
    words = ["ab", "Cdefg", "hijklmnopq", "r", "stu", "vwxyz12"]
    texts = [(i, *(" ".join(["COL", "name", "VAL", *r.choices(words, k=r.randrange(12))]) for _ in range(2)))
             for i in range(80)]
    rows = spark.createDataFrame(texts, "line_id long, left_text string, right_text string")
    idf = {w.lower(): 1.0 + i % 3 for i, w in enumerate(words[:5])}
    index = spark.createDataFrame(list(idf.items()), "term string, idf double")
    given = {"r": 9, "Cdefg": 0}
    costs = spark.createDataFrame(list(given.items()), "token string, cost int")
    for table, cost in ((None, len), (costs, lambda t: given.get(t, len(t)))):
        for x in TP.summarize_pairs(rows, index, [], 20, cost=F.length, costs=table).collect():
            both = texts[x.line_id][1:]
            assert (x.left_text, x.right_text) == tuple(plain_summary(s, both, idf, cost, 20) for s in both)


def test_supplied_spans_give_the_tags_of_the_gazetteer(spark):
    r = random.Random(2)
    phrases = [("red river", "LOC"), ("red", "ORG"), ("red", "PERSON"), ("river stone co", "PRODUCT"), ("2019", "DATE"), ("stone", "ORG")]
    texts = [(i, " ".join(r.choices(["red", "River", "stone", "co", "2019", "x"], k=12)), "no such words") for i in range(60)]
    rows = spark.createDataFrame(texts, "line_id long, left_text string, right_text string")
    # The recognizer of this test finds every phrase at every place, overlaps included.
    spans = [(i, "left_text", m.start() + 1, m.start() + 1 + len(p), kind) for i, text, _ in texts for p, kind in phrases
             for m in re.finditer(f"(?= {p} )", f" {text.lower()} ")]
    spans = [(i, side, start - 1, end - 1, kind) for i, side, start, end, kind in spans] + [(0, "left_text", 500, 600, "DATE")]
    found = TP.tag_spans(rows, spark.createDataFrame(spans, "line_id long, side string, start int, end int, entity_type string"))
    want = TP.tag_entities(rows, spark.createDataFrame(phrases, "phrase string, entity_type string"))
    assert sorted(map(tuple, found.select(*rows.columns).collect())) == sorted(map(tuple, want.select(*rows.columns).collect()))
    assert any("PRODUCT red River" in x.left_text for x in found.collect())


@pytest.mark.parametrize("a, b", [(0.8, 0.8), (0.5, 1.5)])
def test_beta_draws(spark, a, b):
    w = sorted(x.w for x in spark.range(20_000).select(beta(3, "test", a, b, F.col("id")).alias("w")).collect())
    mean = sum(w) / len(w)
    assert 0 <= w[0] and w[-1] <= 1 and abs(mean - a / (a + b)) < 0.01
    assert abs(sum((x - mean) ** 2 for x in w) / len(w) - a * b / ((a + b) ** 2 * (a + b + 1))) < 0.004
    # Near 0 the distribution function is x^a / (a B(a, b)).
    scale = math.gamma(a + b) / math.gamma(a) / math.gamma(b) / a
    assert abs(sum(x < 0.01 for x in w) / len(w) - scale * 0.01 ** a) < 0.01


def test_prepared_requests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = matching.prepared_predictions(spark, folder).collect()
    asked = matching.formats.parse_pair_requests(spark.read.parquet(f"{folder}/pair_requests.parquet"))
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in asked.where("error is null").collect())
    by_text = {}
    for r in rows:
        for before, after in ((r.left, r.left_text), (r.right, r.right_text)):
            tokens = after.split(" ")
            assert [t for t in before.split(" ") if t in ("COL", "VAL")] == [t for t in tokens if t in ("COL", "VAL")]
            own = [t for t in tokens if t in before.split(" ")]
            assert len(own) >= 1 and "" not in tokens
        assert by_text.setdefault((r.left_text, r.right_text), (r.match, r.match_confidence)) == (r.match, r.match_confidence)
        assert 0.5 <= r.match_confidence <= 1
