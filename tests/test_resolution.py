"""Similarity, one-to-one resolution and evaluation on small built inputs."""

import os
import random

import duckdb
import pytest

from linkwright.functions.similarity import jaro_winkler_py
from linkwright.operators import resolve as R
from linkwright.plans import linkage


@pytest.mark.parametrize("a,b,want", [("f150", "f150xl", 0.9333), ("wrangler", "wranglerunlimited", 0.8941),
                                      ("fusion", "focus", 0.7300), ("328i", "335i", 0.6667)])
def test_jaro_winkler_examples(a, b, want):
    assert round(jaro_winkler_py(a, b), 4) == want


def test_jaro_winkler_matches_duckdb():
    rng = random.Random(3)
    con = duckdb.connect()
    for _ in range(300):
        a = "".join(rng.choice("abcf015") for _ in range(rng.randint(1, 9)))
        b = "".join(rng.choice("abcf015") for _ in range(rng.randint(1, 9)))
        want = con.execute("SELECT jaro_winkler_similarity(?, ?)", [a, b]).fetchall()[0][0]
        assert abs(jaro_winkler_py(a, b) - want) < 1e-9, (a, b)


def test_one_to_one_has_no_fallback(spark):
    links = spark.createDataFrame([(1, 10, 0.9), (2, 10, 0.8), (2, 11, 0.7)],
                                  "id_left long, id_right long, total_score double")
    got = sorted(tuple(r) for r in R.one_to_one(links).collect())
    assert got == [(1, 10, 0.9)]


def sequential_greedy(edges):
    out, used_l, used_r = [], set(), set()
    for l, r, s in sorted(edges, key=lambda e: (-e[2], e[0], e[1])):
        if l not in used_l and r not in used_r:
            out.append((l, r, s))
            used_l.add(l)
            used_r.add(r)
    return sorted(out)


@pytest.fixture(params=["in tasks", "in rounds"])
def both_ways(request, monkeypatch):
    """Parts of the link graph matched within tasks, and in distributed rounds."""
    if request.param == "in rounds":
        monkeypatch.setattr(R, "TASK_ROWS", 20)


def test_greedy_example(spark):
    links = spark.createDataFrame([(1, 10, 0.9), (2, 10, 0.8), (2, 11, 0.7)],
                                  "id_left long, id_right long, score double")
    assert sorted(tuple(r) for r in R.greedy_one_to_one(links).collect()) == [(1, 10, 0.9), (2, 11, 0.7)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_greedy_equals_sequential(spark, seed, both_ways):
    rng = random.Random(seed)
    # Ties on purpose: scores on a coarse grid.
    edges = {(rng.randint(0, 25), rng.randint(0, 25)) for _ in range(120)}
    edges = [(l, r, rng.randint(0, 6) / 6) for l, r in edges]
    df = spark.createDataFrame(edges, "id_left long, id_right long, score double")
    assert sorted(tuple(r) for r in R.greedy_one_to_one(df).collect()) == sequential_greedy(edges)


@pytest.mark.parametrize("seed", [6, 7])
def test_greedy_between_groups_equals_sequential(spark, seed, monkeypatch, both_ways):
    monkeypatch.setattr(R, "RANK_SLICE", 7)
    rng = random.Random(seed)
    # Groups are named by their first member; ids of different groups interleave.
    sides = []
    for _ in range(2):
        owner = {i: rng.randrange(12) for i in range(80)}
        first = {g: min(i for i in owner if owner[i] == g) for g in set(owner.values())}
        sides.append({i: first[g] for i, g in owner.items()})
    names = [sorted(set(side.values())) for side in sides]
    scores = {(a, b): rng.randint(1, 4) / 4 for a in names[0] for b in names[1] if rng.random() < 0.4}
    edges = [(i, j, scores[a, b]) for i, a in sides[0].items() for j, b in sides[1].items() if (a, b) in scores]
    pairs = spark.createDataFrame([(a, b, s) for (a, b), s in scores.items()],
                                  "group_left long, group_right long, score double")
    members = [spark.createDataFrame([(g, i) for i, g in side.items()], "group long, id long") for side in sides]
    got = sorted(tuple(r) for r in R.greedy_between_groups(pairs, *members).collect())
    assert got == sequential_greedy(edges)


def test_parts_follow_long_chains(spark):
    chain = [(i, i + j) for i in range(40) for j in (0, 1)] + [(100, 100), (101, 100), (102, 102)]
    left, right = R.independent_parts(spark.createDataFrame(chain, "l long, r long"))
    assert {r.l: r.part for r in left.collect()} == dict.fromkeys(range(40), 0) | {100: 100, 101: 100, 102: 102}
    assert {r.r: r.part for r in right.collect()} == dict.fromkeys(range(41), 0) | {100: 100, 102: 102}


def test_records_without_a_key_are_not_grouped(spark, monkeypatch):
    columns = "listing_id long, make string, model string, year int, fuel_type string, transmission string, body_type string"
    rows = [(i, make, "focus", year, "gas", "manual", body) for i, (make, year, body) in enumerate(
        [("ford", 2010, None), (None, 2010, "van"), ("ford", None, "van"), ("ford", 2010, "van")])]
    records, grouped = spark.createDataFrame(rows, columns), []
    plain = linkage.lowest_of_equals

    def seen(side, keys):
        grouped.append(sorted(r.listing_id for r in side.collect()))
        return plain(side, keys)
    monkeypatch.setattr(linkage, "lowest_of_equals", seen)
    for preset, link, ids in (("B1", (0, 0), [0, 3]), ("B2", (3, 3), [3])):
        assert [tuple(r)[:2] for r in linkage.link_by_rules(records, records, preset).collect()] == [link]
        assert grouped[-2:] == [ids, ids]


def test_equal_listings_are_scored_once(spark, tmp_path, monkeypatch):
    """A thousand equal ads on each side make a million pairs, which no stage before the counts may build."""
    dealer = [(i, None, "ford", "f-150", "2015", "gas", "manual", "SUV") for i in range(1000)]
    market = [(i, None, "Ford", "F150", 2015, "Gasoline", "M", "SUV") for i in range(1000)]
    raw = "listing_id long, {} string, {} string, {} string, year {}, {} string, transmission string, {} string, price string, {} string"
    for name, rows, columns in (("dealer_listings", dealer, ("VIN", "manufacturer", "model", "string", "fuel", "type", "odometer")),
                                ("market_listings", market, ("vin", "make_name", "model_name", "int", "fuel_type", "body_type", "mileage"))):
        spark.createDataFrame([(*r, "1", "1") for r in rows], raw.format(*columns)).write.parquet(f"{tmp_path}/{name}.parquet")
    scored = []
    plain = linkage.scored_candidates

    def counted(*args):
        out = plain(*args)
        scored.append(out.count())
        return out

    monkeypatch.setattr(linkage, "scored_candidates", counted)
    assert [tuple(r) for r in linkage.one_to_one(spark, str(tmp_path)).select("id_left", "id_right").collect()] == [(0, 0)]
    funnel = {r.stage: r.value for r in linkage.linkage_funnel(spark, str(tmp_path)).collect()}
    assert funnel["scored_b1"] == funnel["candidates_b1"] == 1_000_000 and funnel["links_b1"] == 1
    assert len(linkage.evaluation_report(spark, str(tmp_path)).collect()) == 3
    assert scored == [1] * len(scored) and len(scored) == 5


@pytest.mark.parametrize("seed", [4, 5])
def test_greedy_equals_sequential_with_tie_clusters(spark, seed, both_ways):
    rng = random.Random(seed)
    edges = {}
    # Complete blocks of equal scores, as identical values produce.
    for block in range(6):
        lefts = rng.sample(range(block * 20, block * 20 + 20), rng.randint(1, 6))
        rights = rng.sample(range(block * 20, block * 20 + 20), rng.randint(1, 6))
        s = rng.choice([1.0, 0.9])
        for l in lefts:
            for r in rights:
                edges[(l, r)] = s
    # Cross edges, some equal to a block's score, that can break a block's isolation.
    for _ in range(25):
        edges[(rng.randint(0, 119), rng.randint(0, 119))] = rng.choice([1.0, 0.95, 0.9, 0.5])
    rows = [(l, r, s) for (l, r), s in edges.items()]
    df = spark.createDataFrame(rows, "id_left long, id_right long, score double")
    got = sorted(tuple(r) for r in R.greedy_one_to_one(df).collect())
    assert got == sequential_greedy(rows)


def test_greedy_of_listings_equals_sequential(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    edges = [(r.id_left, r.id_right, r.sim) for r in linkage.compare_fuzzy(spark, d).collect() if r.sim is not None]
    assert sorted(tuple(r) for r in linkage.greedy_one_to_one(spark, d).collect()) == sequential_greedy(edges)
