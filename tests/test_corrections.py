"""Edge cases of linking, parsing and augmentation on small made-up rows."""

from pyspark.sql import functions as F

from linkwright.functions.similarity import jaro_winkler, jaro_winkler_may_reach
from linkwright.operators import blocking as B
from linkwright.operators import textpairs as TP
from linkwright.plans import linkage

SPECIAL = {"COL", "VAL", "[CLS]", "[SEP]"}


def listings(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, make string, model string, year int, fuel_type string, "
                                       "transmission string, body_type string")


def test_model_similarity_at_the_threshold_links(spark):
    pair = spark.createDataFrame([("sierra", "sierra1500")], "a string, b string")
    got = pair.select(jaro_winkler_may_reach(F.col("a"), F.col("b"), 0.92), jaro_winkler(F.col("a"), F.col("b"))).first()
    assert got[0] and got[1] >= 0.92
    left = listings(spark, [(1, "gmc", "sierra", 2018, "gas", "automatic", None)])
    right = listings(spark, [(7, "gmc", "sierra1500", 2018, "gas", "automatic", None)])
    assert [tuple(r)[:2] for r in linkage.link_by_rules(left, right, "B1").collect()] == [(1, 7)]


def test_links_of_equal_records_are_those_of_all_records(spark, small_dir):
    from linkwright.operators import resolve

    left, right = linkage.aligned(spark, small_dir)
    spec = linkage.RULES["B1"]
    every = linkage.scored_candidates(left, right, spec["keys"], spec["threshold"], spec["weights"], spec["cutoff"])
    full = resolve.one_to_one(every.select("id_left", "id_right", "total_score"))
    assert sorted(map(tuple, linkage.link_by_rules(left, right, "B1").collect())) == sorted(map(tuple, full.collect()))


def test_hot_blocks_give_every_pair_once(spark):
    left = spark.range(90).select(F.col("id").alias("id_left"), (F.col("id") % 10 == 0).cast("int").alias("k"))
    right = spark.range(70).select(F.col("id").alias("id_right"), (F.col("id") % 7 == 0).cast("int").alias("k"))
    pairs = [tuple(r) for r in B.block_on_keys(left, right, ["k"], pairs_per_task=100).select("id_left", "id_right").collect()]
    assert len(pairs) == 81 * 60 + 9 * 10 == len(set(pairs))


def test_numbers_print_by_their_text(spark):
    cases = {"5.0": "5", "5.678": "5.68", "1.00499999999999": "1.00", "5.00000000001": "5.00", "-2.345": "-2.35",
             "12345678901234567890123456789012.0": "12345678901234567890123456789012", "1234567": "1234567",
             "ab12345": "ID ab12345", "4d": "4d", "COL": "COL"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.n for r in rows.select("t", TP.normalize_token(F.col("t")).alias("n")).collect()} == cases


def test_balanced_pairs_are_numbered_and_mixed(spark, small_dir):
    rows = linkage.balanced_pairs(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert 2 * sum(r.label for r in rows) == len(rows)
    half = rows[:len(rows) // 2]
    assert abs(sum(r.label for r in half) / len(half) - 0.5) < 0.1


def test_block_shares_add_up(spark, small_dir):
    rows = linkage.block_sizes_skew(spark, small_dir).where("preset = 'B1'").orderBy(F.desc("pairs")).collect()
    total = sum(r.pairs for r in rows)
    for r in rows[:20] + rows[-3:]:
        larger = [x.pairs for x in rows if x.pairs >= r.pairs]
        assert r.blocks_at_least == len(larger) and abs(r.top_share - sum(larger) / total) < 1e-9
