"""Laws of samples, learned blocking, matcher selection and the filter of synthetic pairs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkwright.functions import cleaning as C
from linkwright.operators import learn as LR
from linkwright.operators import sampling as S
from linkwright.operators import textpairs as TP
from linkwright.plans import linkage
from linkwright.plans import textpairs as TXT


def test_samples_have_their_size_and_repeat(spark):
    rows = spark.range(500).select(F.col("id").alias("n"))
    for n in (0, 37, 900):
        first = {r.n for r in S.sample_rows(rows, n, "n", 5).collect()}
        assert len(first) == min(n, 500) and first == {r.n for r in S.sample_rows(rows.repartition(7), n, "n", 5).collect()}
    assert {r.n for r in S.sample_rows(rows, 37, "n", 6).collect()} != {r.n for r in S.sample_rows(rows, 37, "n", 5).collect()}


def test_sample_per_label_caps_each_label(spark):
    pairs = spark.range(300).select(F.col("id").alias("id_left"), F.col("id").alias("id_right"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    assert Counter(r.label for r in S.sample_per_label(pairs, 50, 1).collect()) == {0: 50, 1: 30}


def test_required_rows_stay_in_a_small_sample(spark):
    rows = spark.range(400).select(F.col("id").alias("listing_id"))
    need = spark.createDataFrame([(i,) for i in (3, 77, 399, 5000)], "id_left long")
    for extra, total, size in ((20, None, 23), (None, 60, 60), (0, None, 3)):
        kept = {r.listing_id for r in S.sample_with_required(rows, need, "listing_id", 1, extra, total).collect()}
        assert len(kept) == size and {3, 77, 399} <= kept


def test_contrast_negatives_differ_in_make(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = linkage.contrast_negatives(spark, folder, floor=10 ** 6, target=200).collect()
    makes = {(r.source, r.listing_id): r.make for r in linkage.align_sources(spark, folder).collect()}
    train = {(r.id_left, r.id_right) for r in linkage.linkage_splits(spark, folder).where("split = 'train'").collect()}
    added = [r for r in rows if (r.id_left, r.id_right) not in train]
    assert added and all(r.label == 0 and makes["left", r.id_left] != makes["right", r.id_right] for r in added)


def test_learned_blocking_covers_its_share_of_matches(spark):
    # Made-up records: models agree in 90 of 100 matches, makes in the others.
    fields = {"make": "string", "model": "string"}
    matches = [(f"make{i}" if i >= 90 else f"a{i}", f"model{i}", f"make{i}" if i >= 90 else f"b{i}",
                f"model{i}" if i < 90 else f"other{i}") for i in range(100)]
    table = spark.createDataFrame(matches, "make_l string, model_l string, make_r string, model_r string")
    left, right = (table.select(*[F.col(f"{f}_{s}").alias(f) for f in fields]) for s in "lr")
    preds = {n: p for n, p in LR.predicate_keys(tuple(fields)).items() if n in ("make:whole", "model:whole")}
    chosen = {c["predicate"]: c for c in LR.learn_blocking(table, left, right, preds)}
    assert chosen.keys() == {"make:whole", "model:whole"}
    assert chosen["model:whole"]["coverage"] == 0.9 and chosen["make:whole"]["coverage"] == pytest.approx(0.1)
    assert len(LR.learn_blocking(table, left, right, preds, recall=0.85)) == 1


def test_matcher_with_best_validation_is_selected(spark):
    def rows(start: int):
        return spark.createDataFrame([(f"COL a VAL x{i}", f"COL a VAL x{i}" if i % 2 else f"COL a VAL y{i}", i % 2)
                                      for i in range(start, start + 60)], "left_text string, right_text string, label int")
    _, threshold, steps = LR.fit_text_matcher(rows(0), rows(100), rows(200))
    best = max(steps, key=lambda s: (s["valid_f1"], -s["step"]))
    assert best["valid_f1"] == best["test_f1"] == 1.0 and threshold == best["threshold"] and threshold * 20 == int(threshold * 20)


def test_every_reason_for_rejection(spark):
    """Made-up candidate lines, each with one fault or a reason to pass."""
    def line(value: str, label: str = "1") -> str:
        return f"COL name VAL {value}\tCOL name VAL river\t{label}"

    known = "river stone cloud"
    cases = {1: (line(known), []), 2: (line("river " * 40), ["too_long", "dup_ngrams"]), 3: (line("river\x07 stone"), ["control_char"]),
             4: (line("river (stone"), ["unbalanced_brackets"]), 5: (line("xq zw vk jj"), ["low_dict_hit", "low_zipf_entropy"]),
             6: ("no tabs here", ["bad_format"]), 7: (line("xq (zw", "0"), []), 8: (line("orig ((inal"), []),
             9: (line(known, "maybe"), [])}
    table = spark.createDataFrame([(i, text) for i, (text, _) in cases.items()], "line_id long, line string")
    originals = spark.createDataFrame([(1, " " + cases[8][0])], "line_id long, line string")
    lexicon = spark.createDataFrame([(w, 5.0) for w in ("col", "name", "val", "river", "stone", "cloud")], "word string, zipf double")
    index = TP.tfidf_index(TP.parse_pair_lines(table.where("line_id < 5")), min_df=1)
    signals = TXT.signals(TP.parse_pair_lines(table), index, lexicon)
    fixed = {"max_len": 60, "max_repeat": 5, "min_tfidf": 0.0, "min_dict_hit": 0.7, "min_zipf": 3.6}
    limits = TXT.thresholds_from(signals, fixed=fixed)
    assert limits.first().asDict() == fixed
    found = {r.line_id: (r.kept, r.reasons) for r in TXT.filter_pairs(table, originals, index, lexicon, limits).collect()}
    assert found == {i: (not reasons, reasons) for i, (_, reasons) in cases.items()}
    high = TXT.thresholds_from(signals, fixed=fixed | {"min_tfidf": 1e9})
    assert TXT.filter_pairs(table, originals, index, lexicon, high).where("line_id = 1").first().reasons == ["low_tfidf"]
    every, positive = (TXT.thresholds_from(signals, labels=x).first() for x in (None, (1,)))
    assert every != positive
    with pytest.raises(ValueError, match="no such limit"):
        TXT.thresholds_from(signals, fixed={"longest": 3})


def test_case_can_be_kept(spark):
    table = spark.createDataFrame([(" Ab ",), ("NaN",), (" none ",), (None,)], "x string")
    for lower, word in ((True, "ab"), (False, "Ab")):
        assert [r[0] for r in table.select(C.standardize(F.col("x"), lower=lower)).collect()] == [word, None, None, None]


def test_labels_as_written(spark):
    table = spark.createDataFrame([("a\tb\t2",), ("a\tb\t 1 ",), ("a\tb\tyes",), ("a\tb\t1.0",)], "line string")
    assert [r[0] for r in table.select(TP.written_label("line")).collect()] == [2, 1, None, None]
