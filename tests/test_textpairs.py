"""Text-pair parsing, signals and rewriting on small built lines, odd ones included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkwright.operators import sampling as S
from linkwright.operators import textpairs as TP


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "train", l) for i, l in enumerate(lines)],
                                 "line_id long, split string, line string")


def test_parse_pair_lines_flags_errors(spark):
    rows = lines_df(spark, ["COL a VAL x\tCOL a VAL y\t1", "no tabs here", "a\tb\tyes",
                            "   ", "a\tb\tc\t 0 ", "a\tb\t1.0"])
    got = {r["line_id"]: (r["left_text"], r["right_text"], r["label"], r["error"])
           for r in TP.parse_pair_lines(rows).collect()}
    assert got[0] == ("COL a VAL x", "COL a VAL y", 1, None)
    assert got[1] == ("no tabs here", None, None, "missing_field")
    assert got[2][3] == "bad_label"
    assert 3 not in got
    assert got[4] == ("a\tb", "c", 0, None)
    assert got[5][3] == "bad_label"


def test_structure_and_repetition(spark):
    rows = lines_df(spark, ["COL a VAL x COL b VAL y\t)(\t1", "a b c a b c\t(()\t1", "a\tb\x01\t0"])
    parsed = TP.parse_pair_lines(rows)
    s = {r["line_id"]: r for r in TP.structure_signals(parsed).collect()}
    assert s[0]["value_len_left"] == 13 and not s[0]["unbalanced"]
    assert s[1]["unbalanced"] and s[2]["control_char"]
    g = {r["line_id"]: r["max_repeat"] for r in TP.ngram_repetition(parsed).collect()}
    assert g[1] == 2 and g[2] == 0


def test_repetition_takes_the_words_once_per_text(spark):
    found = TP.ngram_repetition(TP.parse_pair_lines(lines_df(spark, ["a b c a b c\ta b c\t1"])))
    assert found.first()["max_repeat"] == 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1


def test_normalize_tokens(spark):
    rows = lines_df(spark, ["5.0 5.678 ab12345 1234567 4d COL\tx\t1"])
    r = TP.normalize_tokens(TP.parse_pair_lines(rows)).first()
    assert r["left_text"] == "5 5.68 ID ab12345 1234567 4d COL"


def test_pair_attributes_order_and_last_value(spark):
    rows = lines_df(spark, ["COL b VAL 1 COL a VAL 2 COL b VAL 3\tCOL c VAL z\t1",
                            "COL a VAL x\tCOL a VAL y\t0"])
    got = {(r["line_id"], r["attr"]): (r["pos"], r["v1"], r["v2"])
           for r in TP.pair_attributes(TP.parse_pair_lines(rows)).collect()}
    assert got[(0, "b")] == (0, "3", "")
    assert got[(0, "a")] == (1, "2", "")
    assert got[(0, "c")] == (2, "", "z")
    assert got[(1, "a")] == (1, "x", "y")
    order = TP.attribute_order(TP.parse_pair_lines(rows))
    assert sorted(order.collect()) == [("a", 1), ("b", 0), ("c", 2)]


def test_tag_entities_leftmost_longest(spark):
    rows = spark.createDataFrame([(0, "COL m VAL Ford Focus 2019", "x", 1)],
                                 "line_id long, left_text string, right_text string, label int")
    gaz = spark.createDataFrame([("ford", "ORG"), ("ford focus", "PRODUCT"), ("2019", "DATE"),
                                 ("focus", "PRODUCT")], "phrase string, entity_type string")
    r = TP.tag_entities(rows, gaz, "product").first()
    assert r["left_text"] == "COL m VAL PRODUCT Ford Focus NUM 2019"


def test_summarize_keeps_markers_and_budget(spark):
    rows = spark.createDataFrame([(0, "COL a VAL x y z x", "COL a VAL y", 1)],
                                 "line_id long, left_text string, right_text string, label int")
    index = spark.createDataFrame([("x", 1, 2.0), ("y", 1, 1.0), ("z", 1, 3.0)], "term string, df long, idf double")
    r = TP.summarize_pairs(rows, index, [], max_len=4).first()
    # Two markers leave room for two tokens: x (2 x 2.0) and z (1 x 3.0); the name a scores 0.
    assert r["left_text"] == "COL VAL x z"
    assert r["right_text"] == "COL a VAL y"


def test_assign_record_ids_dense(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = S.assign_record_ids(df, ["k"], partitions=5).collect()
    assert sorted(r["record_no"] for r in got) == list(range(1000))
    assert all(r["record_no"] == r["k"] for r in got)


def test_stratified_split_counts(spark):
    pairs = spark.createDataFrame([(i, i, 1 if i % 3 == 0 else 0) for i in range(301)],
                                  "id_left long, id_right long, label int")
    out = S.stratified_split(pairs, seed=5)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    for label, n in ((1, 101), (0, 200)):
        assert counts[(label, "test")] == round(0.15 * n)
        assert counts[(label, "valid")] == round(0.15 * n)
        assert sum(counts[(label, s)] for s in ("train", "valid", "test")) == n


def test_random_pairs_avoid_excluded(spark):
    left = spark.range(0, 20).withColumnRenamed("id", "id_left")
    right = spark.range(0, 20).withColumnRenamed("id", "id_right")
    excluded = spark.createDataFrame([(i, i) for i in range(20)], "id_left long, id_right long")
    got = S.random_pairs(left, right, excluded, 50, seed=1).collect()
    pairs = {(r["id_left"], r["id_right"]) for r in got}
    assert len(pairs) == 50 and all(a != b for a, b in pairs)


def test_random_pairs_join_excluded_ones_only_if_few_are_left(spark, monkeypatch):
    left = spark.range(0, 4).withColumnRenamed("id", "id_left")
    right = spark.range(0, 4).withColumnRenamed("id", "id_right")
    # Repeated pairs, unknown ids and nulls take no possible pair away.
    excluded = spark.createDataFrame([(0, 0), (0, 0), (1, 2), (9, 1), (1, 9), (None, 1), (None, None)], "id_left long, id_right long")
    got = [tuple(r) for r in S.random_pairs(left, right, excluded, 14, seed=1).collect()]
    assert sorted(got) == [(i, j) for i in range(4) for j in range(4) if (i, j) not in ((0, 0), (1, 2))]
    with pytest.raises(ValueError, match="only 14 distinct pairs"):
        S.random_pairs(left, right, excluded, 15, seed=1)
    monkeypatch.setattr(S, "count_known_pairs", None)
    assert S.random_pairs(left, right, excluded, 9, seed=1).count() == 9


def test_large_lookup_tables_give_the_same_result(spark):
    rows = TP.parse_pair_lines(lines_df(spark, ["COL a VAL red ford focus\tCOL a VAL ford\t1",
                                                "COL a VAL\tCOL a VAL x ford\t0"]))
    index = spark.createDataFrame([("ford", 1.5), ("focus", 2.0)], "term string, idf double")
    words = spark.createDataFrame([("ford", 3.0), ("red", 5.0)], "word string, zipf double")
    for signal, table in ((TP.mean_tfidf, index), (TP.lexicon_signals, words)):
        shuffled = signal(rows, table, broadcast_bytes=0)
        assert sorted(shuffled.collect()) == sorted(signal(rows, table).collect())


def test_more_text_is_summarized_in_more_tasks(spark, monkeypatch):
    rows = spark.range(40).selectExpr("id line_id", "concat('COL a VAL x y', id) left_text", "'COL a VAL y' right_text", "1 label")
    index = spark.createDataFrame([("x", 2.0), ("y", 1.0)], "term string, idf double")
    monkeypatch.setattr(TP, "TASK_TEXT", 100)
    short = TP.summarize_pairs(rows, index, [], 3)
    assert {(r.left_text, r.right_text) for r in short.collect()} == {("COL VAL x", "COL VAL y")}
    # 1,070 bytes
    assert re.search(r"RepartitionByExpression \[line_id#\d+L\], 11\b", short._jdf.queryExecution().analyzed().toString())


def test_summaries_read_their_lines_only_twice(spark):
    rows = spark.createDataFrame([(1, "COL a VAL x y", "COL a VAL y", 1)], "line_id long, left_text string, right_text string, label int")
    index = spark.createDataFrame([("x", 2.0), ("y", 1.0)], "term string, idf double")
    short = TP.summarize_pairs(rows, index, [], 3)
    assert [(r.left_text, r.right_text) for r in short.collect()] == [("COL VAL x", "COL VAL y")]
    # Each line goes in once for its tokens and once for its other columns, and the index once.
    assert short._jdf.queryExecution().analyzed().toString().count("LogicalRDD") == 3
