"""The linkage jobs agree with independent DuckDB statements of the same rules."""

import glob
import os

import duckdb
import pandas as pd
import pytest

from linkwright.operators import truth as T
from linkwright.plans import linkage, linkage_sql


def duck(data_dir, sql):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def normalized(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind in "iuf" or str(df[c].dtype) in ("Int64", "Int32", "Float64"):
            v = pd.to_numeric(df[c]).astype("float64")
            df[c] = ["None" if pd.isna(x) else "%.6f" % x for x in v]
        else:
            df[c] = ["None" if x is None or (isinstance(x, float) and pd.isna(x)) else str(x)
                     for x in df[c]]
    return df.sort_values(list(df.columns)).reset_index(drop=True)


CASES = [
    ("align_sources", linkage.align_sources, linkage_sql.ALIGN_SOURCES_SQL),
    ("ground_truth", linkage.ground_truth, linkage_sql.GROUND_TRUTH_SQL),
    ("rule_links_b1", linkage.rule_links_b1, linkage_sql.RULE_LINKS_B1_SQL),
    ("rule_links_b2", linkage.rule_links_b2, linkage_sql.RULE_LINKS_B2_SQL),
    ("rule_links_relaxed", linkage.rule_links_relaxed, linkage_sql.RULE_LINKS_RELAXED_SQL),
    ("top_values", linkage.top_values, linkage_sql.TOP_VALUES_SQL),
    ("block_sizes", linkage.block_sizes, linkage_sql.BLOCK_SIZES_SQL),
    ("compare_fuzzy", linkage.compare_fuzzy, linkage_sql.COMPARE_FUZZY_SQL),
    ("vin_key_join", linkage.vin_key_join, linkage_sql.VIN_KEY_JOIN_SQL),
    ("linkage_funnel", linkage.linkage_funnel, linkage_sql.LINKAGE_FUNNEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_oracle(spark, data_root, name, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    got = normalized(job(spark, data_dir).toPandas())
    want = duck(data_dir, sql)
    want.columns = got.columns
    assert got.equals(normalized(want))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    a = normalized(linkage.rule_links_b1(spark, data_dir).toPandas())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = normalized(linkage.rule_links_b1(spark, data_dir).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a.equals(b)


@pytest.mark.parametrize("job", [linkage.rule_links_b1, linkage.compare_fuzzy, linkage.ground_truth])
def test_key_blocked_plans_have_no_pair_explosion_or_row_udfs(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_counts_match_duckdb(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r["table_name"], r["column_name"]): (r["null_count"], r["distinct_count"], r["total_rows"])
           for r in linkage.profile_columns(spark, data_dir).collect()}
    con = duckdb.connect()
    want = {}
    for table in ("dealer_listings", "market_listings"):
        path = os.path.join(data_dir, f"{table}.parquet")
        cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]
        for c in cols:
            n_null, n_distinct, n = con.execute(
                f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}"), count(*) FROM read_parquet(\'{path}\')'
            ).fetchall()[0]
            want[(table, c)] = (n_null, n_distinct, n)
    assert got == want


def test_truth_shuffles_each_source_once(spark):
    columns = "source string, listing_id long, vin string, make string, year int"
    vins = [f"{c}BCDE234567890{i:03}" for i, c in enumerate("FGHJK")]  # made up
    left = [(1, vins[0], "ford", 2010), (2, vins[0], "audi", 2010), (3, vins[1], None, 2010), (4, vins[2], None, 2010),
            (5, vins[3], "ford", None), (6, None, "ford", 2010), (7, vins[4], "ford", 2010)]
    right = [(1, vins[0], "ford", 2011), (3, vins[1], None, 2010), (4, vins[2], "ford", 2010), (5, vins[3], "ford", 2010),
             (6, None, "ford", 2010), (7, vins[4], "ford", 2012)]
    sides = [spark.createDataFrame([(name, *r) for r in rows], columns) for name, rows in (("left", left), ("right", right))]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        truth = T.ground_truth(*sides)
        plan = truth._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, truth.collect())) == [(1, 1, 1), (3, 3, 1)]
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
