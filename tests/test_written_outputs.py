"""Jobs write what their queries return and report matching counts."""

import json
import os

import pytest

from linkwright.plans import linkage, matching


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_linkage_tables(spark, tiny, tmp_path):
    out = str(tmp_path)
    counts = linkage.align_sources_job(spark, tiny, out)
    written = spark.read.parquet(f"{out}/aligned_left").unionByName(spark.read.parquet(f"{out}/aligned_right"))
    assert rows(written) == rows(linkage.align_sources(spark, tiny)) and sum(counts.values()) == written.count()
    counts = linkage.ground_truth_job(spark, tiny, out)
    assert rows(spark.read.parquet(f"{out}/ground_truth")) == rows(linkage.ground_truth(spark, tiny))
    assert counts["key_matches"] >= counts["verified"] > 0
    counts = linkage.linkage_splits_job(spark, tiny, out)
    assert "vin" not in spark.read.parquet(f"{out}/blinded_left").columns
    assert spark.read.parquet(f"{out}/pairs").count() == sum(counts.values())


def test_links_and_report(spark, tiny, tmp_path):
    out = str(tmp_path)
    links = rows(linkage.rule_links_b1(spark, tiny))
    counts = linkage.rule_links_job(spark, tiny, out)
    assert rows(spark.read.parquet(f"{out}/links_B1")) == links and counts["links"] == len(links)
    # Sources below the limit are kept whole, so the scoped links are all links.
    counts = linkage.rule_links_scoped_job(spark, tiny, out)
    assert rows(spark.read.parquet(f"{out}/links_scoped")) == links
    assert counts["left"] + counts["right"] == linkage.align_sources(spark, tiny).count()
    assert linkage.evaluation_report_job(spark, tiny, out) == 3
    report = spark.read.option("header", True).csv(f"{out}/report")
    assert [float(r.f1) for r in report.collect()] == [r.f1 for r in linkage.evaluation_report(spark, tiny).collect()]


def test_earlier_output_is_never_replaced(spark, tiny, tmp_path):
    linkage.ground_truth_job(spark, tiny, str(tmp_path))
    with pytest.raises(Exception, match="(?i)exists"):
        linkage.ground_truth_job(spark, tiny, str(tmp_path))
