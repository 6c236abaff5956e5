"""Links between the two feeds kept current while ads stream in.

The market feed is a fixed table, so the best listing of an ad is known as soon as the
ad arrives: no other ad changes it.  What can change is who wins a listing.  The link
table therefore holds one row per linked market listing, with the best ad so far (by
score, then by the lower id).  A batch finds the best listing of each of its ads,
and the table keeps the better of the old and the new winner; a beaten link is gone and
its ad gets no other.  Since the better of two winners does not depend on their order,
neither do the links depend on the order of arrival, on the cutting into batches or on ads that
come again.

Every batch writes the whole table, three numbers per link, as a new version.  A batch
repeated after a stop starts again from the version of the batch before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators import align as A
from linkwright.operators import resolve as R
from linkwright.plans import linkage
from linkwright.session import materialize, scratch_path
from linkwright.sources.tables import read_table
from linkwright.streaming.batches import (bounded_stream, finished_folders, new_folder, remove_folder,
                                          stream_source_path)

log = logging.getLogger(__name__)

LINKS = "id_left long, id_right long, total_score double"
MAX_ADS = 1_000_000


def read_links(spark: SparkSession, out_path: str, before: int | None = None) -> DataFrame:
    """The newest version of the link table, or the newest one before a batch."""
    folders = {n: f for n, f in finished_folders(spark, out_path).items() if before is None or n < before}
    return spark.read.schema(LINKS).parquet(folders[max(folders)]) if folders else spark.createDataFrame([], LINKS)


def merge_links(now: DataFrame, new: DataFrame) -> DataFrame:
    """Per market listing the better of the links in both tables."""
    both = now.unionByName(new.select(*now.columns))
    return R.best_per(both, "id_right", "id_left", "total_score").select("id_left", "id_right", "total_score")


def run_stream(spark: SparkSession, source_path: str, schema, market: DataFrame, out_path: str,
               checkpoint_path: str, max_rows: int = MAX_ADS, preset: str = "B1") -> None:
    """Link all ads that have arrived under ``source_path`` with the aligned ``market`` records, and stop.

    Of the versions written in this run, all but the last two are removed on the way.
    """
    rules = linkage.RULES[preset]
    market = materialize(linkage.lowest_of_equals(market, rules["keys"]))
    stream = bounded_stream(spark, source_path, schema, f"{checkpoint_path}/ads", max_rows)
    made: list[str] = []

    def each_batch(batch: DataFrame, number: int) -> None:
        ads = linkage.lowest_of_equals(A.align_source(batch, A.DEALER_SPEC, linkage.RULE_FIELDS), rules["keys"])
        scored = linkage.scored_candidates(ads, market, rules["keys"], rules["threshold"], rules["weights"],
                                           rules["cutoff"])
        links = merge_links(read_links(spark, out_path, before=number), R.one_to_one(scored))
        made.append(new_folder(spark, out_path, number))
        links.write.parquet(made[-1])
        log.info("links up to date with batch %d", number)
        if len(made) > 2:
            remove_folder(spark, made.pop(0))

    stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint_path}/linked") \
        .trigger(availableNow=True).start().awaitTermination()


def link_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_rows: int = MAX_ADS) -> DataFrame:
    """Rule links of both feeds, with ``dealer_listings`` read as a stream of bounded batches."""
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "link-stream")
    market = A.align_source(read_table(spark, data_dir, linkage.RIGHT_TABLE), A.MARKET_SPEC, linkage.RULE_FIELDS)
    schema = read_table(spark, data_dir, linkage.LEFT_TABLE).schema
    run_stream(spark, stream_source_path(data_dir, linkage.LEFT_TABLE), schema, market, f"{base}/links",
               f"{base}/checkpoint", max_rows)
    return read_links(spark, f"{base}/links")
