"""Ground truth from a hidden identifier.

Reposts are collapsed with a grouped ``min(struct(...))``: the aggregate is
partial on the map side, so an identifier shared by a huge number of
listings never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.functions import cleaning as C


def identifier_columns(aligned: DataFrame) -> DataFrame:
    """Per record: the identifier under the strict and under the plain alphabet."""
    return aligned.select(
        "source", "listing_id",
        C.clean_identifier(F.col("vin"), C.VIN_ALPHABET).alias("vin_strict"),
        C.clean_identifier(F.col("vin"), C.PLAIN_ALPHABET).alias("vin_plain"),
    )


def first_per_key(df: DataFrame, key: str | list[str], order: str, carry: list[str] = (),
                  count_name: str | None = None) -> DataFrame:
    """Drop null keys and keep the first record per key, ordered by ``order``.

    ``carry`` columns ride along with the winning record.  With
    ``count_name`` the number of records sharing the key is reported too.
    """
    keys = [key] if isinstance(key, str) else list(key)
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carry]))
    aggs = [first.alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = nonnull.groupBy(*keys).agg(*aggs)
    expanded = [F.col(f"_first.{c}").alias(c) for c in [order, *carry]]
    return out.select(*keys, *expanded, *([count_name] if count_name else []))


def first_per_vin(aligned: DataFrame, carry: list[str] = (), within: tuple[str, ...] = ("source",)) -> DataFrame:
    """Per (source, plain identifier): the lowest listing id and the repost count.

    Records of a single source need nothing in ``within``.
    """
    keyed = aligned.withColumn("vin_plain", C.clean_identifier(F.col("vin"), C.PLAIN_ALPHABET))
    return first_per_key(keyed, [*within, "vin_plain"], "listing_id", list(carry), "reposts")


def vin_key_join(aligned_left: DataFrame, aligned_right: DataFrame) -> DataFrame:
    """Join the de-duplicated sources on the plain identifier (no verification).

    Each side is one source, so it is grouped by the identifier alone: the join then finds
    both sides partitioned by its key and shuffles neither again.
    """
    left = first_per_vin(aligned_left, ["make", "year"], within=()).select(
        "vin_plain", F.col("listing_id").alias("id_left"),
        F.col("make").alias("make_left"), F.col("year").alias("year_left"))
    right = first_per_vin(aligned_right, ["make", "year"], within=()).select(
        "vin_plain", F.col("listing_id").alias("id_right"),
        F.col("make").alias("make_right"), F.col("year").alias("year_right"))
    return left.join(right, "vin_plain", "inner").select(
        "vin_plain", "id_left", "id_right", "make_left", "make_right", "year_left", "year_right")


def verified(make_l: Column, make_r: Column, year_l: Column, year_r: Column,
             year_tolerance: int = 1) -> Column:
    """Makes equal or both null; both years present and at most ``year_tolerance`` apart.

    A null-safe equality would become a key of the join below it, which then shuffles
    records again that are already partitioned by identifier.
    """
    same_make = F.coalesce(make_l == make_r, make_l.isNull() & make_r.isNull())
    return same_make & year_l.isNotNull() & year_r.isNotNull() & \
        (F.abs(year_l - year_r) <= year_tolerance)


def ground_truth(aligned_left: DataFrame, aligned_right: DataFrame,
                 year_tolerance: int = 1) -> DataFrame:
    """True matches: identifier-joined pairs whose make and year also agree; label 1."""
    joined = vin_key_join(aligned_left, aligned_right)
    return joined.filter(verified(F.col("make_left"), F.col("make_right"),
                                  F.col("year_left"), F.col("year_right"), year_tolerance)) \
        .select("id_left", "id_right", F.lit(1).alias("label"))
