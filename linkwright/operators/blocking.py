"""Candidate generation by blocking keys.

The number of candidate pairs in a block is ``n_left * n_right``, so a few
hot blocks (one popular make and year) can dominate the whole join while
being small in bytes; adaptive execution splits partitions by input bytes
and would not notice.  ``block_on_keys`` therefore sizes every block first
(a cheap partial aggregation), and splits each hot block into salted
sub-blocks: either side is spread over ``s`` salts and replicated to those of
the other side, so every pair is produced exactly once, in one of ``s * s``
sub-blocks of about ``pairs_per_task`` pairs at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.functions.draws import hash64

# Blocking presets: the keys each one blocks on.
PRESETS = {
    "B1": ("make", "year"),
    "B2": ("make", "year", "body_type"),
    "notebook": ("make", "model", "year"),
}

DEFAULT_PAIRS_PER_TASK = 2_000_000
PAIRS_PER_PARTITION = 400_000
MAX_PARTITIONS = 100_000
BROADCAST_HOT_BLOCKS = 200_000


def _nonnull(df: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond) if cond is not None else df


def block_sizes(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Per block present on both sides: ``n_left``, ``n_right`` and ``pairs``."""
    keys = list(keys)
    nl = _nonnull(left, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_left"))
    nr = _nonnull(right, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_right"))
    return nl.join(nr, keys).withColumn("pairs", F.col("n_left") * F.col("n_right"))


def block_label(keys) -> "F.Column":
    """Readable block name: key values joined by '|'."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def block_on_keys(left: DataFrame, right: DataFrame, keys,
                  pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
                  pairs_per_partition: int = PAIRS_PER_PARTITION) -> DataFrame:
    """All pairs that agree on every key; null keys never pair.

    ``left`` carries ``id_left``, ``right`` carries ``id_right``; both carry
    the key columns under the same names.  Other columns are kept.

    Both sides are hash-partitioned on ``(keys, salt)`` into enough
    partitions for the estimated number of pairs, so the join runs without
    a further exchange and the pairs spread over tasks even when the inputs
    are small in bytes.
    """
    keys = list(keys)
    lk = _nonnull(left, keys)
    rk = _nonnull(right, keys)
    sizes = block_sizes(lk, rk, keys)
    stats = sizes.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("total"),
                      F.count_if(F.col("pairs") > pairs_per_task).alias("hot")).first()
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    n_out = int(max(parallelism, min(MAX_PARTITIONS, math.ceil(stats["total"] / pairs_per_partition))))
    if stats["hot"] == 0:
        # Constant salts would drop out of the join's keys, and both sides would be exchanged again.
        ls, rs, on = lk, rk, keys
    else:
        hot = sizes.filter(F.col("pairs") > pairs_per_task).select(
            *keys,
            F.ceil(F.sqrt(F.col("pairs") / F.lit(pairs_per_task))).cast("int").alias("_salts"))
        hot_side = F.broadcast(hot) if stats["hot"] <= BROADCAST_HOT_BLOCKS else hot
        salts = F.coalesce("_salts", F.lit(1))

        def salted(df, id_col, own, other):
            return df.join(hot_side, keys, "left") \
                .withColumn(own, F.pmod(hash64(0, "salt", F.col(id_col)), salts.cast("long")).cast("int")) \
                .withColumn(other, F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")

        ls = salted(lk, "id_left", "_salt_l", "_salt_r")
        rs = salted(rk, "id_right", "_salt_r", "_salt_l")
        on = keys + ["_salt_l", "_salt_r"]
    ls = ls.repartition(n_out, *on)
    rs = rs.repartition(n_out, *on)
    return ls.join(rs, on).drop("_salt_l", "_salt_r")


def value_pairs(left: DataFrame, right: DataFrame, keys, a: str, b: str) -> DataFrame:
    """Distinct non-null values of ``a`` and ``b`` that meet in some block, without building record pairs."""
    keys = list(keys)
    return _nonnull(left, [*keys, a]).select(*keys, a).distinct() \
        .join(_nonnull(right, [*keys, b]).select(*keys, b).distinct(), keys).select(a, b).distinct()


def block_on_predicates(left: DataFrame, right: DataFrame, predicates) -> DataFrame:
    """Distinct pairs sharing a key under at least one predicate.

    ``predicates`` maps a name to a ``Column`` expression over a record's
    fields that yields an array of keys (null or empty for none).  Each side
    is exploded to ``(predicate, key)`` in one pass and the two are joined
    as blocks (with hot keys salted); the result counts how many predicates
    each pair shares a key under.
    """
    def keyed(df, id_col):
        per = F.array(*[F.struct(F.lit(n).alias("_pred"), e.alias("_keys")) for n, e in predicates.items()])
        return df.select(id_col, F.explode(per).alias("_p")) \
            .select(id_col, F.col("_p._pred").alias("_pred"), F.explode("_p._keys").alias("_key")) \
            .filter(F.col("_key").isNotNull()).distinct()

    kl = keyed(left, "id_left")
    kr = keyed(right, "id_right")
    # Keys are blocks: sized and salted like key blocking, so a hot key is split.
    pairs = block_on_keys(kl, kr, ["_pred", "_key"]).select("id_left", "id_right", "_pred").distinct()
    return pairs.groupBy("id_left", "id_right").agg(
        F.count(F.lit(1)).cast("int").alias("n_predicates"))
