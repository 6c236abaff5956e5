"""Record numbering, seeded sampling, negatives and stratified splits.

Exact ranks over a whole table never use an unpartitioned window.  Instead
``assign_record_ids`` range-partitions and sorts the rows, cuts lineage with
a checkpoint so partition contents are fixed, counts rows per partition (a
table with one row per partition) and adds each partition's offset.  Every
random choice is a hash of ``(seed, purpose, key)`` so results do not
depend on partitioning and survive recomputation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from linkwright.functions.draws import hash64, index_below
from linkwright.session import materialize

_POS_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def assign_record_ids(df: DataFrame, order: list[str | Column], id_name: str = "record_no",
                      partitions: int | None = None) -> DataFrame:
    """Dense 0-based numbers in the given order (which must be total)."""
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged)
    mid = F.monotonically_increasing_id()
    pos = ranged.withColumn("_mid", mid).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _POS_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    # One row per partition: bounded by the partition count, so broadcast is safe.
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)),
                           F.lit(0)))
    out = pos.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.withColumn(id_name, F.col("_off") + F.col("_pos")).drop("_mid", "_pid", "_pos", "_off")


def first_n_by(df: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order, without a global window."""
    numbered = assign_record_ids(df, order, "_rank")
    return numbered.filter(F.col("_rank") < n).drop("_rank")


def sample_rows(df: DataFrame, n: int, id_col: str, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement.

    With a seed the sample is uniform and repeatable; without one it is the
    ``n`` lowest ids.  ``n`` is a sample size chosen by the user, so the
    top-n plan (``TakeOrderedAndProject``) keeps at most ``n`` rows per task.
    """
    if seed is None:
        return df.orderBy(F.col(id_col)).limit(n)
    h = hash64(seed, "sample_rows", F.col(id_col))
    return df.withColumn("_h", h).orderBy("_h", id_col).limit(n).drop("_h")


def sample_per_label(pairs: DataFrame, n: int, seed: int, label: str = "label",
                     keys: tuple[str, ...] = ("id_left", "id_right")) -> DataFrame:
    """At most ``n`` rows per label, uniformly by seed.

    ``row_number() <= n`` plans as a window group limit that keeps only ``n``
    rows per label in each task before the shuffle.
    """
    h = hash64(seed, "per_label", *[F.col(k) for k in keys])
    w = W.partitionBy(label).orderBy(F.col("_h"), *[F.col(k) for k in keys])
    return pairs.withColumn("_h", h).withColumn("_rn", F.row_number().over(w)) \
        .filter(F.col("_rn") <= n).drop("_h", "_rn")


def sample_with_required(records: DataFrame, required_ids: DataFrame, id_col: str,
                         seed: int, extra: int | None = 30000,
                         total: int | None = None) -> DataFrame:
    """All required ids that exist, plus a seeded buffer of other records.

    The buffer is ``extra`` records, or ``total - required`` when a total is
    given (never below zero).  Returns ``(id_col, required)``.
    """
    ids = records.select(id_col)
    req = ids.join(required_ids.select(F.col(required_ids.columns[0]).alias(id_col)).distinct(),
                   id_col, "left_semi")
    if total is not None:
        n_req = req.count()
        budget = max(0, total - n_req)
    else:
        budget = int(extra or 0)
    others = ids.join(req, id_col, "left_anti")
    buffer = sample_rows(others, budget, id_col, seed) if budget > 0 else others.limit(0)
    return req.select(id_col, F.lit(True).alias("required")).unionByName(
        buffer.select(id_col, F.lit(False).alias("required")))


def count_known_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame) -> int:
    """The number of distinct ``pairs`` whose ids both sides have."""
    return pairs.join(left.select("id_left"), "id_left", "left_semi") \
        .join(right.select("id_right"), "id_right", "left_semi").distinct().count()


def random_pairs(left_ids: DataFrame, right_ids: DataFrame, excluded: DataFrame, n: int,
                 seed: int, purpose: str = "negatives", allowed: Column | None = None,
                 left_cols: list[str] = (), right_cols: list[str] = ()) -> DataFrame:
    """``n`` distinct uniform (id_left, id_right) pairs that are not in ``excluded``.

    Draws are ``spark.range`` rows hashed to dense record numbers of each
    side and resolved by two equi-joins, so nothing is a cross join.  Each
    round draws as many more as the share of usable draws so far calls for; the
    job fails only after so many draws that every pair has come up.  ``allowed`` filters candidate pairs (it may use
    ``left_cols`` and ``right_cols``, carried from each side).
    """
    spark = left_ids.sparkSession
    if n <= 0:
        return spark.createDataFrame([], "id_left long, id_right long")
    lnum = assign_record_ids(left_ids.select("id_left", *left_cols), ["id_left"], "_lno")
    rnum = assign_record_ids(right_ids.select("id_right", *right_cols), ["id_right"], "_rno")
    n_left, n_right = lnum.count(), rnum.count()
    if n_left == 0 or n_right == 0:
        raise ValueError(f"cannot draw {n} pairs: one side has no records")
    # Excluded pairs may repeat or have unknown ids; that only matters where few pairs are left.
    if allowed is None and n_left * n_right - excluded.count() < n:
        possible = n_left * n_right - count_known_pairs(excluded, lnum, rnum)
        if possible < n:
            raise ValueError(f"only {possible} distinct pairs exist, {n} requested")
    ex = excluded.select("id_left", "id_right").distinct()
    found = None
    draws = max(64, int(math.ceil(n * 1.25)) + 64)
    offset = 0
    while offset <= 50 * n_left * n_right:
        d = spark.range(offset, offset + draws).select(
            F.col("id").alias("_draw"),
            index_below(n_left, seed, purpose + ":l", F.col("id")).alias("_lno"),
            index_below(n_right, seed, purpose + ":r", F.col("id")).alias("_rno"))
        cand = d.join(lnum, "_lno").join(rnum, "_rno")
        if allowed is not None:
            cand = cand.filter(allowed)
        cand = cand.select("_draw", "id_left", "id_right")
        found = cand if found is None else found.unionByName(cand)
        found = found.groupBy("id_left", "id_right").agg(F.min("_draw").alias("_draw")) \
            .join(ex, ["id_left", "id_right"], "left_anti")
        found = materialize(found)
        have = found.count()
        if have >= n:
            return first_n_by(found, n, ["_draw"]).select("id_left", "id_right")
        offset += draws
        draws = min(100 * draws, int(math.ceil((n - have) * 1.25 * offset / max(have, 1))) + 64)
    raise ValueError(f"fewer than {n} pairs meet the condition")


def random_negatives(left_ids: DataFrame, right_ids: DataFrame, positives: DataFrame,
                     seed: int = 42, n: int | None = None) -> DataFrame:
    """As many uniform non-matching pairs as there are positives; label 0."""
    count = positives.count() if n is None else n
    pairs = random_pairs(left_ids, right_ids, positives, count, seed, "negatives")
    return pairs.withColumn("label", F.lit(0))


def stratified_split(pairs: DataFrame, seed: int = 42, by: str = "label",
                     fractions: tuple[float, float, float] = (0.70, 0.15, 0.15),
                     keys: tuple[str, ...] = ("id_left", "id_right")) -> DataFrame:
    """Disjoint train/valid/test with the ``by`` ratio kept; counts exact per stratum.

    Within each stratum of ``n`` rows, test and valid get ``round(f * n)``
    rows each and train the rest.  Rows are ranked by a seeded hash with the
    dense numbering of :func:`assign_record_ids`, never a per-stratum window
    (a stratum like "label 0" would otherwise be one task).
    """
    key_cols = [F.col(k) for k in keys]
    h = hash64(seed, "split", *key_cols)
    ranked = assign_record_ids(pairs.withColumn("_h", h), [by, "_h", *keys], "_g")
    # One row per stratum: the number of strata is small by construction.
    strata = ranked.groupBy(by).agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("_n"))
    _, f_valid, f_test = fractions
    out = ranked.join(F.broadcast(strata), by).withColumn("_r", F.col("_g") - F.col("_start"))
    n_test = F.round(F.col("_n") * f_test)
    n_valid = F.round(F.col("_n") * f_valid)
    split = F.when(F.col("_r") < n_test, "test") \
        .when(F.col("_r") < n_test + n_valid, "valid").otherwise("train")
    return out.withColumn("split", split).drop("_h", "_g", "_start", "_n", "_r")


def contrast_negatives(labelled: DataFrame, left: DataFrame, right: DataFrame, differ_on: str,
                       seed: int = 42, floor: int = 500, target: int = 1000) -> DataFrame:
    """Top up negatives below ``floor`` to ``target`` with pairs differing on ``differ_on``.

    ``left``/``right`` carry ``id_left``/``id_right`` and the field; the field
    must differ null-safely.  Returns the input rows plus the new ones, with
    ``added`` marking new rows.
    """
    base = labelled.select("id_left", "id_right", "label", F.lit(False).alias("added"))
    n_neg = labelled.filter(F.col("label") == 0).count()
    if n_neg >= floor:
        return base
    need = target - n_neg
    lf, rf = f"{differ_on}_l", f"{differ_on}_r"
    lsrc = left.select("id_left", F.col(differ_on).alias(lf))
    rsrc = right.select("id_right", F.col(differ_on).alias(rf))
    allowed = ~F.col(lf).eqNullSafe(F.col(rf))
    extra = random_pairs(lsrc, rsrc, labelled.select("id_left", "id_right"), need, seed,
                         "contrast", allowed=allowed, left_cols=[lf], right_cols=[rf])
    return base.unionByName(extra.select("id_left", "id_right", F.lit(0).alias("label"),
                                         F.lit(True).alias("added")))
