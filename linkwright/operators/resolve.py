"""Resolving scored candidate links into one-to-one links.

The two-pass resolver uses grouped ``min(struct(...))`` aggregates, which combine on the
map side, so a record with a huge number of candidates never sends them all to one task.
Greedy matching splits the link graph into independent parts, each of which is matched in
a task, or over all tasks where it is too large for one.
"""

from __future__ import annotations

import logging
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkwright.operators.greedy import greedy_pairs
from linkwright.operators.sampling import assign_record_ids
from linkwright.session import materialize, ship_package

log = logging.getLogger(__name__)

# Records that are ranked in one piece.
RANK_SLICE = 100_000
# Edges and members of a part of the link graph that one task matches.
TASK_ROWS = 2_000_000


def best_per(links: DataFrame, key: str, other: str, score: str) -> DataFrame:
    """Per ``key``: the link with the highest score, ties by the lowest ``other``."""
    best = F.min(F.struct((-F.col(score)).alias("_neg"), F.col(other).alias(other)))
    return links.groupBy(key).agg(best.alias("_b")).select(
        key, F.col(f"_b.{other}").alias(other), (-F.col("_b._neg")).alias(score))


def one_to_one(links: DataFrame, score: str = "total_score",
               left: str = "id_left", right: str = "id_right") -> DataFrame:
    """Best link per left id, then the best survivor per right id (no fallback)."""
    first = best_per(links.select(left, right, score), left, right, score)
    second = best_per(first, right, left, score)
    return second.select(left, right, score)


def value_groups(records: DataFrame, fields, record_id: str = "listing_id") -> tuple[DataFrame, DataFrame]:
    """Records that agree on all ``fields`` (nulls agree) as one group, named by its lowest id.

    Returns the groups (``group`` and the fields) and their members (``group``, ``id``).
    """
    groups = materialize(records.groupBy(*fields).agg(F.min(record_id).alias("group")))
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"r.{f}").eqNullSafe(F.col(f"g.{f}"))
    members = records.alias("r").join(groups.alias("g"), same).select("g.group", F.col(f"r.{record_id}").alias("id"))
    return groups, members


def _ranked(members: DataFrame, group: str, name: str) -> DataFrame:
    """Number each group's members from 0 by id, in slices, so that no task ranks a large group."""
    cut = members.withColumn("_slice", F.floor(F.col("pos") / RANK_SLICE))
    before = W.partitionBy(group).orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    sizes = cut.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n")) \
        .select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(W.partitionBy(group, "_slice").orderBy("pos")) - 1
    return cut.withColumn("_at", inside).join(sizes, [group, "_slice"]) \
        .withColumn(name, F.col("_at") + F.col("_before")).drop("_slice", "_at", "_before")


def _view(edges: DataFrame, own: str, other: str) -> DataFrame:
    """What each ``own`` group sees: its best score, how many groups offer it, and the first of them.

    ``until_<other>`` is the lowest id of the second group that offers the best score:
    below it, all that the first group has comes first.
    """
    every = W.partitionBy(own)
    order = every.orderBy(F.desc("score"), f"next_{other}")
    out = edges.withColumns({
        f"top_{own}": F.max("score").over(every), f"place_{own}": F.row_number().over(order),
        "_score": F.lead("score").over(order), "_next": F.lead(f"next_{other}").over(order)})
    at_top = F.col("score") == F.col(f"top_{own}")
    return out.withColumns({
        f"until_{other}": F.when(F.col("_score") == F.col("score"), F.col("_next")),
        f"ties_{own}": F.count(F.when(at_top, 1)).over(every),
        f"set_{own}": F.bit_xor(F.when(at_top, F.xxhash64(other))).over(every)}).drop("_score", "_next")


def _next_pairs(edges: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs that sequential greedy takes whatever happens to all other records.

    Only edges between groups that are each other's best score count.  Two exact rules:

    * *runs*: where each group is also the first choice of the other, their lowest members
      pair up in order, until a member of another group with the same score comes first;
    * *ties*: where several groups on both sides see exactly each other at one score,
      the i-th lowest record of all on the left gets the i-th lowest on the right.
    """
    best = edges.filter((F.col("score") == F.col("top_l")) & (F.col("score") == F.col("top_r")))
    runs = best.filter((F.col("place_l") == 1) & (F.col("place_r") == 1)) \
        .select("l", "r", "score", "until_l", "until_r", "from_l", "from_r")

    def run(members, side):
        until = F.col(f"until_{side}")
        return members.join(runs, side).filter(until.isNull() | (F.col("id") < until)) \
            .select(F.col("l").alias("run"), (F.col("k") - F.col(f"from_{side}")).alias("i"), "score",
                    F.col("id").alias(f"id_{side}"))
    in_runs = run(left, "l").join(run(right, "r").drop("score"), ["run", "i"])

    cols = ["id_l", "id_r", "score"]
    in_runs = in_runs.select(*cols)

    # A first choice is marked once per group, so the marked rows tell which groups a tie has.
    def marked(side, other):
        return F.coalesce(F.bit_xor(F.when(F.col(f"place_{side}") == 1, F.xxhash64(side))), F.lit(0)) \
            == F.min(f"set_{other}")
    named = best.withColumn("tie", F.xxhash64("score", "ties_l", "set_l", "ties_r", "set_r"))
    ties = materialize(named.groupBy("tie").agg(
        (F.count(F.lit(1)) == F.min("ties_l") * F.min("ties_r")).alias("complete"),
        marked("r", "l").alias("same_r"), marked("l", "r").alias("same_l"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 and complete and same_l and same_r").select("tie"))
    if ties.isEmpty():
        return in_runs
    tied = named.join(ties, "tie").select("tie", "l", "r", "score")

    def tie(members, side):
        own = tied.select("tie", side, "score").distinct()
        return _ranked(members.join(own, side), "tie", "i").select("tie", "i", "score", F.col("id").alias(f"id_{side}"))
    in_ties = tie(left, "l").join(tie(right, "r").drop("score"), ["tie", "i"])
    return in_runs.unionByName(in_ties.select(*cols)).distinct()


def _greedy_rounds(edges: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Greedy matching of a part that is too large for one task: ``id_l, id_r, score``.

    Record pairs are never built: equal records are taken in the order of their ids, so a
    group's free members are always its last ones.  Every round takes all pairs of
    :func:`_next_pairs`, and there is one at least while any edge is left.
    """
    spark = edges.sparkSession

    def numbered(members, side):
        placed = assign_record_ids(members.select(side, "id"), ["id"], "pos")
        return materialize(_ranked(placed, side, "k"))
    free = {"l": numbered(left, "l"), "r": numbered(right, "r")}
    taken = []
    for step in count():
        for side, members in free.items():
            edges = edges.join(members.groupBy(side).agg(F.min("id").alias(f"next_{side}"),
                                                         F.min("k").alias(f"from_{side}")), side)
        seen = materialize(_view(_view(edges, "l", "r"), "r", "l"))
        if seen.isEmpty():
            break
        new = materialize(_next_pairs(seen, free["l"], free["r"]))
        log.info("greedy matching round %d", step)
        taken.append(new)
        free = {side: materialize(members.join(new.select(F.col(f"id_{side}").alias("id")), "id", "left_anti"))
                for side, members in free.items()}
        edges = seen.select("l", "r", "score")
    out = spark.createDataFrame([], "id_l long, id_r long, score double")
    for part in taken:
        out = out.unionByName(part)
    return out


def independent_parts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The connected part (named by its lowest left group) of every left and of every right group.

    Each round hands the lowest name on over all edges, and then takes the name that this
    group itself goes by, so chains shorten quickly.
    """
    parts = materialize(edges.select("l", F.col("l").alias("part")).distinct())
    while True:
        rights = materialize(edges.join(parts, "l").groupBy("r").agg(F.min("part").alias("part")))
        lower = edges.join(rights, "r").groupBy("l").agg(F.min("part").alias("part"))
        named = lower.select(F.col("l").alias("part"), F.col("part").alias("_name"))
        after = materialize(lower.join(named, "part").select("l", F.col("_name").alias("part")))
        if after.join(parts, ["l", "part"], "left_anti").isEmpty():
            return after, rights
        parts = after


def _match_part(edges, members):
    sides = []
    for side in (0, 1):
        own = members[members["side"] == side].sort_values("id")
        sides.append({g: ids.tolist() for g, ids in own.groupby("group")["id"]})
    found = greedy_pairs(edges[["l", "r"]].to_numpy(), edges["score"].to_numpy(), *sides) if len(edges) else []
    return pd.DataFrame(found, columns=["id_l", "id_r", "score"]).astype({"id_l": "int64", "id_r": "int64", "score": "float64"})


def greedy_between_groups(pairs: DataFrame, left: DataFrame, right: DataFrame,
                          task_rows: int | None = None) -> DataFrame:
    """Exactly the sequential greedy matching of records, from scores between their groups.

    ``pairs`` has ``group_left, group_right, score`` once per pair of groups; ``left`` and
    ``right`` have the members (``group``, ``id``).  Every two members of a scored pair are
    a possible link; links are taken by score descending, then left id, then right id,
    while both ends are free.

    Parts of the graph without a link between them don't affect each other.  A part with up
    to ``task_rows`` edges and members is matched within a task, larger ones in
    distributed rounds.
    """
    task_rows = TASK_ROWS if task_rows is None else task_rows
    ship_package(pairs.sparkSession)
    edges = materialize(pairs.select(F.col("group_left").alias("l"), F.col("group_right").alias("r"), "score"))
    part_l, part_r = independent_parts(edges)
    sides = [members.join(part.withColumnRenamed(side, "group"), "group")
             for members, part, side in ((left, part_l, "l"), (right, part_r, "r"))]
    members = materialize(sides[0].select("part", "group", "id", F.lit(0).alias("side"))
                          .unionByName(sides[1].select("part", "group", "id", F.lit(1).alias("side"))))
    placed = edges.join(part_l, "l")
    sizes = placed.select("part").unionByName(members.select("part")).groupBy("part").agg(F.count("*").alias("n"))
    large = materialize(sizes.filter(F.col("n") > task_rows).select("part"))
    none = large.isEmpty()
    small = [df if none else df.join(large, "part", "left_anti") for df in (placed, members)]
    out = small[0].groupBy("part").cogroup(small[1].groupBy("part")).applyInPandas(
        _match_part, "id_l long, id_r long, score double")
    if not none:
        rest = members.join(large, "part", "left_semi")
        out = out.unionByName(_greedy_rounds(placed.join(large, "part", "left_semi").select("l", "r", "score"), *[
            rest.filter(F.col("side") == n).select(F.col("group").alias(side), "id") for n, side in enumerate("lr")]))
    return out.select(F.col("id_l").alias("id_left"), F.col("id_r").alias("id_right"), "score")


def greedy_one_to_one(links: DataFrame, score: str = "score", left: str = "id_left",
                      right: str = "id_right") -> DataFrame:
    """The sequential greedy matching of single links, each record being its own group."""
    pairs = links.select(F.col(left).alias("group_left"), F.col(right).alias("group_right"),
                         F.col(score).alias("score"))
    sides = [pairs.select(F.col(c).alias("group"), F.col(c).alias("id")).distinct() for c in ("group_left", "group_right")]
    return greedy_between_groups(pairs, *sides).toDF(left, right, score)
