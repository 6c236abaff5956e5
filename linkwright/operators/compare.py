"""Comparison features on candidate pairs and weighted rule scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.functions.similarity import jaro_winkler, jaro_winkler_may_reach
from linkwright.session import materialize, ship_package

# Similarities of distinct value pairs are joined back with a broadcast up to this many
# bytes of values, and with a shuffle beyond.
BROADCAST_BYTES = 100_000_000


def exact_feature(a: Column, b: Column) -> Column:
    """1 when both sides are non-null and equal, else 0."""
    return F.coalesce(a == b, F.lit(False)).cast("int")


def compare_exact(pairs: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add 0/1 equality features: ``{feature: (left column, right column)}``."""
    return pairs.withColumns({name: exact_feature(F.col(a), F.col(b))
                              for name, (a, b) in fields.items()})


def _distinct_similarities(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Jaro-Winkler of each distinct unequal non-null value pair of ``pairs``."""
    ship_package(pairs.sparkSession)
    needs = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    distinct = pairs.filter(needs).select(F.col(a).alias("_va"), F.col(b).alias("_vb")).distinct()
    return distinct.withColumn("_sim", jaro_winkler(F.col("_va"), F.col("_vb")))


def _join_similarities(pairs: DataFrame, scored: DataFrame, a: str, b: str) -> DataFrame:
    """Attach ``_sim`` by value pair; broadcast only when the distinct table is small enough."""
    scored = materialize(scored)
    size = scored.agg(F.coalesce(F.sum(F.length("_va") + F.length("_vb") + 40), F.lit(0))).first()[0]
    side = F.broadcast(scored) if size <= BROADCAST_BYTES else scored
    return pairs.join(side, (F.col(a) == F.col("_va")) & (F.col(b) == F.col("_vb")), "left")


def with_similarity(pairs: DataFrame, a: str, b: str, out: str = "sim",
                    values: DataFrame | None = None) -> DataFrame:
    """Add the Jaro-Winkler similarity of columns ``a`` and ``b``.

    The Python similarity runs once per *distinct* unequal value pair (a
    partial aggregation, far smaller than the candidates) and is joined back;
    the join is a broadcast only when the distinct table is small enough.
    Equal values score 1 and nulls stay null without leaving the JVM.

    ``values`` may hold all pairs of values that occur in ``pairs``, so that these
    need not be built to find them.
    """
    joined = _join_similarities(pairs, _distinct_similarities(pairs if values is None else values, a, b), a, b)
    sim = F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(None).cast("double")) \
        .when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.col("_sim"))
    return joined.withColumn(out, sim).drop("_va", "_vb", "_sim")


def compare_fuzzy(pairs: DataFrame, a: str, b: str, threshold: float,
                  sim: str = "sim", flag: str = "model_sim", values: DataFrame | None = None) -> DataFrame:
    """Add ``sim`` (Jaro-Winkler, null if a side is null) and a 0/1 ``flag`` at the threshold."""
    out = with_similarity(pairs, a, b, sim, values)
    return out.withColumn(flag, F.coalesce(F.col(sim) >= threshold, F.lit(False)).cast("int"))


def fuzzy_flag_pruned(pairs: DataFrame, a: str, b: str, threshold: float,
                      flag: str = "model_sim", values: DataFrame | None = None) -> DataFrame:
    """Add only the 0/1 flag; value pairs that cannot reach the threshold skip Python.

    Pairs failing the JVM-side length bound are never scored; the rest are
    scored once per distinct value pair and joined back.  ``values`` as in :func:`with_similarity`.
    """
    maybe = F.coalesce(jaro_winkler_may_reach(F.col(a), F.col(b), threshold), F.lit(False))
    scored = _distinct_similarities((pairs if values is None else values).filter(maybe), a, b)
    joined = _join_similarities(pairs, scored, a, b)
    hit = F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(False)) \
        .when(F.col(a) == F.col(b), F.lit(True)) \
        .otherwise(F.coalesce(F.col("_sim") >= threshold, F.lit(False)))
    return joined.withColumn(flag, hit.cast("int")).drop("_va", "_vb", "_sim")


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Weighted sum of feature columns."""
    total = None
    for name, w in weights.items():
        term = F.col(name).cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return total


def weighted_match(features: DataFrame, weights: Mapping[str, float], cutoff: float,
                   score: str = "total_score") -> DataFrame:
    """Keep candidates whose weighted feature sum reaches ``cutoff``."""
    return features.withColumn(score, weighted_score(weights)).filter(F.col(score) >= cutoff)
