"""Learned matching: a text-pair matcher, a field matcher and learned blocking.

Models are MLlib pipelines: fitting is a distributed aggregation and only
coefficients reach the driver.  Features are built with built-in column
expressions (token sets, ``levenshtein``, logarithms), never per-row Python.
"""

from __future__ import annotations

import itertools
import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.functions.similarity import normalized_levenshtein
from linkwright.operators.evaluate import tune_threshold
from linkwright.operators.textpairs import attribute_items, let
from linkwright.session import materialize

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- text-pair matcher

# Width of the hashed bag of words, and the most steps of the fit.
TEXT_FEATURES = 1 << 14
TEXT_FIT_STEPS = 60
FIT_ROWS = 20_000


def _tokens(side: Column) -> Column:
    words = F.regexp_extract_all(F.lower(side), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.array_distinct(F.filter(words, lambda t: ~t.isin("col", "val")))


def text_pair_features(df: DataFrame, left: str = "left_text", right: str = "right_text") -> DataFrame:
    """Term bag of shared and differing tokens and per-attribute agreement, plus overlap ratios."""
    def parsed(side: str) -> Column:
        text = F.coalesce(F.col(side), F.lit(""))
        items = F.transform(attribute_items(text), lambda kv: F.struct(
            F.lower(kv["attr"]).alias("attr"), F.lower(kv["value"]).alias("value")))
        return F.struct(_tokens(text).alias("tokens"), items.alias("items"))

    def compared(sides: Column) -> Column:
        lt, rt, ri = sides["l"]["tokens"], sides["r"]["tokens"], sides["r"]["items"]
        return F.struct(
            F.array_intersect(lt, rt).alias("shared"),
            F.array_union(F.array_except(lt, rt), F.array_except(rt, lt)).alias("differ"),
            F.transform(sides["l"]["items"], lambda kv: F.concat(
                F.when(F.array_contains(ri, kv), F.lit("eq:")).otherwise(F.lit("ne:")), kv["attr"])).alias("agree"))
    both = let(F.struct(parsed(left).alias("l"), parsed(right).alias("r")), compared)

    def features(c: Column) -> Column:
        n_shared, n_differ = F.size(c["shared"]), F.size(c["differ"])
        return F.struct(
            F.concat(F.transform(c["shared"], lambda t: F.concat(F.lit("s:"), t)),
                     F.transform(c["differ"], lambda t: F.concat(F.lit("d:"), t)),
                     F.array_distinct(c["agree"])).alias("_terms"),
            F.when(n_shared + n_differ == 0, F.lit(0.0)).otherwise(n_shared / (n_shared + n_differ)).alias("_jaccard"),
            n_differ.cast("double").alias("_ndiff"))
    return df.withColumn("_features", let(both, features)).select(
        *[F.col(c) for c in df.columns], "_features._terms", "_features._jaccard", "_features._ndiff")


def text_matcher_pipeline(reg: float, width: int = TEXT_FEATURES,
                          steps: int = TEXT_FIT_STEPS) -> Pipeline:
    tf = HashingTF(inputCol="_terms", outputCol="_bag", numFeatures=width)
    va = VectorAssembler(inputCols=["_bag", "_jaccard", "_ndiff"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=steps)
    return Pipeline(stages=[tf, va, lr])


def pair_vectors(df: DataFrame, width: int = 256, out: str = "vector") -> DataFrame:
    """Add the matcher's features of each text pair as an array of ``width`` + 2 numbers."""
    bag = HashingTF(inputCol="_terms", outputCol="_bag", numFeatures=width).transform(text_pair_features(df))
    return bag.withColumn(out, F.concat(vector_to_array("_bag"), F.array("_jaccard", "_ndiff"))) \
        .drop("_terms", "_jaccard", "_ndiff", "_bag")


def feature_probability(model: PipelineModel, feats: DataFrame, out: str = "p") -> DataFrame:
    """Match probability from the features of text pairs, which are dropped."""
    scored = model.transform(feats)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]) \
        .drop("_terms", "_jaccard", "_ndiff", "_bag", "features", "rawPrediction", "probability",
              "prediction")


def match_probability(model: PipelineModel, df: DataFrame, out: str = "p") -> DataFrame:
    """Match probability of each text pair under a fitted text matcher."""
    return feature_probability(model, text_pair_features(df), out)


def in_few_tasks(train: DataFrame) -> DataFrame:
    """Training rows in tasks of up to ``FIT_ROWS`` rows; ``train`` should be cached.

    A fit runs a job per step and sends all coefficients to every task, so small tasks cost
    more than they save.
    """
    return train.coalesce(max(1, math.ceil(train.count() / FIT_ROWS)))


def fit_text_matcher(train: DataFrame, valid: DataFrame, test: DataFrame | None = None,
                     candidates: tuple[float, ...] = (0.001, 0.01)):
    """Fit one candidate per regularization strength and keep the best on validation F1.

    Returns ``(model, threshold, log)`` where ``log`` holds one row per
    candidate (training step) with its validation and test F1.
    """
    return fit_on_features(*[df if df is None else text_pair_features(df.select("left_text", "right_text", "label"))
                             .drop("left_text", "right_text") for df in (train, valid, test)], candidates)


def fit_on_features(train: DataFrame, valid: DataFrame, test: DataFrame | None = None,
                    candidates: tuple[float, ...] = (0.001, 0.01)):
    """``fit_text_matcher`` for pairs whose features are there already, beside their ``label``.

    The three splits are cached for all candidates.
    """
    feats = train.withColumn("label", F.col("label").cast("double")).cache()
    vfeats, tfeats = valid.cache(), test.cache() if test is not None else None
    few = in_few_tasks(feats)
    best = None
    rows = []
    for step, reg in enumerate(candidates, start=1):
        model = text_matcher_pipeline(reg).fit(few)
        v = feature_probability(model, vfeats).select(F.lit("valid").alias("run"), "label", F.col("p").alias("prob"))
        tuned = tune_threshold(v, ("run",)).first()
        t_f1 = None
        if tfeats is not None:
            ts = feature_probability(model, tfeats).select("label", F.col("p").alias("prob"))
            t_f1 = f1_at(ts, tuned["threshold"])
        rows.append({"step": step, "reg": reg, "valid_f1": float(tuned["f1"]),
                     "test_f1": t_f1, "threshold": float(tuned["threshold"])})
        log.info("text matcher step %d: reg=%s valid_f1=%.4f test_f1=%s", step, reg, tuned["f1"], t_f1)
        if best is None or tuned["f1"] > best[1]["f1"]:
            best = (model, tuned, rows[-1])
    for df in (feats, vfeats, tfeats):
        if df is not None:
            df.unpersist()
    return best[0], float(best[1]["threshold"]), rows


def f1_at(scored: DataFrame, threshold: float) -> float:
    """F1 of ``prob > threshold`` against the label."""
    r = scored.agg(F.count_if((F.col("prob") > threshold) & (F.col("label") == 1)).alias("tp"),
                   F.count_if((F.col("prob") > threshold) & (F.col("label") != 1)).alias("fp"),
                   F.count_if((F.col("prob") <= threshold) & (F.col("label") == 1)).alias("fn")).first()
    den = 2 * r["tp"] + r["fp"] + r["fn"]
    return 0.0 if den == 0 else 2.0 * r["tp"] / den


def decide(scored: DataFrame, threshold: float = 0.5, p: str = "p") -> DataFrame:
    """``match = p > threshold``; confidence is the probability of the predicted class."""
    m = (F.col(p) > threshold).cast("int")
    return scored.withColumn("match", m).withColumn(
        "match_confidence", F.when(m == 1, F.col(p)).otherwise(1.0 - F.col(p)))


# ---------------------------------------------------------------- field matcher

STRING_FIELDS = ("make", "model", "brand_model", "fuel_type", "transmission")


def field_distances(pairs: DataFrame, fields=STRING_FIELDS, numeric=("year",)) -> DataFrame:
    """Typed per-field distances of pairs carrying ``<field>_l`` and ``<field>_r``.

    Strings: edit distance over the longer length; numbers: absolute
    difference of log10; ``missing_<field>`` flags a null on either side.
    """
    cols = {}
    for f in fields:
        a, b = F.col(f"{f}_l"), F.col(f"{f}_r")
        cols[f"{f}_dist"] = normalized_levenshtein(a, b)
        cols[f"missing_{f}"] = (a.isNull() | b.isNull()).cast("int")
    for f in numeric:
        a, b = F.col(f"{f}_l"), F.col(f"{f}_r")
        ok = (a > 0) & (b > 0)
        cols[f"{f}_dist"] = F.when(ok, F.abs(F.log10(a.cast("double")) - F.log10(b.cast("double"))))
        cols[f"missing_{f}"] = (~F.coalesce(ok, F.lit(False))).cast("int")
    return pairs.withColumns(cols)


def field_feature_columns(fields=STRING_FIELDS, numeric=("year",)) -> list[str]:
    names = list(fields) + list(numeric)
    return [f"{f}_dist" for f in names] + [f"missing_{f}" for f in names]


def field_matcher_pipeline(inputs: list[str], reg: float = 0.01) -> Pipeline:
    va = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    return Pipeline(stages=[va, lr])


def fill_distances(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Null distances become 0; the missing flags carry the information."""
    return df.fillna(0.0, [c for c in inputs if c.endswith("_dist")])


def score_pairs(model: PipelineModel, feats: DataFrame, out: str = "p") -> DataFrame:
    scored = model.transform(feats)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]) \
        .drop("features", "rawPrediction", "probability", "prediction")


# ---------------------------------------------------------------- learned blocking

FIELDS_FOR_BLOCKING = ("make", "model", "brand_model", "year", "fuel_type", "transmission")


def predicate_keys(fields=FIELDS_FOR_BLOCKING) -> dict:
    """Candidate blocking predicates: name -> function of a field accessor giving an array of keys.

    Per field: whole value, first three characters, each token; plus every
    conjunction of two whole values.  The accessor maps a field name to a
    column, so the same predicate runs on records and on suffixed pairs.
    """
    preds = {}
    for f in fields:
        preds[f"{f}:whole"] = (lambda f: lambda col: F.when(col(f).isNotNull(),
                                                            F.array(col(f).cast("string"))))(f)
        preds[f"{f}:prefix3"] = (lambda f: lambda col: F.when(
            col(f).isNotNull(), F.array(F.substring(col(f).cast("string"), 1, 3))))(f)
        preds[f"{f}:token"] = (lambda f: lambda col: F.when(col(f).isNotNull(), F.array_distinct(
            F.filter(F.split(col(f).cast("string"), " ", -1), lambda t: F.length(t) > 0))))(f)
    for f, g in itertools.combinations(fields, 2):
        preds[f"{f}&{g}:whole"] = (lambda f, g: lambda col: F.when(
            col(f).isNotNull() & col(g).isNotNull(),
            F.array(F.concat_ws("|", col(f).cast("string"), col(g).cast("string")))))(f, g)
    return preds


def keys_on(preds: dict, suffix: str = "") -> dict:
    """Key expressions of each predicate over columns ``<field><suffix>``."""
    return {n: build(lambda f: F.col(f"{f}{suffix}")) for n, build in preds.items()}


def learn_blocking(matches: DataFrame, left: DataFrame, right: DataFrame, predicates: dict,
                   recall: float = 0.95) -> list[dict]:
    """Greedy cheap disjunction of predicates covering ``recall`` of the known matches.

    ``matches`` carries both records' fields suffixed ``_l``/``_r``;
    ``left``/``right`` are all records (for pair costs).  Each round is one
    aggregation over the sets of predicates that cover the matches left over;
    the predicate with the most newly covered matches per generated pair
    wins (Bilenko et al., adaptive blocking).  Only predicate names and
    counts reach the driver.  Returns the chosen predicates in order.
    """
    kl, kr = keys_on(predicates, "_l"), keys_on(predicates, "_r")
    cover = [F.when(F.arrays_overlap(kl[n], kr[n]), F.lit(n)) for n in predicates]
    # Matches that the same predicates cover count together, so later rounds read few rows.
    every = F.array_sort(F.filter(F.array(*cover), lambda x: x.isNotNull()))
    covered = materialize(matches.groupBy(every.alias("names")).agg(F.count("*").alias("n")))
    total = covered.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    costs = {r["predicate"]: int(r["cost"]) for r in predicate_costs(left, right, predicates).collect()}

    def gains(names: list[str]) -> dict[str, int]:
        left_over = covered.filter(~F.arrays_overlap("names", F.lit(names))) if names else covered
        return {r["predicate"]: r["n"] for r in left_over.select(F.explode("names").alias("predicate"), "n")
                .groupBy("predicate").agg(F.sum("n").alias("n")).collect()}
    alone = now = gains([])
    chosen: list[dict] = []
    n_done = 0
    while n_done < recall * total and now:
        best = max(now, key=lambda p: (now[p] / (1.0 + costs.get(p, 0)), now[p], p))
        chosen.append({"predicate": best, "coverage": alone[best] / total, "cost": costs.get(best, 0)})
        n_done += now[best]
        now = gains([c["predicate"] for c in chosen])
    return chosen


def keyed_records(df: DataFrame, id_col: str, predicates: dict) -> DataFrame:
    """``(id, predicate, key)`` for every key any predicate gives a record, in one pass."""
    keys = keys_on(predicates)
    per = F.array(*[F.struct(F.lit(n).alias("predicate"), e.alias("keys")) for n, e in keys.items()])
    return df.select(id_col, F.explode(per).alias("_p")) \
        .select(id_col, F.col("_p.predicate").alias("predicate"), F.explode("_p.keys").alias("key")) \
        .filter(F.col("key").isNotNull())


def predicate_costs(left: DataFrame, right: DataFrame, predicates: dict) -> DataFrame:
    """Candidate pairs each predicate would generate: sum over keys of left x right counts."""
    def counts(df):
        return keyed_records(df.withColumn("_id", F.lit(0)), "_id", predicates) \
            .groupBy("predicate", "key").agg(F.count(F.lit(1)).alias("n"))
    kl = counts(left).withColumnRenamed("n", "nl")
    kr = counts(right).withColumnRenamed("n", "nr")
    return kl.join(kr, ["predicate", "key"]).groupBy("predicate").agg(
        F.sum(F.col("nl").cast("double") * F.col("nr")).alias("cost"))
