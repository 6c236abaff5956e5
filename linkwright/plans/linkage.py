"""Linkage jobs over the two listing feeds.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; ``data_dir`` holds ``dealer_listings`` (left source) and
``market_listings`` (right source).  The chain is

    align -> ground truth -> blinded records and labelled splits
          -> blocking -> comparison -> weighted rules -> one-to-one links
          -> evaluation against the test split.

Functions ending in ``_job`` also write their tables and return counts.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkwright.functions.draws import hash64
from linkwright.functions import cleaning as C
from linkwright.operators import align as A
from linkwright.operators import blocking as B
from linkwright.operators import compare as CMP
from linkwright.operators import evaluate as E
from linkwright.operators import resolve as R
from linkwright.operators import sampling as S
from linkwright.operators import truth as T
from linkwright.session import materialize
from linkwright.sources.tables import read_table

log = logging.getLogger(__name__)

LEFT_TABLE = "dealer_listings"
RIGHT_TABLE = "market_listings"
SEED = 42

# Rule presets: blocking keys, Jaro-Winkler threshold, feature weights, cutoff, one-to-one.
RULES = {
    "B1": dict(keys=B.PRESETS["B1"], threshold=0.92,
               weights={"model_sim": 4.0, "fuel_eq": 0.5, "trans_eq": 0.5},
               cutoff=4.5, resolve=True),
    "B2": dict(keys=B.PRESETS["B2"], threshold=0.92,
               weights={"model_sim": 4.0, "fuel_eq": 0.5, "trans_eq": 0.5},
               cutoff=4.5, resolve=True),
    "relaxed": dict(keys=B.PRESETS["notebook"], threshold=0.85,
                    weights={"model_sim": 3.0, "fuel_eq": 0.5, "trans_eq": 0.5},
                    cutoff=3.0, resolve=False),
}


# ---------------------------------------------------------------- sources

def raw_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LEFT_TABLE), read_table(spark, data_dir, RIGHT_TABLE)


def mapped_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds mapped to mediated names (one row per source and listing), uncleaned."""
    raw_l, raw_r = raw_sources(spark, data_dir)
    ml = A.map_schema(raw_l, A.DEALER_SPEC)
    mr = A.map_schema(raw_r, A.MARKET_SPEC)
    def as_text(df, src):
        return df.select(F.lit(src).alias("source"), "listing_id",
                         *[F.col(c).cast("string").alias(c) for c in A.MEDIATED_FIELDS])
    return as_text(ml, "left").unionByName(as_text(mr, "right"))


TRUTH_FIELDS = ("vin", "make", "year")
RULE_FIELDS = ("make", "model", "year", "fuel_type", "transmission", "body_type")


def aligned(spark: SparkSession, data_dir: str, fields=None) -> tuple[DataFrame, DataFrame]:
    """Aligned records of the left and the right source, with all or only the given fields."""
    raw_l, raw_r = raw_sources(spark, data_dir)
    return A.align_source(raw_l, A.DEALER_SPEC, fields), A.align_source(raw_r, A.MARKET_SPEC, fields)


def aligned_once(spark: SparkSession, data_dir: str, fields=None) -> tuple[DataFrame, DataFrame]:
    """Aligned records kept in the checkpoint folder, for jobs that read them several times."""
    left, right = aligned(spark, data_dir, fields)
    return materialize(left), materialize(right)


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources in the mediated schema, every field cleaned."""
    left, right = aligned(spark, data_dir)
    return left.unionByName(right)


def align_sources_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one aligned table per source; return their row counts."""
    left, right = aligned(spark, data_dir)
    counts = {}
    for name, df in (("left", left), ("right", right)):
        path = f"{out_dir.rstrip('/')}/aligned_{name}"
        df.write.parquet(path)
        counts[name] = spark.read.parquet(path).count()
    log.info("aligned records: %s", counts)
    return counts


# ---------------------------------------------------------------- field cleaning views

def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields lower-cased and stripped, null tokens as null."""
    m = mapped_sources(spark, data_dir)
    return m.select("source", "listing_id",
                    *[C.standardize(F.col(c)).alias(c) for c in A.TEXT_FIELDS])


def replace_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make synonyms replaced by their canonical make."""
    s = standardize_text(spark, data_dir)
    return s.select("source", "listing_id", C.replace_whole(F.col("make"), C.MAKE_ALIASES).alias("make"))


def compact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model names reduced to ``[a-z0-9]``."""
    s = standardize_text(spark, data_dir)
    return s.select("source", "listing_id", C.compact(F.col("model")).alias("model"))


def restrict_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and transmission recoded and limited to their vocabularies."""
    s = standardize_text(spark, data_dir)
    return s.select(
        "source", "listing_id",
        C.restrict_domain(F.col("fuel_type"), C.FUEL_ALIASES, C.FUEL_VALUES).alias("fuel_type"),
        C.restrict_domain(F.col("transmission"), C.TRANSMISSION_ALIASES,
                          C.TRANSMISSION_VALUES).alias("transmission"))


def parse_positive_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and mileage parsed to positive numbers (numeric columns keep their type)."""
    raw_l, raw_r = raw_sources(spark, data_dir)
    out = None
    for raw, spec in ((raw_l, A.DEALER_SPEC), (raw_r, A.MARKET_SPEC)):
        m = A.map_schema(raw, spec)
        part = m.select(F.lit(spec.name).alias("source"), "listing_id", *[
            C.positive_number(F.col(c), numeric=A.is_numeric(m, c)).alias(c) for c in ("price", "mileage")])
        out = part if out is None else out.unionByName(part)
    return out


def bounded_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model years kept only when integral and within 1900..2026."""
    m = mapped_sources(spark, data_dir)
    return m.select("source", "listing_id", C.bounded_integer(C.standardize(F.col("year"))).alias("year"))


def clean_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers under the strict and the plain alphabet."""
    m = mapped_sources(spark, data_dir)
    return T.identifier_columns(m)


def brand_model_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """``make model`` composite field for learned comparison."""
    a = align_sources(spark, data_dir)
    return a.select("source", "listing_id", C.composite_field(F.col("make"), F.col("model")).alias("brand_model"))


BLIND_COLUMNS = ("vin", "vin_clean")


def blind_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned records without the identifier columns the truth came from."""
    return align_sources(spark, data_dir).drop(*BLIND_COLUMNS)


# ---------------------------------------------------------------- truth

def first_per_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing per valid plain identifier in each source, with repost counts."""
    return T.first_per_vin(align_sources(spark, data_dir)).select(
        "source", "vin_plain", "listing_id", "reposts")


def vin_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated sources joined on the identifier, unverified."""
    left, right = aligned(spark, data_dir, TRUTH_FIELDS)
    return T.vin_key_join(left, right)


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier-joined pairs whose make and year agree."""
    left, right = aligned(spark, data_dir, TRUTH_FIELDS)
    return T.ground_truth(left, right)


def ground_truth_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the truth table; report identifier-joined and verified counts."""
    left, right = aligned(spark, data_dir, TRUTH_FIELDS)
    joined = materialize(T.vin_key_join(left, right))
    truth = joined.filter(T.verified(F.col("make_left"), F.col("make_right"),
                                     F.col("year_left"), F.col("year_right"))) \
        .select("id_left", "id_right", F.lit(1).alias("label"))
    truth.write.parquet(f"{out_dir.rstrip('/')}/ground_truth")
    counts = {"key_matches": joined.count(), "verified": truth.count()}
    log.info("ground truth: %s", counts)
    return counts


# ---------------------------------------------------------------- labelled pairs

def _ids(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.col("listing_id").alias(f"id_{side}"))


def random_negatives(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """As many uniform non-matching pairs as there are true matches."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    truth = materialize(T.ground_truth(left, right))
    return S.random_negatives(_ids(left, "left"), _ids(right, "right"), truth, seed)


def _labelled_pairs(left: DataFrame, right: DataFrame, seed: int) -> DataFrame:
    truth = materialize(T.ground_truth(left, right))
    negatives = S.random_negatives(_ids(left, "left"), _ids(right, "right"), truth, seed)
    return truth.unionByName(negatives)


def balanced_pairs(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """True matches and as many random non-matches, each with its place in a seeded order."""
    pairs = _labelled_pairs(*aligned_once(spark, data_dir, TRUTH_FIELDS), seed)
    drawn = pairs.withColumn("_draw", hash64(seed, "order", F.col("id_left"), F.col("id_right")))
    return S.assign_record_ids(drawn, ["_draw", "id_left", "id_right"], "position") \
        .select("id_left", "id_right", F.col("label").cast("int").alias("label"), "position")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Truth plus negatives split 70/15/15 per label."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    return S.stratified_split(_labelled_pairs(left, right, seed), seed) \
        .select("id_left", "id_right", "label", "split")


def splits_from(left: DataFrame, right: DataFrame, seed: int = SEED) -> DataFrame:
    """Labelled pairs with their split, materialized for reuse by later stages."""
    return materialize(S.stratified_split(_labelled_pairs(left, right, seed), seed)
                       .select("id_left", "id_right", "label", "split"))


def linkage_splits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled pairs (truth plus random negatives) with train/valid/test split."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    return splits_from(left, right, seed)


def linkage_splits_job(spark: SparkSession, data_dir: str, out_dir: str, seed: int = SEED) -> dict:
    """Write blinded records per source and one pair table per split."""
    out = out_dir.rstrip("/")
    left, right = aligned(spark, data_dir)
    left.drop(*BLIND_COLUMNS).write.parquet(f"{out}/blinded_left")
    right.drop(*BLIND_COLUMNS).write.parquet(f"{out}/blinded_right")
    splits = splits_from(left, right, seed)
    splits.write.partitionBy("split").parquet(f"{out}/pairs")
    counts = {r["split"]: r["n"] for r in splits.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("split sizes: %s", counts)
    return counts


def contrast_negatives(spark: SparkSession, data_dir: str, seed: int = SEED,
                       floor: int = 500, target: int = 1000) -> DataFrame:
    """Train pairs topped up with make-differing negatives when negatives are short."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    train = splits_from(left, right, seed).filter(F.col("split") == "train")
    return S.contrast_negatives(
        train, left.select(F.col("listing_id").alias("id_left"), "make"),
        right.select(F.col("listing_id").alias("id_right"), "make"),
        "make", seed, floor, target)


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based record numbers of the left feed by posting time, then id."""
    raw = read_table(spark, data_dir, LEFT_TABLE).select("listing_id", "posted_at") \
        .dropDuplicates(["listing_id"])
    return S.assign_record_ids(raw, ["posted_at", "listing_id"]).select("listing_id", "record_no")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 2000, seed: int | None = SEED) -> DataFrame:
    """A seeded sample of ``n`` aligned left records."""
    left, _ = aligned(spark, data_dir)
    return S.sample_rows(left, n, "listing_id", seed).select("listing_id", "make", "model", "year")


def sample_per_label(spark: SparkSession, data_dir: str, n: int = 750, seed: int = SEED) -> DataFrame:
    """Train pairs capped at ``n`` per label."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    train = splits_from(left, right, seed).filter(F.col("split") == "train")
    return S.sample_per_label(train, n, seed).select("id_left", "id_right", "label")


def _scoped(left: DataFrame, right: DataFrame, splits: DataFrame, seed: int,
            extra: int | None, total: int | None) -> tuple[DataFrame, DataFrame]:
    test = splits.filter(F.col("split") == "test")
    keep_l = S.sample_with_required(left, test.select("id_left"), "listing_id", seed, extra, total)
    keep_r = S.sample_with_required(right, test.select("id_right"), "listing_id", seed, extra, total)
    return keep_l, keep_r


def sample_with_required(spark: SparkSession, data_dir: str, seed: int = SEED,
                         extra: int | None = 30000, total: int | None = None) -> DataFrame:
    """Left records needed by the test split plus a seeded buffer of others."""
    left, right = aligned_once(spark, data_dir, TRUTH_FIELDS)
    keep_l, _ = _scoped(left, right, splits_from(left, right, seed), seed, extra, total)
    return keep_l


def attach(pairs: DataFrame, left: DataFrame, right: DataFrame,
           fields=RULE_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Records beside each pair (suffixes ``_l``/``_r``) and the pairs skipped for unknown ids."""
    lf = left.select(F.col("listing_id").alias("id_left"), *[F.col(f).alias(f"{f}_l") for f in fields])
    rf = right.select(F.col("listing_id").alias("id_right"), *[F.col(f).alias(f"{f}_r") for f in fields])
    kept = pairs.join(lf, "id_left").join(rf, "id_right")
    skipped = pairs.join(lf.select("id_left"), "id_left", "left_anti").unionByName(
        pairs.join(lf.select("id_left"), "id_left", "left_semi")
        .join(rf.select("id_right"), "id_right", "left_anti"))
    return kept, skipped


def attach_records(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Both records' fields beside every labelled pair with known ids."""
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    kept, skipped = attach(splits_from(left, right, seed), left, right)
    return kept.select("id_left", "id_right", "label", "split", "make_l", "model_l", "year_l",
                       "make_r", "model_r", "year_r")


def attach_records_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> dict:
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    kept, skipped = attach(splits_from(left, right, seed), left, right)
    counts = {"attached": kept.count(), "skipped_unknown_ids": skipped.count()}
    log.info("attach records: %s", counts)
    return counts


# ---------------------------------------------------------------- blocking and rules

def sides_for_linkage(left: DataFrame, right: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Key columns under shared names, compared fields suffixed per side."""
    fields = ("model", "fuel_type", "transmission")

    def side(df, s):
        return df.select(F.col("listing_id").alias(f"id_{s}"), *keys,
                         *[F.col(f).alias(f"{f}_{s[0]}") for f in fields])
    return side(left, "left"), side(right, "right")


def candidates(left: DataFrame, right: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Blocked candidate pairs with the compared fields of both sides, and the distinct models that meet.

    The two narrow projections are checkpointed once, because blocking
    sizes the blocks, scores distinct values and joins in separate jobs.
    """
    sides = [materialize(side) for side in sides_for_linkage(left, right, keys)]
    return B.block_on_keys(*sides, keys), B.value_pairs(*sides, keys, "model_l", "model_r")


def block_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs of every blocking preset."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    out = None
    for preset, keys in B.PRESETS.items():
        part = candidates(left, right, keys)[0].select(F.lit(preset).alias("preset"), "id_left", "id_right")
        out = part if out is None else out.unionByName(part)
    return out


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset and block: left and right sizes and the pairs the block yields."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    out = None
    for preset, keys in B.PRESETS.items():
        keys = list(keys)
        part = B.block_sizes(left.select(*keys), right.select(*keys), keys).select(
            F.lit(preset).alias("preset"), B.block_label(keys).alias("block"),
            "n_left", "n_right", "pairs")
        out = part if out is None else out.unionByName(part)
    return out


def block_sizes_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset, the share of all candidate pairs that each block and all larger ones yield.

    Running sums go over the distinct block sizes, which are few, instead of the blocks.
    """
    sizes = materialize(block_sizes(spark, data_dir))
    down = W.partitionBy("preset").orderBy(F.desc("pairs")).rowsBetween(W.unboundedPreceding, W.currentRow)
    every = W.partitionBy("preset")
    levels = sizes.groupBy("preset", "pairs").agg(F.count("*").alias("n"), F.sum("pairs").alias("sum")) \
        .withColumns({"blocks_at_least": F.sum("n").over(down), "top": F.sum("sum").over(down),
                      "total": F.sum("sum").over(every)})
    return sizes.join(levels, ["preset", "pairs"]).select(
        "preset", "block", "pairs", (F.col("pairs") / F.col("total")).alias("share"), "blocks_at_least",
        (F.col("top") / F.col("total")).alias("top_share"))


def _features(pairs: DataFrame) -> DataFrame:
    return CMP.compare_exact(pairs, {"fuel_eq": ("fuel_type_l", "fuel_type_r"),
                                     "trans_eq": ("transmission_l", "transmission_r")})


def compare_fuzzy(spark: SparkSession, data_dir: str, threshold: float = 0.92) -> DataFrame:
    """Jaro-Winkler model similarity of B1 candidates and its 0/1 flag."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    cands, models = candidates(left, right, B.PRESETS["B1"])
    return CMP.compare_fuzzy(cands, "model_l", "model_r", threshold, values=models).select(
        "id_left", "id_right", "sim", "model_sim")


def compare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and transmission equality flags of B1 candidates."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    return _features(candidates(left, right, B.PRESETS["B1"])[0]).select("id_left", "id_right", "fuel_eq", "trans_eq")


def scored_candidates(left: DataFrame, right: DataFrame, keys, threshold: float,
                      weights: dict, cutoff: float) -> DataFrame:
    """Candidates at or above the cutoff, with ``total_score``.

    Candidates whose exact features cannot reach the cutoff even with a
    similar model are dropped before any similarity is computed, and pairs
    whose lengths rule out the threshold skip the Python similarity.
    """
    cands, models = candidates(left, right, keys)
    feats = _features(cands)
    others = {k: w for k, w in weights.items() if k != "model_sim"}
    best_case = CMP.weighted_score(others) + F.lit(float(weights.get("model_sim", 0.0)))
    feats = feats.filter(best_case >= cutoff)
    flagged = CMP.fuzzy_flag_pruned(feats, "model_l", "model_r", threshold, values=models)
    return CMP.weighted_match(flagged, weights, cutoff)


def rule_fields(keys) -> list[str]:
    """The fields that rules with these blocking keys look at."""
    return list(dict.fromkeys([*keys, "model", "fuel_type", "transmission"]))


def lowest_of_equals(records: DataFrame, keys) -> DataFrame:
    """The lowest id of all records that agree on every field the rules look at, and their number ``n``.

    Such records score alike against any other, and one-to-one resolution gives ties to
    the lowest id, so the others never get a link.
    """
    return records.groupBy(*rule_fields(keys)).agg(F.min("listing_id").alias("listing_id"), F.count("*").alias("n"))


def rule_groups(left: DataFrame, right: DataFrame, preset: str) -> list[tuple[DataFrame, DataFrame]]:
    """Per side the groups of records that the rules of a preset can't tell apart, and their members."""
    keys = list(RULES[preset]["keys"])
    return [R.value_groups(side.dropna(subset=keys), rule_fields(keys)) for side in (left, right)]


def score_groups(groups: list[tuple[DataFrame, DataFrame]], preset: str) -> DataFrame:
    """Scored links of a preset before resolution, between groups that each go by their lowest id."""
    spec = RULES[preset]
    sides = [side.dropna(subset=list(spec["keys"])).withColumnRenamed("group", "listing_id") for side, _ in groups]
    return scored_candidates(*sides, spec["keys"], spec["threshold"], spec["weights"], spec["cutoff"]) \
        .select("id_left", "id_right", "total_score")


def linked_groups(left: DataFrame, right: DataFrame, preset: str,
                  groups: list[tuple[DataFrame, DataFrame]] | None = None) -> E.GroupLinks:
    """Every link of a preset before resolution, as links between groups of records that the rules can't tell apart.

    ``groups`` may hold those of another preset that looks at the same fields.
    """
    groups = groups or rule_groups(left, right, preset)
    pairs = score_groups(groups, preset).select(F.col("id_left").alias("group_left"), F.col("id_right").alias("group_right"))
    return E.GroupLinks(pairs, *[members for _, members in groups])


def link_by_rules(left: DataFrame, right: DataFrame, preset: str) -> DataFrame:
    """Rule links of a preset: block, compare, weigh, and resolve one-to-one."""
    spec = RULES[preset]
    # Records without a key never pair, so they need not be shuffled into groups.
    left, right = (side.dropna(subset=list(spec["keys"])) for side in (left, right))
    if spec["resolve"]:
        left, right = (lowest_of_equals(side, spec["keys"]) for side in (left, right))
    scored = scored_candidates(left, right, spec["keys"], spec["threshold"], spec["weights"],
                               spec["cutoff"])
    scored = scored.select("id_left", "id_right", "total_score")
    return R.one_to_one(scored) if spec["resolve"] else scored


def weighted_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """B1 candidates scoring at least 4.5."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    spec = RULES["B1"]
    return scored_candidates(left, right, spec["keys"], spec["threshold"], spec["weights"],
                             spec["cutoff"]).select("id_left", "id_right", "total_score")


def one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass one-to-one resolution of the B1 scored candidates; records with equal fields are scored once."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    return link_by_rules(left, right, "B1")


def greedy_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential-greedy one-to-one matching of B1 candidates by model similarity.

    Each distinct make, year and model is compared once for all records that share it.
    """
    keys = list(B.PRESETS["B1"])
    sides, members = [], []
    for side, name in zip(aligned_once(spark, data_dir, (*keys, "model")), ("left", "right")):
        groups, of_group = R.value_groups(side.dropna(subset=[*keys, "model"]), [*keys, "model"])
        sides.append(groups.select(F.col("group").alias(f"id_{name}"), *keys, F.col("model").alias(f"model_{name}")))
        members.append(of_group)
    sims = CMP.with_similarity(B.block_on_keys(*sides, keys), "model_left", "model_right",
                               values=B.value_pairs(*sides, keys, "model_left", "model_right"))
    return R.greedy_between_groups(sims.select(F.col("id_left").alias("group_left"), F.col("id_right").alias("group_right"),
                                               F.col("sim").alias("score")), *members)


def rule_links_b1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: rule links blocked on make and year."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    return link_by_rules(left, right, "B1")


def rule_links_b2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule links blocked on make, year and body type."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    return link_by_rules(left, right, "B2")


def rule_links_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laxer rules blocked on make, model and year, without one-to-one resolution."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    return link_by_rules(left, right, "relaxed")


def rule_links_job(spark: SparkSession, data_dir: str, out_dir: str, preset: str = "B1") -> dict:
    """Write the link table of a preset; report candidate, scored and link counts."""
    left, right = aligned(spark, data_dir, RULE_FIELDS)
    spec = RULES[preset]
    keys = list(spec["keys"])
    n_cand = B.block_sizes(left.select(*keys), right.select(*keys), keys) \
        .agg(F.sum("pairs")).first()[0] or 0
    scored = materialize(scored_candidates(left, right, keys, spec["threshold"], spec["weights"],
                                           spec["cutoff"]).select("id_left", "id_right", "total_score"))
    links = R.one_to_one(scored) if spec["resolve"] else scored
    path = f"{out_dir.rstrip('/')}/links_{preset}"
    links.write.parquet(path)
    counts = {"candidates": int(n_cand), "scored": scored.count(),
              "links": links.sparkSession.read.parquet(path).count()}
    log.info("rule links %s: %s", preset, counts)
    return counts


def _scoped_records(spark: SparkSession, data_dir: str, seed: int, total: int) -> list[DataFrame]:
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    kept = _scoped(left, right, splits_from(left, right, seed), seed, None, total)
    return [side.join(ids, "listing_id", "left_semi") for side, ids in zip((left, right), kept)]


def rule_links_scoped(spark: SparkSession, data_dir: str, seed: int = SEED,
                      total: int = 70000) -> DataFrame:
    """B1 rule links on sources cut to the test ids plus a seeded buffer."""
    return link_by_rules(*_scoped_records(spark, data_dir, seed, total), "B1")


def rule_links_scoped_job(spark: SparkSession, data_dir: str, out_dir: str, seed: int = SEED,
                          total: int = 70000) -> dict:
    """Write the scoped link table; report the records kept of each source."""
    left, right = (materialize(side) for side in _scoped_records(spark, data_dir, seed, total))
    path = f"{out_dir.rstrip('/')}/links_scoped"
    link_by_rules(left, right, "B1").write.parquet(path)
    counts = {"left": left.count(), "right": right.count(), "links": spark.read.parquet(path).count()}
    log.info("scoped rule links: %s", counts)
    return counts


# ---------------------------------------------------------------- evaluation

def evaluate_links(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Precision, recall and F1 of the B1 rule links on the test split."""
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    test = splits_from(left, right, seed).filter(F.col("split") == "test")
    return E.evaluate_links(link_by_rules(left, right, "B1"), test)


def evaluation_report(spark: SparkSession, data_dir: str, seed: int = SEED,
                      extra_methods: dict | None = None) -> DataFrame:
    """Leaderboard of linkage methods on the test split, best F1 first."""
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    test = splits_from(left, right, seed).filter(F.col("split") == "test")
    # B1 and the relaxed rules look at the same fields, so the records are grouped once for both.
    groups = rule_groups(left, right, "B1")
    methods = {"rule_links_b1": R.one_to_one(score_groups(groups, "B1")),
               "rule_links_b2": link_by_rules(left, right, "B2"),
               "rule_links_relaxed": linked_groups(left, right, "relaxed", groups)}
    methods.update(extra_methods or {})
    return E.leaderboard(methods, test)


def evaluation_report_job(spark: SparkSession, data_dir: str, out_dir: str, seed: int = SEED,
                          extra_methods: dict | None = None) -> int:
    """Write the leaderboard as one CSV table; return its number of methods."""
    path = f"{out_dir.rstrip('/')}/report"
    evaluation_report(spark, data_dir, seed, extra_methods).coalesce(1).write.option("header", True).csv(path)
    return spark.read.option("header", True).csv(path).count()


def linkage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through the linkage stages, candidates sized from blocks."""
    left, right = aligned_once(spark, data_dir, ("vin",) + RULE_FIELDS)
    key_join = T.vin_key_join(left, right)
    truth = T.ground_truth(left, right)
    sizes = {p: B.block_sizes(left.select(*k), right.select(*k), list(k))
             for p, k in (("b1", B.PRESETS["B1"]), ("b2", B.PRESETS["B2"]))}
    spec = RULES["B1"]
    # Records that the rules can't tell apart are scored once, and their pairs counted by their numbers.
    kinds = [materialize(lowest_of_equals(side, spec["keys"])) for side in (left, right)]
    scored = materialize(scored_candidates(*kinds, spec["keys"], spec["threshold"], spec["weights"], spec["cutoff"])
                         .select("id_left", "id_right", "total_score"))
    links = R.one_to_one(scored)
    numbers = [kind.select(F.col("listing_id").alias(f"id_{name}"), F.col("n").alias(f"n_{name}"))
               for kind, name in zip(kinds, ("left", "right"))]
    scored_pairs = scored.join(numbers[0], "id_left").join(numbers[1], "id_right")

    def stage(name, df, value=None):
        v = F.count(F.lit(1)) if value is None else value
        return df.agg(v.cast("long").alias("value")).select(F.lit(name).alias("stage"), "value")

    parts = [stage("left_records", left), stage("right_records", right),
             stage("key_matches", key_join), stage("truth", truth),
             stage("candidates_b1", sizes["b1"], F.coalesce(F.sum("pairs"), F.lit(0))),
             stage("candidates_b2", sizes["b2"], F.coalesce(F.sum("pairs"), F.lit(0))),
             stage("scored_b1", scored_pairs, F.coalesce(F.sum(F.col("n_left") * F.col("n_right")), F.lit(0))),
             stage("links_b1", links),
             stage("largest_block_b1", sizes["b1"], F.coalesce(F.max("pairs"), F.lit(0)))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- profiles

def _profile(df: DataFrame, table_name: str, approx: bool) -> DataFrame:
    spark = df.sparkSession
    cols = df.columns
    types = spark.createDataFrame([(c, df.schema[c].dataType.simpleString()) for c in cols],
                                  "column_name string, data_type string")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.column_name", "kv.value")
    total = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("value").isNull()).alias("null_count"))
    if approx:
        est = df.agg(*[F.approx_count_distinct(F.col(c).cast("string"), 0.02).alias(c) for c in cols]).first()
        small = [c for c in cols if est[c] < 2000]
        est_df = spark.createDataFrame([(c, int(est[c])) for c in cols],
                                       "column_name string, distinct_count long")
        if small:
            exact = long.filter(F.col("column_name").isin(*small) & F.col("value").isNotNull()) \
                .groupBy("column_name").agg(F.count_distinct("value").alias("_exact"))
            est_df = est_df.join(exact, "column_name", "left").select(
                "column_name", F.coalesce("_exact", "distinct_count").alias("distinct_count"))
        distinct = est_df
    else:
        distinct = long.filter(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.count_distinct("value").alias("distinct_count"))
    out = types.join(total, "column_name", "left").join(distinct, "column_name", "left") \
        .fillna(0, ["total_rows", "null_count", "distinct_count"])

    def pct(c):
        share = F.lit(100.0) * F.col(c) / F.nullif(F.col("total_rows"), F.lit(0))
        return F.round(F.coalesce(share, F.lit(0.0)), 2)
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "null_count",
        pct("null_count").alias("null_pct"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        pct("distinct_count").alias("distinct_pct"), "total_rows")


def _profiles(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    raw_l, raw_r = raw_sources(spark, data_dir)
    out = _profile(raw_l, LEFT_TABLE, approx).unionByName(_profile(raw_r, RIGHT_TABLE, approx))
    return out.orderBy(F.col("null_pct").desc(), "table_name", "column_name")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, nulls, exact distinct values and their shares."""
    return _profiles(spark, data_dir, approx=False)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with HyperLogLog distinct counts (exact for small columns)."""
    return _profiles(spark, data_dir, approx=True)


TOP_FIELDS = ("make", "model", "year", "fuel_type", "transmission", "body_type")


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each cleaned field per source, with shares."""
    a = align_sources(spark, data_dir)
    long = a.select("source", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in TOP_FIELDS])).alias("kv")).select("source", "kv.column_name", "kv.value")
    counts = long.groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = W.partitionBy("source", "column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    rows = a.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    return top.join(F.broadcast(rows), "source").select(
        "source", "column_name", "value", "count",
        F.round(F.col("count") / F.col("_rows"), 4).alias("share"), F.col("rank").cast("int"))
