"""Text-pair matching jobs: serialize record pairs, train and apply a matcher,
restore ids on predictions, and score runs.

The matcher is trained on ``pair_lines`` of the same data folder (train
split, selected on valid, reported on test) and applied to serialized
record pairs and to JSON-line candidate requests.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions.cleaning import strip
from linkwright.operators import evaluate as E
from linkwright.operators import learn as LR
from linkwright.operators import models as M
from linkwright.operators import textpairs as TP
from linkwright.operators.textpairs import parse_pair_lines, well_formed
from linkwright.plans import linkage
from linkwright.session import materialize
from linkwright.sources import formats
from linkwright.sources.tables import read_table

log = logging.getLogger(__name__)

SERIALIZED_FIELDS = ("make", "model", "year", "transmission", "fuel_type")


def serialize_record(fields=SERIALIZED_FIELDS, suffix: str = "") -> Column:
    """``COL f VAL v ...``: values stripped, null written ``NaN``, years as whole numbers."""
    parts = []
    for f in fields:
        v = strip(F.col(f"{f}{suffix}").cast("string"))
        parts += [F.lit(f"COL {f} VAL"), F.coalesce(v, F.lit("NaN"))]
    return F.concat_ws(" ", *parts)


def serialize_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame,
                    fields=SERIALIZED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Text of both records beside each id pair, and the pairs skipped for unknown ids."""
    lt = left.select(F.col("listing_id").alias("id_left"), serialize_record(fields).alias("left_text"))
    rt = right.select(F.col("listing_id").alias("id_right"), serialize_record(fields).alias("right_text"))
    kept = pairs.join(lt, "id_left").join(rt, "id_right")
    skipped = pairs.join(kept.select("id_left", "id_right"), ["id_left", "id_right"], "left_anti")
    return kept, skipped


def serialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled splits as text pairs of both records' attributes."""
    left, right = linkage.aligned(spark, data_dir)
    kept, _ = serialize_pairs(linkage.splits_from(left, right), left, right)
    return kept.select("id_left", "id_right", "split", "left_text", "right_text", "label")


def serialize_splits_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one tab-separated text-pair file per split; report skipped pairs."""
    left, right = linkage.aligned(spark, data_dir)
    kept, skipped = serialize_pairs(linkage.splits_from(left, right), left, right)
    formats.write_pair_text(kept, f"{out_dir.rstrip('/')}/pairs")
    counts = {"skipped": skipped.count()}
    log.info("serialized splits: %s", counts)
    return counts


def link_ids(links: DataFrame) -> DataFrame:
    """Links with ``id_left``/``id_right``; other spellings are renamed, non-integer ids dropped."""
    cols = set(links.columns)
    for a, b in (("id_left", "id_right"), ("cl_id", "us_id"), ("id_cl", "id_us")):
        if a in cols and b in cols:
            out = links.select(F.col(a).cast("string").try_cast("bigint").alias("id_left"),
                               F.col(b).cast("string").try_cast("bigint").alias("id_right"))
            return out.filter(F.col("id_left").isNotNull() & F.col("id_right").isNotNull())
    raise ValueError("links need id_left/id_right (or cl_id/us_id) columns")


def serialize_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule links as unlabelled text pairs for the text matcher."""
    left, right = linkage.aligned(spark, data_dir)
    links = link_ids(linkage.link_by_rules(left, right, "B1"))
    kept, _ = serialize_pairs(links, left, right)
    return kept.select("id_left", "id_right", "left_text", "right_text", F.lit(0).alias("label"))


def serialize_link_candidates_job(spark: SparkSession, data_dir: str, out_dir: str,
                                  links: DataFrame | None = None) -> dict:
    """Write the candidate text-pair file; report written and skipped counts."""
    left, right = linkage.aligned(spark, data_dir)
    raw = links if links is not None else linkage.link_by_rules(left, right, "B1")
    typed = link_ids(raw)
    kept, skipped = serialize_pairs(typed, left, right)
    kept = kept.withColumn("label", F.lit(0))
    path = f"{out_dir.rstrip('/')}/candidates"
    kept.select(F.concat_ws("\t", "left_text", "right_text", F.lit("0")).alias("value")) \
        .write.text(path)
    counts = {"written": spark.read.text(path).count(),
              "skipped": skipped.count() + (raw.count() - typed.count())}
    log.info("link candidates: %s", counts)
    return counts


# ---------------------------------------------------------------- the text matcher

def every_labelled_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(parse_pair_lines(read_table(spark, data_dir, "pair_lines").select("line_id", "split", "line")))


def labelled_lines(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return every_labelled_line(spark, data_dir).filter(F.col("split") == split) \
        .select("line_id", "left_text", "right_text", "label")


def trained_matcher(spark: SparkSession, data_dir: str):
    """Fit the text matcher on the labelled lines; returns ``(model, threshold, log rows)``."""
    lines = materialize(every_labelled_line(spark, data_dir))
    return LR.fit_text_matcher(*[lines.filter(F.col("split") == split) for split in ("train", "valid", "test")])


def matcher(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The text matcher saved at ``model_path``, or one trained on the labelled lines."""
    return PipelineModel.load(model_path) if model_path else trained_matcher(spark, data_dir)[0]


def fit_text_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1, test F1 and tuned threshold of the selected text matcher."""
    model, threshold, rows = trained_matcher(spark, data_dir)
    best = max(rows, key=lambda r: (r["valid_f1"], -r["step"]))
    return spark.createDataFrame([(best["valid_f1"], best["test_f1"] or 0.0, threshold)],
                                 "valid_f1 double, test_f1 double, threshold double")


def fit_text_matcher_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Save the selected model and a per-step log of validation and test F1."""
    model, threshold, rows = trained_matcher(spark, data_dir)
    out = out_dir.rstrip("/")
    model.write().save(f"{out}/text_matcher")
    spark.createDataFrame(rows).write.json(f"{out}/training_log")
    return {"threshold": threshold, "steps": len(rows)}


def score_requests(parsed: DataFrame, model, threshold: float = 0.5) -> DataFrame:
    """Match decisions with confidence for parsed, error-free requests."""
    ok = parsed.filter(F.col("error").isNull()).select(
        "request_id", F.col("left").alias("left_text"), F.col("right").alias("right_text"))
    scored = LR.decide(LR.match_probability(model, ok), threshold)
    return scored.select("request_id", F.col("left_text").alias("left"),
                         F.col("right_text").alias("right"), "match", "match_confidence")


def predict_requests(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                     model_path: str | None = None) -> DataFrame:
    """Every parseable candidate request scored by a saved or newly trained text matcher."""
    parsed = formats.parse_pair_requests(read_table(spark, data_dir, "pair_requests"))
    return score_requests(parsed, matcher(spark, data_dir, model_path), threshold)


def predict_requests_job(spark: SparkSession, data_dir: str, out_dir: str, model_path: str | None = None) -> int:
    """Write predictions as ``{left, right, match, match_confidence}`` JSON lines."""
    preds = predict_requests(spark, data_dir, model_path=model_path)
    path = f"{out_dir.rstrip('/')}/predictions"
    formats.write_predictions(preds, path)
    return spark.read.json(path).count()


def prepare_texts(rows: DataFrame, index: DataFrame, gazetteer: DataFrame, key: str, max_len: int = 64,
                  costs: DataFrame | None = None, spans: DataFrame | None = None) -> DataFrame:
    """Both sides summarized, tagged and normalized, in this order and once each.

    An ordinary token costs its characters, or what the table ``costs`` says.  ``spans`` of a
    recognizer, placed on the summarized sides, take the gazetteer's place.
    """
    short = materialize(TP.summarize_pairs(rows, index, [], max_len, key, cost=F.length, costs=costs))
    tagged = TP.tag_entities(short, gazetteer, key=key) if spans is None else TP.tag_spans(short, spans, key=key)

    def tidy(side: str) -> Column:
        return F.array_join(F.filter(F.split(TP.normalize_side(F.col(side)), " ", -1), lambda t: t != ""), " ")
    return tagged.withColumns({side: tidy(side) for side in ("left_text", "right_text")})


def prepared_predictions(spark: SparkSession, data_dir: str, max_len: int = 64, costs: DataFrame | None = None,
                         spans: DataFrame | None = None, line_spans: DataFrame | None = None) -> DataFrame:
    """Requests with their sides as requested and as prepared, and the decision of a matcher for prepared texts.

    ``spans`` belong to requests (``request_id``) and ``line_spans`` to training lines (``line_id``).
    """
    lines = TP.well_formed(TP.parse_pair_lines(read_table(spark, data_dir, "pair_lines").select("line_id", "split", "line")))
    index = materialize(TP.idf_index(lines, ["left_text", "right_text"]))
    gazetteer = read_table(spark, data_dir, "gazetteer").select("phrase", "entity_type")
    labelled = materialize(prepare_texts(lines, index, gazetteer, "line_id", max_len, costs, line_spans))
    model, _, _ = LR.fit_text_matcher(*[labelled.filter(F.col("split") == s) for s in ("train", "valid")])
    asked = formats.parse_pair_requests(read_table(spark, data_dir, "pair_requests")).filter("error is null").select(
        "request_id", "left", "right", F.coalesce("left", F.lit("")).alias("left_text"),
        F.coalesce("right", F.lit("")).alias("right_text"))
    ready = materialize(prepare_texts(asked, index, gazetteer, "request_id", max_len, costs, spans))
    return LR.decide(M.score_distinct(ready, lambda t: LR.match_probability(model, t), "left_text", "right_text"))


def predict_prepared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate requests summarized, tagged and normalized, scored by a matcher trained on such texts."""
    return prepared_predictions(spark, data_dir).select("request_id", "left_text", "right_text", "match", "match_confidence")


def predict_prepared_requests_job(spark: SparkSession, data_dir: str, out_dir: str, **options) -> int:
    """Write predictions as JSON lines with the sides as requested; ``options`` as in ``prepared_predictions``."""
    path = f"{out_dir.rstrip('/')}/predictions"
    formats.write_predictions(prepared_predictions(spark, data_dir, **options), path)
    return spark.read.json(path).count()


def accepted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids put back on predictions that were judged a match."""
    preds = formats.parse_prediction_lines(read_table(spark, data_dir, "prediction_lines"))
    ok = preds.filter(F.col("error").isNull() & F.col("request_id").isNotNull()
                      & F.col("match").isNotNull())
    return ok.filter(F.col("match") == 1).select("line_id", "request_id", "match_confidence")


def accepted_links_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write accepted links; warn on predictions whose request does not exist."""
    acc = accepted_links(spark, data_dir)
    reqs = read_table(spark, data_dir, "pair_requests").select("request_id").distinct()
    orphans = acc.join(reqs, "request_id", "left_anti").count()
    if orphans:
        log.warning("%d accepted predictions refer to no known request", orphans)
    acc.write.parquet(f"{out_dir.rstrip('/')}/accepted_links")
    return {"accepted": acc.count(), "without_request": orphans}


def cascade(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    left, right = linkage.aligned(spark, data_dir)
    links = link_ids(linkage.link_by_rules(left, right, "B1"))
    kept, _ = serialize_pairs(links, left, right)
    model, _, _ = trained_matcher(spark, data_dir)
    return LR.decide(LR.match_probability(model, kept), threshold)


def text_match_cascade(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Rule links re-checked by the text matcher; the accepted ones."""
    scored = cascade(spark, data_dir, threshold)
    return scored.filter(F.col("match") == 1).select("id_left", "id_right", "match_confidence")


def text_match_cascade_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write serialized candidates, predictions and accepted links."""
    out = out_dir.rstrip("/")
    scored = cascade(spark, data_dir)
    scored = scored.select("id_left", "id_right", F.col("left_text").alias("left"),
                           F.col("right_text").alias("right"), "match", "match_confidence")
    scored.select(F.concat_ws("\t", "left", "right", F.lit("0")).alias("value")) \
        .write.text(f"{out}/candidates")
    formats.write_predictions(scored, f"{out}/predictions")
    accepted = scored.filter(F.col("match") == 1).select("id_left", "id_right", "match_confidence")
    accepted.write.parquet(f"{out}/accepted")
    return {"accepted": spark.read.parquet(f"{out}/accepted").count()}


# ---------------------------------------------------------------- run metrics

def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_scores")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the validation threshold with the best F1."""
    v = validation_scores(spark, data_dir).filter(F.col("split") == "valid")
    return E.tune_threshold(v, ("run",))


def classification_f1(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per run and split: confusion counts and F1 at a fixed threshold."""
    return E.classification_f1(validation_scores(spark, data_dir), threshold, ("run", "split"))


def best_checkpoints(spark: SparkSession, data_dir: str, skip: int = 5) -> DataFrame:
    """Per run: test F1 at the first best validation step of the latest attempt."""
    m = read_table(spark, data_dir, "epoch_metrics").dropDuplicates(["metric_id"])
    latest = m.groupBy("run").agg(F.max("attempt").alias("attempt"))
    rows = m.join(latest, ["run", "attempt"]).filter(F.col("step") > skip)
    best = rows.groupBy("run", "attempt").agg(F.min(F.struct(
        (-F.col("valid_f1")).alias("neg"), F.col("step").alias("step"),
        F.col("test_f1").alias("test_f1"))).alias("_b"))
    top = -F.col("_b.neg")
    positive = top > 0
    return best.select(
        "run", F.col("attempt").cast("int"),
        F.when(positive, F.col("_b.step")).cast("int").alias("best_step"),
        F.when(positive, top).otherwise(F.lit(0.0)).alias("best_valid_f1"),
        F.when(positive, F.col("_b.test_f1")).otherwise(F.lit(0.0)).alias("test_f1"))


def ablation_grid(spark: SparkSession, data_dir: str, sizes: tuple[float, ...] = (0.5, 1.0),
                  augments: tuple[str | None, ...] = (None, "del"), tags: tuple[bool, ...] = (False, True),
                  seeds: tuple[int, ...] = (42,)) -> DataFrame:
    """Test F1 of text matchers trained over a grid of training size, augmentation, tagging and seed.

    Each cell samples the training lines by a seeded hash (``size`` is the
    share kept), optionally adds one augmented copy per line and tags
    entities, fits a matcher and scores the test split at threshold 0.5.
    Cells that differ in size only share their texts' features.
    """
    from linkwright.functions.draws import uniform
    from linkwright.operators.augment import augment_pairs
    from linkwright.operators.textpairs import tag_entities

    lines = materialize(labelled_lines(spark, data_dir, "train"))
    test = materialize(labelled_lines(spark, data_dir, "test"))
    gaz = read_table(spark, data_dir, "gazetteer").select("phrase", "entity_type")

    def features(rows: DataFrame, tag: bool) -> DataFrame:
        return materialize(LR.text_pair_features(tag_entities(rows, gaz) if tag else rows).drop("left_text", "right_text"))
    tests = {tag: features(test, tag) for tag in tags}
    f1 = {}
    for seed in seeds:
        for aug in augments:
            train = lines if aug is None else materialize(lines.unionByName(augment_pairs(lines, aug, 1, seed).drop("copy")))
            for tag in tags:
                texts = features(train.withColumn("label", F.col("label").cast("double")), tag)
                for size in sizes:
                    part = texts.filter(uniform(seed, "ablation", F.col("line_id")) < size).cache()
                    model = LR.text_matcher_pipeline(0.01).fit(LR.in_few_tasks(part))
                    part.unpersist()
                    scored = LR.feature_probability(model, tests[tag]).select("label", F.col("p").alias("prob"))
                    f1[seed, size, aug, tag] = float(LR.f1_at(scored, 0.5))
    results = [(float(size), aug or "none", bool(tag), int(seed), f1[seed, size, aug, tag])
               for seed in seeds for size in sizes for aug in augments for tag in tags]
    return spark.createDataFrame(results, "train_size double, augment string, tagged boolean, "
                                          "seed int, test_f1 double")


def evaluation_report_all(spark: SparkSession, data_dir: str, seed: int = linkage.SEED) -> DataFrame:
    """Leaderboard of every linkage method: rule presets, learned linkers and the text-matcher cascade.

    All methods are scored on the same test split, so their precision,
    recall and F1 compare directly.
    """
    from linkwright.plans import learned

    left, right = linkage.aligned(spark, data_dir)
    test = linkage.splits_from(left, right, seed).filter(F.col("split") == "test")
    methods = {
        "rule_links_b1": linkage.link_by_rules(left, right, "B1"),
        "rule_links_b2": linkage.link_by_rules(left, right, "B2"),
        "rule_links_relaxed": linkage.linked_groups(left, right, "relaxed"),
        "learned_links": learned.learned_links(spark, data_dir),
        "learned_links_body": learned.learned_links_body(spark, data_dir),
        "text_match_cascade": text_match_cascade(spark, data_dir),
    }
    return E.leaderboard(methods, test)
