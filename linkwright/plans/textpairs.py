"""Jobs over labelled text pairs: parsing, signals, summaries, tags, filters.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds
``pair_lines`` (labelled ``left<TAB>right<TAB>label`` lines with a split),
``lexicon`` and ``gazetteer``.
"""

from __future__ import annotations

import json
import logging
import time

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.operators import textpairs as TP
from linkwright.sources import formats
from linkwright.session import materialize
from linkwright.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_LEN = 256


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_lines").select("line_id", "split", "line")


def parse_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines split into left, right and label, malformed lines flagged."""
    return TP.parse_pair_lines(lines(spark, data_dir)).select(
        "line_id", "split", "left_text", "right_text", "label", "error")


def good_lines(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    rows = TP.well_formed(TP.parse_pair_lines(lines(spark, data_dir)))
    return rows.filter(F.col("split") == split) if split else rows


def split_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which validation and test pairs hold texts that training has seen."""
    return TP.split_leaks(good_lines(spark, data_dir)).select(
        "line_id", "split", "label", "left_seen", "right_seen", "pair_seen", "contradicted")


def split_leaks_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write validation and test files without the pairs seen in training; report the lines left out."""
    found = materialize(TP.split_leaks(good_lines(spark, data_dir)))
    formats.write_pair_text(found.filter(~F.col("pair_seen")), f"{out_dir.rstrip('/')}/clean")
    counts = {r["split"]: r["n"] for r in found.groupBy("split").agg(F.count_if("pair_seen").alias("n")).collect()}
    log.info("pairs seen in training: %s", counts)
    return counts


def canonicalize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab fields stripped, so padded copies compare equal."""
    return TP.canonicalize_pairs(lines(spark, data_dir))


def pair_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and attribute: both sides' values and the attribute's corpus position."""
    return TP.pair_attributes(TP.parse_pair_lines(lines(spark, data_dir)))


def idf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed idf; each side of each line is a document."""
    return TP.idf_index(good_lines(spark, data_dir), ["left_text", "right_text"]).select("term", "df", "idf")


def structure_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value lengths, control characters and bracket balance per line."""
    return TP.structure_signals(TP.parse_pair_lines(lines(spark, data_dir)))


def ngram_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest repeat count of any word trigram per line."""
    return TP.ngram_repetition(TP.parse_pair_lines(lines(spark, data_dir)))


def training_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.tfidf_index(good_lines(spark, data_dir, "train"))


def mean_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalized tf-idf weight per line against the training-text index."""
    return TP.mean_tfidf(TP.parse_pair_lines(lines(spark, data_dir)), training_index(spark, data_dir))


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipf word frequencies of the trusted (training) corpus."""
    return TP.build_lexicon(good_lines(spark, data_dir, "train")).select("word", "occurrences", "zipf")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon").select("word", "zipf")


def lexicon_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-word share and mean Zipf frequency per line, by the supplied lexicon."""
    return TP.lexicon_signals(TP.parse_pair_lines(lines(spark, data_dir)), lexicon(spark, data_dir))


def signals(parsed: DataFrame, index: DataFrame, lex: DataFrame) -> DataFrame:
    """All quality signals of well-formed lines in one table."""
    parsed = materialize(TP.well_formed(parsed))
    s = TP.structure_signals(parsed)
    g = TP.ngram_repetition(parsed)
    t = TP.mean_tfidf(parsed, index)
    lx = TP.lexicon_signals(parsed, lex)
    return parsed.select("line_id", "label").join(s, "line_id").join(g, "line_id") \
        .join(t, "line_id").join(lx, "line_id") \
        .withColumn("value_len", F.greatest("value_len_left", "value_len_right"))


def thresholds_from(sig: DataFrame, delta: float = 2.0, labels: tuple[int, ...] | None = (1,),
                    fixed: dict[str, float] | None = None) -> DataFrame:
    """Limits as mean +/- delta sample deviations of the signals (one row).

    They follow the rows with one of ``labels``, or all rows if that is None.  ``fixed`` sets
    limits by hand, by the name of their column.
    """
    pos = sig if labels is None else sig.filter(F.col("label").isin(*labels))

    def ms(c):
        return [F.coalesce(F.avg(c), F.lit(0.0)).alias(f"{c}_m"),
                F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"{c}_s")]
    agg = pos.agg(*ms("value_len"), *ms("max_repeat"), *ms("score"), *ms("dict_hit"), *ms("mean_zipf"))
    up = lambda c: F.col(f"{c}_m") + delta * F.col(f"{c}_s")
    lo = lambda c: F.col(f"{c}_m") - delta * F.col(f"{c}_s")
    limits = agg.select(
        F.greatest(F.lit(1), F.floor(up("value_len")).cast("int")).alias("max_len"),
        F.floor(up("max_repeat")).cast("int").alias("max_repeat"),
        lo("score").alias("min_tfidf"),
        F.greatest(F.lit(0.0), lo("dict_hit")).alias("min_dict_hit"),
        F.greatest(F.lit(0.0), lo("mean_zipf")).alias("min_zipf"))
    if unknown := (fixed or {}).keys() - set(limits.columns):
        raise ValueError(f"no such limit: {', '.join(sorted(unknown))}")
    return limits.withColumns({n: F.lit(v).cast(limits.schema[n].dataType) for n, v in (fixed or {}).items()})


def auto_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter limits derived from label-1 signal statistics."""
    parsed = TP.parse_pair_lines(lines(spark, data_dir))
    return thresholds_from(signals(parsed, training_index(spark, data_dir), lexicon(spark, data_dir)))


REASONS = ("too_long", "control_char", "unbalanced_brackets", "dup_ngrams", "low_tfidf",
           "low_dict_hit", "low_zipf_entropy")


def filter_pairs(candidates: DataFrame, originals: DataFrame, index: DataFrame, lex: DataFrame,
                 limits: DataFrame, sig: DataFrame | None = None) -> DataFrame:
    """Per candidate line: kept flag and the ordered rejection reasons.

    Originals pass; malformed lines fail with ``bad_format``; labels other
    than 1 pass; the rest are checked against the limits (a repeat limit of
    0 or a tf-idf limit <= 0 turns that check off).
    """
    canon = originals.select(TP.canonical_line(F.col("line")).alias("_canon")).distinct() \
        .withColumn("_orig", F.lit(True))
    parsed = TP.parse_pair_lines(candidates)
    fields = F.split(F.col("line"), "\t", -1)
    label_txt = F.regexp_replace(F.element_at(fields, -1), r"^\s+|\s+$", "")
    shaped = candidates.dropDuplicates(["line_id"]).select(
        "line_id", "line", (F.size(fields) >= 3).alias("_shape"),
        (label_txt == "1").alias("_positive"),
        TP.canonical_line(F.col("line")).alias("_canon"))
    sig = sig if sig is not None else signals(parsed, index, lex)
    one = limits.first()
    checks = [
        F.col("value_len") > F.lit(one["max_len"]),
        F.col("control_char"),
        F.col("unbalanced"),
        (F.col("max_repeat") > F.lit(one["max_repeat"])) & F.lit(one["max_repeat"] != 0),
        (F.col("score") < F.lit(one["min_tfidf"])) & F.lit(one["min_tfidf"] > 0),
        F.col("dict_hit") < F.lit(one["min_dict_hit"]),
        F.col("mean_zipf") < F.lit(one["min_zipf"]),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]),
                       lambda x: x.isNotNull())
    joined = shaped.join(canon, "_canon", "left") \
        .join(sig.drop("label"), "line_id", "left")
    empty = F.array().cast("array<string>")
    out = joined.withColumn("reasons", F.when(F.col("_orig"), empty)
                            .when(~F.col("_shape"), F.array(F.lit("bad_format")))
                            .when(~F.col("_positive"), empty)
                            .when(F.col("value_len").isNull(), F.array(F.lit("bad_format")))
                            .otherwise(reasons))
    return out.select("line_id", (F.size("reasons") == 0).alias("kept"), "reasons", "line")


def filter_synthetic_pairs(spark: SparkSession, data_dir: str, labels: tuple[int, ...] | None = (1,),
                           fixed: dict[str, float] | None = None) -> DataFrame:
    """Kept flag and rejection reasons of every candidate line; limits as in ``thresholds_from``."""
    cand = lines(spark, data_dir)
    originals = cand.filter(F.col("split") == "train")
    parsed = TP.parse_pair_lines(cand)
    index = materialize(training_index(spark, data_dir))
    lex = lexicon(spark, data_dir)
    # Signals feed both the derived limits and the checks: computed once.
    sig = materialize(signals(parsed, index, lex))
    limits = thresholds_from(sig, labels=labels, fixed=fixed)
    return filter_pairs(cand, originals, index, lex, limits, sig).select("line_id", "kept", "reasons")


def write_judged(judged: DataFrame, out_dir: str) -> None:
    """Write kept lines, and rejected lines with their reasons."""
    judged.filter("kept").select(F.col("line").alias("value")).write.text(f"{out_dir}/kept")
    judged.filter(~F.col("kept")).select(F.concat(F.col("line"), F.lit("\t# REJECTED: "),
                                                  F.array_join("reasons", ",")).alias("value")) \
        .write.text(f"{out_dir}/rejected")


def filter_synthetic_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write kept lines and rejected lines (with ``# REJECTED: reasons``); log kept label counts."""
    cand = lines(spark, data_dir)
    parsed = TP.parse_pair_lines(cand)
    index = materialize(training_index(spark, data_dir))
    lex = lexicon(spark, data_dir)
    sig = materialize(signals(parsed, index, lex))
    limits = thresholds_from(sig)
    res = materialize(filter_pairs(cand, cand.filter(F.col("split") == "train"), index, lex, limits, sig))
    write_judged(res, out_dir.rstrip("/"))
    kept_labels = res.filter("kept").join(parsed.select("line_id", "label"), "line_id") \
        .groupBy("label").count().collect()
    counts = {str(r["label"]): r["count"] for r in kept_labels}
    log.info("kept label counts: %s", counts)
    return counts


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number tokens normalized and identifier-like tokens marked."""
    return TP.normalize_tokens(TP.parse_pair_lines(lines(spark, data_dir)))


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer").select("phrase", "entity_type")


def tag_entities(spark: SparkSession, data_dir: str, mode: str = "product") -> DataFrame:
    """Entity tags inserted before gazetteer phrases."""
    rows = good_lines(spark, data_dir).select("line_id", "left_text", "right_text", "label")
    return TP.tag_entities(rows, gazetteer(spark, data_dir), mode).select(
        "line_id", "left_text", "right_text", "label")


def stopwords() -> list[str]:
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def summarize_pairs(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Each side shortened to the token budget by idf-weighted token choice."""
    rows = good_lines(spark, data_dir).select("line_id", "left_text", "right_text", "label")
    index = TP.idf_index(good_lines(spark, data_dir), ["left_text", "right_text"])
    return TP.summarize_pairs(rows, index, stopwords(), max_len).select(
        "line_id", "left_text", "right_text", "label")


def preprocess_pair_files(spark: SparkSession, data_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    """Summarize, then tag entities (product mode), each applied once."""
    rows = good_lines(spark, data_dir).select("line_id", "split", "left_text", "right_text", "label")
    index = TP.idf_index(good_lines(spark, data_dir), ["left_text", "right_text"])
    # Tagging reads the summaries once per side and once more for the result.
    summ = materialize(TP.summarize_pairs(rows, index, stopwords(), max_len))
    return TP.tag_entities(summ, gazetteer(spark, data_dir), "product").select(
        "line_id", "split", "left_text", "right_text", "label")


def preprocess_pair_files_job(spark: SparkSession, data_dir: str, out_dir: str,
                              max_len: int = MAX_LEN) -> None:
    """Write one summarized and one tagged pair file per split."""
    rows = good_lines(spark, data_dir).select("line_id", "split", "left_text", "right_text", "label")
    index = TP.idf_index(good_lines(spark, data_dir), ["left_text", "right_text"])
    summ = materialize(TP.summarize_pairs(rows, index, stopwords(), max_len))
    formats.write_pair_text(summ, f"{out_dir.rstrip('/')}/summarized")
    tagged = TP.tag_entities(summ, gazetteer(spark, data_dir), "product")
    formats.write_pair_text(tagged, f"{out_dir.rstrip('/')}/tagged")


def parse_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate requests with string or object sides, first two items kept."""
    return formats.parse_pair_requests(read_table(spark, data_dir, "pair_requests"))


def parse_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorer output lines with ``target`` accepted for ``match``."""
    return formats.parse_prediction_lines(read_table(spark, data_dir, "prediction_lines"))


def parse_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialized entries as ordered attribute-value lists."""
    return formats.parse_entry_lines(read_table(spark, data_dir, "entry_lines"))


def run_log_line(stage_counts: dict, params: dict) -> str:
    return json.dumps({"timestamp": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
                       "sizes": stage_counts, "params": params})
