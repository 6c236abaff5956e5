"""Operators on serialized text pairs (``COL attr VAL value ...`` per side).

Everything here works row-wise with Spark's higher-order array functions
(``transform``, ``filter``, ``aggregate``) or explodes a line into its own
tokens and groups them back by line id.  A group is never larger than one
line, so no operator gathers an unbounded set into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkwright.functions.cleaning import strip
from linkwright.operators.compare import BROADCAST_BYTES
from linkwright.operators.sampling import assign_record_ids
from linkwright.session import materialize

MARKERS = ("COL", "VAL")
SPECIAL_TOKENS = ("COL", "VAL", "[CLS]", "[SEP]")

# Bytes of text whose tokens one task ranks; a token takes some thirty times its text in memory.
TASK_TEXT = 1 << 20

# A line is LEFT<TAB>RIGHT<TAB>LABEL; the split is on the last two tabs.
_LINE = r"(?s)^(.*)\t([^\t]*)\t([^\t]*)$"
_INT = r"^[+-]?[0-9]+$"
_WORD = r"[\p{L}\p{N}_]+"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


# ---------------------------------------------------------------- parsing

def parse_pair_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """Split lines into left, right and label, flagging malformed lines.

    One row per distinct line id; blank lines are dropped.  ``error`` is
    null, ``missing_field`` (fewer than two tabs) or ``bad_label`` (last
    field not 0 or 1).
    """
    extra = [c for c in lines.columns if c not in (id_col, text_col)]
    rows = lines.dropDuplicates([id_col]).filter(F.length(strip(F.col(text_col))) > 0)
    line = F.col(text_col)
    tabs = F.size(F.split(line, "\t", -1)) - 1
    raw_label = strip(F.regexp_extract(line, _LINE, 3))
    label_num = F.when(raw_label.rlike(_INT), raw_label.try_cast("bigint"))
    label_ok = label_num.isin(0, 1)
    has_fields = tabs >= 2
    return rows.select(
        F.col(id_col), *extra,
        F.when(has_fields, F.regexp_extract(line, _LINE, 1)).otherwise(line).alias("left_text"),
        F.when(has_fields, F.regexp_extract(line, _LINE, 2)).alias("right_text"),
        F.when(has_fields & label_ok, label_num.cast("int")).alias("label"),
        F.when(~has_fields, F.lit("missing_field"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("bad_label")).alias("error"),
    )


def written_label(line: str) -> Column:
    """The last field of a line as an integer, whatever its value."""
    label = strip(F.element_at(F.split(F.col(line), "\t", -1), -1))
    return F.when(label.rlike(_INT), label.try_cast("int"))


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error").isNull())


def attribute_items(side: Column) -> Column:
    """``array<struct<attr, value>>`` of a serialized side, in order.

    The side is split on the ``COL`` marker; each item is ``name VAL value``.
    Text before the first ``COL`` is ignored; a value runs to the next
    `` COL `` or the end; names and values are stripped.
    """
    pieces = F.split(F.concat(F.lit(" "), side), " COL ", -1)
    items = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    def item(p):
        has_val = p.rlike(r"(?s)^.*? VAL( |$)") | p.rlike(r"(?s)^VAL( |$)")
        name = F.when(has_val, F.regexp_extract(p, r"(?s)^(.*?)(?:^| )VAL(?: |$)", 1)).otherwise(p)
        value = F.when(has_val, F.regexp_extract(p, r"(?s)^.*?(?:^| )VAL(?: (.*))?$", 1)).otherwise(F.lit(""))
        return F.struct(strip(name).alias("attr"), strip(value).alias("value"))
    return F.transform(items, item)


def attribute_rows(parsed: DataFrame) -> DataFrame:
    """One row per attribute of a well-formed line, with its side and its place there."""
    sides = well_formed(parsed).select("line_id", "label", F.posexplode(F.array(
        attribute_items(F.col("left_text")), attribute_items(F.col("right_text")))).alias("side", "items"))
    return sides.select("line_id", "label", "side", F.posexplode("items").alias("idx", "kv")) \
        .select("line_id", "label", "side", "idx", F.col("kv.attr").alias("attr"),
                F.col("kv.value").alias("value"))


def attribute_order(parsed: DataFrame) -> DataFrame:
    """Every attribute with its corpus position ``pos``, as in ``pair_attributes``."""
    first_seen = attribute_rows(parsed).groupBy("attr").agg(F.min(F.struct("line_id", "side", "idx")).alias("_first"))
    order = assign_record_ids(first_seen.select("attr", "_first.*"), ["line_id", "side", "idx"], "pos")
    return order.select("attr", F.col("pos").cast("int").alias("pos"))


def pair_attributes(parsed: DataFrame) -> DataFrame:
    """Per line and attribute: the value on each side and the attribute's corpus position.

    ``pos`` orders the union of attributes by first appearance (lowest line
    id, left side before right, position in the side).  A missing value is
    the empty string; a repeated attribute keeps its last value.
    """
    last = attribute_rows(parsed).groupBy("line_id", "label", "attr").agg(
        F.max_by(F.when(F.col("side") == 0, F.col("value")), F.when(F.col("side") == 0, F.col("idx"))).alias("v1"),
        F.max_by(F.when(F.col("side") == 1, F.col("value")), F.when(F.col("side") == 1, F.col("idx"))).alias("v2"))
    return last.join(attribute_order(parsed), "attr").select(
        "line_id", "attr", "pos", F.coalesce("v1", F.lit("")).alias("v1"),
        F.coalesce("v2", F.lit("")).alias("v2"), "label")


def split_leaks(rows: DataFrame) -> DataFrame:
    """Per validation or test line: whether its texts, or the pair of them, occur in training.

    Texts are compared without white space at their ends, pairs in either order.
    ``contradicted`` marks a pair that training holds with the other label.
    """
    plain = rows.withColumns({"_l": strip(F.col("left_text")), "_r": strip(F.col("right_text"))}) \
        .withColumns({"_a": F.least("_l", "_r"), "_b": F.greatest("_l", "_r")})
    train, held = plain.filter("split = 'train'"), plain.filter("split in ('valid', 'test')")
    texts = train.select(F.explode(F.array("_l", "_r")).alias("text")).distinct()
    pairs = train.groupBy("_a", "_b").agg(F.collect_set("label").alias("_labels"))
    out = held.join(pairs, ["_a", "_b"], "left")
    for side in ("left", "right"):
        out = out.join(texts.select(F.col("text").alias(f"_{side[0]}"), F.lit(True).alias(f"{side}_seen")), f"_{side[0]}", "left")
    return out.withColumns({
        "left_seen": F.coalesce("left_seen", F.lit(False)), "right_seen": F.coalesce("right_seen", F.lit(False)),
        "pair_seen": F.isnotnull("_labels"),
        "contradicted": F.coalesce(F.array_contains("_labels", 1 - F.col("label")), F.lit(False))}) \
        .drop("_l", "_r", "_a", "_b", "_labels")


def canonical_line(line: Column) -> Column:
    """Tab fields stripped and re-joined with single tabs."""
    return F.array_join(F.transform(F.split(line, "\t", -1), lambda f: strip(f)), "\t")


def canonicalize_pairs(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"]).select("line_id", canonical_line(F.col("line")).alias("canonical"))


# ---------------------------------------------------------------- term statistics

def words(text: Column, pattern: str = _WORD, min_len: int = 2) -> Column:
    """Lower-cased maximal runs matching ``pattern`` with at least ``min_len`` characters."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(f"({pattern})"), 1)
    return F.filter(runs, lambda w: F.length(w) >= min_len) if min_len > 1 else runs


def idf_index(docs: DataFrame, text_cols: list[str], key: str = "line_id") -> DataFrame:
    """Document frequency and smoothed idf of every term; each text column is a document."""
    per_doc = docs.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_d"), F.col(c).alias("_t")) for i, c in enumerate(text_cols)])).alias("doc"))
    n_docs = per_doc.count()
    terms = per_doc.select(key, "doc._d", F.explode(F.array_distinct(words(F.col("doc._t")))).alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)


def ngram_max_repeat(text: Column, n: int = 3) -> Column:
    """Highest occurrence count of any ``n`` consecutive ``[A-Za-z0-9]+`` tokens (lower-cased)."""
    def sorted_grams(toks: Column) -> Column:
        cnt = F.size(toks) - (n - 1)
        grams = F.transform(F.sequence(F.lit(0), F.greatest(cnt - 1, F.lit(0))),
                            lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
        return F.when(cnt >= 1, F.array_sort(grams)).otherwise(F.array().cast("array<string>"))
    grams = let(F.regexp_extract_all(F.lower(text), F.lit("([A-Za-z0-9]+)"), 1), sorted_grams)
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, g):
        run = F.when(acc["prev"] == g, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(g.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))
    return F.aggregate(grams, init, step, lambda acc: acc["best"])


def value_length(side: Column) -> Column:
    """Characters after the side's first ``VAL `` (0 if there is none)."""
    at = F.instr(side, "VAL ")
    return F.when(at == 0, F.lit(0)).otherwise(F.length(side) - (at + 3)).cast("int")


def bracket_unbalanced(text: Column) -> Column:
    checks = [F.regexp_count(text, F.lit(o)) != F.regexp_count(text, F.lit(c))
              for o, c in ((r"\(", r"\)"), (r"\[", r"\]"), (r"\{", r"\}"))]
    return checks[0] | checks[1] | checks[2]


def structure_signals(parsed: DataFrame) -> DataFrame:
    rows = well_formed(parsed)
    t = F.concat_ws(" ", F.col("left_text"), F.col("right_text"))
    return rows.select(
        "line_id", value_length(F.col("left_text")).alias("value_len_left"),
        value_length(F.col("right_text")).alias("value_len_right"),
        t.rlike(r"[\x00-\x1F\x7F]").alias("control_char"),
        bracket_unbalanced(t).alias("unbalanced"))


def ngram_repetition(parsed: DataFrame, n: int = 3) -> DataFrame:
    rows = well_formed(parsed)
    t = F.concat_ws(" ", F.col("left_text"), F.col("right_text"))
    return rows.select("line_id", ngram_max_repeat(t, n).cast("int").alias("max_repeat"))


def tfidf_index(train: DataFrame, min_df: int = 2, max_features: int = 10000) -> DataFrame:
    """Index of the training text: terms with ``df >= min_df``, the most frequent ``max_features``.

    Each training line (both sides joined) is one document.  Returns
    ``(term, idf)``; the cap is the feature, so its size is bounded.
    """
    docs = train.select("line_id", F.concat_ws(" ", "left_text", "right_text").alias("_t"))
    n_docs = docs.count()
    terms = docs.select("line_id", F.explode(words(F.col("_t"))).alias("term"))
    stats = terms.groupBy("term").agg(F.count_distinct("line_id").alias("df"),
                                      F.count(F.lit(1)).alias("total"))
    kept = stats.filter(F.col("df") >= min_df).orderBy(F.col("total").desc(), "term").limit(max_features)
    return kept.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def broadcast_if_small(table: DataFrame, text: str, limit: int) -> DataFrame:
    """``table``, to be broadcast if its column ``text`` and 40 bytes a row fit into ``limit`` bytes."""
    size = table.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 40)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def mean_tfidf(parsed: DataFrame, index: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(sum w / sqrt(sum w^2)) / V`` per line, ``w`` = term count x idf over indexed terms."""
    rows = well_formed(parsed)
    v = index.count()
    terms = rows.select("line_id", F.explode(words(F.concat_ws(" ", "left_text", "right_text"))).alias("term"))
    counts = terms.groupBy("line_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    w = counts.join(broadcast_if_small(index, "term", broadcast_bytes), "term").withColumn("w", F.col("tf") * F.col("idf"))
    per = w.groupBy("line_id").agg(F.sum("w").alias("_s"), F.sum(F.col("w") * F.col("w")).alias("_s2"))
    score = F.when(F.col("_s2") > 0, F.col("_s") / F.sqrt("_s2") / F.lit(float(max(v, 1)))).otherwise(0.0)
    return rows.select("line_id").join(per, "line_id", "left").select(
        "line_id", F.coalesce(score, F.lit(0.0)).alias("score"))


def letter_words(text: Column) -> Column:
    """Runs of ASCII letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("([A-Za-z]+)"), 1)


def build_lexicon(parsed_train: DataFrame) -> DataFrame:
    """Zipf value of every word of a trusted corpus: log10 of occurrences per billion words."""
    rows = well_formed(parsed_train)
    ws = rows.select(F.explode(F.concat(letter_words(F.col("left_text")),
                                        letter_words(F.col("right_text")))).alias("word"))
    counts = ws.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.withColumn("zipf", F.log10(F.col("occurrences") * F.lit(1e9) / F.lit(float(max(total, 1)))))


def lexicon_signals(parsed: DataFrame, lexicon: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Share of known words and mean Zipf frequency (unknown as 0) per line."""
    rows = well_formed(parsed)
    t = F.concat_ws(" ", F.col("left_text"), F.col("right_text"))
    ws = rows.select("line_id", F.explode(letter_words(t)).alias("word"))
    lex = broadcast_if_small(lexicon.select("word", "zipf"), "word", broadcast_bytes)
    hits = ws.join(lex, "word", "left").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("zipf").alias("_hit"),
        F.sum(F.coalesce("zipf", F.lit(0.0))).alias("_z"))
    return rows.select("line_id").join(hits, "line_id", "left").select(
        "line_id",
        F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit(1.0)).otherwise(F.col("_hit") / F.col("_n")).alias("dict_hit"),
        F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col("_z") / F.col("_n")).alias("mean_zipf"))


# ---------------------------------------------------------------- token rewriting

def normalize_token(t: Column) -> Column:
    """Numbers print as whole numbers or with two decimals; long digit-bearing tokens get ``ID``."""
    is_num = t.rlike(_NUMBER)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.0+)?$", 1).try_cast("decimal(38,0)").cast("string")
    # The third decimal alone decides how the second is rounded.
    two = F.round(F.regexp_extract(t, r"^[+-]?[0-9]+\.[0-9]{1,3}", 0).try_cast("decimal(38,3)"), 2) \
        .cast("decimal(38,2)").cast("string")
    as_num = F.coalesce(whole, two)
    ident = (F.length(t) >= 7) & t.rlike("[0-9]")
    return F.when(is_num & as_num.isNotNull(), as_num) \
        .when(~is_num & ident, F.concat(F.lit("ID "), t)).otherwise(t)


def normalize_side(side: Column) -> Column:
    return F.array_join(F.transform(F.split(side, " ", -1), normalize_token), " ")


def normalize_tokens(parsed: DataFrame) -> DataFrame:
    rows = well_formed(parsed)
    return rows.select("line_id", normalize_side(F.col("left_text")).alias("left_text"),
                       normalize_side(F.col("right_text")).alias("right_text"), "label")


# Entity types that yield a tag in each tagging mode, and the tag they yield.
PRODUCT_TAGS = {"GPE": "PRODUCT", "LOC": "PRODUCT", "NORP": "PRODUCT", "PERSON": "PRODUCT",
                "PRODUCT": "PRODUCT", "DATE": "NUM", "QUANTITY": "NUM", "TIME": "NUM",
                "PERCENT": "NUM", "MONEY": "NUM"}
GENERAL_TAGS = {"PERSON": "PERSON", "ORG": "ORG", "LOC": "LOC", "PRODUCT": "PRODUCT",
                "DATE": "DATE", "QUANTITY": "QUANTITY", "TIME": "TIME"}


def _tag_of(entity_type: Column, mode: str) -> Column:
    """The tag of an entity type in a tagging mode, or null."""
    mapping = PRODUCT_TAGS if mode == "product" else GENERAL_TAGS
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[entity_type]


def phrase_tags(gazetteer: DataFrame, mode: str = "product") -> DataFrame:
    """One tag per phrase: the first entity type, by name, that yields a tag in ``mode``."""
    tagged = gazetteer.select(F.lower("phrase").alias("phrase"), "entity_type",
                              _tag_of(F.col("entity_type"), mode).alias("tag")).filter(F.col("tag").isNotNull())
    best = tagged.groupBy("phrase").agg(F.min(F.struct("entity_type", "tag")).alias("_b"))
    return best.select("phrase", F.col("_b.tag").alias("tag"),
                       F.size(F.split("phrase", " ", -1)).alias("n_tokens"))


def _insert_tags(rows: DataFrame, side: str, hits: DataFrame, key: str) -> DataFrame:
    """Put tags before the found token spans of a side: leftmost, then longest, no overlap.

    ``hits`` has the row key, the first token ``_p`` (from 0), the tokens ``_n`` and the ``tag``.
    The choice is a fold over the row's own spans.
    """
    per_line = hits.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col("_p").alias("p"), (-F.col("_n")).alias("neg_n"), F.col("tag").alias("tag")))).alias("_m"))
    init = F.struct(F.lit(0).alias("free"),
                    F.array().cast("array<struct<p:int,tag:string>>").alias("acc"))

    def step(state, m):
        take = m["p"] >= state["free"]
        return F.struct(
            F.when(take, m["p"] - m["neg_n"]).otherwise(state["free"]).alias("free"),
            F.when(take, F.concat(state["acc"], F.array(F.struct(m["p"].alias("p"), m["tag"].alias("tag")))))
            .otherwise(state["acc"]).alias("acc"))
    chosen = per_line.select(key, F.aggregate("_m", init, step, lambda s: s["acc"]).alias("_c"))
    joined = rows.join(chosen.select(key, F.map_from_entries("_c").alias("_starts")), key, "left")
    rebuilt = F.array_join(F.transform(F.split(F.col(side), " ", -1), lambda t, i: F.when(
        F.try_element_at("_starts", i).isNotNull(),
        F.concat(F.try_element_at("_starts", i), F.lit(" "), t)).otherwise(t)), " ")
    return joined.withColumn(side, F.when(F.col("_starts").isNull(), F.col(side)).otherwise(rebuilt)).drop("_starts")


def tag_entities(rows: DataFrame, gazetteer: DataFrame, mode: str = "product",
                 sides: tuple[str, ...] = ("left_text", "right_text"), key: str = "line_id",
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Insert an entity tag before each gazetteer phrase (leftmost, then longest, no overlap).

    Every token n-gram up to the longest phrase is looked up in the phrase
    table by an equi-join.
    """
    tags = phrase_tags(gazetteer, mode)
    max_n = tags.agg(F.max("n_tokens")).first()[0] or 1
    lookup = broadcast_if_small(tags.select("phrase", "tag"), "phrase", broadcast_bytes)
    out = rows
    for side in sides:
        toks = rows.select(key, F.split(F.col(side), " ", -1).alias("_tok"))
        grams = toks.select(key, "_tok", F.posexplode("_tok").alias("_p", "_t")) \
            .select(key, "_tok", "_p", F.explode(F.sequence(F.lit(1), F.lit(int(max_n)))).alias("_n")) \
            .filter(F.col("_p") + F.col("_n") <= F.size("_tok")) \
            .select(key, "_p", "_n", F.lower(F.array_join(F.slice("_tok", F.col("_p") + 1, F.col("_n")), " ")).alias("phrase"))
        out = _insert_tags(out, side, grams.join(lookup, "phrase"), key)
    return out


def tag_spans(rows: DataFrame, spans: DataFrame, mode: str = "product",
              sides: tuple[str, ...] = ("left_text", "right_text"), key: str = "line_id") -> DataFrame:
    """Insert entity tags before spans that a recognizer has found (leftmost, then longest, no overlap).

    ``spans`` has the row key, the name of the ``side`` column, the characters ``start`` (from
    0) to ``end`` (exclusive) and the ``entity_type``.  A span counts from the token
    that holds its first character to the one that holds its last; of several types of a
    span, the first by name that yields a tag is used.  Spans outside the text are ignored.
    """
    tagged = spans.select(key, "side", "start", "end", "entity_type", _tag_of(F.col("entity_type"), mode).alias("tag")) \
        .filter("tag is not null and start >= 0 and end > start")

    def token_at(position: Column) -> Column:
        before = F.substring("_text", F.lit(1), position.cast("int"))
        return F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))

    out = rows
    for side in sides:
        placed = rows.select(key, F.col(side).alias("_text")).join(tagged.filter(F.col("side") == side), key) \
            .filter(F.col("end") <= F.length("_text")) \
            .withColumn("_p", token_at(F.col("start"))).withColumn("_n", token_at(F.col("end") - 1) - F.col("_p") + 1)
        hits = placed.groupBy(key, "_p", "_n").agg(F.min(F.struct("entity_type", "tag"))["tag"].alias("tag"))
        out = _insert_tags(out, side, hits, key)
    return out


def summarize_pairs(rows: DataFrame, index: DataFrame, stopwords: list[str], max_len: int = 256,
                    key: str = "line_id", cost: Callable[[Column], Column] | None = None,
                    costs: DataFrame | None = None) -> DataFrame:
    """Shorten each side to a budget of ``max_len``, keeping the highest idf-weighted tokens in order.

    Score of a token: idf of its lower-cased form times its count over both
    sides (stop words, markers and unknown tokens score 0).  Markers are
    always kept and charged 1 each; other distinct tokens are taken by score,
    ties by first position, until the first one that would exceed the budget.
    Output keeps the original order, first occurrences only.

    A token costs 1, or what ``cost`` makes of it; a table ``costs`` (token, cost), for
    example of sub-word counts, goes before both.
    """
    sides = rows.select(key, F.posexplode(F.array("left_text", "right_text")).alias("_side", "_text"))
    size = rows.agg(F.sum(F.octet_length(F.concat_ws(" ", "left_text", "right_text")))).first()[0] or 0
    # Everything after this exchange happens within a line, so it stays in place.  The number of
    # tasks follows the text, so that a task can sort its tokens in memory.
    toks = sides.repartition(max(1, math.ceil(size / TASK_TEXT)), key).select(key, "_side", F.posexplode(F.split("_text", " ", -1)).alias("_pos", "_tok"))
    is_marker = F.col("_tok").isin(*MARKERS)
    found = toks.groupBy(key, "_side", "_tok").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
        F.collect_list(F.when(is_marker, F.col("_pos"))).alias("_at")).withColumn("_low", F.lower("_tok"))
    found = found.withColumn("_cnt", F.sum("_n").over(W.partitionBy(key, "_low")))
    terms = materialize(index.select(F.col("term").alias("_low"), "idf"))
    scored = found.join(broadcast_if_small(terms, "_low", BROADCAST_BYTES), "_low", "left")
    zero = is_marker | F.col("_low").isin(*{w.lower() for w in stopwords}) | F.col("idf").isNull()
    scored = scored.withColumn("_score", F.when(zero, F.lit(0.0)).otherwise(F.col("idf") * F.col("_cnt"))) \
        .withColumn("_cost", cost(F.col("_tok")) if cost else F.lit(1))
    if costs is not None:
        scored = scored.join(costs.select(F.col("token").alias("_tok"), F.col("cost").alias("_given")), "_tok", "left") \
            .withColumn("_cost", F.coalesce("_given", "_cost"))
    side = W.partitionBy(key, "_side")
    best_first = side.orderBy(F.col("_score").desc(), F.col("_first")).rowsBetween(W.unboundedPreceding, W.currentRow)
    spent = F.sum(F.when(is_marker, F.lit(0)).otherwise(F.col("_cost"))).over(best_first)
    markers = F.sum(F.when(is_marker, F.col("_n")).otherwise(F.lit(0))).over(side)
    kept = scored.withColumn("_total", spent + markers).filter(is_marker | (F.col("_total") <= max_len))
    places = F.transform(F.when(is_marker, F.col("_at")).otherwise(F.array("_first")),
                         lambda at: F.struct(at.alias("pos"), F.col("_tok").alias("tok")))

    def rebuilt(number: int) -> Column:
        own = F.flatten(F.collect_list(F.when(F.col("_side") == number, places)))
        return F.array_join(F.transform(F.array_sort(own), lambda s: s["tok"]), " ")
    wide = kept.groupBy(key).agg(rebuilt(0).alias("_l"), rebuilt(1).alias("_r"))
    return rows.join(wide, key, "left").withColumn("left_text", F.coalesce("_l", F.lit(""))) \
        .withColumn("right_text", F.coalesce("_r", F.lit(""))).drop("_l", "_r")
