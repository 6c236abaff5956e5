"""Quality rules whose limits follow the data.

A fixed cutoff that suits English news rejects good German tables.  Here every
measure of a text is compared with what is usual in its language and source: the
group's middle rate, and how far its texts spread around it.  Chance moves a short text
further from that rate than a long one, so the spread is that of counts, in units of the
square root of a text's length.  A text fails when it has more of something than the usual rate
and four such deviations explain; a deviation is never less than one count, as a single symbol
says little where symbols are rare.

Rates and spreads come from mergeable quantile sketches.  Groups with few texts lean on
the merged sketch of their language, and languages with few texts on that of the corpus.

``measure`` -> ``find_limits`` -> ``apply_limits``.

Odd rows: a null text counts as empty; null languages and sources form groups of
their own; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwright.llm.textops import (join_small, map_arrow, materialize, shielded, slices,
                                    text_bytes)

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPACE = b" \t\n\r\x0b\x0c"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
          "n_letters"]
#: Measure -> what it counts, and in how many units.
MEASURES = {"symbols": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", "n_words"),
            "upper": ("n_upper", "n_letters"), "word_length": ("word_chars", "n_words")}
#: Standard deviations above the usual count at which a text fails.
SPREADS = 4.0
MIN_GROUP = 50
#: Buckets of the sketches: the least value told from 0, and the ratio between neighbours.
LEAST = 1e-6
STEP = 1.02

_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""
    n = len(words)
    if n <= window or len(set(words)) == n:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    runs = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + ids[k:n - window + 1 + k]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
    starts = np.flatnonzero(twice[at] == runs)
    return int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    raw = text_bytes(text)
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS)
    inside = raw.translate(None, SPACE)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    letters = len(inside) - len(inside.translate(None, LETTERS))
    return (len(words), len(text) - (len(raw) - len(inside)),
            len(inside) - len(inside.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_window_words(words),
            len(inside) - len(inside.translate(None, UPPER)), letters)


def _measure_batches(column: str, drop: str | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            counts = np.array([count_text(t) for t in part.column(column).to_pylist()],
                              np.int64).reshape(-1, len(COUNTS))
            kept = [i for i, n in enumerate(part.schema.names) if n != drop]
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in kept] + [pa.array(counts[:, i]) for i in range(len(COUNTS))],
                [part.schema.names[i] for i in kept] + [f"_{c}" for c in COUNTS])

    return run


def measure(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add a column ``_<count>`` for each of ``COUNTS`` to every row."""
    kept = docs if keep_text else docs.drop(text)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
                       + [f"_{c} long" for c in COUNTS])
    return map_arrow(docs, _measure_batches(text, None if keep_text else text), schema)


def _bucket(value: Column) -> Column:
    """The number of the logarithmic bucket of a value, negative for negative ones, 0 for about 0."""
    size = F.ceil(F.log(F.greatest(F.abs(value), F.lit(LEAST)) / LEAST) / math.log(STEP)) + 1
    return F.when(F.abs(value) < LEAST, F.lit(0)).otherwise(F.signum(value) * size).cast("int")


def _middle(bucket: Column) -> Column:
    return F.signum(bucket) * F.when(bucket == 0, F.lit(0.0)).otherwise(LEAST * F.pow(F.lit(STEP), F.abs(bucket) - 1.5))


def _number(measure: str) -> tuple[Column, Column]:
    """What a measure counts in a text, and how many units it could have come up in."""
    found, units = MEASURES[measure]
    return F.col(f"_{found}"), F.greatest(F.col(f"_{units}"), F.lit(1)).cast("double")


def sketch(measured: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Rows per language, source, measure and logarithmic bucket of its value.

    Such a sketch bounds the relative error of every quantile, is the same in every run, and
    sketches merge by adding their rows.
    """
    items = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _bucket(v).alias("bucket"))
                                for m, v in values.items()]))
    return (measured.where("_n_words > 0").select("lang", "source", items.alias("i"))
            .groupBy("lang", "source", F.col("i.measure").alias("measure"), F.col("i.bucket").alias("bucket"))
            .agg(F.count("*").alias("n")))


def _quantiles(sketches: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Named quantiles and the rows ``n`` per key and measure, from merged sketches."""
    every = Window.partitionBy(*keys, "measure")
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    summed = merged.withColumns({"upto": F.sum("n").over(every.orderBy("bucket")), "all": F.sum("n").over(every)})
    return summed.groupBy(*keys, "measure").agg(F.max("all").alias("n"), *[
        _middle(F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("bucket")))).alias(name)
        for name, share in shares.items()])


def leaned_quantiles(sketches: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Quantiles per (lang, source, measure).

    A group's are the mean of its own and its language's, which count alike at ``MIN_GROUP``
    rows; more rows gain weight by their square.  The language's lean on the corpus's in the same way.
    """
    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{prefix}{c}" for c in ["n", *shares]})

    own = named(_quantiles(sketches, ["lang", "source"], shares), "own_")
    wide = named(_quantiles(sketches, ["lang"], shares), "lang_").withColumnsRenamed({"lang": "_lang", "measure": "_m"})
    table = own.join(wide, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_m")))
    table = table.join(F.broadcast(named(_quantiles(sketches, [], shares), "all_")), "measure")  # a row per measure

    def lean(value: Column, n: str, wider: Column) -> Column:
        weight = F.col(n) / MIN_GROUP * F.col(n) / MIN_GROUP
        return (value * weight + wider) / (weight + 1)

    return table.select("lang", "source", "measure", *[
        lean(F.col(f"own_{c}"), "own_n", lean(F.col(f"lang_{c}"), "lang_n", F.col(f"all_{c}"))).alias(c) for c in shares])


def _per_group(quantiles: DataFrame, prefix: str, value: Column) -> DataFrame:
    """One row per (lang, source), with a column for each measure."""
    return quantiles.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("measure") == m, value)).alias(f"{prefix}{m}") for m in MEASURES])


def _join_group(rows: DataFrame, table: DataFrame) -> DataFrame:
    group = F.xxhash64("lang", "source", F.isnull("lang"), F.isnull("source"))
    return join_small(rows.withColumn("_group", group), table.withColumn("_group", group).drop("lang", "source"),
                      ["_group"]).drop("_group")


def base_failed() -> Column:
    """The fixed part: too short, or mostly repeated runs of words."""
    return ((F.col("_n_words") < MIN_WORDS)
            | (100 * F.col("_n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_n_words")))


def find_limits(measured: DataFrame) -> DataFrame:
    """The usual rate and the spread of every measure per (lang, source), from a materialized table of measures."""
    rates = leaned_quantiles(materialize(sketch(measured, {m: _number(m)[0] / _number(m)[1] for m in MEASURES})),
                             {"middle": 0.5})
    usual = materialize(_per_group(rates, "rate_", F.col("middle")))
    apart = {m: (_number(m)[0] - F.col(f"rate_{m}") * _number(m)[1]) / F.sqrt(_number(m)[1]) for m in MEASURES}
    spreads = leaned_quantiles(materialize(sketch(_join_group(measured, usual), apart)), {"middle": 0.5, "upper": 0.75})
    # Of normal values, a quarter lies more than 0.674 standard deviations above the middle.
    # A group whose middle is above the usual rate, which leans on its language, spreads that much wider.
    above = F.greatest(F.col("upper"), F.col("upper") - F.col("middle")) / 0.674
    return materialize(_join_group(_per_group(spreads, "spread_", above), usual))


def apply_limits(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to measured rows."""
    judged, within = _join_group(measured, limits), F.lit(True)
    for m in MEASURES:
        found, units = _number(m)
        deviation = F.greatest(F.col(f"spread_{m}") * F.sqrt(units), F.lit(1.0))
        within = within & F.coalesce(found - F.col(f"rate_{m}") * units <= SPREADS * deviation, F.lit(True))
    return (judged.withColumn("_base_failed", base_failed())
            .withColumn("_kept", ~F.col("_base_failed") & within)
            .drop(*[f"{x}_{m}" for m in MEASURES for x in ("rate", "spread")]))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          doc_id: str = "doc_id") -> DataFrame:
    """doc_id, lang and source of every row with its counts, ``_base_failed`` and ``_kept``."""
    plain = docs.select(*[F.col(c).alias(n) for c, n in ((doc_id, "doc_id"), (lang, "lang"), (source, "source"), (text, "text"))])
    measured = materialize(measure(plain, keep_text=False))
    return apply_limits(measured, find_limits(measured))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang",
              source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged.

    Texts are measured twice rather than shuffled or stored between the two passes.
    """
    plain = shielded(docs, text=text, lang=lang, source=source)
    measured = materialize(measure(plain.select("lang", "source", "text"), keep_text=False))
    return (apply_limits(measure(plain), find_limits(measured)).where("_kept")
            .select(*plain.columns).toDF(*docs.columns))
