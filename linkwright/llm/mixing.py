"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of ``block`` words.  Slot i sits at the point i * g mod M
of a circle of M cells, with g next to M over the golden ratio, and each source owns as
many neighbouring cells as it needs blocks: every stretch of the mix then holds the
sources in nearly their target shares, and the whole holds them exactly.  The r-th slot
of a source takes the r-th equal block of its shuffled words, starting over when the
source is used up.

Odd rows: null and wordless texts have size 0 and are never taken; the null source is
one source; repeated rows are shuffled and taken each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwright.llm.textops import WORD, materialize, row_keys, running_totals, shielded

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK = 1024
#: Neighbouring cells that one join key stands for, and slots ranked together.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                 most: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to (source, source_size): shares by weight, at most ``most`` sizes each.

    Sources take the weights in turn, in code point order, null last.  With f the words
    per unit of weight, targets are min(weight * f, most * size), and f is such that they
    add up to all sizes.  Sources reach their limit in ascending order of limit / weight,
    so running sums give f without iterating.
    """
    turn = Window.orderBy(F.isnull("source"), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = materialize(sizes.withColumn(
        "weight", F.element_at(cycle, F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", most * F.col("source_size")))
    total, all_weight = table.agg(F.sum("source_size"), F.sum("weight")).first()
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.isnull("source"), "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(float(total or 0)) - F.coalesce(F.sum("limit").over(full), F.lit(0)))
             / (F.lit(float(all_weight or 1)) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))))
    tried = materialize(table.withColumn("level", level))
    free = tried.where(F.col("weight") * F.col("level") <= F.col("limit"))
    per_weight = free.agg(F.min_by("level", F.col("limit") / F.col("weight"))).first()[0] or 0.0
    return tried.select("source", "source_size",
                        F.least(F.col("weight") * per_weight, F.col("limit").cast("double"))
                        .alias("target"))


def golden_step(cells: int) -> int:
    """The number next to ``cells`` over the golden ratio that shares no factor with it."""
    step = max(1, round(cells / ((1 + 5 ** 0.5) / 2)))
    while math.gcd(step, cells) != 1:
        step += 1
    return step


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(slot, source, pass, part, words): which part of a source each slot of the mix takes.

    ``targets``: materialized (source, source_size, target).
    """
    parts = F.ceil(F.col("source_size") / block)
    whole = F.floor(F.round("target") / F.col("source_size"))
    rest = F.round("target") - whole * F.col("source_size")
    order = Window.orderBy(F.isnull("source"), "source").rowsBetween(Window.unboundedPreceding, -1)
    owned = materialize(
        targets.where("source_size > 0")
        .select("source", "source_size", parts.alias("parts"), whole.alias("whole"), rest.alias("rest"),
                (whole * parts + F.ceil(rest / block)).alias("cells"))
        .withColumn("first", F.coalesce(F.sum("cells").over(order), F.lit(0))).where("cells > 0"))
    cells = owned.agg(F.sum("cells")).first()[0] or 0
    spark = targets.sparkSession
    big = "decimal(38,0)"
    points = (spark.range(cells).withColumnRenamed("id", "slot")
              .withColumn("cell", (F.col("slot").cast(big) * F.lit(golden_step(max(1, cells))).cast(big)
                                   % F.lit(max(1, cells)).cast(big)).cast("long"))
              .withColumn("near", F.floor(F.col("cell") / CELLS)))
    reach = owned.withColumn("near", F.explode(F.sequence(
        F.floor(F.col("first") / CELLS), F.floor((F.col("first") + F.col("cells") - 1) / CELLS))))
    placed = materialize(points.join(reach, "near").where(
        "cell >= first and cell < first + cells")
        .select("slot", "source", "source_size", "parts", "whole", "rest",
                F.floor(F.col("slot") / CELLS).alias("stretch")))
    # Ranks within a source: slots of earlier stretches, then those within the stretch.
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("source", "stretch").agg(F.count("*").alias("n"))
              .select(F.col("source").alias("s"), F.col("stretch").alias("t"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("source", "stretch").orderBy("slot")
    ranked = (placed.withColumn("at", F.row_number().over(within) - 1)
              .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
              .withColumn("rank", F.col("before") + F.col("at")))
    part = F.pmod(F.col("rank"), F.col("parts"))
    passed = F.floor(F.col("rank") / F.col("parts"))
    end = F.when(passed < F.col("whole"), F.col("source_size")).otherwise(F.col("rest"))
    return ranked.select("slot", "source", passed.alias("pass"), part.alias("part"),
                         F.least(F.lit(block), end - part * block).cast("long").alias("words"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
        seed: int = 0, block: int = BLOCK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``docs``: (pieces, sizes of documents, targets of sources).

    A piece is (slot, row, pass, from_word, words): the mix in order of ``slot`` and
    ``place``.  ``row`` refers to the table of documents (row, doc_id, source,
    size, key, check), the keys being ``row_keys`` of id, source and text.
    """
    key, check = row_keys(F.col(doc_id), F.col(source), F.col(text), seed=seed)
    narrow = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                     word_count(F.col(text)).alias("size"), key.alias("key"),
                                     check.alias("check"))
                         .withColumn("row", F.monotonically_increasing_id()))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(fill_targets(sizes))
    streams = running_totals(narrow.where("size > 0"), "source", ["key", "row"], "size", "start")
    end = F.col("start") + F.col("size")
    held = (streams.withColumn("part", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block)))))
    slots = schedule(targets, block).withColumnsRenamed({"source": "s", "part": "p"})
    lo = F.greatest(F.col("start"), F.col("part") * block)
    hi = F.least(end, F.col("part") * block + F.col("words"))
    pieces = (held.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .where(hi > lo)
              .select("slot", (lo - F.col("part") * block).alias("place"), "row", "pass",
                      (lo - F.col("start")).alias("from_word"), (hi - lo).alias("words")))
    return pieces, narrow, targets


def taken_words(docs: DataFrame, text: str = "text", source: str = "source",
                doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and the words that the mix takes, for every row."""
    pieces, sizes, targets = mix(docs, text, source, doc_id, seed)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    targets = targets.withColumnRenamed("source", "s")
    return (sizes.join(taken, "row", "left")
            .join(targets, F.col("source").eqNullSafe(F.col("s")))
            .select("row", "doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, text: str = "text", source: str = "source",
                     doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix as whole documents: each row as often as the mix begins to take it."""
    plain = shielded(docs, text=text, source=source, doc_id=doc_id)
    pieces, sizes, _ = mix(plain, seed=seed)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    copies = (sizes.join(taken, "row").groupBy("key", "check")
              .agg(F.ceil(F.sum("taken") / F.sum("size")).cast("int").alias("copies")))
    keys = row_keys(F.col("doc_id"), F.col("source"), F.col("text"), seed=seed)
    return (plain.withColumns(dict(zip(("key", "check"), keys))).join(copies, ["key", "check"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*plain.columns).toDF(*docs.columns))
