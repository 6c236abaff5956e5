"""Exact top-k inner-product search over an impact-ordered index.

Vectors are cut into blocks.  A block keeps its postings (row, dimension, component) in
segments of equal quantised impact, the size of the component.  Queries take the
segments in descending order and sum what they add to every score.  What is left of a
row adds at most the product of the query's length and that of the row's smaller
components; the search stops only when this bound proves that few rows can still be
among the best k, and scores those again exactly.  The result is that of a full scan,
ties going to the smaller id.

Odd rows: vectors that are null or hold a null, NaN or infinite component take no
part; shorter vectors count as padded with zeros; repeated rows are candidates and
queries each; components too large for exact 64-bit scores raise an error.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwright.llm.textops import materialize
from linkwright.llm.vectorops import as_matrix, check_exact, quantise
from linkwright.session import ship_package

#: Bytes of a block of the index, with its segments, and of a block of queries.
INDEX_BYTES = 75_000_000
QUERY_BYTES = 4_200_000
LEVELS = 8
#: Queries that share a pass over the segments, and how many rows each may score again.
TOGETHER = 64
RESCORE = 200


class ImpactIndex:
    """Posting segments of one block of integer vectors, by descending impact."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, names: np.ndarray | None = None):
        """``names`` tell rows with equal ids apart."""
        self.ids, self.rows, self.names = ids, rows, ids if names is None else names
        self.lengths = np.linalg.norm(rows.astype(np.float64), axis=1)
        impact = np.abs(rows)
        steps = np.quantile(impact, np.arange(1, LEVELS) / LEVELS) if rows.size else np.zeros(0)
        level = np.searchsorted(np.unique(steps), impact, side="right")
        self.segments = []
        for now in range(level.max(initial=0), -1, -1):
            rest = np.linalg.norm(np.where(level < now, rows, 0).astype(np.float64), axis=1)
            self.segments.append((np.where(level == now, rows, 0).astype(np.float64), rest))

    def search(self, queries: np.ndarray, query_names: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best k rows for each query, the query's own row left out."""
        own = query_names[:, None] == self.names[None, :]
        possible = ~own
        if len(self.ids) - own.sum(axis=1).max(initial=0) > k:
            weights = queries.astype(np.float64)
            length = np.linalg.norm(weights, axis=1)[:, None]
            error = 1 + 1e-9 * length * self.lengths  # of the sums below, which are rounded
            total = np.where(own, -np.inf, 0.0)
            for segment, rest in self.segments:
                total += weights @ segment.T
                # The exact scores of the leaders so far are a bar that k rows reach.
                leaders = np.argpartition(total, -k, axis=1)[:, -k:]
                bar = np.einsum("qkd,qd->qk", self.rows[leaders], queries).min(axis=1)
                possible = total + length * rest + error >= bar[:, None]
                if np.count_nonzero(possible) <= RESCORE * len(queries):
                    break
        found = []
        for query, members in zip(queries, possible):
            chosen = np.flatnonzero(members)
            scores = self.rows[chosen] @ query
            best = np.lexsort((self.ids[chosen], -scores))[:k]
            found.append((self.ids[chosen[best]], scores[best]))
        return found


def _search_block(k: int):
    names = ["query", "vec_id", "score"]

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if rows.num_rows and queries.num_rows:
            width = max(pc.max(pc.list_value_length(t["v"])).as_py()
                        for t in (rows, queries))
            block, weights = as_matrix(rows["v"], width), as_matrix(queries["v"], width)
            check_exact(width, *[max(-int(m.min(initial=0)), int(m.max(initial=0))) for m in (block, weights)])
            index = ImpactIndex(rows["id"].to_numpy(), block, rows["row"].to_numpy())
            asked = queries["row"].to_numpy()
            for at in range(0, len(asked), TOGETHER):
                part = slice(at, at + TOGETHER)
                for one, (ids, scores) in zip(asked[part], index.search(weights[part], asked[part], k)):
                    for out, x in zip(found, (np.full(len(ids), one), ids, scores)):
                        out.append(x)
        return pa.table([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found], names)

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """The k best other rows of every query row: query_id, rank from 1, vec_id, score.

    Each block of the index meets each block of queries in a task of its own, which
    returns k rows per query.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"),
                                      quantise(F.col(vector)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
                       .where("id is not null and v is not null"))
    total, asked, width = rows.agg(F.count("*"), F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    width = max(width, 1)
    blocks = max(1, math.ceil(total * width * 8 * (LEVELS + 1) / INDEX_BYTES))
    query_blocks = max(1, math.ceil(asked * width * 8 / QUERY_BYTES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    index = rows.select("row", "id", "v", one(blocks).alias("block"), every(query_blocks).alias("part"))
    queries = rows.where("q").select("row", "v", one(query_blocks).alias("part"), every(blocks).alias("block"))
    found = (index.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
             .applyInArrow(_search_block(k), "query long, vec_id long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    names = rows.where("q").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "query")
            .select("query_id", "rank", "vec_id", "score"))
