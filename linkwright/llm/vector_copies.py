"""Near-duplicate vectors by small-world graphs, one per shard of the table.

Every vector is looked up in the graph of every shard.  Each graph audits itself: its
search beams are widened until vectors right at the least cosine lead back to their
origin.  Nodes stand for balls of mutual near copies.  A ball's members are sorted by
their angle to its node: with the angle of the query to the node, most are proven to be
within reach or out of it, and the cosines of the others are computed in double
precision.  So a third of all vectors may be near copies of one another without all
their pairs being compared or written: a link to a ball is one row, with a count.

Odd rows: vectors that are null, zero or hold null or non-finite components link with
nothing; shorter vectors count as filled up with zeros; repeated rows link with each
other; a null id never names a component while another id is there.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwright.llm.components import connected_components
from linkwright.llm.smallworld import SmallWorld, unit
from linkwright.llm.textops import materialize
from linkwright.llm.vectorops import as_matrix, is_finite
from linkwright.session import ship_package

#: Every part of the queries gets a copy of every shard's index, which is twice as large as the
#: shard's vectors: small shards keep a task's memory low, large parts keep the copies few.
LEAST_SHARDS = 4
SHARD_BYTES = 32_000_000
QUERY_BYTES = 32_000_000
#: Angles closer than this to a bound are decided by the cosine itself.
ANGLE_ERROR = 1e-6
#: Bytes of member vectors that are compared with queries at once.
PAIR_BYTES = 32_000_000


def angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


class Shard:
    """The vectors of a shard by ball and angle, with the graph of the balls' nodes."""

    def __init__(self, names: np.ndarray, rows: np.ndarray, cosine: float):
        self.cosine, self.reach = cosine, float(angle(cosine))
        rows = unit(rows)
        # Two members are at most twice a ball's radius apart.
        self.graph = SmallWorld(rows, math.cos(self.reach / 2) + ANGLE_ERROR)
        self.graph.audit(cosine)
        ball = self.graph.ball
        tilt = angle(np.einsum("ij,ij->i", rows, rows[self.graph.nodes[ball]]))
        tilt[self.graph.nodes] = 0
        order = np.lexsort((tilt, ball))
        self.names, self.rows, self.ball, self.tilt = names[order], rows[order], ball[order], tilt[order]
        self.start = np.searchsorted(self.ball, np.arange(len(self.graph.nodes) + 1))
        self.radius = self.tilt[self.start[1:] - 1]
        del self.graph.ball  # in the order of the rows before; ``self.ball`` takes its place

    def _before(self, node: np.ndarray, tilt: np.ndarray) -> np.ndarray:
        """How many members of each ball are at most ``tilt`` from its node."""
        place = np.searchsorted(self.ball * 4.0 + self.tilt, node * 4.0 + np.clip(tilt, -0.1, 3.9), "right")
        return np.clip(place - self.start[node], 0, self.start[node + 1] - self.start[node])

    def links(self, names: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, node, count): how many members of a node's ball each query links with, itself included."""
        queries = unit(queries)
        row, node = self.graph.within(queries, math.cos(min(self.reach + self.radius.max(), math.pi)) - ANGLE_ERROR)
        # A row of this shard is in its own ball, whether or not the search has met it.
        order = np.argsort(self.names)
        place = order[np.minimum(np.searchsorted(self.names, names, sorter=order), len(order) - 1)]
        own = np.flatnonzero(self.names[place] == names)
        balls = len(self.graph.nodes)
        row, node = np.divmod(np.union1d(row * balls + node, own * balls + self.ball[place[own]]), balls)
        apart = angle(np.einsum("ij,ij->i", queries[row], self.rows[self.start[node]]))
        alone = self.radius[node] == 0
        sure = np.where(alone, 0, self._before(node, self.reach - apart - ANGLE_ERROR))
        first = np.maximum(sure, np.where(alone, 0, self._before(node, apart - self.reach - ANGLE_ERROR)))
        last = self._before(node, apart + self.reach + ANGLE_ERROR)
        last = np.where(apart > self.reach + self.radius[node] + ANGLE_ERROR, first, np.maximum(first, last))
        count = sure.copy()
        width = last - first
        pairs = max(1, PAIR_BYTES // (8 * queries.shape[1]))
        for part in np.split(np.arange(len(row)), np.searchsorted(np.cumsum(width), np.arange(pairs, width.sum(), pairs))):
            pair = np.repeat(part, width[part])
            member = np.arange(len(pair)) - np.repeat(np.cumsum(width[part]) - width[part], width[part])
            member += self.start[node[pair]] + first[pair]
            near = np.einsum("ij,ij->i", queries[row[pair]], self.rows[member]) >= self.cosine
            np.add.at(count, pair[near], 1)
        linked = count > 0
        return names[row[linked]], self.names[self.start[node[linked]]], count[linked]


def _build(cosine: float, width: int):
    def run(table: pa.Table) -> pa.Table:
        shard = Shard(table["row"].to_numpy(), as_matrix(table["v"], width, float), cosine)
        return pa.table({"shard": table["shard"][:1], "index": pa.array([pickle.dumps(shard)], pa.binary())})

    return run


def _look_up(width: int):
    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if index.num_rows and asked.num_rows:
            shard = pickle.loads(index["index"][0].as_py())
            found = shard.links(asked["row"].to_numpy(), as_matrix(asked["v"], width, float))
        return pa.table([pa.array(x, pa.int64()) for x in found], ["row", "node", "n"])

    return run


def cuts(total: int, width: int, cores: int) -> tuple[int, int]:
    """Into how many shards the vectors are cut, and into how many parts as queries.

    Small tables are cut into more parts, so that all cores have work.
    """
    size = total * width * 8
    shards = max(LEAST_SHARDS, math.ceil(size / SHARD_BYTES))
    return shards, max(1, math.ceil(size / QUERY_BYTES), math.ceil(2 * cores / shards))


def find_links(rows: DataFrame, cosine: float) -> DataFrame:
    """(row, node, n): the n rows near a node that a row links with, itself included.

    ``rows`` is a materialized table with a unique ``row`` and a vector ``v``.
    """
    ship_package(rows.sparkSession)
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    shards, parts = cuts(total, width, rows.sparkSession.sparkContext.defaultParallelism)

    def one(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    graphs = materialize(rows.select("row", "v", one(shards, 1).alias("shard")).groupBy("shard")
                         .applyInArrow(_build(cosine, width), "shard int, index binary"))
    index = graphs.select("shard", "index", every(parts).alias("part"))
    asked = rows.select("row", "v", one(parts, 2).alias("part"), every(shards).alias("shard"))
    return (index.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
            .applyInArrow(_look_up(width), "row long, node long, n long"))


def near_copies(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """vec_id, n_links and component_id, the least id that links reach, of every row."""
    every = materialize(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"),
        F.when(is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0), F.col(vector)).alias("v")))
    found = materialize(find_links(every.where("v is not null").select("row", "v"), cosine))
    counts = found.groupBy("row").agg((F.sum("n") - 1).alias("n_links"))
    roots = connected_components(found.where("row <> node").select(F.col("row").alias("u"), F.col("node").alias("v")))
    rooted = materialize(every.select("row", "vec_id").join(roots.withColumnRenamed("node", "row"), "row", "left")
                         .join(counts, "row", "left"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"))
