"""Hierarchical navigable small-world graphs over unit vectors, searched many queries at a time.

Nodes are added in the order of their random levels, highest first.  The graph of level l
is then the state of one growing graph when the last node of that level is in, so the
levels are snapshots of it.  A search walks from the first node through the snapshots
down to the whole graph.  All queries of a batch take their steps together, as NumPy
operations on their beams.

Vectors very close to a node join that node's ball instead of the graph.  Balls are so
narrow that all their members are near copies of each other; large groups of copies
therefore neither crowd the beams nor cut the graph into islands.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
#: Beams while building, and the first beams of a search.
BUILD_BEAM = 48
SEARCH_BEAM = 32
UPPER_BEAM = 8
BATCH = 1024
#: Cells of the table of visited nodes, and of beams, that a search holds at once.
CELLS = 32_000_000
#: Audits: vectors tried per index, and the share that must be found.
AUDITED = 256
RECALL = 0.99


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that squares neither overflow nor vanish."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, score: np.ndarray,
          beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search on one graph from given nodes: the beam of every query, best first."""
    n, count = len(queries), len(links)
    ids = np.full((n, beam), -1, np.int64)
    scores = np.full((n, beam), -np.inf, np.float32)
    width = min(beam, found.shape[1])
    ids[:, :width], scores[:, :width] = found[:, :width], score[:, :width]
    open_ = ids >= 0
    seen = np.zeros((n, count + 1), bool)  # the last column stands for missing links
    seen[:, count] = True
    seen[np.arange(n)[:, None], ids] = True
    active = np.arange(n)
    while len(active):
        at = np.argmax(open_[active], axis=1)  # beams are sorted: the first open node is the best
        more = open_[active, at]
        active, at = active[more], at[more]
        if not len(active):
            break
        open_[active, at] = False
        near = links[ids[active, at]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        value = np.where(fresh, np.matmul(vectors[near], queries[active][:, :, None])[:, :, 0], -np.inf)
        fresh &= value > scores[active, -1:]
        some = fresh.any(axis=1)
        if not some.any():
            continue
        rows, near, value, fresh = active[some], near[some], value[some], fresh[some]
        value = np.where(fresh, value, -np.inf)
        all_scores = np.concatenate([scores[rows], value], axis=1)
        best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        scores[rows] = np.take_along_axis(all_scores, best, axis=1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], axis=1), best, axis=1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], fresh], axis=1), best, axis=1)
    ids[np.isneginf(scores)] = -1
    return ids, scores


def _spread(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Choose links among candidates sorted by closeness: those closer to the node than to any chosen one.

    Places that stay free go to the closest of the others.
    """
    valid = ids >= 0
    points = vectors[ids]
    between = np.matmul(points, points.transpose(0, 2, 1))
    taken, blocked = np.zeros(ids.shape, bool), ~valid
    for i in range(ids.shape[1]):
        take = ~blocked[:, i] & (taken.sum(axis=1) < most)
        taken[:, i] = take
        blocked |= take[:, None] & (between[:, i] > scores)
    order = np.argsort(np.where(valid, np.where(taken, 0, 1), 2), axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(ids, order, axis=1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


class SmallWorld:
    """The graph of one shard.  ``rows`` are unit vectors; ``ball`` is the least cosine inside a ball."""

    def __init__(self, rows: np.ndarray, ball: float, seed: int = 0):
        draw = np.random.default_rng(seed)
        level = np.floor(-np.log(1 - draw.random(len(rows))) / np.log(LINKS)).astype(int)
        order = np.lexsort((draw.random(len(rows)), -level))
        self.nodes = np.zeros(0, np.int64)            # row of every node
        self.ball = np.full(len(rows), -1, np.int64)  # node of every row
        self.vectors = np.zeros((len(rows), rows.shape[1]), np.float32)
        self.links = np.full((len(rows), 2 * LINKS), -1, np.int32)
        self.levels: list[np.ndarray] = []
        small, at = rows.astype(np.float32), 0
        while at < len(order):
            now = level[order[at]]
            end = min(at + max(64, min(BATCH, len(self.nodes))), at + int(np.searchsorted(-level[order[at:]], -now, "right")))
            self._add(small, order[at:end], ball)
            at = end
            if now and (at == len(order) or level[order[at]] < now):
                self.levels.append(self._graph().copy())
        self.vectors, self.links = self.vectors[:len(self.nodes)], self._graph()
        self.beam = SEARCH_BEAM

    def _graph(self) -> np.ndarray:
        return self.links[:len(self.nodes)]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes near every query and their cosines, best first; -1 where there are fewer."""
        step = max(1, min(2 * BATCH, CELLS // max(len(self.nodes), 16 * beam)))
        if len(queries) > step:
            parts = [self.search(queries[at:at + step], beam) for at in range(0, len(queries), step)]
            return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        queries = queries.astype(np.float32)
        found = np.zeros((len(queries), 1), np.int64)
        score = queries @ self.vectors[:1].T
        for graph in self.levels:
            found, score = _walk(self.vectors, graph, queries, found, score, min(beam, UPPER_BEAM))
        return _walk(self.vectors, self._graph(), queries, found, score, beam)

    def within(self, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) of the nodes at ``cosine`` or more from each query.

        While a beam holds nothing but such nodes, it is widened; one as wide as the graph
        gives way to a full scan.
        """
        asked, beam, pairs = np.arange(len(queries)), self.beam, [np.zeros((2, 0), np.int64)]
        while len(asked) and beam < len(self.nodes):
            found, score = self.search(queries[asked], beam)
            full = score[:, -1] >= cosine
            row, place = np.nonzero((score >= cosine) & ~full[:, None])
            pairs.append(np.stack([asked[row], found[row, place]]))
            asked, beam = asked[full], 2 * beam
        step = max(1, CELLS // len(self.nodes))
        for at in range(0, len(asked), step):
            part = asked[at:at + step]
            row, node = np.nonzero(queries[part].astype(np.float32) @ self.vectors.T >= cosine)
            pairs.append(np.stack([part[row], node]))
        row, node = np.concatenate(pairs, axis=1)
        return row, node

    def _add(self, small: np.ndarray, rows: np.ndarray, ball: float) -> None:
        new, have = small[rows], len(self.nodes)
        found, score = self.search(new, BUILD_BEAM) if have else (np.full((len(new), 1), -1), np.full((len(new), 1), -np.inf))
        inside = score[:, 0] >= ball
        self.ball[rows[inside]] = found[inside, 0]
        rows, new, found, score = rows[~inside], new[~inside], found[~inside], score[~inside]
        # The new ones among themselves: the first of a close group becomes a node.
        among = new @ new.T
        close = np.tril(among >= ball, -1)
        node = np.ones(len(rows), bool)
        owner = np.arange(len(rows))
        for i in np.flatnonzero(close.any(axis=1)):
            first = np.flatnonzero(close[i] & node)
            if len(first):
                node[i], owner[i] = False, first[0]
        number = have + np.cumsum(node) - 1
        self.ball[rows] = number[owner]
        self.nodes = np.concatenate([self.nodes, rows[node]])
        found, score, new, among = found[node], score[node], new[node], among[np.ix_(node, node)]
        if not len(new):
            return
        self.vectors[have:len(self.nodes)] = new
        np.fill_diagonal(among, -np.inf)
        peers = np.argsort(-among, axis=1)[:, :min(LINKS, len(new) - 1)]
        ids = np.concatenate([found, peers + have], axis=1)
        score = np.concatenate([score, np.take_along_axis(among, peers, axis=1)], axis=1).astype(np.float32)
        best = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_BEAM]
        chosen = _spread(self.vectors, np.take_along_axis(ids, best, axis=1), np.take_along_axis(score, best, axis=1), LINKS)
        self.links[have:len(self.nodes), :LINKS] = chosen
        self._link_back(chosen, have)

    def _link_back(self, chosen: np.ndarray, have: int) -> None:
        """Let the chosen nodes point back; those with too many links choose anew."""
        source, target = np.repeat(np.arange(have, have + len(chosen)), LINKS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        known = (self.links[target] == source[:, None]).any(axis=1)
        source, target = source[~known], target[~known]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        if not len(nodes):
            return
        added = np.full((len(nodes), int(count.max())), -1, np.int64)
        added[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        ids = np.concatenate([self.links[nodes], added], axis=1)
        have_links = (ids >= 0).sum(axis=1)
        room = have_links <= 2 * LINKS
        packed = np.take_along_axis(ids[room], np.argsort(ids[room] < 0, axis=1, kind="stable"), axis=1)[:, :2 * LINKS]
        self.links[nodes[room]] = packed
        for part in np.array_split(np.flatnonzero(~room), max(1, (~room).sum() // 256)):
            if len(part):
                near, own = ids[part], self.vectors[nodes[part]]
                value = np.where(near >= 0, np.matmul(self.vectors[near], own[:, :, None])[:, :, 0], -np.inf)
                best = np.argsort(-value, axis=1, kind="stable")
                best = best[:, :max(have_links[part])]
                self.links[nodes[part]] = _spread(self.vectors, np.take_along_axis(near, best, axis=1),
                                                  np.take_along_axis(value, best, axis=1), 2 * LINKS)

    def audit(self, cosine: float, seed: int = 1) -> float:
        """Widen the beam until vectors at ``cosine`` from sampled nodes lead back to them.

        Returns the share found at the last width.  At the width of the whole graph searches
        are full scans, which find all.
        """
        draw = np.random.default_rng(seed)
        chosen = draw.choice(len(self.nodes), min(AUDITED, len(self.nodes)), replace=False)
        points = self.vectors[chosen].astype(float)
        away = draw.normal(size=points.shape)
        away -= (away * points).sum(axis=1, keepdims=True) * points
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        asked = cosine * points + np.sqrt(1 - cosine ** 2) * away
        while True:
            found, _ = self.search(asked, self.beam)
            share = float((found == chosen[:, None]).any(axis=1).mean())
            if share >= RECALL or self.beam >= len(self.nodes):
                return share
            self.beam *= 2
