"""Exact best-first search of ball trees by inner product, for many queries at once.

A tree halves its rows level by level, and each node is a ball around its rows. No row in a
ball has a larger inner product with a query than the query with the ball's centre plus the
query's length times the radius. A query visits leaves in falling order of this bound, one,
then two, four and so on, and stops where no leaf can beat the k-th best score it has.
"""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
#: Share of the sizes involved that a bound is raised by, far above the rounding error of doubles.
_SLACK = 1e-9
#: Queries that search a tree together.
_TOGETHER = 2048


def halves(points: np.ndarray, leaf: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the rows, and for each level the first row of each node in it, with the end added.

    A node splits at the median along the line from its farthest row to the row farthest from
    that one. Rows at the same place keep their order. Leaves hold at most ``leaf`` rows.
    """
    order = np.arange(len(points))
    edges = np.array([0, len(points)])
    levels = [edges]
    while np.diff(edges).max() > leaf:
        middle = (edges[:-1] + edges[1:]) // 2
        for a, b in zip(edges[:-1], edges[1:]):
            rows = points[order[a:b]]
            one = rows[np.argmax(((rows - rows.mean(0)) ** 2).sum(1))]
            other = rows[np.argmax(((rows - one) ** 2).sum(1))]
            order[a:b] = order[a:b][np.argsort(rows @ (other - one), kind="stable")]
        edges = np.sort(np.concatenate([edges, middle]))
        levels.append(edges)
    return order, levels


class Best:
    """The ``k`` best scores of each query with their ids; equal scores go to the smaller id.

    ``least`` holds a score per query that is known to be reached: lower ones are not looked for.
    """

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.scores = np.repeat(least[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, _NO_ID)

    def beaten(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether such a score and id would enter the best of each of the queries."""
        last = self.scores[queries, -1]
        return (scores > last) | ((scores == last) & (scores > NO_SCORE) & (ids < self.ids[queries, -1]))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take a row of new scores for each of the queries; ``ids`` names the columns."""
        hit = self.beaten(queries[:, None], scores, ids)
        some = hit.any(1)
        queries, scores, hit = queries[some], scores[some], hit[some]
        if not len(queries):
            return
        most = int(hit.sum(1).max())
        if most < len(ids):  # few columns of a leaf enter
            chosen = np.argsort(~hit, axis=1, kind="stable")[:, :most]
            scores, hit, ids = (np.take_along_axis(x, chosen, 1) for x in (scores, hit, np.broadcast_to(ids, hit.shape)))
        scores = np.concatenate([self.scores[queries], np.where(hit, scores, NO_SCORE)], axis=1)
        ids = np.concatenate([self.ids[queries], np.where(hit, ids, _NO_ID)], axis=1)
        order = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query (its position), id and score of everything found."""
        query, place = np.nonzero(self.ids != _NO_ID)
        return query, self.ids[query, place], self.scores[query, place]


class BallTree:
    """What a search needs of a tree; how centres and rows are kept is left to its kinds.

    ``balls`` has for each level, from the root down, the nodes' radii and their centres' lengths;
    ``first_ids`` the smallest id of each leaf.
    """

    balls: list[tuple[np.ndarray, np.ndarray]]
    first_ids: np.ndarray

    def products(self, level: int, queries: np.ndarray) -> np.ndarray:
        """Inner products of the queries with the centres of a level, a row per query."""
        raise NotImplementedError

    def leaf_scores(self, leaf: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of a leaf's rows, a row per query, and the ids of its rows."""
        raise NotImplementedError

    def search(self, best: Best, lengths: np.ndarray) -> None:
        """Bring ``best`` up to date with all rows of the tree, for queries of the given ``lengths``."""
        for start in range(0, len(lengths), _TOGETHER):
            self._search(best, np.arange(start, min(start + _TOGETHER, len(lengths))), lengths)

    def _search(self, best: Best, queries: np.ndarray, lengths: np.ndarray) -> None:
        bounds = np.full((len(queries), 1), np.inf)
        for level, (radii, centres) in enumerate(self.balls):
            reach = self.products(level, queries) + lengths[queries, None] * (radii + _SLACK * (radii + centres)) + _SLACK
            bounds = np.minimum(np.repeat(bounds, reach.shape[1] // bounds.shape[1], axis=1), reach)
            open_ = bounds.max(1) >= best.scores[queries, -1]
            queries, bounds = queries[open_], bounds[open_]
        by_id = np.argsort(self.first_ids, kind="stable")
        upper = np.clip(np.floor(bounds[:, by_id]), -9e18, 9e18).astype(np.int64)
        order = np.argsort(~upper, axis=1, kind="stable")
        active, done, step = np.arange(len(queries)), 0, 1
        while done < len(by_id) and len(active):
            place = order[active, done : done + step]
            row, column = np.nonzero(best.beaten(queries[active, None], upper[active[:, None], place], self.first_ids[by_id[place]]))
            leaves = by_id[place[row, column]]
            row = active[row]
            for leaf in np.unique(leaves):
                together = queries[row[leaves == leaf]]
                best.add(together, *self.leaf_scores(leaf, together))
            active, done, step = np.unique(row), done + step, 2 * step
