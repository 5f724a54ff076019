"""A hierarchical navigable small-world graph over the vectors of one shard.

Vectors lie in random order, and the first 1/16 of them also form the next level, the first 1/256 the
level above it, and so on. A level is one flat array with a row of neighbours for each of its vectors. Searches
start at the top, and each level begins where the one above ended. All searches of a block advance
together, so that every step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np

NEIGHBOURS = 16
ROW = 2 * NEIGHBOURS  # a node has room for links from others as well
_AT_ONCE = 500
_STEP = 4


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component, so that all have length 1 and the largest inner product is the least distance."""
    longest = np.sqrt((vectors**2).sum(1).max(initial=0)) or 1.0
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))])


def _search_level(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, scores): the ``width`` best nodes found from each query's starts, best first; -1 where there are fewer."""
    nodes = np.full((len(queries), max(width, starts.shape[1])), -1)
    scores = np.full(nodes.shape, -np.inf)
    nodes[:, : starts.shape[1]] = starts
    scores[:, : starts.shape[1]] = np.where(starts >= 0, np.einsum("qsd,qd->qs", vectors[starts], queries), -np.inf)
    seen = np.zeros((len(queries), len(links)), bool)
    row, at = np.nonzero(starts >= 0)
    seen[row, starts[row, at]] = True
    fresh = scores > -np.inf
    while True:
        active = np.flatnonzero(fresh.any(1))
        if not len(active):
            break
        # look at the neighbours of the best nodes that have not been looked at
        pick = np.argsort(np.where(fresh[active], -scores[active], np.inf), axis=1)[:, :_STEP]
        row, at = np.nonzero(np.take_along_axis(fresh[active], pick, 1))
        chosen = pick[row, at]
        fresh[active[row], chosen] = False
        near = links[nodes[active[row], chosen]]
        row, near = np.repeat(row, near.shape[1]), near.ravel()
        new = (near >= 0) & ~seen[active[row], near]
        pair = np.unique(row[new] * len(links) + near[new])
        row, near = np.divmod(pair, len(links))
        seen[active[row], near] = True
        found = np.einsum("nd,nd->n", vectors[near], queries[active[row]])
        place = np.arange(len(row)) - np.searchsorted(row, row)
        more = place.max(initial=-1) + 1
        more_nodes, more_scores = np.full((len(active), more), -1), np.full((len(active), more), -np.inf)
        more_nodes[row, place], more_scores[row, place] = near, found
        all_nodes, all_scores = np.hstack([nodes[active], more_nodes]), np.hstack([scores[active], more_scores])
        all_fresh = np.hstack([fresh[active], more_scores > -np.inf])
        best = np.argpartition(-all_scores, nodes.shape[1] - 1, axis=1)[:, : nodes.shape[1]]
        for kept, every in ((nodes, all_nodes), (scores, all_scores), (fresh, all_fresh)):
            kept[active] = np.take_along_axis(every, best, 1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of each row's nodes, in no common direction where possible.

    Nodes come best first. One that lies nearer to a chosen node than to the row's own vector waits
    until the others have had their turn.
    """
    near = vectors[nodes]
    between = near @ near.transpose(0, 2, 1)
    valid = scores > -np.inf
    chosen = np.zeros(nodes.shape, bool)
    for j in range(nodes.shape[1]):
        hidden = (chosen[:, :j] & (between[:, j, :j] > scores[:, j, None])).any(1)
        chosen[:, j] = valid[:, j] & ~hidden
    order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :n]
    return np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(nodes, order, 1), -1)


def _link_back(vectors: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Give the neighbours of the nodes from ``first`` to ``last`` links to these nodes.

    A node whose row overflows keeps a spread choice of three quarters of it.
    """
    source, at = np.nonzero(links[first:last] >= 0)
    target = links[first + source, at]
    order = np.argsort(target, kind="stable")
    source, target = source[order] + first, target[order]
    known = (links[target] == source[:, None]).any(1)
    source, target = source[~known], target[~known]
    node, begin, count = np.unique(target, return_index=True, return_counts=True)
    room = (links[node] < 0).sum(1)
    place = np.arange(len(target)) - np.repeat(begin, count)
    fits = np.repeat(count <= room, count)
    links[target[fits], (links.shape[1] - np.repeat(room, count) + place)[fits]] = source[fits]
    full = np.flatnonzero(count > room)
    for part in range(0, len(full), _AT_ONCE):
        rows = full[part : part + _AT_ONCE]
        incoming = np.full((len(rows), count[rows].max()), -1)
        which = np.repeat(np.arange(len(rows)), count[rows])
        slot = np.arange(len(which)) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows])
        incoming[which, slot] = source[np.repeat(begin[rows], count[rows]) + slot]
        every = np.hstack([links[node[rows]], incoming])
        scores = np.where(every >= 0, np.einsum("qsd,qd->qs", vectors[every], vectors[node[rows]]), -np.inf)
        best = np.argsort(-scores, axis=1, kind="stable")[:, : 2 * links.shape[1]]
        kept = _spread(vectors, np.take_along_axis(every, best, 1), np.take_along_axis(scores, best, 1), links.shape[1] * 3 // 4)
        links[node[rows]] = -1
        links[node[rows], : kept.shape[1]] = kept


def _descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query's search of the next lower level starts."""
    starts = np.zeros((len(queries), 1), np.int64)
    for links in levels:
        starts = _search_level(vectors, links, queries, starts, _STEP)[0]
    return starts


def build_levels(vectors: np.ndarray, width: int = 64) -> list[np.ndarray]:
    """The neighbour arrays of all levels, the top one first, for ``lifted`` vectors in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * NEIGHBOURS:
        sizes.append(-(-sizes[-1] // NEIGHBOURS))
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, ROW), -1, np.int32)
        first = 0
        while first < size:
            last = min(size, first + min(_AT_ONCE, max(first, 4 * NEIGHBOURS)))
            new = vectors[first:last]
            # candidates among the nodes before this batch and within it
            same = new @ new.T
            np.fill_diagonal(same, -np.inf)
            nodes, scores = np.broadcast_to(np.arange(first, last), same.shape), same
            if first:
                starts = _descend(vectors, levels, new)
                starts = np.where(starts < first, starts, -1)
                starts[(starts < 0).all(1), 0] = 0
                old_nodes, old_scores = _search_level(vectors, links[:first], new, starts, width)
                nodes, scores = np.hstack([nodes, old_nodes]), np.hstack([scores, old_scores])
            best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            chosen = _spread(vectors, np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1), NEIGHBOURS)
            links[first:last, : chosen.shape[1]] = chosen
            _link_back(vectors, links, first, last)
            first = last
        levels.append(links)
    return levels


def search(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The ``width`` nodes found nearest to each query, in blocks of queries; -1 where there are fewer."""
    queries = np.hstack([queries, np.zeros((len(queries), 1))])
    for start in range(0, len(queries), _AT_ONCE):
        part = queries[start : start + _AT_ONCE]
        yield _search_level(vectors, levels[-1], part, _descend(vectors, levels[:-1], part), width)[0]
