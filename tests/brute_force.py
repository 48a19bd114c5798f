"""Brute-force reference implementations of the jobs' optimized algorithms."""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator


def edit_distance(a: str, b: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two strings, or None if it exceeds ``limit``."""
    return next(
        (
            distance
            for distance in range(limit + 1)
            if _is_within_edit_distance(a, b, distance)
        ),
        None,
    )


def _is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        _is_within_edit_distance(
            a[prefix_len + i :], b[prefix_len + j :], max_edits - 1
        )
        for i, j in offsets
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> Iterator[set]:
    """Yield each connected component of an undirected graph as a set of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool | None]]) -> float:
    """Return ROC AUC: the fraction of positive/negative pairs ranked correctly (ties count half)."""
    scores_and_labels = list(scores_and_labels)
    positives = [score for score, label in scores_and_labels if label is True]
    negatives = [score for score, label in scores_and_labels if label is False]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
