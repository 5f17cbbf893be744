"""Stepping through many word sequences at once."""

from __future__ import annotations

import numpy as np


def steps(first: np.ndarray, backward: bool = False):
    """Visit all sequences in step: yields how many still run, and the index of each one's element.

    ``first`` holds the start of every sequence and the end of the last.  Longer
    sequences come first, so those that run at a step are a prefix of those before
    (or, backward, of those after).
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    longest = int(size[0]) if len(size) else 0
    running = np.searchsorted(-size, -np.arange(longest), "left")
    for t in range(longest - 1, -1, -1) if backward else range(longest):
        yield int(running[t]), begin[:running[t]] + t


def in_step(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the elements of all sequences by their step: each element's place, and where each step begins.

    The elements of a step lie side by side, longer sequences first, so those that
    run on are a prefix in the next step as well.
    """
    size = np.diff(first)
    rank = np.empty(len(size), np.int64)
    rank[np.argsort(-size, kind="stable")] = np.arange(len(size))
    running = np.searchsorted(np.sort(-size), -np.arange(size.max(initial=0)), "left")
    bounds = np.concatenate([[0], np.cumsum(running)])
    return bounds[np.arange(first[-1]) - np.repeat(first[:-1], size)] + np.repeat(rank, size), bounds
