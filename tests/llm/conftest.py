"""Brute-force versions shared by the tests of corpus operators."""

from __future__ import annotations

import pytest


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    """Distinct runs of ``width`` words, A-Z lowered; a shorter text's whole sequence."""
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def smallest_reachable(nodes, links) -> dict:
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.fixture(scope="session")
def brute():
    return {"shingle_set": shingle_set, "smallest_reachable": smallest_reachable}
