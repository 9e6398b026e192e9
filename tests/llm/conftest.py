from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def components(n: int, links) -> list[int]:
    """Smallest index reachable from each of ``n`` nodes, by plain union-find."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return [find(i) for i in range(n)]


@pytest.fixture(scope="session")
def reachable():
    return components
