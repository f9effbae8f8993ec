"""Suffix arrays in numpy: which fixed-width strings of some texts occur more than once."""

from __future__ import annotations

import numpy as np


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by Larsson-Sadakane refinement.

    ``words[i]`` holds the 8 bytes from ``i`` on. Positions are grouped by their first h
    bytes and a group is named by its first place in the order; each round sorts only the
    groups that still hold several positions, by the group h bytes further on.
    """
    n = len(words)
    order = np.argsort(words)
    rank = np.zeros(n + 1, np.int64)  # 0 is the end of the text
    places = np.arange(n)
    ordered = words[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    known = 8
    while True:
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return order
        members = order[places]
        by = (rank[members] << 32) | rank[np.minimum(members + known, n)]
        at = np.argsort(by)
        order[places] = members[at]
        new = np.concatenate(([True], by[at][1:] != by[at][:-1]))
        known *= 2


def repeated(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, which of its ``width``-byte strings start anywhere else in the texts too.

    ``width`` is a multiple of 8, and every text is at least that long. Common prefixes of
    neighbours in the suffix array follow Kasai: from one position to the next they shrink by
    one byte at most. They are counted up to ``width``, and all texts are walked in step.
    """
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts) + bytes(width + 8), np.uint8)
    n = int(sizes.sum())
    words = np.zeros(n + width, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | raw[i : i + n + width]
    order = sort_suffixes(words[:n])
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    as_before = np.zeros(n, bool)  # the neighbour before has the same string
    common = np.zeros(len(texts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        walked = np.flatnonzero(sizes > step)
        common = np.maximum(common - 1, 0)
        growing = walked[before[first[walked] + step] >= 0]
        while len(growing):
            here = first[growing] + step
            other = before[here]
            at = np.minimum(common[growing], width - 8)
            same = (words[here + at] == words[other + at]) & (np.maximum(here, other) + at + 8 <= n)
            growing = growing[same]
            common[growing] = at[same] + 8
            growing = growing[common[growing] < width]
        as_before[first[walked] + step] = (common[walked] >= width) & (before[first[walked] + step] >= 0)
    # Strings that run over the end of a text don't count, but may stand between two that do.
    group = np.cumsum(~as_before[order])
    ends = np.repeat(first + sizes, sizes)
    whole = (np.arange(n) + width <= ends)[order]
    found = np.zeros(n, bool)
    found[order] = whole & (np.bincount(group, whole)[group] > 1)
    return [found[a : a + b - width + 1] for a, b in zip(first, sizes)]
