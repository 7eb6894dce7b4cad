"""Suffix arrays by linear grouping: suffixes are grouped by their Lyndon prefix, and then ordered within the groups."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols``, least suffix first; an end counts as less than any symbol.

    1. Suffixes start in one group for each first symbol.  The groups are taken from the greatest to the least.  Each
       member points to the last suffix before it of a lesser group, whose known prefix grows by the group's prefix.
       Grown suffixes leave their group and form a new one right behind it.  In the end, a group holds the suffixes
       that have the same longest Lyndon word as a prefix.
    2. What follows that word is a lesser suffix.  So the suffixes that it follows can take the next places in their
       groups as soon as its own place is known, from the least suffix on.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    heads = np.flatnonzero(np.concatenate([np.ones(min(n, 1), bool), ranked[1:] != ranked[:-1]]))
    sizes = np.diff(heads, append=n)
    groups, members_of, places = (np.zeros(n, np.int64) for _ in range(3))
    groups[by_symbol], members_of[heads], places[by_symbol] = np.repeat(heads, sizes), sizes, np.arange(n)
    order, group, size, place = (x.tolist() for x in (by_symbol, groups, members_of, places))
    length, before, done = [1] * n, [-1] * n, bytearray(n)

    end = n
    while end:
        head = group[order[end - 1]]
        members = sorted(order[head:end])
        for s in members:
            done[s] = 1
        copies: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and done[p]:
                p = before[p]
            before[s] = p
            if p >= 0:
                copies[p] = copies.get(p, 0) + 1
        by_copies = defaultdict(list)
        for p, times in copies.items():
            by_copies[times].append(p)
        word = length[members[0]]
        for times in sorted(by_copies, reverse=True):
            grown = by_copies[times]
            for p in grown:
                length[p] += times * word
                g, here = group[p], place[p]
                size[g] -= 1
                last = g + size[g]
                other = order[last]
                order[here], place[other], order[last], place[p] = other, here, p, last
            for p in grown:
                group[p] += size[group[p]]
            for p in grown:
                size[group[p]] += 1
        end = head

    free = list(range(n))
    for slot in range(-1, n):
        s = order[slot] if slot >= 0 else n
        p = s - 1
        while p >= 0 and p + length[p] == s:
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            p = before[p]
    return np.array(order, np.int64)
