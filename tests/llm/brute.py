"""Plain Python versions of corpus operators, for comparison."""

import hashlib
import re
from collections import defaultdict

import numpy as np


def ordered(rows):
    """Turns ``(conv, turn, role, text)`` as lists of ``(role, text)`` by conversation."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [(r, t) for _, r, t in sorted(turns)] for conv, turns in found.items()}


def trie(conversations):
    """Every row of the prefix trie of ``{id: [(role, text), ...]}``."""
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in kids
            saved[node[:d]] += (len(convs) - 1) * words
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(kids.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest())
                  for n, m in members.items())


def negatives(rows, anchors, k=5):
    """Hard negatives of the ids ``anchors`` among usable ``(id, vector, label)`` rows."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    width = max(len(r[1]) for r in rows)
    whole = np.floor(256 * np.array([[*r[1], *[0.0] * (width - len(r[1]))] for r in rows])).astype(np.int64)
    found = []
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:k]:
            good = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            found += [(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n]))
                      for rank, n in enumerate(good[:k], 1)]
    return sorted(found)
