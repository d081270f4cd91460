"""Plain-Python models of the operators, used as brute-force checks."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import floor


def scenes_model(lines, min_names=3, min_lines=5):
    """lines: list of name sets in order -> list of (first, last, sorted names)."""
    out, n, names, first = [], 0, set(), 0
    for i, line in enumerate(lines):
        if n == 0:
            first = i
        n += 1
        names |= set(line)
        if len(names) >= min_names or (n >= min_lines and len(names) >= 2):
            out.append((first, i, sorted(names)))
            n, names = 0, set()
    return out


def greedy_longest(text, names):
    """Leftmost-longest dictionary scan of an unspaced text."""
    lengths = sorted({len(x) for x in names}, reverse=True)
    i, out = 0, []
    while i < len(text):
        for n in lengths:
            if text[i:i + n] in names:
                out.append(text[i:i + n])
                i += n
                break
        else:
            i += 1
    return out


def pairs_model(scenes):
    """Name lists -> {(a, b): scenes that hold both}."""
    counts = Counter()
    for names in scenes:
        counts.update((a, b) for a in names for b in names if a != b)
    return counts


def ranks_model(weights, ranks, rounds, settle=True):
    """{(u, v): weight as a fraction} and starting ranks -> (ranks, rounds run, settled), rounded half up to six decimals."""
    nodes = {v for edge in weights for v in edge} | set(ranks)
    million = 10**6
    history = [{v: ranks.get(v) for v in nodes}]
    for done in range(1, rounds + 1):
        old, raw = history[-1], {v: Fraction(1, 5) for v in nodes}
        for (u, v), w in weights.items():
            raw[v] += Fraction(4, 5) * w * (old[u] or 0)
        history.append({v: Fraction(floor(raw[v] * million + Fraction(1, 2)), million) for v in nodes})
        if settle and all(abs(raw[v] - (old[v] or 0)) <= Fraction(1, million) for v in nodes):
            return history[-1], done, True
        if settle and done >= 2 and history[-1] == history[-3]:
            return history[-1 - (rounds - done) % 2], rounds, False
    return history[-1], rounds, False


def labels_model(pairs, rounds):
    """{(a, b): count} -> {node: label} after synchronous votes; ties go to the smallest label."""
    labels = {v: v for edge in pairs for v in edge}
    for _ in range(rounds):
        votes = {}
        for (a, b), n in pairs.items():
            votes.setdefault(a, Counter())[labels[b]] += n
        labels = {v: min(votes[v], key=lambda c: (-votes[v][c], c)) if v in votes else labels[v] for v in labels}
    return labels
