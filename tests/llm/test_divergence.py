"""The audit of sources against plain counting, on made-up words."""

import random
import re
from collections import Counter

import numpy as np

from accesslens.llm import divergence


def _plain(rows, min_docs, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    words = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = set()
    for lang in {r[0] for r in rows}:
        own = [(s, words(t)) for x, s, t in rows if x == lang]
        seen = Counter(w for _, ws in own for w in set(ws))
        kept = [w for w, n in seen.items() if n >= min_docs]
        names = {s for s, _ in own}
        count = {s: Counter(w for x, ws in own if x == s for w in ws if seen[w] >= min_docs) for s in names}
        count[None] = sum((count[s] for s in names), Counter())
        p = {s: {w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept} for s, c in count.items()}
        for s in names:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in names - {s}]
            terms = [(p[None][w] - p[s][w], w) for w in kept if count[s][w] and p[s][w] > p[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_audit_against_plain_counting(spark, no_docs, odd_docs, monkeypatch):
    random.seed(5)
    words = [f"{a}{b}" for a in ("Wort", "été", "x", "日") for b in "abcdefghijklm"]
    rows = []
    for i in range(400):
        lang, source = random.choice(["de", "fr", None, "rare"] if i < 30 else ["de", "fr"]), random.choice(["s1", "s2", "s3", "s4", "ß", None])
        own = words[:: 1 + len(source or "")]
        rows.append((lang, source, random.choice([None, "", "12 _"]) if i % 9 == 0 else "-".join(random.choices(own, k=random.randrange(1, 40)))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(3)
    for cells in (1 << 18, 40):
        monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
        found = [tuple(r) for r in divergence.audit_sources(docs, min_docs=12, top_terms=5).collect()]
        assert len(found) == len(set(found)) and set(found) == _plain(rows, 12, 5)
    assert divergence.audit_sources(no_docs, "key", "key").count() == 0
    assert divergence.audit_sources(odd_docs, "key", "n").count() == 0  # one source only


def test_pairs_of_rows_against_a_full_matrix(monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(divergence, "FRONTIER", 7)
    for n, width, share in ((1, 1, 1), (2, 9, 0.5), (5, 33, 0.1), (17, 6, 0.3), (9, 64, 0.02)):
        full = rng.integers(1, 1000, (n, width)) * (rng.random((n, width)) < share)
        empty = rng.integers(1, 9, n)
        rows, cols = np.nonzero(full)
        sums, _ = divergence.compare_rows(rows, cols, full[rows, cols], empty, width)
        filled = np.where(full > 0, full, empty[:, None])
        assert (sums == np.triu(np.abs(filled[:, None] - filled[None]).sum(axis=2), 1)).all()


def test_shares_of_large_counts():
    counts, total = np.array([5, 10**13 + 7, 8 * 10**15]), 8 * 10**15
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * c // total for c in counts.tolist()]
