"""Exact copies, near duplicates, components and fingerprints against brute force."""

import hashlib
import random
import re

import numpy as np

from accesslens.llm import exact_dedup, fingerprints, ngram_join
from accesslens.llm.components import connected_components
from accesslens.llm.hashing import HashTable


def test_exact_copies(odd_docs, no_docs, texts):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in [*enumerate(texts), (5, "x"), (None, "x")]:
        groups.setdefault(plain(t), []).append((-len(t or ""), i is None, i))
    assert len(rows) == len(texts) + 2
    for content, group in groups.items():
        own = [r for r in rows if r["text_sha256"] == hashlib.sha256(content.encode()).hexdigest()]
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(min(group)[2], len(group))}
        assert [r["doc_id"] for r in own if r["kept"]] == [min(group)[2]]


def test_dropping_exact_copies(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c"), (4, None), (5, " ")], "doc_id bigint, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5]


def test_dropping_copies_keeps_one_row_of_each_text(spark, odd_docs, no_docs, texts):
    """Repeated rows, an identifier with two texts, and rows without an identifier."""
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c "), (None, "d"), (None, "d"), (None, "e"), (4, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a"), (2, "b"), (3, "c "), (4, "e"), (None, "d")]
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    found = [plain(r["text"]) for r in exact_dedup.drop_exact_duplicates(odd_docs).collect()]
    assert sorted(found) == sorted({plain(t) for t in texts})
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def _components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    """Chains of edits, sizes from one word up, and blocks small enough that groups are split."""
    random.seed(11)
    words = [f"w{i}" for i in range(400)]
    made = ["", None, "one", "One", "one two", "one two three", "one two four"]
    for size in (8, 12, 19, 21, 30, 60, 150, 400):
        base = random.choices(words, k=size)
        for _ in range(14):
            made.append(" ".join(base))
            if random.random() < 0.3:
                base = made[random.randrange(len(made) - 5, len(made))].split() or base
            base = list(base)
            for _ in range(random.choice([0, 1, 1, 2])):
                base[random.randrange(len(base))] = random.choice(words)
            if random.random() < 0.2:
                base += random.choices(words, k=max(1, len(base) // 20))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(3)
    for k, percent in ((3, 90), (5, 80)):
        sets = []
        for t in made:
            w = (t or "").lower().split()
            sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set()))
        linked = [(i, j) for i in range(len(made)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        want = _components(len(made), linked)
        for block, sketches in ((400_000, 8_000), (3_000, 4)):
            monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
            monkeypatch.setattr(ngram_join, "BLOCK_SKETCHES", sketches)
            rows = {r["doc_id"]: r for r in ngram_join.similar_documents(docs, shingle_words=k, percent=percent).collect()}
            assert [rows[i]["n_shingles"] for i in range(len(made))] == [len(s) for s in sets]
            assert [rows[i]["component_id"] for i in range(len(made))] == want


def test_similar_sets_share_a_bucket():
    """Also the hardest pairs: as large a difference as the threshold allows."""
    rng = np.random.default_rng(2)
    for percent in (80, 90):
        bands = ngram_join.size_bands(percent, 8000)
        for n in [*range(10, 60), 200, 3000]:
            base = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
            for extra in range(0, n):
                if 100 * n < percent * (n + extra):
                    break
            other = np.unique(base[: n + extra - 1])
            own = np.unique(base[:n])
            assert set(ngram_join.bucket_keys(own, percent, bands)) & set(ngram_join.bucket_keys(other, percent, bands)) or len(own) == len(other)
            for more in range(0, n // 4):  # both have shingles of their own
                both, either = n - more, n + more
                if 100 * both < percent * either:
                    break
            swapped = np.unique(base[more - 1 : n + more - 1])
            assert set(ngram_join.bucket_keys(own, percent, bands)) & set(ngram_join.bucket_keys(swapped, percent, bands)) or more <= 1


def test_whole_sketches_never_part_similar_sets():
    """Sets around powers of two, where the sketches of a similar pair differ in width."""
    rng = np.random.default_rng(3)
    for n in (1, 9, 60, 64, 120, 128, 500, 1020):
        base = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
        sets = [np.unique(base[:n]), np.unique(base[: n * 100 // 80]), rng.integers(0, 1 << 63, n).astype(np.uint64)]
        sizes, sketches = np.array([len(s) for s in sets]), [ngram_join.whole_sketch(s) for s in sets]
        for blocks in ([0, 0, 0], [0, 1, 1]):
            links = ngram_join.sketch_links(sizes, sketches, np.array(blocks), 80)
            assert {0, 1} in [set(x) for x in links]
            assert n < 60 or len(links) == 1
        assert {0, 1} not in [set(x) for x in ngram_join.sketch_links(sizes, sketches, np.array([0, 0, 1]), 80)]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    assert ngram_join.similar_documents(no_docs).count() == 0
    rows = ngram_join.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["component_id"] for r in rows if r["n_shingles"] == 0} == {2, 3, 4}
    assert [r["component_id"] for r in rows if r["doc_id"] is None] == [5]


def test_dropping_near_duplicates_by_row(spark, odd_docs, no_docs):
    """An identifier with a near copy and an unlike text, repeated rows, and near copies without an identifier."""
    base = [f"w{i}" for i in range(60)]
    near = lambda i: " ".join(base[:i] + ["other"] + base[i + 1 :])
    rows = [(3, near(0)), (2, near(59)), (2, "something else entirely, in other words"), (None, near(0)), (7, "one more text"), (7, "one more text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = ngram_join.drop_similar_documents(docs)
    assert sorted(map(tuple, kept.collect())) == [rows[2], rows[1], rows[4]]
    assert kept.columns == docs.columns
    assert ngram_join.drop_similar_documents(no_docs).count() == 0
    left = ngram_join.drop_similar_documents(odd_docs)
    assert sorted(r["doc_id"] for r in left.collect()) == [0, *range(2, 13)]  # texts 0 and 1 differ in white space only


def test_components(spark):
    chain = [(i + 1, i) for i in range(100, 140)] + [(7, 9), (9, 8), (3, 3), (None, 1)]
    random.seed(1)
    random.shuffle(chain)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {**{i: 100 for i in range(101, 141)}, 8: 7, 9: 7}


def test_hash_table():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    table = HashTable(keys[:4000], np.arange(4000))
    assert table.get(keys, -1).tolist() == [*range(4000), *[-1] * 1000]
    assert HashTable(keys[:0], np.zeros(0)).get(keys, 2.5).tolist() == [2.5] * 5000


def test_winnowing_keeps_the_rightmost_minimum():
    text = "".join(random.Random(4).choices("ab é", k=400)) + "a" * 60
    keys = []
    for start in range(len(text) - 4):
        gram, at = fingerprints.winnow(text[start : start + 5], 5, 8)
        keys.append(int(gram[0]))
    want = sorted({max(range(i, i + 8), key=lambda j: (-keys[j], j)) for i in range(len(keys) - 7)})
    grams, at = fingerprints.winnow(text, 5, 8)
    assert at.tolist() == want and grams.tolist() == [keys[i] for i in want]


def test_shared_passage_leaves_a_common_hash():
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdef ", k=fingerprints.GRAM + fingerprints.WINDOW - 1))
    a, b = ("".join(rng.choices("uvwxyz", k=200)) + passage + "".join(rng.choices("uvwxyz", k=300)) for _ in range(2))
    assert set(fingerprints.winnow(a)[0].tolist()) & set(fingerprints.winnow(b)[0].tolist())


def test_edits_reach_over_ranges(spark, odd_docs, no_docs):
    made = ["alpha beta " * 9, "", None, "gamma" * 30, "é日" * 50, "z"]
    docs = spark.createDataFrame([(i * 1000 - 2000, t) for i, t in enumerate(made)], "doc_id int, text string").repartition(4)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == len(made)
    for i, text in enumerate(made):
        row, text, after = rows[i * 1000 - 2000], text or "", made[(i + 1) % len(made)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_edited"] == fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(edited)[0])
        assert row["near_next"] == fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(after)[0])
    assert fingerprints.compare_with_edits(docs.limit(1)).count() == 1
    assert fingerprints.compare_with_edits(no_docs).count() == 0
    assert fingerprints.compare_with_edits(odd_docs).count() == odd_docs.count()
    assert fingerprints.fingerprint_documents(odd_docs).count() == odd_docs.count()
