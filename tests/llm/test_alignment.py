"""Alignment against whole texts encoded by the libraries, and the joining of fragments on made-up tokens."""

import hashlib
import os
import random
from collections import defaultdict
from functools import reduce

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from accesslens.llm import alignment
from accesslens.llm.token_store import read_tokenizer
from accesslens.session import materialize


def _plain(made):
    """Every result by comparing all tokens of a text with all others."""
    a = Tokenizer.from_str(read_tokenizer())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a_bytes = alignment.byte_level_tokens(a.get_vocab())
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(32000)))]
    spans = lambda ids, data: list(zip(ids, np.cumsum([0, *[len(data[i]) for i in ids]]), np.cumsum([len(data[i]) for i in ids])))
    rows, holders = [], defaultdict(set)
    for i, text in enumerate(made):
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(a_bytes[t] for t in x) != (" " + (text or "")).encode() or b"".join(b_bytes[t] for t in y) != (" " + (text or "")).encode():
            x, y = [], []
        x, y = spans(x, a_bytes), spans(y, b_bytes)
        links = [(s, t) for s, p, q in x for t, u, v in y if p < v and u < q]
        groups = defaultdict(lambda: ([], []))
        common = sorted({q for *_, q in x} & {v for *_, v in y})
        for side, tokens in enumerate((x, y)):
            for t, _, end in tokens:
                groups[min(c for c in common if c >= end)][side].append(str(t))
        shown = ";".join(",".join(p) + "|" + ",".join(q) for _, (p, q) in sorted(groups.items()))
        for link in links:
            holders[link].add(i)
        rows.append((len(x), len(y), len(groups), links, hashlib.sha256(shown.encode()).hexdigest() if x else ""))
    best = defaultdict(int)
    for (s, _), docs in holders.items():
        best[s] = max(best[s], len(docs))
    return {
        i: (n, m, g, len(links), h, sum(len(holders[k]) == best[k[0]] for k in links), sum(len(holders[k]) for k in links))
        for i, (n, m, g, links, h) in enumerate(rows)
    }


@pytest.mark.parametrize("pairs, chars", [(1 << 20, 1 << 18), (40, 30)])
def test_alignment_against_whole_texts(spark, texts, monkeypatch, pairs, chars):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
    monkeypatch.setattr(alignment, "RANGE_CHARS", chars)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    random.seed(7)
    bits = ["the", "Donaudampf", " ", "  ", "\n", "\t ", "日本語", "é", "😀", "'s", "x²", "123", ".", ", ", " ", "▁", "<|endoftext|>", "<s>", "\r", "und "]
    made = ["".join(random.choices(bits, k=random.randrange(1, 60))) for _ in range(60)]
    made += [" ".join(random.choices(["alpha", "beta", "Gamma-ray", "naïve"], k=n)) for n in (5, 90, 400)]
    made += [t if t is None else t[:900] for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id int, text string, links string").repartition(3)
    aligned = materialize(alignment.align_documents(docs, read_tokenizer(), alignment.read_piece_model()))
    rows = alignment.rate_links(aligned, 32000).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    found = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert found == _plain(made)


def test_fragments_join_in_any_order():
    """Ranges cut anywhere: tokens belong to the range that they begin in."""
    rng = np.random.default_rng(3)
    aligner = alignment.Aligner(np.arange(8), np.arange(8))
    for _ in range(300):
        length = int(rng.integers(1, 60))
        ends = [np.unique(np.append(rng.integers(1, length + 1, rng.integers(1, 20)), length)) for _ in range(2)]
        tokens = [np.diff(e, prepend=0) for e in ends]
        if max(map(max, tokens)) > 7:
            continue
        whole = aligner.close(*(t.tolist() for t in tokens))
        cuts = np.unique(rng.integers(0, length, 4)).tolist()
        parts = []
        for low, high in zip([0, *cuts], [*cuts, length]):
            own = [(t[(e - t >= low) & (e - t < high)].tolist(), (e - t)[e - t >= low][:1]) for t, e in zip(tokens, ends)]
            parts.append(aligner.fragment(own[0][0], own[1][0], *(int(s[0]) if len(s) else length for _, s in own)))
        left = reduce(aligner.join, parts)
        right = reduce(lambda x, y: aligner.join(y, x), reversed(parts))
        for joined in map(aligner.whole, (left, right)):
            assert (joined.n_a, joined.n_b, joined.n_groups) == (whole.n_a, whole.n_b, whole.n_groups)
            assert b"".join(joined.texts) == b"".join(whole.texts)
            assert np.concatenate(joined.links).tolist() == np.concatenate(whole.links).tolist()


def test_odd_rows(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        aligned = materialize(alignment.align_documents(docs, read_tokenizer(), alignment.read_piece_model()))
        assert alignment.rate_links(aligned, 32000).count() == docs.count()
