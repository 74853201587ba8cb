"""PageRank against a dense power iteration, and referer edges from made-up combined-format lines."""

import numpy as np
import pytest

from accesslens.operators.linkgraph import page_rank, referer_edges
from accesslens.operators.parse import valid_records_with_stamp


def _power_iteration(edges, damping=0.85, iters=500):
    pages = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - damping) / n + damping * (m @ share + dangling / n)
    return dict(zip(pages, r))


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3), ("c", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.page: r.rank for r in page_rank(df, tol=1e-10, max_iter=300, checkpoint_every=4).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-7
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_referer_edges_map_own_sites_to_paths(spark):
    line = 'h1 - - [01/Jun/2025:10:00:00 +0000] "GET /b HTTP/1.1" 200 5 "{ref}" "agent"'
    refs = ["https://www.shop.example/a?x=1", "https://search.elsewhere.example/?q=z", "-", "", "https://WWW.SHOP.EXAMPLE"]
    lines = spark.createDataFrame([(line.format(ref=r),) for r in refs], "value string")
    servers = spark.createDataFrame([("web01.www.shop.example",)], "host_name string")
    got = {(r.src, r.dst, r.weight) for r in referer_edges(valid_records_with_stamp(lines), servers).collect()}
    assert got == {("/a?x=1", "/b", 1), ("https://search.elsewhere.example/?q=z", "/b", 1), ("/", "/b", 1)}


def test_page_rank_says_when_it_does_not_converge(spark):
    df = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError):
        page_rank(df, damping=0.99, max_iter=3)
