"""Random inputs with heavy ties: ranks and pairing equal a brute-force computation."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accesslens.operators.ranking import rank_within
from accesslens.plans.report import daily_top_n_report, paired_rankings

DAYS = st.sampled_from(["d1", "d2", "d3"])
KEYS = st.sampled_from([f"k{i}" for i in range(12)] + ["K0", "k0 ", "/é"])
RECORDS = st.lists(st.tuples(DAYS, KEYS, KEYS), min_size=0, max_size=60)


def _ranks(rows, key_index):
    counts = Counter((r[0], r[key_index]) for r in rows)
    out = {}
    for (day, key), c in counts.items():
        out[(day, key)] = (c, 1 + sum(1 for (d, _), c2 in counts.items() if d == day and c2 > c))
    return out


def _brute_report(rows, n):
    urls, visitors = _ranks(rows, 1), _ranks(rows, 2)
    pairs = Counter()
    keys = {(d, r) for (d, _), (_, r) in urls.items()} | {(d, r) for (d, _), (_, r) in visitors.items()}
    for day, rank in keys:
        if n is not None and rank > n:
            continue
        a = [(u, c) for (d, u), (c, r) in urls.items() if (d, r) == (day, rank)] or [(None, None)]
        b = [(v, c) for (d, v), (c, r) in visitors.items() if (d, r) == (day, rank)] or [(None, None)]
        for (u, uc), (v, vc) in itertools.product(a, b):
            pairs[(day, rank, u, uc, v, vc)] += 1
    return pairs


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=RECORDS, n=st.one_of(st.none(), st.integers(min_value=-1, max_value=5)))
def test_pairing_matches_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "day string, url string, visitor string")
    got = Counter(tuple(r) for r in paired_rankings(df, n, block_rows=2).collect())
    assert got == _brute_report(rows, n)
    if n is not None:
        assert Counter(tuple(r) for r in daily_top_n_report(df, n, block_rows=3).collect()) == got


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(DAYS, st.integers(min_value=-3, max_value=4)), max_size=40),
       n=st.one_of(st.none(), st.integers(min_value=0, max_value=4)))
def test_rank_within_matches_definition(spark, values, n):
    rows = [(day, f"x{i}", v) for i, (day, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "day string, key string, value long")
    got = {r.key: r.rk for r in rank_within(df, ["day"], "value", "rk", n).collect()}
    want = {}
    for day, key, v in rows:
        rank = 1 + sum(1 for d, _, v2 in rows if d == day and v2 > v)
        if n is None or rank <= n:
            want[key] = rank
    assert got == want
