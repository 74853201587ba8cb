"""Approximate jobs against brute-force answers, including one key holding a third of all rows."""

import pandas as pd
import pytest

from accesslens import jobs
from accesslens.operators.sketches import approx_bytes_quantiles_per_day, approx_heavy_hitters_per_day


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return jobs.valid_records(spark, folder).toPandas()


def _check_heavy_hitters(found: pd.DataFrame, recs: pd.DataFrame, key: str, phi=0.01, eps=0.001):
    n = recs.groupby("day").size()
    c = recs.groupby(["day", key]).size().rename("c").reset_index()
    c["N"] = c.day.map(n)
    got = set(zip(found.day, found[key]))
    must = set(zip(*[c[c.c >= phi * c.N][k] for k in ("day", key)]))
    never = set(zip(*[c[c.c < (phi - eps) * c.N][k] for k in ("day", key)]))
    assert must <= got
    assert not (never & got)
    m = found.merge(c, on=["day", key])
    assert len(m) == len(found)
    assert ((m.est_count >= m.c - eps * m.N) & (m.est_count <= m.c + eps * m.N)).all()


@pytest.mark.parametrize("key", ["url", "visitor"])
def test_heavy_hitters_bounds(spark, folder, records, key):
    name = f"approx_heavy_hitter_{key}s_per_day"
    _check_heavy_hitters(getattr(jobs, name)(spark, folder).toPandas(), records, key)


def test_heavy_hitters_with_hot_key_and_long_tail(spark):
    # A third of the rows on one key, a long tail of singletons, spread over many tasks.
    rows = [("d1", "hot")] * 3000 + [("d1", f"t{i}") for i in range(6000)] + [("d1", "warm")] * 120
    rows += [("d2", f"x{i % 50}") for i in range(5000)]
    df = spark.createDataFrame(rows, "day string, url string").repartition(16)
    found = approx_heavy_hitters_per_day(df, "url", phi=0.01, eps=0.002).toPandas()
    _check_heavy_hitters(found, pd.DataFrame(rows, columns=["day", "url"]), "url", phi=0.01, eps=0.002)
    assert {"hot", "warm"} <= set(found[found.day == "d1"].url)


@pytest.mark.parametrize("key,col", [("visitor", "est_visitors"), ("url", "est_urls")])
def test_distinct_within_five_percent(spark, folder, records, key, col):
    est = getattr(jobs, f"approx_distinct_{key}s_per_day")(spark, folder).toPandas().set_index("day")[col]
    exact = records.groupby("day")[key].nunique()
    assert set(est.index) == set(exact.index)
    assert (((est - exact).abs() / exact) <= 0.05).all()


def test_quantiles_rank_error(spark, folder, records):
    q = approx_bytes_quantiles_per_day(jobs.valid_records(spark, folder)).toPandas()
    for _, r in q.iterrows():
        v = records[records.day == r.day].bytes_sent.values
        for level, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = r[col]
            assert (v == x).any()
            assert (v < x).sum() <= (level + 0.01) * len(v)
            assert (v <= x).sum() >= (level - 0.01) * len(v)
