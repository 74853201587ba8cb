"""Counting, ranking with ties, pairing and top-N on small hand-built records."""

import itertools
from collections import Counter

import pytest

from accesslens.operators.ranking import join_rankings, rank_by_day, rank_within, top_n, top_n_sql
from accesslens.plans.report import daily_top_n_report, paired_rankings

# day, visitor and the urls it requested (one row each)
RECORDS = [
    ("mon", "amy", ["/home", "/home", "/news"]),
    ("mon", "ben", ["/faq", "/home", "/news"]),
    ("mon", "cho", ["/cart", "/cart"]),
    ("mon", "dee", ["/map"]),
    ("tue", "dee", ["/cart", "/cart"]),
    ("tue", "eli", ["/cart", "/home"]),
    ("wed", "amy", ["/faq"]),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(day, visitor, url) for day, visitor, urls in RECORDS for url in urls]
    return spark.createDataFrame(rows, "day string, visitor string, url string")


def test_url_ranking_ties_share_rank_and_leave_gaps(records):
    got = Counter(tuple(r) for r in rank_by_day(records, "url").collect())
    assert got == Counter(
        [
            ("mon", "/home", 3, 1), ("mon", "/news", 2, 2), ("mon", "/cart", 2, 2), ("mon", "/faq", 1, 4), ("mon", "/map", 1, 4),
            ("tue", "/cart", 3, 1), ("tue", "/home", 1, 2), ("wed", "/faq", 1, 1),
        ]
    )


def test_visitor_ranking(records):
    got = Counter(tuple(r) for r in rank_by_day(records, "visitor").collect())
    assert got == Counter(
        [
            ("mon", "amy", 3, 1), ("mon", "ben", 3, 1), ("mon", "cho", 2, 3), ("mon", "dee", 1, 4),
            ("tue", "dee", 2, 1), ("tue", "eli", 2, 1), ("wed", "amy", 1, 1),
        ]
    )


def test_rank_one_per_day(records):
    top = {(r.day, r.url) for r in rank_by_day(records, "url", n=1).collect()}
    assert top == {("mon", "/home"), ("tue", "/cart"), ("wed", "/faq")}


@pytest.mark.parametrize("n,rows", [(0, 0), (1, 5), (2, 8), (3, 9), (4, 11), (5, 11), (-1, 0)])
def test_report_sizes_multiply_ties(records, n, rows):
    assert daily_top_n_report(records, n).count() == rows


def test_report_one_sided_rank_has_nulls(records):
    rank3 = [r for r in daily_top_n_report(records, 3).collect() if r.daily_rank == 3]
    assert [(r.url, r.url_count, r.visitor, r.visitor_count) for r in rank3] == [(None, None, "cho", 2)]


def test_report_is_ordered_by_day_and_rank(records):
    keys = [(r.day, r.daily_rank) for r in daily_top_n_report(records, 10).collect()]
    assert keys == sorted(keys)


def _brute_pairs(left, right):
    out = Counter()
    keys = {(d, k) for d, _, _, k in left} | {(d, k) for d, _, _, k in right}
    for day, rank in keys:
        a = [(x, c) for d, x, c, k in left if (d, k) == (day, rank)] or [(None, None)]
        b = [(x, c) for d, x, c, k in right if (d, k) == (day, rank)] or [(None, None)]
        for (u, uc), (v, vc) in itertools.product(a, b):
            out[(day, rank, u, uc, v, vc)] += 1
    return out


@pytest.mark.parametrize("block_rows", [1, 2, 3, 2048])
def test_join_rankings_matches_brute_force_with_blocks(spark, block_rows):
    # Large tie groups on both sides, one-sided ranks and a day present on one side only.
    left = [("d1", f"/u{i}", 3, 1) for i in range(7)] + [("d1", "/x", 1, 8), ("d2", "/y", 2, 1)]
    right = [("d1", f"v{i}", 5, 1) for i in range(5)] + [("d1", "w", 2, 6), ("d3", "z", 9, 1)]
    a = spark.createDataFrame(left, "day string, url string, count long, daily_rank int")
    b = spark.createDataFrame(right, "day string, visitor string, count long, daily_rank int")
    got = Counter(tuple(r) for r in join_rankings(a, b, "url", "visitor", block_rows=block_rows).collect())
    assert got == _brute_pairs(left, right)
    assert sum(got.values()) == 7 * 5 + 1 + 1 + 1 + 1


def test_join_keeps_count_types(spark):
    a = spark.createDataFrame([("d", "/a", 1, 1)], "day string, url string, count int, daily_rank int")
    b = spark.createDataFrame([("d", "v", 1, 1)], "day string, visitors string, count int, daily_rank int")
    out = join_rankings(a, b, "url", "visitors")
    assert out.columns == ["day", "daily_rank", "url", "url_count", "visitors", "visitors_count"]
    assert dict(out.dtypes)["url_count"] == "int" and dict(out.dtypes)["visitors_count"] == "int"


def test_colliding_names_raise(spark):
    a = spark.createDataFrame([("d", "/a", 1, 1)], "day string, url string, count long, daily_rank int")
    with pytest.raises(ValueError):
        join_rankings(a, a, "url", "url")


def test_top_n_sql_with_unusual_names(spark, records):
    paired = paired_rankings(records).withColumnRenamed("visitor", "the.visitor`s").withColumnRenamed(
        "visitor_count", "the.visitor`s_count"
    )
    paired.createOrReplaceTempView("paired_odd_names")
    got = top_n_sql(spark, "paired_odd_names", "url", "the.visitor`s", 3)
    assert got.columns == ["day", "daily_rank", "url", "url_count", "the.visitor`s", "the.visitor`s_count"]
    assert got.count() == 9
    assert [tuple(r) for r in top_n(paired, 3).select("day", "daily_rank").collect()] == [
        tuple(r) for r in got.select("day", "daily_rank").collect()
    ]


def test_rank_within_over_whole_table_and_skewed_ties(spark):
    # One key holds a third of all rows; most keys tie at count 1.
    rows = [("hot", 1000)] + [(f"k{i}", 1) for i in range(2000)] + [("b", 7), ("c", 7)]
    df = spark.createDataFrame(rows, "key string, count long")
    ranked = {r.key: r.r for r in rank_within(df, [], "count", "r").collect()}
    assert ranked["hot"] == 1 and ranked["b"] == ranked["c"] == 2 and ranked["k5"] == 4
    assert rank_within(df, [], "count", "r", n=3).count() == 3
    assert rank_within(df, [], "count", "r", n=4).count() == 2003
