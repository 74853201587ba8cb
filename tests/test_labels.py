"""Current labels and the crawler classifier on held-out visitors."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from accesslens import jobs
from accesslens.operators import labels as operators
from accesslens.operators.labels import crawler_classifier_holdout, crawler_classifier, current_visitor_labels, holdout_quality
from accesslens.session import SPLIT_CONF, materialize
from accesslens.sources.tables import visitor_labels


def test_latest_label_wins_and_ties_mean_crawler(spark):
    t0, t1 = datetime.datetime(2025, 6, 1), datetime.datetime(2025, 6, 2)
    rows = [("a", False, t0), ("a", True, t1), ("b", True, t1), ("b", False, t1), ("c", False, t0), ("c", False, t0)]
    df = spark.createDataFrame(rows, "visitor string, is_crawler boolean, labeled_at timestamp")
    got = {r.visitor: (r.is_crawler, r.labeled_at, r.labels) for r in current_visitor_labels(df).collect()}
    assert got == {"a": (True, t1, 2), "b": (True, t1, 2), "c": (False, t0, 2)}


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_on_held_out_visitors(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    labels = visitor_labels(spark, path)
    current = current_visitor_labels(labels)
    held = current.where(F.xxhash64("visitor") % 3 == 0).select("visitor", "is_crawler")
    train = labels.join(held.select("visitor"), "visitor", "left_anti")
    scores = crawler_classifier(jobs._stamped(spark, path), train)
    rows = scores.join(held, "visitor").collect()
    assert len(rows) > 50
    pairs = [(r.crawler_score, r.is_crawler) for r in rows]
    assert _auc(pairs) >= 0.85
    assert sum((s >= 0.5) == y for s, y in pairs) / len(pairs) >= 0.85
    every = scores.select("visitor").collect()
    assert len(every) == len({r.visitor for r in every}) == jobs.valid_records(spark, path).select("visitor").distinct().count()
    assert scores.where((F.col("crawler_score") < 0) | (F.col("crawler_score") > 1)).count() == 0
    assert Counter(type(r.crawler_score) for r in rows) == Counter({float: len(rows)})


def test_held_out_labels_prove_the_scores(spark, data_dir):
    scores = jobs.crawler_classifier_holdout(spark, f"{data_dir}/sf0.1")
    assert scores.where("crawler_score IS NULL OR crawler_score NOT BETWEEN 0 AND 1").count() == 0
    quality = holdout_quality(scores)
    assert quality["area_under_roc"] >= 0.85 and quality["agreement"] >= 0.9, quality


def test_scores_without_labels(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    scores = crawler_classifier_holdout(jobs._stamped(spark, path), visitor_labels(spark, path).where("false"))
    assert {(r.is_crawler, r.crawler_score) for r in scores.collect()} == {(None, 0.5)}
    assert holdout_quality(scores) == {"area_under_roc": None, "agreement": None}


def test_features_come_from_small_scan_tasks(spark, data_dir, monkeypatch):
    splits = []

    def written(df):
        splits.append(int(spark.conf.get(SPLIT_CONF).removesuffix("b")))
        return materialize(df)

    monkeypatch.setattr(operators, "materialize", written)
    path = f"{data_dir}/sf0.001"
    crawler_classifier(jobs._stamped(spark, path), visitor_labels(spark, path).where("false"))
    assert splits == [8 << 20]
