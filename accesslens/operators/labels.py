"""Crawler labels: the current label per visitor, and a classifier that scores every visitor.

Features are behavioural and come only from a visitor's valid records, never
from the visitor string: volume, share of HEAD and POST requests, robots.txt
fetches, URL variety, status mix, response sizes, page versus asset requests,
query strings, and how requests spread over hours and days.  One aggregation
per visitor builds them all (partial aggregation, so a hot visitor is summed
in pieces).  Training uses Spark ML's gradient-boosted trees on the labelled
visitors; scoring is a distributed transform over all visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import materialize, small_scans

SCAN_BYTES = 8 << 20  # a scan task holds the sums and sketches of all visitors it meets, over a kilobyte each

FEATURES = (
    "log_requests",
    "head_share",
    "post_share",
    "robots_share",
    "url_variety",
    "not_found_share",
    "not_modified_share",
    "error_share",
    "asset_share",
    "page_share",
    "query_share",
    "zero_bytes_share",
    "log_mean_bytes",
    "log_active_days",
    "hours_used",
    "night_share",
    "user_share",
    "log_requests_per_day",
)

# File endings of static assets (styles, scripts, images, fonts).
_ASSET_PATTERN = r"(?i)\.(css|js|png|jpe?g|gif|svg|ico|woff2?|ttf|webp)(\?|$)"
# Page-like endings: a directory or an HTML document.
_PAGE_PATTERN = r"(?i)(/|\.html?)(\?|$)"


def current_visitor_labels(labels: DataFrame) -> DataFrame:
    """``visitor, is_crawler, labeled_at, labels``: the latest label of each visitor.

    When several rows share the latest time and disagree, the visitor counts as
    a crawler.  ``labels`` is the number of label rows, repeats counted.
    """
    latest = F.max(F.struct(F.col("labeled_at"), F.col("is_crawler")))
    return (
        labels.groupBy("visitor")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("labels"))
        .select("visitor", F.col("l.is_crawler").alias("is_crawler"), F.col("l.labeled_at").alias("labeled_at"), "labels")
    )


def visitor_features(records_with_stamp: DataFrame) -> DataFrame:
    """One row per visitor with the numeric columns named in ``FEATURES``."""
    url = F.col("url")
    status = F.col("status_code")
    agg = records_with_stamp.groupBy("visitor").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("method") == "HEAD").alias("heads"),
        F.count_if(F.col("method") == "POST").alias("posts"),
        F.count_if(F.lower(url).startswith("/robots.txt")).alias("robots"),
        F.approx_count_distinct("url", 0.05).alias("urls"),
        F.count_if(status == 404).alias("not_found"),
        F.count_if(status == 304).alias("not_modified"),
        F.count_if(status >= 500).alias("errors"),
        F.count_if(url.rlike(_ASSET_PATTERN)).alias("assets"),
        F.count_if(url.rlike(_PAGE_PATTERN)).alias("pages"),
        F.count_if(F.instr(url, "?") > 0).alias("queries"),
        F.count_if(F.col("bytes_sent") == 0).alias("zero_bytes"),
        F.avg(F.greatest(F.col("bytes_sent"), F.lit(0))).alias("mean_bytes"),
        F.approx_count_distinct("day", 0.05).alias("days"),
        F.approx_count_distinct("hour", 0.05).alias("hours"),
        F.count_if(F.col("hour") < 6).alias("night"),
        F.count_if(F.col("remote_user") != "-").alias("users"),
    )
    r = F.col("requests")
    return agg.select(
        "visitor",
        F.log1p(r).alias("log_requests"),
        (F.col("heads") / r).alias("head_share"),
        (F.col("posts") / r).alias("post_share"),
        (F.col("robots") / r).alias("robots_share"),
        (F.col("urls") / r).alias("url_variety"),
        (F.col("not_found") / r).alias("not_found_share"),
        (F.col("not_modified") / r).alias("not_modified_share"),
        (F.col("errors") / r).alias("error_share"),
        (F.col("assets") / r).alias("asset_share"),
        (F.col("pages") / r).alias("page_share"),
        (F.col("queries") / r).alias("query_share"),
        (F.col("zero_bytes") / r).alias("zero_bytes_share"),
        F.log1p("mean_bytes").alias("log_mean_bytes"),
        F.log1p("days").alias("log_active_days"),
        F.col("hours").cast("double").alias("hours_used"),
        (F.col("night") / r).alias("night_share"),
        (F.col("users") / r).alias("user_share"),
        F.log1p(r / F.greatest(F.col("days"), F.lit(1))).alias("log_requests_per_day"),
    )


def crawler_classifier(records_with_stamp: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """``visitor, crawler_score``: probability-like score in [0, 1] for every visitor.

    Trained on the latest label of each labelled visitor that has valid
    records; every visitor with valid records is scored.  Without any label to
    train on, every score is 0.5.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    with small_scans(records_with_stamp.sparkSession, SCAN_BYTES):
        features = materialize(visitor_features(records_with_stamp))
    current = current_visitor_labels(labels).select("visitor", F.col("is_crawler").cast("double").alias("label"))
    train = features.join(current, on="visitor", how="inner")
    if train.isEmpty():
        return features.select("visitor", F.lit(0.5).alias("crawler_score"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(features)
    return scored.select("visitor", vector_to_array("probability")[1].alias("crawler_score"))


def held_out(visitor):
    """Whether a visitor's label is kept from training: a fifth of all, by checksum of the name."""
    return F.crc32(visitor.cast("binary")) % 5 == 0


def crawler_classifier_holdout(records_with_stamp: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """``visitor, held_out, is_crawler, crawler_score``: scores by a model that never saw the held-out labels.

    ``is_crawler`` is the visitor's current label, null if it has none.
    ``holdout_quality`` sums up how well the scores fit the held-out labels.
    """
    scores = crawler_classifier(records_with_stamp, labels.where(~held_out(F.col("visitor"))), seed)
    current = current_visitor_labels(labels).select("visitor", "is_crawler")
    return scores.join(current, "visitor", "left").select(
        "visitor", held_out(F.col("visitor")).alias("held_out"), "is_crawler", "crawler_score"
    )


def holdout_quality(scores: DataFrame) -> dict[str, float | None]:
    """Area under the ROC curve, and agreement at 0.5, on labelled held-out visitors; None if there are none."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scores.where("held_out AND is_crawler IS NOT NULL").select(F.col("is_crawler").cast("double").alias("label"), "crawler_score")
    if rows.isEmpty():
        return {"area_under_roc": None, "agreement": None}
    agree = F.avg(((F.col("crawler_score") >= 0.5) == (F.col("label") == 1)).cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="crawler_score", labelCol="label", numBins=0).evaluate(rows)
    return {"area_under_roc": area, "agreement": rows.agg(agree).first()[0]}
