"""Toxicity by class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary texts, give each word a probability from
the number of different words that it follows in the class's own texts, less a
discount, and hand the discounted mass to a distribution that both share: the
same number over the whole corpus, or over the labelled texts where that is a larger share.
A word that is rare in both classes therefore speaks for neither.  Log-likelihoods
are compared per word over short passages, as an insult of one word would vanish
in the mean of a long text, and a document is as toxic as its worst passage.
A logistic curve, fitted on labelled documents that the counts have not seen,
turns the difference into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.hashing import LOWER, NOT_WORD, HashTable, word_hashes
from accesslens.session import materialize

DISCOUNT = 0.75
SAMPLE_PER_CLASS = 5_000
PAIRS_HELD = 2_000_000


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode().translate(LOWER), NOT_WORD)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of the words seen at least twice, and the logistic curve."""

    words: np.ndarray
    differences: np.ndarray
    other: float
    passage_words: int
    slope: float = 1.0
    middle: float = 0.0

    def table(self) -> HashTable:
        return HashTable(self.words, self.differences)

    def difference(self, table: HashTable, text: str | None) -> float:
        """The largest mean difference, toxic less ordinary, over passages of ``passage_words`` words."""
        found = table.get(_words(text), self.other)
        if not len(found):
            return self.other
        n = min(self.passage_words, len(found))
        sums = np.append(0.0, np.cumsum(found))
        return float((sums[n:] - sums[:-n]).max() / n)

    def score(self, difference):
        return 1 / (1 + np.exp(-self.slope * (difference - self.middle)))


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton steps with a weak pull towards slope 1."""
    if not len(x) or toxic.min() == toxic.max():
        return 2.0, 3.0
    a, b = 1.0, -float(x.mean())
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        error, curve = p - toxic, p * (1 - p)
        slope = np.array([(error * x).sum() + 0.1 * (a - 1), error.sum()])
        bend = np.array([[(curve * x * x).sum() + 0.1, (curve * x).sum()], [(curve * x).sum(), curve.sum() + 1e-6]])
        step = np.linalg.solve(bend, slope)
        a, b = a - float(np.clip(step[0], -1, 1)), b - float(np.clip(step[1], -3, 3))
        if np.abs(step).max() < 1e-6:
            break
    a = max(a, 0.1)
    return a, -b / a


def _words_followed(docs: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """After how many different words each of ``words`` stands in all of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each (word, word before) as one number: the word's place above 40 bits of the other's hash."""
        table, keys, held = HashTable(sent.value, np.arange(len(sent.value))), [], 0
        found = lambda: pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(keys)))], names=["pair"])
        for batch in batches:
            for text in batch.column(0):
                own = _words(text.as_py())
                at, before = table.get(own, -1), np.append(np.uint64(0), own[:-1])[: len(own)]
                keys.append((at << 40 | (before >> np.uint64(24)).astype(np.int64))[at >= 0])
                held += len(keys[-1])
                if held > PAIRS_HELD:
                    yield found()
                    keys, held = [], 0
        if held:
            yield found()

    # Dealt by pair first: a task has made its pairs distinct already, so combining them again before the shuffle only takes memory.
    pairs = docs.select(text_col).mapInArrow(run, "pair bigint").repartition("pair").distinct()
    counts = materialize(pairs.groupBy(F.shiftright("pair", 40).alias("at")).count()).toPandas()  # one row per word given
    out = np.zeros(len(words))
    out[counts["at"].to_numpy(np.int64)] = counts["count"].to_numpy(float)
    return out


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
    passage_words: int = 1,
) -> ToxicityModel:
    """Fit the models on up to ``sample_per_class`` labelled documents of each class.

    The sample is the rows whose hashed identifier comes first; a quarter of it
    fits the curve, the rest the counts of each class.  Equal texts count once.
    The bound keeps the model, which every task gets, at some ten megabytes.
    The counts that both classes share come from all of ``docs``.  Rows with a
    null label or identifier are not used; without any the score is constant.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    known = known.withColumn("order", F.xxhash64(F.lit("sample"), id_col))
    picked = [known.where(F.col("toxic") == c).orderBy("order", id_col).limit(sample_per_class) for c in (0, 1)]
    sample = materialize(
        docs.select(id_col, text_col)
        .join(F.broadcast(picked[0].union(picked[1])), id_col)  # at most 2 * sample_per_class short rows
        .select(F.coalesce(text_col, F.lit("")).alias("text"), "toxic", "order")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("order").alias("order"))
        .withColumn("for_curve", F.pmod(F.xxhash64("order"), F.lit(4)) == 0)
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct (word, word before) of a text."""
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = _words(text.as_py())
                both = np.unique(np.stack([words, np.append(np.uint64(0), words[:-1])], axis=1), axis=0) if len(words) else np.zeros((0, 2), np.uint64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "word": pa.array(both[:, 0].view(np.int64)),
                        "before": pa.array(np.ascontiguousarray(both[:, 1]).view(np.int64)),
                        "toxic": pa.array(np.full(len(both), toxic.as_py())),
                        "ordinary": pa.array(np.full(len(both), 1 - toxic.as_py())),
                    }
                )

    counts = materialize(
        sample.where("NOT for_curve")
        .select("text", "toxic")
        .mapInArrow(pairs, "word bigint, before bigint, toxic bigint, ordinary bigint")
        .groupBy("word", "before")  # a passage that many texts repeat counts once
        .agg(F.max("toxic").alias("toxic"), F.max("ordinary").alias("ordinary"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count(F.lit(1)).alias("follows"))
    )
    total = counts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("toxic", "ordinary", "follows")],
        F.count(F.when(F.col("toxic") > 0, 1)).alias("toxic_words"),
        F.count(F.when(F.col("ordinary") > 0, 1)).alias("ordinary_words"),
        F.count(F.lit(1)).alias("words"),
    ).first()
    often = counts.where("toxic + ordinary >= 2").toPandas()  # bounded by the sample
    rest = {c: (DISCOUNT * total[f"{c}_words"] + 1) / (total[c] + 1) for c in ("toxic", "ordinary")}
    words = often["word"].to_numpy(np.int64).view(np.uint64)
    # The larger share holds: a word is common if the corpus has it often, or if the labelled texts do.
    own = (often["follows"].to_numpy(float) + 1) / (total["follows"] + total["words"] + 1)
    followed = _words_followed(docs, text_col, words) + 1
    shared = np.maximum(own, followed * (own.sum() / max(followed.sum(), 1)))
    level = {
        c: np.maximum(often[c].to_numpy(float) - DISCOUNT, 0) / (total[c] + 1) + rest[c] * shared for c in ("toxic", "ordinary")
    }
    model = ToxicityModel(
        words,
        np.log(level["toxic"]) - np.log(level["ordinary"]),
        float(np.log(rest["toxic"] / rest["ordinary"])),
        passage_words,
    )
    seen = _differences(sample.where("for_curve").select("toxic", "text"), model).toPandas()
    model.slope, model.middle = _fit_curve(seen["difference"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def _differences(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The first column and the ``difference`` of the second, a text."""
    sent, first = rows.sparkSession.sparkContext.broadcast(model), rows.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.table()
        for batch in batches:
            found = [sent.value.difference(table, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=[first, "difference"])

    return rows.mapInArrow(run, rows.select(first, F.lit(0.0).alias("difference")).schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``score`` from 0 to 1 and the ``difference`` behind it.

    Null and empty texts get the low score of a text without known words.
    Repeated rows stay; other columns are ignored.
    """
    exponent = F.lit(-model.slope) * (F.col("difference") - F.lit(model.middle))
    return _differences(docs.select(id_col, text_col), model).withColumn("score", 1 / (1 + F.exp(exponent)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more.

    Texts are scored where they are read, so nothing is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def ordinary(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = sent.value.table()
        for texts in batches:
            yield pd.Series([bool(sent.value.score(sent.value.difference(table, t)) < threshold) for t in texts])

    return docs.where(ordinary(text_col))
