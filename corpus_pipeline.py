"""From raw documents to token ids: a corpus prepared in five stages.

Toxic documents go first, then exact copies, then near duplicates; what is left
is mixed to the sources' weights and encoded.  ``STAGES`` lists each stage's name
and function of ``(spark, docs, tables_dir)``; ``run`` writes every stage's result as
Parquet under the checkpoint folder and reads it back for the next.  As a stage gets
what is written, it first removes the intermediate tables of the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import bpe, exact_dedup, mixing, ngram_join, toxicity
from accesslens.llm.queries import TOXIC_FROM, WORD, held_out
from accesslens.session import remove_staged, scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels), TOXIC_FROM)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    remove_staged(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    remove_staged(spark)
    return ngram_join.drop_similar_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its target."""
    remove_staged(spark)
    return mixing.repeat_documents(docs, F.regexp_count("text", F.lit(WORD)), F.array("source"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids."""
    remove_staged(spark)
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the prepared ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    remove_staged(spark)
    return docs
