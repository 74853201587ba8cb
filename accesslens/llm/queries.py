"""Ready-made jobs over a folder with the tables ``documents``, ``labels`` and ``pages``.

Each takes ``(spark, tables_dir)`` and runs one operator of this package over the
whole table.  All but ``source_audit`` return one row for each input row, with
digests where the operator's own output is long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    alignment,
    bpe,
    divergence,
    exact_dedup,
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    token_store,
    toxicity,
    url_filter,
)
from accesslens.session import materialize, scratch_dir

TOXIC_FROM = 0.7
WORD = r"[^\x20\x09-\x0D]+"

#: Host, start of the path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id):
    """Whether a document's label is kept from training: a third of all, by checksum of the identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of the held-out third are never used."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, store their token ids and read them back."""
    path = scratch_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, token_store.read_tokenizer())
    return token_store.read_tokens(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return bpe.check_round_trip(_table(spark, tables_dir, "documents"), bpe.read_ranks())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes that gives every source its weight."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.regexp_count("text", F.lit(WORD)).alias("size"), F.array("source").alias("sources")
    )
    return mixing.mix_sources(docs).select("doc_id", "size", F.col("group_size").alias("source_size"), "target", "taken")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy stays of documents that differ in white space at most."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_places": "n_base", "phrase_labels": "base_labels"})


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike fingerprints stay when the last quarter of a document is replaced."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages' text without the lines that their sites repeat."""
    return line_dedup.drop_site_boilerplate(_table(spark, tables_dir, "pages"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    model = alignment.read_piece_model()
    aligned = alignment.align_documents(_table(spark, tables_dir, "documents"), token_store.read_tokenizer(), model)
    return alignment.rate_links(materialize(aligned), alignment.vocabulary_size(model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark them."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stand in all documents; ``n_`` columns and ``base_sha256`` tell of base spans only."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in personal_data.BASE_RULES],
        F.sha2(shown(base), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )
