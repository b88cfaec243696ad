"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, folder of the tables) and works on
all documents that the stage before has kept; ``run`` applies them in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from proscenium.llm import ngram_join, packing, quality_ranking, secret_scan, substring_dedup
from proscenium.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a ranking learned from labelled documents rejects."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    # Saved with their features: labels are joined to these, and a later filter computes nothing twice.
    featured = stored(quality_ranking.add_features(rows).select("row", "features"), "quality-features")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    known = featured.select("row.doc_id", "features").join(labels, "doc_id")
    return quality_ranking.score_documents(featured, quality_ranking.fit_ranking(known)).where("predicted = 1").select("row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id that is repeated: the one with the longest text. Null ids stay."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    order = F.struct(F.length("text"), "text", F.to_json(F.struct("*")))
    longest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(F.struct(*docs.columns), order).alias("row"))
    return stored(docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(longest.select("row.*")), "single-rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 percent of its five-word shingles, and one row of a repeated doc_id. Documents without an id stay."""
    docs = one_row_per_id(docs)
    later = ngram_join.link_similar(docs.where("doc_id is not null")).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stand earlier in the corpus, and documents of which nothing is left. Documents without an id stay as they are."""
    cleaned = substring_dedup.remove_repeated_passages(docs.where("doc_id is not null")).where("n_removed = 0 or n_removed < n_words").select("doc_id", F.col("cleaned").alias("text"))
    named = docs.drop("text").join(cleaned, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    # Documents without an id are told apart by their text.
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    findings = secret_scan.find_candidates(docs, "_id", path="source")
    judged = secret_scan.judge_findings(findings, secret_scan.fit_forest(secret_scan.label_known_forms(findings)))
    return secret_scan.redact_secrets(docs, judged, "_id").drop("_id").withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids; every document is in them."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
