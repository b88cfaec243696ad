"""Runnable jobs over a folder of tables: ``job(spark, folder)`` reads ``folder/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from proscenium.llm.byte_pair import encode_documents
from proscenium.llm.language_model import score_texts
from proscenium.llm.lexical_search import search
from proscenium.llm.ngram_join import link_similar
from proscenium.llm.packing import pack_texts
from proscenium.llm.quality_ranking import add_features, fit_ranking, score_documents
from proscenium.llm.quality_rules import judge_quality
from proscenium.llm.storage import stored
from proscenium.llm.substring_dedup import remove_repeated_passages
from proscenium.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repetition measures and whether the quality rules keep it."""
    return judge_quality(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group it belongs to over links of 85 percent shared four-word shingles."""
    return link_similar(_table(spark, folder, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how many words stand earlier in the corpus, and a digest of what stays."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a quality score, learned from labelled documents without those held out for measuring it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    # A few numbers per text: labels are joined to these, not to the texts.
    featured = stored(add_features(documents).select("doc_id", "features"), "document-features")
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    ranking = fit_ranking(featured.join(labels, "doc_id"))
    return score_documents(featured, ranking).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in training sequences."""
    return pack_texts(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(_table(spark, folder, "documents"), vocabulary, keep_ids=False).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a word model learned from nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scored = score_texts(_table(spark, folder, "documents"), tenth != 0)
    return scored.select("doc_id", (tenth == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most, at unit variance."""
    return whiten(_table(spark, folder, "embeddings"))


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test questions."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
