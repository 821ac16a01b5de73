"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.llm import decontamination, katz, languages, mixing, near_copies, packing, pii, quality, search, sharding, urls, vectors

# Rules of the page filter: all of com is allowed but for one site's English part, whose www host is allowed again;
# under net, Spanish and French parts are blocked.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of every document."""
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets found in every document."""
    return pii.detect_personal_data(_table(spark, folder, "documents"))


def shuffle_to_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into 16 shards."""
    return sharding.shuffle_into_shards(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify_languages(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    return urls.judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(PAGE_RULES, "host string, path string, action string"))


def join_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of copies of every document, by the Jaccard index of five-word shingles."""
    return near_copies.find_near_copies(_table(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a Katz backoff model."""
    return katz.score_texts(_table(spark, folder, "documents"))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of near-duplicate embeddings for every vector."""
    return vectors.find_near_vectors(_table(spark, folder, "embeddings"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return decontamination.summarize_test_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
