"""Corpus jobs: each takes (spark, root) and runs one operator over a whole table below ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspark.llm import (clusters, contamination, merkle, packing, passages, shards, simhash, suffixes, token_files,
                           toxicity, url_rules, vectors, warc)
from taskspark.session import run_dir

TOXIC_SCORE = 0.7
URL_RULES = [("allow", "org", ""), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, root, "labels").where(~held_out)
    lexicon = toxicity.learn_lexicon(toxicity.training_rows(docs, labels))
    return toxicity.score_toxicity(docs, lexicon, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and of which items."""
    found = contamination.find_benchmark_passages(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of those that stay."""
    found = passages.remove_repeated_passages(_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document, with all shards within 4 MB of text."""
    return shards.assign_shards(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of each vector with nearly equal ones of its label."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and list what the files hold."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, root, "documents"), path)
    return token_files.read_token_files(spark, path, (
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files, repeated payloads once, and list the records as they are stored."""
    path = run_dir(spark, "warc")
    warc.write_warc(_table(spark, root, "pages").selectExpr("page_id record_id", "url", "html payload"), path)
    return warc.read_warc(spark, path, payload=False, measure=True).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of each document, checked against a copy whose even half lost its line breaks.

    Which documents count as even is decided by the CRC-32 of their ids.
    """
    docs = _table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = merkle.record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    even = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaf = merkle.record_digest(*fields, F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(even, damaged).otherwise(leaf).alias("copy"))
    found = merkle.merkle_manifest(rows, "doc_id", keep=("doc_id", "copy"))
    found = found.withColumn("folded_root", merkle.fold(F.col("copy"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document occur elsewhere in strings of 200, and a digest of those that stay."""
    found = suffixes.remove_repeated_bytes(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each embedding after ten rounds, with distances and a digest of its centroid."""
    return clusters.cluster_vectors(_table(spark, root, "embeddings"))
