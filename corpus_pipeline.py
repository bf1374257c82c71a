"""From raw documents to packed training sequences, in stages that each write their result.

Run with ``run(spark, folder)``, or stage by stage through STAGES: each function
takes (spark, docs, folder), where the folder holds the tables that stages need
beside the documents.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspark.llm import contamination, packing, passages, simhash, toxicity
from taskspark.session import run_dir

TOXIC_SCORE = 0.7


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all columns but doc_id and text that no operator uses itself."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def _named(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that an operator made of ``_plain(docs)``."""
    return found.select(_plain(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under TOXIC_SCORE, learned from the labels in ``root``."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    labelled = toxicity.training_rows(spark.read.parquet(f"{root}/documents.parquet"), labels)
    scored = toxicity.score_toxicity(_plain(docs), toxicity.learn_lexicon(labelled))
    return _named(scored.where(F.col("score") < TOXIC_SCORE), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id."""
    others = simhash.near_duplicates(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left without words go.

    ``n_chars``, if there is such a column, is counted anew for texts that were cut.
    """
    plain = _plain(docs)
    cut = passages.remove_repeated_passages(plain, keep=tuple(c for c in plain.columns if c not in ("doc_id", "text")))
    cut = cut.where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        count = plain.columns[docs.columns.index("n_chars")]
        cut = cut.withColumn(count, F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(count)).cast("long"))
    return _named(cut, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no window of the benchmark in ``root``."""
    found = contamination.find_benchmark_passages(_plain(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _named(found.where(F.size("hits") == 0), docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their ids and places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each result is written and read again."""
    path = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
