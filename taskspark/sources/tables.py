"""Readers for the tables, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its fixed schema (columns are pruned by Catalyst)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a table folder as a file stream.

    ``source`` is a folder; files or folders of part files in it that are named
    ``<name>.parquet`` or ``<name>-*.parquet`` form the stream, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{source.rstrip('/')}/{name}{{,-*}}.parquet")
