"""Writers: Parquet tables, JSON reports and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Store a table as Parquet at ``path``, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write rows as JSON lines, keeping NULL fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> str:
    """Write one pre-serialised line per row."""
    df.select(column).write.mode(mode).text(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
