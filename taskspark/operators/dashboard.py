"""The admin dashboard: five counters, the counted students and all tasks.

Students are counted with the database's collated comparison; task buckets
with the web layer's exact one, so NULL and odd spellings count only in the
total.  Both tables feed a single aggregation (a union of two pruned scans),
so only partial counts cross the network and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reads import active_students, is_active_student

COUNTERS = ["totalEstudiantes", "totalTareas", "pendientes", "enProgreso", "completadas"]


def dashboard_stats(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row of counters; empty inputs give zeros."""
    u = users.select(F.when(is_active_student(), F.lit(1)).alias("_student"),
                     F.lit(None).cast("int").alias("_task"), F.lit(None).cast("string").alias("_status"))
    t = tasks.select(F.lit(None).cast("int").alias("_student"), F.lit(1).alias("_task"),
                     F.col("status").alias("_status"))
    both = u.unionByName(t)
    return both.agg(
        F.count("_student").alias("totalEstudiantes"),
        F.count("_task").alias("totalTareas"),
        F.count_if(F.col("_status") == "pendiente").alias("pendientes"),
        F.count_if(F.col("_status") == "en progreso").alias("enProgreso"),
        F.count_if(F.col("_status") == "completada").alias("completadas"),
    )


def dashboard_report(users: DataFrame, tasks: DataFrame) -> dict[str, DataFrame]:
    """The whole dashboard response as three DataFrames.

    The web route nests the two lists in one object; at scale they are
    written as separate JSON folders next to the counters.
    """
    return {
        "estadisticas": dashboard_stats(users, tasks),
        "usuarios": active_students(users),
        "tareasGlobales": tasks,
    }


def status_bucket_counts(tasks: DataFrame) -> DataFrame:
    """Task counters only (no students), exact status spelling."""
    return tasks.agg(
        F.count(F.lit(1)).alias("totalTareas"),
        F.count_if(F.col("status") == "pendiente").alias("pendientes"),
        F.count_if(F.col("status") == "en progreso").alias("enProgreso"),
        F.count_if(F.col("status") == "completada").alias("completadas"),
    )


# DuckDB statements of what the jobs above return, over views named after the tables;
# lower(strip_accents(x)) stands in for the case- and accent-insensitive collation.

DASHBOARD_SQL = """
SELECT
  (SELECT count(*) FROM users
    WHERE lower(strip_accents(role)) = 'user' AND lower(strip_accents(status)) = 'activo') AS totalEstudiantes,
  (SELECT count(*) FROM tasks) AS totalTareas,
  (SELECT count(*) FROM tasks WHERE status = 'pendiente') AS pendientes,
  (SELECT count(*) FROM tasks WHERE status = 'en progreso') AS enProgreso,
  (SELECT count(*) FROM tasks WHERE status = 'completada') AS completadas
"""
