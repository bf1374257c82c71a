"""Jobs whose result DuckDB SQL can state, compared on whole tables."""

import duckdb
import pytest

from taskspark import jobs
from taskspark.oracle import ORACLE_SQL

TABLES = ["users", "tasks", "task_commands", "task_creates", "user_commands", "login_attempts", "requests"]


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(values):
    return sorted((tuple(v) for v in values), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb(spark, request, which, name):
    root = request.getfixturevalue(which)
    want = _duck(root).execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert _norm(got) == _norm(want)
