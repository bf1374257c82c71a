"""Pseudonymised copies: what stays equal, what stays the same and what must not be told."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from taskspark import jobs
from taskspark.functions.text import folded
from taskspark.operators.pseudonyms import pseudonymise_people
from taskspark.sources import schema
from taskspark.sources.tables import load_table

from conftest import rows

NOW = dt.datetime(2025, 1, 1)


def test_values_are_equal_exactly_when_the_originals_are(spark):
    """Values made up for the test: spellings, blanks, ignored characters and lengths around the limit."""
    values = ["Ana@x.es", "ána@X.es", "ana@x.es ", "ANA", "ána", "ana\u200b", "\u200b", "\u200b" * 300, "", None, "a" * 50,
              "A" * 51, "a" * 255, "a" * 256, "a" * 50 + "\u200b", "00012", "12", "ñ" * 50]
    users = spark.createDataFrame([(i, v, v, v, "user", "activo", NOW) for i, v in enumerate(values)], schema.USERS)
    commands = spark.createDataFrame([(i, NOW, "create", None, v, v, v, None, None) for i, v in enumerate(values[::-1])], schema.USER_COMMANDS)
    logins = spark.createDataFrame([(i, NOW, v) for i, v in enumerate(values + ["only here"])], schema.LOGIN_ATTEMPTS)
    copies = pseudonymise_people(users, commands, logins, "made-up secret")
    again = pseudonymise_people(users, commands, logins, "made-up secret")
    other = pseudonymise_people(users, commands, logins, "another one")
    key = {"users": "id", "commands": "seq", "logins": "seq"}
    for field, limit in (("email", 255), ("document", 50), ("name", 255)):
        pairs = []
        for (name, k), table, copy in zip(key.items(), (users, commands, logins), copies):
            if field in table.columns:
                pairs.append(table.select(k, F.col(field).alias("old")).join(copy.select(k, F.col(field).alias("new")), k).drop(k))
        both = pairs[0]
        for p in pairs[1:]:
            both = both.union(p)
        both = both.distinct()
        found = rows(both)
        assert len(found) == len(set(values)) + (field == "document")  # each value has one pseudonym
        for r in found:
            assert (r["old"] in (None, "")) == (r["old"] == r["new"]) or r["old"] == "\u200b"
            assert r["old"] is None or (len(r["old"]) > limit) == (len(r["new"]) > limit)
        if field != "name":
            a, b = both.select(F.col("old").alias("a"), F.col("new").alias("x")), both.select(F.col("old").alias("b"), F.col("new").alias("y"))
            wrong = a.join(b, (folded("a") == folded("b")) != (folded("x") == folded("y")))
            assert wrong.count() == 0
    for one, two, three, table in zip(copies, again, other, (users, commands, logins)):
        assert one.columns == table.columns and one.count() == table.count()
        assert sorted(map(str, one.collect())) == sorted(map(str, two.collect())) != sorted(map(str, three.collect()))


def test_logins_and_people_commands_work_out_the_same(spark, odd, tmp_path):
    copy = jobs.pseudonymise_people(spark, odd, secret="made-up secret", out=f"{tmp_path}/copy")
    assert copy.columns == schema.USER_COLUMNS
    for job, columns in ((jobs.login_audit, ["seq", "code", "id", "role", "inactive", "expires_at"]),
                         (jobs.apply_user_commands, ["id", "role", "status", "createdAt"])):
        before, after = (sorted(map(str, job(spark, root).select(columns).collect())) for root in (odd, f"{tmp_path}/copy"))
        assert before == after and before
    texts = {v for r in rows(load_table(spark, odd, "users").select("name", "email", "document")) for v in r.values() if v}
    assert not texts & set(itertools.chain.from_iterable(r.values() for r in rows(copy.select("name", "email", "document"))))


def test_the_secret_is_in_no_plan(spark, odd):
    tables = [load_table(spark, odd, n) for n in ("users", "user_commands", "login_attempts")]
    for copy in pseudonymise_people(*tables, "made-up secret"):
        assert "made-up secret" not in copy._jdf.queryExecution().toString()


def test_empty_tables(spark):
    empty = [spark.createDataFrame([], s) for s in (schema.USERS, schema.USER_COMMANDS, schema.LOGIN_ATTEMPTS)]
    assert [t.count() for t in pseudonymise_people(*empty, "made-up secret")] == [0, 0, 0]
