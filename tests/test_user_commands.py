"""People-command jobs against a one-command-at-a-time model."""

from random import Random

import pytest
from pyspark.sql import functions as F

from taskspark.operators import user_changes
from taskspark.sources.tables import load_table

from conftest import rows
from models import apply_users


@pytest.mark.parametrize("which,ops", [("sf001", None), ("odd", None), ("sf001", ["create"]), ("sf001", ["update"])])
def test_user_commands_match_model(spark, request, which, ops):
    root = request.getfixturevalue(which)
    users, log = load_table(spark, root, "users"), load_table(spark, root, "user_commands")
    if ops:
        log = log.where(F.col("op").isin(*ops))
    final, outcomes, history = apply_users(rows(users), rows(log))

    decided = user_changes.decide_user_commands(users, log)
    got_out = {r["seq"]: (r["code"], r["id"]) for r in rows(user_changes.user_outcomes(decided))}
    want_out = {s: (c, (i if c == 201 else None)) for s, (c, i) in outcomes.items()}
    got_codes = {s: (c, i if c == 201 else None) for s, (c, i) in got_out.items()}
    assert got_codes == want_out

    got = {r["id"]: r for r in rows(user_changes.final_users(users, decided))}
    assert got == final

    hist = rows(user_changes.user_history(users, decided))
    key = lambda h: (h["id"], h["version"])
    assert sorted(hist, key=key) == sorted(history, key=key)


USERS = "id bigint, name string, email string, document string, role string, status string, createdAt timestamp_ntz"
LOG = ("seq bigint, ts timestamp_ntz, op string, id bigint, name string, email string, document string, role string, "
       "status string")


def check(spark, users, log, **options):
    users, log = spark.createDataFrame(users, USERS), spark.createDataFrame(log, LOG)
    final, outcomes, _ = apply_users(rows(users), rows(log))
    decided = user_changes.decide_user_commands(users, log, **options)
    assert {r["seq"]: r["code"] for r in rows(user_changes.user_outcomes(decided))} == {s: c for s, (c, _) in outcomes.items()}
    assert {r["id"]: r for r in rows(user_changes.final_users(users, decided))} == final


def test_long_conflict_chain_settles(spark):
    """Each create wants the e-mail of the one before and the document of the one after."""
    check(spark, [], [(i, None, "create", None, "n", f"e{i // 2}", f"d{(i + 1) // 2}", "user", None) for i in range(1, 201)])


@pytest.mark.parametrize("group_rows", [10_000, 3])
def test_contested_values_and_created_people(spark, group_rows):
    """Made-up people who take, free and take over few values, those whom the log creates too."""
    random = Random(group_rows)
    value = lambda: random.choice(["A", "a", "á", "b", "B ", "c", "d", "e", "f"])
    users = [(i, "n", f"{i}" if i > 2 else value(), value() if i < 3 else f"{i}", "user", "activo", None) for i in range(1, 8)]
    log = []
    for seq in range(60):
        op = random.choice(["create", "update", "update", "deactivate"])
        log.append((seq, None, op, None if op == "create" else random.randint(1, 14), "n", value() + value()[:1], value() + value()[:1], "user", "activo"))
    check(spark, users, log, group_rows=group_rows)


def test_created_people_free_their_values(spark):
    """The first person moves to an e-mail that no one else wants, so the second may have the old one."""
    row = lambda seq, op, id, email, document: (seq, None, op, id, "n", email, document, "user", "activo")
    check(spark, [], [row(0, "create", None, "x", "1"), row(1, "create", None, "X", "2"), row(2, "update", 1, "y", "1"),
                      row(3, "create", None, "x", "3"), row(4, "update", 2, "x", "3"), row(5, "update", 2, "z", "3")])


def test_contested_values_are_looked_up_once(spark, odd):
    """Finding them reads all people, so the steps after it must not find them again."""
    users, log = load_table(spark, odd, "users"), load_table(spark, odd, "user_commands")
    claims = user_changes._claims(users, user_changes._static(log), users.count())
    assert claims._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
