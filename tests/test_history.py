"""Histories that grow in several runs equal one run over the whole log."""

import pytest
from pyspark.sql import functions as F

from taskspark import jobs
from taskspark.operators import history
from taskspark.sources.buckets import BucketedTables
from taskspark.sources.tables import load_table

from conftest import rows
from models import apply_users, replay_tasks

KEY = lambda r: (r["id"], r["version"])


def test_task_history_merges(spark, odd, tmp_path):
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    _, _, want, _ = replay_tasks(rows(tasks), {u["id"] for u in rows(users)}, rows(log))
    cuts = log.agg(F.percentile_approx("seq", [0.3, 0.6])).first()[0] + [1 << 60]
    tables = BucketedTables(spark, str(tmp_path), buckets=8)
    for cut in [*cuts, cuts[0], cuts[2]]:  # the last two deliver old commands again
        before = {KEY(r): r for r in rows(history.read_history(tables, history.TASK_HISTORY))}
        changes = rows(history.merge_task_history(tables, tasks, users, log.where(F.col("seq") <= cut)))
        after = {KEY(r): r for r in rows(history.read_history(tables, history.TASK_HISTORY))}
        if before:
            action = {k: "closed" if k in before else "added" for k, r in after.items() if r != before.get(k)}
            assert {KEY(r): r["action"] for r in changes} == action
            assert all({**r, "action": 0} == {**after[KEY(r)], "action": 0} for r in changes)
    assert after == {KEY(h): h for h in want} and not changes


def test_user_history_merges(spark, odd, tmp_path):
    users, log = load_table(spark, odd, "users"), load_table(spark, odd, "user_commands")
    _, _, want = apply_users(rows(users), rows(log))
    tables = BucketedTables(spark, str(tmp_path), buckets=8)
    half = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    for cut in (half, 1 << 60):
        history.merge_user_history(tables, users, log.where(F.col("seq") <= cut))
    assert sorted(rows(history.read_history(tables, history.USER_HISTORY)), key=KEY) == sorted(want, key=KEY)


def test_a_merge_leaves_other_buckets_alone(spark, odd, tmp_path):
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    tables = BucketedTables(spark, str(tmp_path), buckets=8)
    history.merge_task_history(tables, tasks, users, log.limit(0))
    task = tasks.where("status = 'pendiente'").first()["id"]
    one = spark.createDataFrame([(1, None, task, "set_status", None, None, "completada", None)], log.schema)
    assert [r["action"] for r in sorted(rows(history.merge_task_history(tables, tasks, users, one)), key=KEY)] == ["closed", "added"]
    assert sorted(tables.state().written.values()) == [0] * 7 + [1]


def test_cutoff_after_the_log_changes_nothing(spark, odd):
    assert jobs.merge_task_history(spark, odd, cutoff=1 << 60).count() == 0
