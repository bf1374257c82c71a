"""Task-log replay against a one-command-at-a-time model."""

import pytest

from taskspark.operators import replay
from taskspark.plans.scan import Chunking, plan_keys
from taskspark.sources.tables import load_table

from conftest import rows
from models import replay_tasks


def _inputs(spark, root):
    tasks, users, log = (load_table(spark, root, n) for n in ("tasks", "users", "task_commands"))
    return tasks, users, log, rows(tasks), {r["id"] for r in rows(users)}, rows(log)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    tasks, users, log, t_rows, uids, c_rows = _inputs(spark, root)
    final, outcomes, history, transitions = replay_tasks(t_rows, uids, c_rows)

    got = {r["id"]: r for r in rows(replay.replay_task_commands(tasks, users, log))}
    assert set(got) == set(final)
    for i, t in final.items():
        assert got[i] == t, i

    # a small chunk width forces many chunks, so the carry between chunks is exercised
    lo = min(r["seq"] for r in c_rows)
    hi = max(r["seq"] for r in c_rows)
    decided = replay.decide_task_commands(tasks, users, log, Chunking(tuple(range(lo, hi, max(1, (hi - lo) // 37)))))
    jr = {r["seq"]: (r["code"], r["affected"]) for r in rows(decided)}
    assert jr == outcomes

    trans = {(r["from_status"], r["to_status"]): r["transitions"] for r in rows(replay.status_transitions(decided))}
    assert trans == transitions

    hist = rows(replay.task_history(tasks, log, decided, Chunking(tuple(range(lo, hi, max(1, (hi - lo) // 11))))))
    key = lambda h: (h["id"], h["version"])
    assert sorted(hist, key=key) == sorted(history, key=key)


def test_busy_tasks_are_decided_in_parts(spark, odd):
    tasks, users, log, t_rows, uids, c_rows = _inputs(spark, odd)
    _, outcomes, history, _ = replay_tasks(t_rows, uids, c_rows)
    chunking = plan_keys(log, "taskId", "seq", busy_rows=20)
    assert chunking.busy and len(chunking.bounds) > 1
    decided = replay.decide_task_commands(tasks, users, log, chunking)
    assert {r["seq"]: (r["code"], r["affected"]) for r in rows(decided)} == outcomes
    key = lambda h: (h["id"], h["version"])
    assert sorted(rows(replay.task_history(tasks, log, decided, chunking)), key=key) == sorted(history, key=key)


def test_commands_are_not_joined_with_their_tasks(spark, sf001):
    """All commands of a busy task would meet in one join task."""
    tasks, users, log, *_ = _inputs(spark, sf001)
    plan = replay.decide_task_commands(tasks, users, log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # assigns with people
