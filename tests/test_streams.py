"""Streams equal their batch jobs under any batching and after restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from taskspark.operators import access, creates, replay
from taskspark.sources.buckets import BucketedTables
from taskspark.sources.tables import load_table
from taskspark.streaming import streams

from conftest import rows
from models import apply_users


def _split(df, folder, name, parts):
    """Write ``df`` as ``parts`` files in seq order, one folder per part (written one at a time)."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        (df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
         .coalesce(1).write.parquet(p))
        paths.append(p)
    return paths


def _land(spark, src_part, dest, name, i):
    """Move one prepared part into the stream's source folder under the table's file name."""
    files = spark.read.parquet(src_part).inputFiles()
    for j, f in enumerate(files):
        shutil.copy(f.replace("file:", ""), f"{dest}/{name}-{i:03d}-{j}.parquet")


@pytest.mark.parametrize("order", [[0, 1, 2, 0], [2, 1, 0], [1, 2, 1, 0, 2]])
def test_task_stream_equals_batch_in_any_order(spark, odd, order):
    """Parts of the log arrive in order, newest first, or mixed; some arrive twice."""
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(log, f"{work}/prep", "task_commands", 3)
    src, out = f"{work}/src", f"{work}/out"
    os.makedirs(src)
    for i, part in enumerate(order):
        _land(spark, parts[part], src, "task_commands", i)
        # a fresh query on the same checkpoint each time: a stop and a restart
        streams.run_to_end(streams.start_task_commands(spark, src, tasks, users, out))

    got = rows(streams.current_tasks(spark, out, tasks))
    want = rows(replay.replay_task_commands(tasks, users, log))
    key = lambda r: r["id"]
    assert sorted(got, key=key) == sorted(want, key=key)
    board = rows(streams.SnapshotStore(spark, f"{out}/dashboard").latest())
    assert board[0]["totalTareas"] == len(want)


def test_a_batch_writes_only_buckets_it_names(spark, odd):
    tasks, users, log = (load_table(spark, odd, n) for n in ("tasks", "users", "task_commands"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    task = log.where("op = 'set_status'").first()["taskId"]
    for i, part in enumerate((log, log.where(F.col("taskId") == task))):
        part.coalesce(1).write.parquet(f"{work}/prep{i}")
        _land(spark, f"{work}/prep{i}", work, "task_commands", i)
        streams.run_to_end(streams.start_task_commands(spark, work, tasks, users, f"{work}/out"))
    written = BucketedTables(spark, f"{work}/out/tasks").state().written
    assert sorted(written.values()) == [0] * (len(written) - 1) + [1]


def test_access_stream_counts_each_seq_once(spark, odd):
    req = load_table(spark, odd, "requests")
    key = "demo-signing-key-not-a-secret"
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(req, f"{work}/prep", "requests", 2)
    src, out = f"{work}/src", f"{work}/out"
    os.makedirs(src)
    for i, p in enumerate(parts + parts[:1]):
        _land(spark, p, src, "requests", i)
        streams.run_to_end(streams.start_access_audit(spark, src, out, key))
    got = rows(spark.read.parquet(f"{out}/audit"))
    want = rows(access.access_audit(req, key))
    key_ = lambda r: r["seq"]
    assert sorted(got, key=key_) == sorted(want, key=key_)


@pytest.mark.parametrize("order", [[0, 1, 0, 2], [2, 0, 1, 3, 0]])
def test_people_stream_equals_model_in_any_order(spark, odd, order):
    """Parts of the log arrive in order or late, some twice, with a restart after each."""
    users, log = load_table(spark, odd, "users"), load_table(spark, odd, "user_commands")
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(log, f"{work}/prep", "user_commands", len(set(order)))
    src, out = f"{work}/src", f"{work}/out"
    os.makedirs(src)
    for i, part in enumerate(order):
        _land(spark, parts[part], src, "user_commands", i)
        streams.run_to_end(streams.start_user_commands(spark, src, users, out))
    final, outcomes, _ = apply_users(rows(users), rows(log))
    got = rows(streams.current_users(spark, out, users))
    assert len(got) == len(final) and {r["id"]: r for r in got} == final
    assert {r["seq"]: r["code"] for r in rows(streams.user_command_outcomes(spark, out))} == {
        s: code for s, (code, _) in outcomes.items()}


def test_creates_stream_takes_late_bodies(spark, sf001):
    """The newer half of the log arrives first, and a part is delivered twice."""
    tasks, users, log = (load_table(spark, sf001, n) for n in ("tasks", "users", "task_creates"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(log, f"{work}/prep", "task_creates", 3)
    src, out = f"{work}/src", f"{work}/out"
    os.makedirs(src)
    for i, p in enumerate([parts[2], parts[0], parts[2], parts[1]]):
        _land(spark, p, src, "task_creates", i)
        streams.run_to_end(streams.start_task_creates(spark, src, tasks, users, out))
    got = sorted(rows(streams.created_tasks(spark, out, tasks)), key=lambda r: (r["seq"], r["pos"]))
    _, new = creates.bulk_create_tasks(creates.parse_task_creates(log), tasks, users)
    want = sorted(rows(new), key=lambda r: (r["seq"], r["pos"]))
    assert [{**r, "id": 0} for r in got] == [{**r, "id": 0} for r in want]
    ids = [r["id"] for r in got]
    assert ids == sorted(set(ids)) and ids[0] > tasks.agg(F.max("id")).first()[0]


def test_streams_read_table_folders_and_empty_logs(spark, sf001):
    tasks, users, log = (load_table(spark, sf001, n) for n in ("tasks", "users", "task_commands"))
    for name, part in (("folder", log), ("empty", log.limit(0))):
        src = tempfile.mkdtemp(prefix="stream-test-")
        part.repartition(3).write.parquet(f"{src}/task_commands.parquet")
        streams.run_to_end(streams.start_task_commands(spark, src, tasks, users, f"{src}/out"))
        got = rows(streams.current_tasks(spark, f"{src}/out", tasks))
        want = rows(replay.replay_task_commands(tasks, users, part))
        assert sorted(got, key=lambda r: r["id"]) == sorted(want, key=lambda r: r["id"]), name
