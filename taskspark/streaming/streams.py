"""Structured Streaming versions of the audits and the change logs.

Stateless audits use the built-in exactly-once file sink and a
``dropDuplicates('seq')`` state store, so a repeated delivery adds no row in
the same or a later batch.  Hourly route counts keep their aggregation state
in the state store and merge updated hours into a small table.

Task commands may arrive in any order.  What they leave behind per task (the last
text, the first delete and so on) is stored beside the task table and merged with
each batch, so that a late command takes effect at its own place.  Only the buckets of
tasks that a batch names are written again.

People commands keep the people table as their state: each micro-batch reads a
snapshot of an earlier batch, applies commands with the operator of the batch job,
and writes a new snapshot under its own batch id followed by a commit marker.
Whether a command is accepted depends on all before it, so one that arrives late
goes back to the newest snapshot from before its place and applies what was taken
since again.  While the log arrives in order, that is the last snapshot and only the
new commands.  In both cases a retried batch writes the same again from the same input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from ..functions.routes import with_access_verdict
from ..operators import creates, dashboard, logins, replay, user_changes
from ..plans.scan import SUM, prefix_scan
from ..session import stored
from ..sources import schema, sinks
from ..sources.buckets import BucketedTables, State
from ..sources.tables import read_stream


MARKER = "batch_id bigint, has_table boolean, hwm bigint, low bigint"
USER_OUTCOMES = "seq bigint, op string, code int, id bigint"
OUTCOMES = "seq bigint, code int, created int"
CREATED = ("seq bigint, pos int, title string, description string, status string, userId bigint, "
           "createdAt timestamp_ntz")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# ------------------------------------------------------------ stateless audits

def start_access_audit(spark: SparkSession, source: str, out: str, key: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append ``(seq, route, code)`` once per distinct seq to a Parquet audit table."""
    reqs = read_stream(spark, source, "requests", files_per_batch).dropDuplicates(["seq"])
    rows = with_access_verdict(reqs, "method", "path", "authorization", "ts", key).select("seq", "route", "code")
    w = (rows.writeStream.format("parquet").option("path", f"{out}/audit")
         .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append"))
    return _trigger(w, available_now).start()


def start_login_audit(spark: SparkSession, source: str, users: DataFrame, out: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each attempt's login outcome once per seq (users is a static table)."""
    attempts = read_stream(spark, source, "login_attempts", files_per_batch).dropDuplicates(["seq"])
    rows = logins.login_audit(attempts, users).select(*logins.LOGIN_AUDIT_COLUMNS)
    w = (rows.writeStream.format("parquet").option("path", f"{out}/audit")
         .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append"))
    return _trigger(w, available_now).start()


def start_route_counts_hourly(spark: SparkSession, source: str, out: str, key: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Hourly counts per route and verdict; late rows update the hour they belong to."""
    reqs = read_stream(spark, source, "requests", files_per_batch).dropDuplicates(["seq"])
    v = with_access_verdict(reqs, "method", "path", "authorization", "ts", key)
    counted = (v.select(F.window("ts", "1 hour").start.alias("window_start"), "route", "code")
               .groupBy("window_start", "route", "code").agg(F.count(F.lit(1)).alias("requests")))
    store = SnapshotStore(spark, f"{out}/counts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = store.latest_before(batch_id)
        keys = ["window_start", "route", "code"]
        if prev is None:
            table = batch
        else:
            old = prev.data.alias("o").join(batch.alias("n"), [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
                                                               for k in keys], "left_anti")
            table = old.unionByName(batch)
        store.commit(batch_id, table, {})

    w = (counted.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{out}/_checkpoint"))
    return _trigger(w, available_now).start()


# ------------------------------------------------------------ table state

class SnapshotStore:
    """Snapshots of a table, one folder per batch id, published by a commit marker."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame | None = None,
                 initial_meta: dict | None = None):
        self.spark, self.path = spark, path
        self.initial, self.initial_meta = initial, initial_meta or {}

    def commits(self) -> DataFrame:
        """Markers of the published batches; none if nothing was published yet."""
        try:
            return self.spark.read.schema(MARKER).json(f"{self.path}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MARKER)

    def latest_before(self, batch_id: int, seq: int | None = None):
        """The newest snapshot before ``batch_id``; with ``seq``, the newest that holds all
        commands up to its own last one, and none from ``seq`` on."""
        done = self.commits().where(F.col("batch_id") < batch_id)
        if seq is not None:
            since = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
            done = done.withColumn("_next", F.least(F.min("low").over(since), F.lit(seq))).where("hwm < _next").drop("_next")
        m = done.orderBy(F.desc("batch_id")).first()
        if m is None:
            return None if self.initial is None else _Snapshot(self.initial, dict(self.initial_meta))
        data = self.spark.read.parquet(f"{self.path}/batch={m['batch_id']}") if m["has_table"] else None
        return _Snapshot(data, m.asDict())

    def latest(self) -> DataFrame | None:
        snap = self.latest_before(1 << 62)
        return None if snap is None else snap.data

    def commit(self, batch_id: int, table: DataFrame | None, meta: dict) -> None:
        """Write the batch's table (if any), then publish it with a marker."""
        if table is not None:
            sinks.write_table(table, f"{self.path}/batch={batch_id}")
        marker = self.spark.createDataFrame([(int(batch_id), table is not None, meta.get("hwm"), meta.get("low"))], MARKER)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/{batch_id}")


class _Snapshot:
    def __init__(self, data: DataFrame, meta: dict):
        self.data, self.meta = data, meta


def start_task_commands(spark: SparkSession, source: str, tasks: DataFrame, users: DataFrame, out: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the task table and its dashboard current as task commands arrive, in any order.

    ``tasks`` must stay as it was when the stream first started; see ``current_tasks`` for the result.
    """
    log = read_stream(spark, source, "task_commands", files_per_batch)
    tables = BucketedTables(spark, f"{out}/tasks")
    board = SnapshotStore(spark, f"{out}/dashboard")
    facts_schema = _parse_datatype_string(replay.FACTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = tables.state(batch_id - 1) if batch_id else State()
        new = stored(replay.command_facts(batch), "batch-facts")
        touched = tables.touched(new, "taskId")
        facts = replay.merge_facts(tables.read("facts", facts_schema, before, touched).unionByName(new))
        tables.write("facts", facts, "taskId", batch_id)
        facts = tables.read("facts", facts_schema, State(batch_id, None, dict.fromkeys(touched, batch_id)))
        named = tasks.where(tables.bucket("id").isin(touched))
        tables.write("tasks", replay.apply_facts(named, users, facts), "id", batch_id)
        after = tables.publish(batch_id, before, touched)
        board.commit(batch_id, dashboard.dashboard_stats(users, _tasks_of(tables, after, tasks)), {})

    w = log.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
    return _trigger(w, available_now).start()


def _tasks_of(tables: BucketedTables, state: State, tasks: DataFrame) -> DataFrame:
    unchanged = tasks.select(*schema.TASK_COLUMNS).where(~tables.bucket("id").isin(list(state.written)))
    return tables.read("tasks", schema.TASKS, state).unionByName(unchanged)


def current_tasks(spark: SparkSession, out: str, tasks: DataFrame) -> DataFrame:
    """The task table as the last finished batch left it."""
    tables = BucketedTables(spark, f"{out}/tasks")
    return _tasks_of(tables, tables.state(), tasks)


def start_user_commands(spark: SparkSession, source: str, users: DataFrame, out: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply people commands as they arrive, in any order; the people table is the state.

    A late create moves the ids of people whom later commands created, as they
    are numbered in seq order.  ``users`` must stay as it was when the stream first
    started; see ``current_users`` and ``user_command_outcomes`` for the results.
    """
    log = read_stream(spark, source, "user_commands", files_per_batch)
    table = _people(spark, out, users)

    def apply(batch: DataFrame, batch_id: int) -> None:
        taken = _published(table, f"{out}/commands", schema.USER_COMMANDS.toDDL(), batch_id).drop("batch")
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        before = table.latest_before(batch_id)
        last, new = before.meta.get("hwm"), batch.dropDuplicates(["seq"])
        if None not in (low, last) and low <= last:  # late ones, repeated ones or both
            new = stored(new.join(taken.where(F.col("seq") >= low).select("seq"), "seq", "left_anti"), "late-commands")
            low = new.agg(F.min("seq")).first()[0]
            before = table.latest_before(batch_id, low)
        sinks.write_table(new.select(*schema.USER_COMMANDS.names), f"{out}/commands/batch={batch_id}")
        start = before.meta.get("hwm")
        if start != last:
            new = new.unionByName(taken if start is None else taken.where(F.col("seq") > start))
        decided = user_changes.decide_user_commands(before.data, new)
        sinks.write_table(user_changes.user_outcomes(decided), f"{out}/outcomes/batch={batch_id}")
        top = max((x for x in (last, high) if x is not None), default=None)
        table.commit(batch_id, user_changes.final_users(before.data, decided), {"hwm": top, "low": low})

    w = log.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
    return _trigger(w, available_now).start()


def _people(spark: SparkSession, out: str, users: DataFrame) -> SnapshotStore:
    return SnapshotStore(spark, f"{out}/users", initial=users.select(*schema.USER_COLUMNS))


def current_users(spark: SparkSession, out: str, users: DataFrame) -> DataFrame:
    """The people table as the last finished batch left it."""
    return _people(spark, out, users).latest()


def user_command_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome of every command taken so far, as decided last."""
    found = _published(SnapshotStore(spark, f"{out}/users"), f"{out}/outcomes", USER_OUTCOMES)
    last = found.groupBy("seq").agg(F.max(F.struct("batch", "op", "code", "id")).alias("last"))
    return last.select("seq", "last.op", "last.code", "last.id")


def start_task_creates(spark: SparkSession, source: str, tasks: DataFrame, users: DataFrame, out: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Create tasks from bodies as they arrive, in any order; see ``created_tasks`` for the result."""
    bodies = read_stream(spark, source, "task_creates", files_per_batch)
    created = SnapshotStore(spark, f"{out}/created", initial=None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = _published(created, f"{out}/outcomes", OUTCOMES, batch_id).select("seq")
        fresh = batch.dropDuplicates(["seq"]).join(known, "seq", "left_anti")
        result, new_tasks = creates.bulk_create_tasks(creates.parse_task_creates(fresh), tasks, users, first_free_id=0)
        sinks.write_table(result.select("seq", "code", "created"), f"{out}/outcomes/batch={batch_id}")
        sinks.write_table(new_tasks.drop("id"), f"{out}/new/batch={batch_id}")
        created.commit(batch_id, None, {})

    w = bodies.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
    return _trigger(w, available_now).start()


def _published(store: SnapshotStore, path: str, columns: str, before: int = 1 << 62) -> DataFrame:
    """Rows that published batches before ``before`` appended below ``path``, with their ``batch``."""
    done = store.commits().where(F.col("batch_id") < before).select(F.col("batch_id").alias("batch"))
    if done.isEmpty():
        return store.spark.createDataFrame([], columns + ", batch bigint")
    return store.spark.read.schema(columns + ", batch bigint").parquet(path).join(done, "batch", "left_semi")


def created_tasks(spark: SparkSession, out: str, tasks: DataFrame) -> DataFrame:
    """Every task created so far, numbered after the stored ones in (seq, pos) order.

    Ids are given here and not when a body arrives, because a late body may
    belong between earlier ones; until the log is complete, rows are known by
    (seq, pos).
    """
    made = _published(SnapshotStore(spark, f"{out}/created"), f"{out}/new", CREATED)
    counted = prefix_scan(made.groupBy("seq").agg(F.count(F.lit(1)).alias("n")), [], "seq", {"before": F.col("n")}, SUM)
    top = tasks.agg(F.max("id")).first()[0] or 0
    return made.join(counted, "seq").select(
        "seq", "pos", (F.lit(top) + F.col("before") + F.col("pos")).alias("id"), "title", "description", "status",
        "userId", "createdAt")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source."""
    _run(query)
