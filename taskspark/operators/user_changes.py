"""People commands: create, update, deactivate, set_status, and purge.

Soft changes (deactivate, set_status) are independent per person and fold
into "last accepted command wins" aggregates.  Creates and updates are not:
e-mail and document must stay unique (ignoring case and accents) at every
step, so whether a command is accepted depends on what earlier commands did
to the same values, and new ids depend on how many creates were accepted.

Most values are only ever wanted by one person, and their commands need no
further look.  People who want the same value form a group, together with all who
share another value with one of them.  Groups do not affect each other.  A group of
up to ``GROUP_ROWS`` rows is walked in seq order by one task.  A larger one, as around a
value that everybody sends, is decided by rounds of prefix scans over all its commands:
each round decides every command from the decisions of the round before, until nothing
changes.

Commands can also name people whom the log creates.  Who that is depends on the creates
accepted before, so these are assumed first (all valid ones) and the whole is
repeated until they come out as assumed.  Each repetition corrects at least the
earliest wrong one, and usually all.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import USER_ROLES, USER_STATUSES, canonical, folded, text_fits
from ..plans.components import connected_components
from ..plans.scan import FIRST, LAST, SUM, Chunking, plan_chunks, plan_keys, prefix_scan, split_busy
from ..session import stored
from ..sources.schema import DOCUMENT_MAX, EMAIL_MAX, NAME_MAX, USER_COLUMNS

USER_OPS = ("create", "update", "deactivate", "set_status")
FIELDS = ("name", "email", "document", "role", "status")
GROUP_ROWS = 10_000


def _fields_ok() -> Column:
    return (F.col("name").isNotNull() & F.col("email").isNotNull() & F.col("document").isNotNull()
            & text_fits("name", NAME_MAX) & text_fits("email", EMAIL_MAX) & text_fits("document", DOCUMENT_MAX))


def _static(log: DataFrame) -> DataFrame:
    """Value checks that do not depend on other commands."""
    op = F.col("op")
    role_c = canonical("role", USER_ROLES)
    status_c = canonical("status", USER_STATUSES)
    create_role = F.when(F.col("role").isNull() | (F.col("role") == ""), F.lit("user")).otherwise(role_c)
    static_ok = (F.when(op == "create", _fields_ok() & create_role.isNotNull())
                 .when(op == "update", _fields_ok() & (F.col("role").isNull() | role_c.isNotNull())
                       & (F.col("status").isNull() | status_c.isNotNull()))
                 .when(op == "set_status", F.col("status").isNull() | status_c.isNotNull())
                 .when(op == "deactivate", F.lit(True))
                 .otherwise(F.lit(False)))
    return log.select(
        "seq", "ts", "op", "id", "name", "email", "document",
        F.when(op == "create", create_role).otherwise(role_c).alias("role_new"),
        F.when(op == "create", F.lit("activo")).when(op == "deactivate", F.lit("inactivo"))
        .otherwise(status_c).alias("status_new"),
        F.coalesce(static_ok, F.lit(False)).alias("static_ok"),
        F.coalesce(op.isin(*USER_OPS), F.lit(False)).alias("op_known"),
    )


def _claims(users: DataFrame, cmds: DataFrame, max_id: int) -> DataFrame:
    """``(seq, id, email, document)``: who holds (seq -1) or asks for values that several might want.

    A value is given in one spelling for all that count as equal.  It is NULL where
    nobody else wants it, and rows without any other value are left out.
    """
    asks = cmds.where(F.col("op").isin("create", "update") & F.col("static_ok")).select(
        "seq", F.when(F.col("op") == "create", -1 - F.col("seq")).otherwise(F.col("id")).alias("id"), "email", "document")
    held = users.select(F.lit(-1).cast("bigint").alias("seq"), "id", "email", "document")
    found = None
    for field in ("email", "document"):
        key = folded(field).alias("key")
        asked = asks.where(F.col("id").isNotNull()).select("seq", "id", field, key)
        holders = held.where(F.col(field).isNotNull()).select("seq", "id", field, key).join(
            asked.select("key").distinct(), "key", "left_semi")
        both = asked.unionByName(holders)
        shared = (both.groupBy("key").agg(F.min(field).alias("value"), F.min("id").alias("_low"), F.max("id").alias("_high"))
                  .where("_low != _high").select("key", "value"))
        claims = both.join(shared, "key").select("seq", "id", *[
            (F.col("value") if f == field else F.lit(None).cast("string")).alias(f) for f in ("email", "document")])
        found = claims if found is None else found.unionByName(claims)
    wanted = stored(found.groupBy("seq", "id").agg(F.max("email").alias("email"), F.max("document").alias("document")), "wanted-values")
    # An update gives the former values free, so all updates of these people count, and all
    # of people whom the log creates, since their creates are not known by that id yet.
    people = wanted.select("id").unionByName(asks.where(F.col("id") > max_id).select("id")).distinct()
    others = asks.join(people, "id", "left_semi").select("seq", "id").join(wanted.select("seq", "id"), ["seq", "id"], "left_anti")
    return wanted.unionByName(others, allowMissingColumns=True)


def _walk(rows: pa.Table) -> pa.Table:
    """Decide the claims of one group in seq order."""
    held, own, seqs, accepted = Counter(), {}, [], []
    for r in sorted(rows.select(["seq", "person", "email", "document"]).to_pylist(), key=lambda r: r["seq"]):
        new = {(f, r[f]) for f in ("email", "document") if r[f] is not None}
        old = own.get(r["person"], set())
        free = r["seq"] < 0 or all(held[v] - (v in old) <= 0 for v in new)
        if free:
            held.subtract(old)
            held.update(new)
            own[r["person"]] = new
        if r["seq"] >= 0:
            seqs.append(r["seq"])
            accepted.append(free)
    return pa.table({"seq": pa.array(seqs, pa.int64()), "accepted": pa.array(accepted, pa.bool_())})


def _rounds(rows: DataFrame, chunking: Chunking) -> DataFrame:
    """Decide the claims of large groups by rounds over all of them."""
    rows = stored(rows.select("seq", "person", "email", "document"), "people-claims")
    decided = rows.where("seq >= 0").select("seq", F.lit(True).alias("accepted"))
    while True:
        c = rows.join(decided, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(True)))
        c = stored(prefix_scan(c, ["person"], "seq", {"own": F.when(F.col("accepted"), F.struct("email", "document"))}, LAST, chunking),
                   "people-round")
        clash = c.where("seq >= 0").select("seq")
        answers = None
        for field in ("email", "document"):
            value, own = F.col(field), F.col("own")[field]
            moves = c.where(F.col("accepted") & ~value.eqNullSafe(own))

            def event(frame, what, at, n):
                return frame.where(what.isNotNull()).select(what.alias("value"), (F.col("seq") * 2 + at).alias("at"), F.lit(n).cast("bigint").alias("n"),
                                                            F.when(F.lit(n == 0), F.col("seq")).alias("seq"), (own == value).alias("mine"))
            events = event(moves, value, 1, 1).unionByName(event(moves, own, 1, -1)).unionByName(event(c.where("seq >= 0"), value, 0, 0))
            taken = prefix_scan(events, ["value"], "at", {"held": F.col("n")}, SUM, chunking.scaled(2)).where(F.col("seq").isNotNull()).where(
                F.col("held") > F.when(F.col("mine"), 1).otherwise(0)).select("seq")
            answers = taken if answers is None else answers.unionByName(taken)
        now = stored(clash.join(answers.distinct().withColumn("accepted", F.lit(False)), "seq", "left").select(
            "seq", F.coalesce("accepted", F.lit(True)).alias("accepted")), "people-decisions")
        changed = now.join(decided.withColumnRenamed("accepted", "was"), "seq").where("accepted != was").limit(1).count()
        decided = now
        if not changed:
            return decided


def _contested(claims: DataFrame, chunking: Chunking, group_rows: int) -> DataFrame:
    """``(seq, accepted)`` of all commands in ``claims`` (seq, person, email, document)."""
    values = claims.select("person", F.explode(F.array(F.struct(F.lit("e").alias("kind"), F.col("email").alias("value")),
                                                       F.struct(F.lit("d").alias("kind"), F.col("document").alias("value")))).alias("v"))
    values = values.where("v.value is not null").distinct()
    links = values.join(values.groupBy("v").agg(F.min("person").alias("low")), "v").select(F.col("person").alias("a"), F.col("low").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "person")
    rows = claims.join(groups, "person", "left").withColumn("group", F.coalesce("component", "person"))
    large = stored(rows.groupBy("group").count().where(F.col("count") > group_rows).select("group"), "large-groups")
    decided = rows.join(large, "group", "left_anti").groupBy("group").applyInArrow(_walk, "seq bigint, accepted boolean")
    return decided if large.isEmpty() else decided.unionByName(_rounds(rows.join(large, "group", "left_semi"), chunking))


def decide_user_commands(users: DataFrame, log: DataFrame, chunking: Chunking | None = None,
                         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Accept or reject every people command as if applied one at a time in seq order.

    Returns ``(seq, ts, op, id, name, email, document, role_new, status_new,
    op_known, static_ok, accepted, exists, target)``.
    """
    cmds = _static(log.dropDuplicates(["seq"]))
    max_id = users.agg(F.max("id")).first()[0] or 0
    cmds = stored(cmds.join(users.select("id", F.lit(True).alias("_stored")), "id", "left"), "people-commands")
    if chunking is None:
        chunking = plan_chunks(cmds, "seq")
    claims = stored(_claims(users, cmds, max_id), "people-claims")
    create = F.col("op") == "create"
    made = cmds.where(create & F.col("static_ok")).select("seq")
    later_ids = not cmds.where(~create & (F.col("id") > max_id)).isEmpty()
    while True:
        born = stored(prefix_scan(made, [], "seq", {"_n": F.lit(1).cast("bigint")}, SUM, chunking).select(
            (F.col("_n") + (max_id + 1)).alias("id"), F.col("seq").alias("born")), "people-born")
        c = cmds.join(born, "id", "left").withColumn(
            "exists", create | F.coalesce("_stored", F.col("born") < F.col("seq"), F.lit(False)))
        # Creates are known by their seq, so that commands on the new person join them.
        there = claims.join(born, "id", "left").withColumn("person", F.when(F.col("born").isNotNull(), -1 - F.col("born")).otherwise(F.col("id")))
        there = there.join(c.where("not exists").select("seq"), "seq", "left_anti")
        verdicts = _contested(stored(there.select("seq", "person", "email", "document"), "people-claims"), chunking, group_rows)
        c = c.join(verdicts, "seq", "left").withColumn(
            "accepted", F.col("static_ok") & F.col("exists") & F.coalesce("accepted", F.lit(True)))
        c = stored(c.drop("born", "_stored"), "people-decisions")
        now = c.where(create & F.col("accepted")).select("seq")
        wrong = now.count() != made.count() or not now.join(made, "seq", "left_anti").isEmpty()
        made = now
        if not (wrong and later_ids):
            break
    if wrong:  # no command names a created person, so only their numbers are left to correct
        born = prefix_scan(made, [], "seq", {"_n": F.lit(1).cast("bigint")}, SUM, chunking).select(
            (F.col("_n") + (max_id + 1)).alias("id"), F.col("seq").alias("born"))
    new = born.select(F.col("born").alias("seq"), F.col("id").alias("_new"))
    return c.join(new, "seq", "left").withColumn("target", F.when(~create, F.col("id")).when(F.col("accepted"), F.col("_new"))).drop("_new")


def user_outcomes(decided: DataFrame) -> DataFrame:
    """``(seq, op, code, id)``: 201/500 for creates, 404/500/200 for changes, 400 otherwise."""
    op = F.col("op")
    code = (F.when(~F.col("op_known"), F.lit(400))
            .when(op == "create", F.when(F.col("accepted"), 201).otherwise(500))
            .when(~F.col("exists"), F.lit(404))
            .when(F.col("accepted"), F.lit(200)).otherwise(F.lit(500)))
    return decided.select("seq", "op", code.cast("int").alias("code"),
                          F.when(op == "create", F.when(F.col("accepted"), F.col("target")))
                          .otherwise(F.col("id")).alias("id"))


def final_users(users: DataFrame, decided: DataFrame) -> DataFrame:
    """The people table after every accepted command."""
    op = F.col("op")
    acc = decided.where("accepted")
    created = acc.where(op == "create").select(
        F.col("target").alias("id"), "name", "email", "document", F.col("role_new").alias("role"),
        F.col("status_new").alias("status"), F.col("ts").alias("createdAt"))
    base = users.select(*USER_COLUMNS).unionByName(created)
    upd = F.when(op == "update", F.struct("seq", "name", "email", "document", F.col("role_new").alias("role")))
    st = F.when(op.isin("update", "deactivate", "set_status"), F.struct("seq", F.col("status_new").alias("status")))
    last = (acc.where(op != "create").groupBy(F.col("target").alias("_t"))
            .agg(F.max(upd).alias("_u"), F.max(st).alias("_s")))
    j = base.join(last, base["id"] == last["_t"], "left")

    def pick(field, src):
        return F.when(F.col(src).isNotNull(), F.col(f"{src}.{field}")).otherwise(F.col(field)).alias(field)
    return j.select("id", pick("name", "_u"), pick("email", "_u"), pick("document", "_u"), pick("role", "_u"),
                    pick("status", "_s"), "createdAt")


def user_history(users: DataFrame, decided: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Every version of every person: stored or created row, then one per changing command.

    ``users`` may have the columns ``version`` and ``from_seq`` of versions to go on from.
    """
    acc = decided.where("accepted")
    none, known = F.lit(None).cast("bigint"), "version" in users.columns
    held = users.select("id", F.lit(FIRST).alias("_at"), (F.col("from_seq") if known else none).alias("from_seq"),
                        (F.col("version") if known else F.lit(0)).alias("_step"), F.lit(True).alias("_start"), *FIELDS)
    create = F.col("op") == "create"
    sent = acc.select(
        F.col("target").alias("id"), F.col("seq").alias("_at"), F.col("seq").alias("from_seq"), F.when(create, 0).otherwise(1).alias("_step"),
        create.alias("_start"), *[F.when(F.col("op").isin("create", "update"), F.col(f)).alias(f) for f in ("name", "email", "document")],
        F.when(F.col("op").isin("create", "update"), F.col("role_new")).alias("role"), F.col("status_new").alias("status"),
        F.col("op").isin("create", "update").alias("_whole"))
    rows = held.withColumn("_whole", F.lit(True)).unionByName(sent)
    profile = [f for f in FIELDS if f != "status"]

    def number(rows: DataFrame, chunking: Chunking) -> DataFrame:
        rows = prefix_scan(rows, ["id"], "_at", {
            "_profile": F.when(F.col("_whole"), F.struct(*profile)), "_status": F.struct("status")}, LAST, chunking)
        changed = F.col("_start") | ~F.col("status").eqNullSafe(F.col("_status.status"))
        for f in profile:
            changed = changed | (F.col("_whole") & ~F.col(f).eqNullSafe(F.col("_profile")[f]))
        rows = rows.where(changed).withColumns({f: F.when(F.col("_whole"), F.col(f)).otherwise(F.col("_profile")[f]) for f in profile})
        rows = prefix_scan(chunking.settled(rows.drop("_profile", "_status")), ["id"], "_at", {"_n": F.col("_step")}, SUM, chunking)
        rows = rows.withColumns({"version": (F.col("_n") + F.col("_step")).cast("int"), "_back": -F.col("_at")})
        return prefix_scan(chunking.settled(rows), ["id"], "_back", {"to_seq": F.col("from_seq")}, LAST, chunking.scaled(-1))
    return split_busy(rows, "id", chunking or plan_keys(acc, "target", "seq"), number).select("id", "version", "from_seq", "to_seq", *FIELDS)


# ---------------------------------------------------------- independent ops

def deactivate_users(users: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft delete: status ``inactivo`` for every id a deactivate names; 200 if it exists, else 404."""
    cmds = log.where(F.col("op") == "deactivate").select("seq", "id")
    ids = users.select(F.col("id").alias("_uid")).distinct()
    outcomes = (cmds.join(ids, cmds["id"] == ids["_uid"], "left")
                .select("seq", "id", F.when(F.col("_uid").isNotNull(), 200).otherwise(404).cast("int").alias("code")))
    hit = cmds.where(F.col("id").isNotNull()).select(F.col("id").alias("_hid")).distinct()
    j = users.join(hit, users["id"] == hit["_hid"], "left")
    new = j.select("id", "name", "email", "document", "role",
                   F.when(F.col("_hid").isNotNull(), F.lit("inactivo")).otherwise(F.col("status")).alias("status"),
                   "createdAt")
    return new, outcomes


def set_user_status(users: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status from the last valid status command per person (reactivation allowed)."""
    cmds = log.where(F.col("op") == "set_status").select("seq", "id", "status")
    valid = F.col("status").isNull() | canonical("status", USER_STATUSES).isNotNull()
    ids = users.select(F.col("id").alias("_uid")).distinct()
    j = cmds.join(ids, cmds["id"] == ids["_uid"], "left")
    outcomes = j.select("seq", "id", F.when(F.col("_uid").isNull(), 404).when(~valid, 500).otherwise(200)
                        .cast("int").alias("code"))
    last = (cmds.where(valid & F.col("id").isNotNull()).groupBy(F.col("id").alias("_lid"))
            .agg(F.max(F.struct(F.col("seq"), canonical("status", USER_STATUSES).alias("s"))).alias("_l")))
    u = users.join(last, users["id"] == last["_lid"], "left")
    new = u.select("id", "name", "email", "document", "role",
                   F.when(F.col("_l").isNotNull(), F.col("_l.s")).otherwise(F.col("status")).alias("status"),
                   "createdAt")
    return new, outcomes


def purge_users(users: DataFrame, tasks: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hard delete with the declared cascade: returns (report, users, tasks)."""
    purged = log.where((F.col("op") == "purge") & F.col("id").isNotNull()).select(F.col("id").alias("_pid")).distinct()
    gone = users.join(purged, users["id"] == purged["_pid"], "left_semi").select("id").distinct()
    counts = (tasks.join(purged, tasks["userId"] == purged["_pid"], "inner").groupBy(F.col("userId").alias("_cid"))
              .agg(F.count(F.lit(1)).alias("tasks_removed")))
    report = gone.join(counts, gone["id"] == counts["_cid"], "left").select(
        "id", F.coalesce("tasks_removed", F.lit(0)).cast("bigint").alias("tasks_removed"))
    new_users = users.join(purged, users["id"] == purged["_pid"], "left_anti")
    new_tasks = tasks.join(purged, tasks["userId"] == purged["_pid"], "left_anti")
    return report, new_users, new_tasks
