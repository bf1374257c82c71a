"""Create-task bodies: parsing and bulk creation against a direct model."""

import json

from taskspark.operators.creates import parse_task_creates
from taskspark.operators import creates
from taskspark.sources.schema import TASK_CREATES
from taskspark.sources.tables import load_table

from conftest import rows


def _element_id(e):
    if isinstance(e, bool) or e is None:
        return None
    if isinstance(e, int):
        return e
    if isinstance(e, float):
        return int(e) if e == int(e) else None
    if isinstance(e, str) and e.isascii() and e.isdigit():
        return int(e)
    return None


def model(bodies, task_ids, user_ids):
    """One body at a time, in seq order: (outcomes by seq, created rows)."""
    next_id = max(task_ids) + 1
    out, made = {}, []
    for seq, ts, body in sorted(bodies):
        try:
            v = json.loads(body)
        except Exception:
            v = None
        if not isinstance(v, dict) or ("userIds" in v and v["userIds"] is not None
                                       and not isinstance(v["userIds"], list)):
            out[seq] = (400, 0, None)
            continue
        title = v.get("title") if isinstance(v.get("title"), str) else None
        desc = v.get("description") if isinstance(v.get("description"), str) else None
        ids = v.get("userIds") or []
        owners = [_element_id(e) for e in ids] if ids else [None]
        ok = (title is not None and len(title) <= 255 and (desc is None or len(desc.encode()) <= 65535)
              and (not ids or all(o is not None and o in user_ids for o in owners)))
        if not ok:
            out[seq] = (500, 0, None)
            continue
        out[seq] = (201, len(owners), next_id)
        for pos, o in enumerate(owners, 1):
            made.append((seq, pos, next_id, title, desc, o))
            next_id += 1
    return out, made


def test_bulk_create_matches_model(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    log, tasks, users = (load_table(spark, root, n) for n in ("task_creates", "tasks", "users"))
    # a few odd bodies made up for the test
    extra = spark.createDataFrame([
        (1, None, '{"title": "a", "userIds": "12"}'),
        (2, None, '{"title": "b", "userIds": [1, "1", 1.0, 1]}'),
        (3, None, '{"title": "c", "userIds": [null]}'),
        (4, None, '{"title": "d", "userIds": []}'),
        (5, None, '{"title": "e"'),
        (6, None, '[1, 2]'),
        (7, None, '{"userIds": [1]}'),
    ], TASK_CREATES)
    log = log.unionByName(extra)
    t_ids = {r["id"] for r in rows(tasks)}
    u_ids = {r["id"] for r in rows(users)}
    want_out, want_made = model([(r["seq"], r["ts"], r["body"]) for r in rows(log)], t_ids, u_ids)

    outcomes, made = creates.bulk_create_tasks(creates.parse_task_creates(log), tasks, users)
    got_out = {r["seq"]: (r["code"], r["created"], r["first_id"]) for r in rows(outcomes)}
    assert got_out == want_out
    got_made = sorted((r["seq"], r["pos"], r["id"], r["title"], r["description"], r["userId"]) for r in rows(made))
    assert got_made == sorted(want_made)


def test_only_whole_json_objects_count(spark):
    """Bodies made up for the test, read in a session without special settings."""
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    bodies = ['{"title":"a"}', '{"title":"a"} junk', '{"title":"a"}}', '{"title":"a"},{"title":"b"}', '{"title":"a","title":"b"}',
              '{"title":"a","userIds":["12\\n"]}', ' {"title":"a","userIds":["12"]} ', '["a"]', '', '{"title":"a"', '{"title":"a"}, 1']
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "seq bigint, ts timestamp_ntz, body string")
    got = {r["seq"]: r for r in parse_task_creates(df).collect()}
    assert [got[i]["ok"] for i in range(len(bodies))] == [True, False, False, False, True, True, True] + [False] * 4
    assert (got[4]["title"], got[5]["user_ids"], got[6]["user_ids"]) == ("b", [None], [12])
