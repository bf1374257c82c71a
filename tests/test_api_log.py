"""The captured API log against a model that answers one request at a time."""

import json
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from taskspark import jobs
from taskspark.operators import api_log
from taskspark.sources.tables import load_table

from conftest import rows
from models import canon, fold, People, TASK_STATUSES

BROKEN = object()


def fields(call):
    """The body's fields, None without a usable body, BROKEN for JSON that is no object."""
    media = (call["content_type"] or "").split(";")[0].strip().lower()
    body = call["body"]
    if body is None or media not in ("application/json", "application/x-www-form-urlencoded"):
        return None
    if media == "application/json":
        try:
            found = json.loads(body)
        except ValueError:
            return BROKEN
        return found if isinstance(found, dict) else BROKEN
    found = {}
    for part in filter(None, body.split("&")):
        name, _, value = part.partition("=")
        name, value = unquote_plus(name), unquote_plus(value)
        found.setdefault(name.removesuffix("[]"), []).append((value, name.endswith("[]")))
    return {n: v[0][0] if len(v) == 1 and not v[0][1] else [x for x, _ in v] for n, v in found.items()}


def whole(x):
    if isinstance(x, str):
        return int(x) if x.isascii() and x.isdigit() else None
    return int(x) if isinstance(x, (int, float)) and not isinstance(x, bool) and x == int(x) else None


class BackEnd:
    """People and tasks that change request by request."""

    def __init__(self, users, tasks):
        self.people = People(users)
        self.tasks = {t["id"]: dict(t) for t in tasks}
        self.next_task = max(self.tasks, default=0) + 1
        self.trail = []

    def answer(self, call, verdict):
        """(code, whether this is a usable change)"""
        sent = fields(call)
        if verdict["code"] == 204:
            return 204
        if sent is BROKEN:
            return 400
        if verdict["code"] != 200:
            return verdict["code"]
        verb, _, path = verdict["route"].partition(" ")
        parts = call["path"].split("?")[0].lower().rstrip("/").split("/")
        number = [int(p) if p.isascii() and p.isdigit() else None for p in parts[3::2]] + [None]
        text = {k: v if isinstance(v, str) else None for k, v in (sent or {}).items()}
        if path == "/api/auth/login":
            if sent is None:
                return 500
            doc = text.get("document")
            return 400 if not doc else 200 if fold(doc) in {fold(u["document"]) for u in self.people.now.values()} else 404
        if verb == "GET":
            if path == "/api/users/:x":
                return 200 if number[0] in self.people.now else 404
            return 404 if path == "/api/tasks/:x" and number[0] not in self.tasks else 200
        if sent is None and verb != "DELETE":
            return 500
        if path.startswith("/api/users"):
            op = {"POST": "create", "PUT": "update", "PATCH": "set_status", "DELETE": "deactivate"}[verb]
            names = ("name", "email", "document", "role", "status")
            return self.people.apply({"op": op, "id": number[0], "ts": call["ts"], **{n: text.get(n) for n in names}})[0]
        return self.change_task(call, verb, path, number, text, sent or {})

    def change_task(self, call, verb, path, number, text, sent):
        ids, seq = sent.get("userIds"), call["request_id"]
        if path in ("/api/tasks", "/api/tasks/:x/assign") and ids is not None and not isinstance(ids, list):
            return 400
        title, description = text.get("title"), text.get("description")
        fits = title is not None and len(title) <= 255 and len((description or "").encode()) <= 65535
        if path == "/api/tasks":
            owners = [whole(i) for i in ids or []] or [None]
            if not fits or (ids and any(o not in self.people.now for o in owners)):
                return 500
            for owner in owners:
                self.tasks[self.next_task] = dict(id=self.next_task, title=title, description=description, status="pendiente",
                                                  userId=owner, createdAt=call["ts"])
                self.trail.append((seq, self.next_task, "created", None, None))
                self.next_task += 1
            return 201
        task = self.tasks.get(number[0])
        if task is None:
            return 200 if path in ("/api/tasks/:x/assign", "/api/tasks/:x/users/:x") else 404
        before = dict(task)
        if path.endswith("/assign"):
            if ids:
                if whole(ids[0]) not in self.people.now:
                    return 500
                task["userId"] = whole(ids[0])
        elif path.endswith("/users/:x"):
            if task["userId"] is not None and task["userId"] == number[1]:
                task["userId"] = None
        elif verb == "DELETE":
            del self.tasks[number[0]]
            self.trail.append((seq, number[0], "deleted", None, None))
        elif verb == "PUT":
            if not fits:
                return 500
            task.update(title=title, description=description)
        else:
            status = text.get("status")
            if status is not None and canon(status, TASK_STATUSES) is None:
                return 500
            task["status"] = canon(status, TASK_STATUSES)
        as_text = lambda v: None if v is None else str(v)
        self.trail += [(seq, number[0], c, as_text(before[c]), as_text(task[c])) for c in before if before[c] != task[c]]
        return 200


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_api_log_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    users, tasks, calls = (load_table(spark, root, n) for n in ("users", "tasks", "api_calls"))
    parsed, ran = jobs._api_replay(spark, root)
    verdicts = {r["request_id"]: r for r in rows(parsed)}
    end, codes, seen = BackEnd(rows(users), rows(tasks)), {}, {}
    for call in sorted({r["request_id"]: r for r in rows(calls)}.values(), key=lambda r: r["request_id"]):
        seen[call["request_id"]] = call
        codes[call["request_id"]] = end.answer(call, verdicts[call["request_id"]])

    assert {r["request_id"]: r["code"] for r in rows(api_log.api_responses(parsed, ran))} == codes
    assert {r["id"]: r for r in rows(ran.final_tasks())} == end.tasks
    assert {r["id"]: r for r in rows(ran.final_users())} == end.people.now
    trail = rows(api_log.task_audit_trail(parsed, ran))
    assert sorted((tuple(r.values())[:5] for r in trail), key=str) == sorted(end.trail, key=str)
    assert all(r["user_id"] == verdicts[r["request_id"]]["caller"] for r in trail)

    groups = {r["request_id"]: r for r in rows(api_log.handout_progress(ran))}
    made = [t for t in end.trail if t[2] == "created"]
    assert sum(g["copies"] for g in groups.values()) == sum(isinstance(fields(seen[m[0]]).get("userIds"), list)
                                                            and len(fields(seen[m[0]])["userIds"]) > 0 for m in made)
    for m in made:
        if m[0] in groups and m[1] not in end.tasks:
            groups[m[0]]["deleted"] -= 1
    assert all(g["deleted"] == 0 for g in groups.values())


def test_forms_and_json_give_the_same_commands(spark):
    """Made-up bodies in both spellings."""
    pairs = [
        ({"title": "Leer & escribir", "description": "50 % más", "userIds": ["1", "22"]},
         "title=Leer+%26+escribir&description=50+%25+m%C3%A1s&userIds[]=1&userIds%5B%5D=22"),
        ({"title": "a=b", "userIds": ["7"]}, "title=a=b&userIds%5b%5d=7"),
        ({"title": "t", "userIds": ["3", "x"]}, "&userIds=3&title=t&&userIds=x"),
        ({"title": "t", "userIds": "3"}, "title=t&userIds=3"),
        ({}, ""), ({"title": ""}, "title"), ({"title": "100%"}, "title=100%"), ({"title": ["a", "b"]}, "title=a&title=b"),
    ]
    calls = []
    for i, (content, form) in enumerate(pairs):
        for kind, body in (("Application/JSON; charset=utf-8", json.dumps(content)), ("application/x-www-form-urlencoded", form)):
            calls.append((len(calls), None, "POST", "/api/tasks", None, kind, body))
    schema = "request_id bigint, ts timestamp_ntz, method string, path string, authorization string, content_type string, body string"
    parsed = sorted(rows(api_log.parse_calls(spark.createDataFrame(calls, schema), "key")), key=lambda r: r["request_id"])
    for a, b in zip(parsed[::2], parsed[1::2]):
        assert {**a, "request_id": 0} == {**b, "request_id": 0}
    assert [r["user_ids"] for r in parsed[::2]][:3] == [[1, 22], [7], [3, None]] and parsed[6]["error"] == 400


def test_create_bodies_meet_their_requests(spark, sf001):
    found = rows(jobs.create_request_authorization(spark, sf001))
    verdicts = {r["request_id"]: r["code"] for r in rows(jobs._parsed_calls(spark, sf001))}
    assert len(found) == load_table(spark, sf001, "task_creates").count()
    for r in found:
        code = verdicts.get(r["seq"])
        assert r["code"] == code and r["authorized"] == (None if code is None else code == 200)
