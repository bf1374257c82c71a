"""Plain-Python models that apply commands one at a time, as the routes do.

They are the brute-force side of the comparison tests: slow, obvious, and
independent of the set-at-a-time plans in the library.
"""

from __future__ import annotations

import unicodedata

TASK_STATUSES = ("pendiente", "en progreso", "completada")
USER_ROLES = ("user", "admin")
USER_STATUSES = ("activo", "inactivo")


def fold(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in d if not unicodedata.combining(ch)).casefold()


def canon(s, domain):
    if s is None:
        return None
    f = fold(s)
    for v in domain:
        if f == v:
            return v
    return None


def dedupe(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def replay_tasks(tasks, user_ids, commands):
    """Returns (final tasks by id, outcomes by seq, history rows, transitions)."""
    cur = {t["id"]: dict(t) for t in tasks}
    outcomes, transitions = {}, {}
    history = [dict(id=t["id"], version=0, from_seq=None, title=t["title"], description=t["description"],
                    status=t["status"], userId=t["userId"], deleted=False) for t in tasks]
    version = {t["id"]: 0 for t in tasks}
    for c in dedupe(commands):
        op, tid, seq = c["op"], c["taskId"], c["seq"]
        t = cur.get(tid)
        before = None if t is None else (t["title"], t["description"], t["status"], t["userId"])
        code, affected, deleted = 200, 0, False
        if op not in ("update", "set_status", "delete", "assign", "unassign"):
            code = 400
        elif op in ("update", "set_status", "delete") and t is None:
            code = 404
        elif t is None:
            code = 200
        elif op == "update":
            title, desc = c["title"], c["description"]
            if title is None or len(title) > 255 or (desc is not None and len(desc.encode("utf-8")) > 65535):
                code = 500
            else:
                t["title"], t["description"] = title, desc
                affected = 1
        elif op == "set_status":
            s = c["status"]
            cs = canon(s, TASK_STATUSES)
            if s is not None and cs is None:
                code = 500
            else:
                key = (t["status"], cs)
                transitions[key] = transitions.get(key, 0) + 1
                t["status"] = cs
                affected = 1
        elif op == "delete":
            del cur[tid]
            affected, deleted = 1, True
        elif op == "assign":
            u = c["userId"]
            if u is None:
                code = 200
            elif u not in user_ids:
                code = 500
            else:
                t["userId"] = u
                affected = 1
        elif op == "unassign":
            u = c["userId"]
            if u is not None and t["userId"] == u:
                t["userId"] = None
                affected = 1
        outcomes[seq] = (code, affected)
        if t is not None and code in (200,) and affected:
            after = before if deleted else (t["title"], t["description"], t["status"], t["userId"])
            if deleted or after != before:
                version[tid] += 1
                history.append(dict(id=tid, version=version[tid], from_seq=seq, title=after[0],
                                    description=after[1], status=after[2], userId=after[3], deleted=deleted))
    # close versions
    by_key = {(h["id"], h["version"]): h for h in history}
    for h in history:
        nxt = by_key.get((h["id"], h["version"] + 1))
        h["to_seq"] = nxt["from_seq"] if nxt else None
    return cur, outcomes, history, transitions


PEOPLE_FIELDS = ("name", "email", "document", "role", "status")


class People:
    """The people table, changed by one command at a time."""

    def __init__(self, users):
        self.now = {u["id"]: dict(u) for u in users}
        self.next_id = max(self.now, default=0) + 1
        self.held = {f: {} for f in ("email", "document")}
        for u in users:
            self.hold(u, 1)

    def hold(self, user, n):
        for field, held in self.held.items():
            if user[field] is not None:
                held[fold(user[field])] = held.get(fold(user[field]), 0) + n

    def fits(self, c, user=None):
        """Whether the fields are valid and no one else has the e-mail or document."""
        if any(c[f] is None or len(c[f]) > n for f, n in (("name", 255), ("email", 255), ("document", 50))):
            return False
        own = lambda f: user is not None and user[f] is not None and fold(user[f]) == fold(c[f])
        return all(held.get(fold(c[f]), 0) - own(f) <= 0 for f, held in self.held.items())

    def apply(self, c):
        """(code, id) of one command."""
        op, user = c["op"], self.now.get(c["id"])
        status = canon(c["status"], USER_STATUSES)
        bad_status = c["status"] is not None and status is None
        if op == "create":
            role = canon(c["role"] or "user", USER_ROLES)
            if role is None or not self.fits(c):
                return 500, None
            user = dict(id=self.next_id, name=c["name"], email=c["email"], document=c["document"], role=role, status="activo",
                        createdAt=c["ts"])
            self.now[self.next_id] = user
            self.next_id += 1
            self.hold(user, 1)
            return 201, user["id"]
        if op not in ("update", "deactivate", "set_status"):
            return 400, None
        if user is None:
            return 404, None
        if op == "update":
            role = canon(c["role"], USER_ROLES)
            if bad_status or (c["role"] is not None and role is None) or not self.fits(c, user):
                return 500, c["id"]
            self.hold(user, -1)
            user.update(name=c["name"], email=c["email"], document=c["document"], role=role, status=status)
            self.hold(user, 1)
        elif op == "set_status" and bad_status:
            return 500, c["id"]
        else:
            user["status"] = "inactivo" if op == "deactivate" else status
        return 200, c["id"]


def apply_users(users, commands):
    """Apply people commands in seq order; returns (final users by id, outcomes by seq, history)."""
    people, outcomes, history, last = People(users), {}, [], {}

    def version(uid, seq):
        now = {f: people.now[uid][f] for f in PEOPLE_FIELDS}
        before = last.get(uid)
        if before and all(before[f] == now[f] for f in PEOPLE_FIELDS):
            return
        if before:
            before["to_seq"] = seq
        last[uid] = dict(id=uid, version=before["version"] + 1 if before else 0, from_seq=seq, to_seq=None, **now)
        history.append(last[uid])

    for u in users:
        version(u["id"], None)
    for c in dedupe(commands):
        outcomes[c["seq"]] = people.apply(c)
        if outcomes[c["seq"]][0] in (200, 201):
            version(outcomes[c["seq"]][1], c["seq"])
    return people.now, outcomes, history
