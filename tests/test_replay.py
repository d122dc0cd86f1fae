"""The bulk replay of a request log against a plain loop over its calls."""

import datetime as dt
import hashlib
import json
import random
import re
from urllib.parse import unquote

import pytest

from repflow.functions.jsonbody import AUTH_FIELDS, FRIEND_FIELDS, REP_FIELDS, TOKEN_FIELDS, decode_one
from repflow.operators.replay import replay
from repflow.schemas import SOCIAL_TABLES, TABLES
from repflow.sources.tables import load_table, load_tables

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class Server:
    """The six tables as dictionaries, and one method for each kind of call."""

    def __init__(self, tables):
        self.users = {r["id"]: r["username"] for r in tables["users"]}
        self.reps = {r["id"]: (r["user_id"], r["reps"]) for r in tables["rep_sessions"]}
        self.tokens = {r["token_hash"]: r["user_id"] for r in tables["device_tokens"]}
        self.refresh = {r["id"]: r["user_id"] for r in tables["refresh_tokens"]}
        self.edges = {(r["user_id"], r["friend_user_id"]) for r in tables["friendships"]}
        self.requests = {r["id"]: [r["sender_user_id"], r["receiver_user_id"], r["status"]]
                         for r in tables["friend_requests"]}

    def named(self, name):
        return next((i for i, n in self.users.items() if n == name), None)

    def register(self, c):
        body = decode_one(c["body"], AUTH_FIELDS, null_body=False)
        if not body["ok"]:
            return "invalid JSON"
        name = body["username"].strip()
        if len(name.encode()) < 3:
            return "username must be at least 3 characters"
        if self.named(name):
            return "username already taken"
        self.users[c["req_id"]] = name
        return "created"

    def delete_profile(self, c):
        user = c["user_id"]
        if not user:
            return "not logged in"
        if self.users.pop(user, None) is None:
            return "profile not found"
        self.reps = {k: v for k, v in self.reps.items() if v[0] != user}
        self.tokens = {k: v for k, v in self.tokens.items() if v != user}
        self.refresh = {k: v for k, v in self.refresh.items() if v != user}
        self.edges = {e for e in self.edges if user not in e}
        self.requests = {k: v for k, v in self.requests.items() if user not in v[:2]}
        return "deleted"

    def device_token(self, c):
        if not c["user_id"]:
            return "not logged in"
        body = decode_one(c["body"], TOKEN_FIELDS)
        if not body["ok"]:
            return "invalid JSON"
        token = body["token"].strip()
        if not token:
            return "token is required"
        if not 16 <= len(token.encode()) <= 256:
            return "token must be between 16 and 256 characters"
        if sum(any(map(f, token)) for f in (str.isupper, str.islower, str.isdecimal)) < 2:
            return "token must contain a mix of character types (uppercase, lowercase, digits)"
        key = hashlib.sha256(token.encode()).hexdigest()
        if key in self.tokens:
            return ("already yours" if self.tokens[key] == c["user_id"]
                    else "token is already linked to another user")
        if c["user_id"] not in self.users:
            return "server error"
        self.tokens[key] = c["user_id"]
        return "created"

    def submit_reps(self, c):
        user = c["user_id"]
        if not user:
            token = (c["device_token"] or "").strip()
            if not token:
                return "missing device token"
            user = self.tokens.get(hashlib.sha256(token.encode()).hexdigest())
            if not user:
                return "invalid device token"
        body = decode_one(c["body"], REP_FIELDS)
        if not body["ok"]:
            return "invalid JSON"
        if not 1 <= body["reps"] <= 1000:
            return "invalid reps"
        if user not in self.users:
            return "server error"
        self.reps[c["req_id"]] = (user, body["reps"])
        return "created"

    def friend_request(self, c):
        user = c["user_id"]
        if not user:
            return "not logged in"
        body = decode_one(c["body"], FRIEND_FIELDS)
        if not body["ok"]:
            return "invalid JSON"
        name = body["username"].strip()
        if not 3 <= len(name.encode()) <= 32 or re.search("[ \t\r\n]", name):
            return "username must be 3-32 characters with no spaces"
        other = self.named(name)
        if not other:
            return "user does not exist"
        if other == user:
            return "cannot send a friend request to yourself"
        if {(user, other), (other, user)} & self.edges:
            return "already friends"
        for sender, receiver, status in self.requests.values():
            if status == "pending" and {sender, receiver} == {user, other}:
                return ("friend request already sent" if sender == user
                        else "this user already sent you a friend request")
        if user not in self.users:
            return "server error"
        self.requests[c["req_id"]] = [user, other, "pending"]
        return "created"

    def resolve_request(self, c):
        if not c["user_id"]:
            return "not logged in"
        number, action = re.match("/api/friends/requests/([^/]+)/?(.*)$", c["path"]).groups()
        if not re.fullmatch("[+-]?[0-9]+", number) or not 0 < int(number) < 2**63:
            return "invalid request id"
        row = self.requests.get(int(number))
        side = 1 if action else 0
        if row and row[side] == c["user_id"] and row[2] == "pending":
            row[2] = {"accept": "accepted", "deny": "denied", "": "cancelled"}[action]
            if action == "accept":
                self.edges |= {(row[0], row[1]), (row[1], row[0])}
            return row[2]
        if action != "accept" or not row:
            return "friend request not found"
        if row[1] != c["user_id"]:
            return "not authorized to accept this request"
        return "friend request already handled"

    def unfriend(self, c):
        if not c["user_id"]:
            return "not logged in"
        name = unquote(c["path"].rsplit("/", 1)[1]).strip()
        if not name:
            return "missing username"
        other = self.named(name)
        both = {(c["user_id"], other), (other, c["user_id"])}
        if not both & self.edges:
            return "friend not found in your list"
        self.edges -= both
        return "removed"

    def call(self, c):
        method, path = c["method"], c["path"].split("?")[0]
        for kind, pattern in {
            "register": "POST /api/auth/register", "device_token": "POST /api/device-tokens/register",
            "reps": "POST /api/reps", "friend_request": "POST /api/friends",
            "resolve_request": "POST /api/friends/requests/[^/]+/(accept|deny)|DELETE /api/friends/requests/[^/]+",
            "unfriend": "DELETE /api/friends/[^/]+", "delete_profile": "DELETE /api/profiles/me",
        }.items():
            if re.fullmatch(pattern, f"{method} {path}"):
                return kind, (self.submit_reps if kind == "reps" else getattr(self, kind))(c)


def check(log, tables):
    server = Server({name: df.collect() for name, df in tables.items()})
    calls = {c["req_id"]: c for c in log.collect()}
    want = []
    for c in sorted(calls.values(), key=lambda c: (c["ts"], c["req_id"])):
        done = server.call(c)
        if done:
            want.append((c["req_id"], *done))
    outcomes, final = replay(log, tables)
    assert sorted(map(tuple, outcomes.collect())) == sorted(want)
    after = {name: df.collect() for name, df in final.items()}
    assert {r["id"]: r["username"] for r in after["users"]} == server.users
    assert {r["id"]: (r["user_id"], r["reps"]) for r in after["rep_sessions"]} == server.reps
    assert {r["token_hash"]: r["user_id"] for r in after["device_tokens"]} == server.tokens
    assert {r["id"]: r["user_id"] for r in after["refresh_tokens"]} == server.refresh
    assert sorted((r["user_id"], r["friend_user_id"]) for r in after["friendships"]) == sorted(server.edges)
    assert {r["id"]: [r["sender_user_id"], r["receiver_user_id"], r["status"]]
            for r in after["friend_requests"]} == server.requests
    return want


def random_log(seed):
    """Made-up calls by few users on few names, so that everything changes hands repeatedly."""
    rng = random.Random(seed)
    names = [f"user-{i}" for i in range(7)]
    users = [(i + 1, names[i], T0) for i in range(4)]
    tokens = [f"Token-number-000{i}" for i in range(3)]
    at = {name: [] for name in SOCIAL_TABLES}
    at["users"] = users
    at["device_tokens"] = [(1, 1, hashlib.sha256(tokens[0].encode()).hexdigest(), T0)]
    at["friendships"] = [(1, 2, T0), (2, 1, T0), (3, 4, T0)]
    at["friend_requests"] = [(1, 1, 2, "pending", T0, None), (2, 3, 1, "denied", T0, T0)]
    at["rep_sessions"] = [(1, 1, 5, None, None, T0)]
    at["refresh_tokens"] = [(1, 2, "x", T0, None, T0, None)]
    calls, ids = [], [1, 2, 3, 4]
    for number in range(100, 700):
        user = rng.choice([0, *ids[-9:], 1, 2])
        name, token, request = rng.choice(names), rng.choice(tokens), rng.randint(max(1, number - 30), number)
        kind = rng.choices(range(9), [4, 1, 4, 2, 7, 9, 2, 1, 7])[0]
        method, path, body, sent = [
            ("POST", "/api/auth/register", json.dumps({"username": name}), None),
            ("DELETE", "/api/profiles/me", None, None),
            ("POST", "/api/device-tokens/register", json.dumps({"token": token}), None),
            ("POST", "/api/reps", json.dumps({"reps": rng.randint(0, 9)}), token),
            ("POST", "/api/friends?x=1", json.dumps({"username": name}), None),
            ("POST", f"/api/friends/requests/{request}/{rng.choice(['accept', 'accept', 'deny'])}", None, None),
            ("DELETE", f"/api/friends/requests/{rng.choice([request, 1, 'x'])}", None, None),
            ("POST", rng.choice(["/api/reps", "/api/friends", "/api/auth/register"]), "null", token),
            ("DELETE", f"/api/friends/{name}", None, None)][kind]
        if kind == 5 and rng.random() < 0.7:  # mostly answer the last request, as its receiver
            asked = [c for c in calls if c[4] == "/api/friends?x=1"]
            if asked:
                last = rng.choice(asked[-3:])
                path = f"/api/friends/requests/{last[0]}/accept"
                wanted = json.loads(last[7])["username"]
                user = rng.choice([i for i, n, _ in users if n == wanted] or [user])
        if kind == 8 and rng.random() < 0.3:
            user, path = 3, "/api/friends/user-3"  # friends from the start
        if kind == 0:
            ids.append(number)
            users = [*users, (number, name, T0)]
        calls.append((number, T0 + dt.timedelta(seconds=number // 3), "10.0.0.1:5", method, path, user, sent, body))
    return calls, at


@pytest.mark.parametrize("seed", [66, 111])
def test_random_calls_of_few_users(spark, seed):
    calls, at = random_log(seed)
    log = spark.createDataFrame(calls + calls[:9], TABLES["api_requests"])
    want = check(log, {name: spark.createDataFrame(rows, TABLES[name]) for name, rows in at.items()})
    assert {"deleted", "server error", "removed", "accepted", "already friends", "already yours",
            "username already taken", "invalid reps", "friend request already handled"} <= {
        outcome for _, _, outcome in want}


def test_whole_log(spark, sf001):
    check(load_table(spark, sf001, "api_requests"), load_tables(spark, sf001, *SOCIAL_TABLES))
