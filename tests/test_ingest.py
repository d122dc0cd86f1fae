"""Request-log ingest: JSON body rules and the outcome of each call kind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repflow.functions.jsonbody import AUTH_FIELDS, REP_FIELDS, decode_one
from repflow.operators import ingest as I
from repflow.schemas import TABLES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


# Request bodies, including the broken ones, are made up for the test.
@pytest.mark.parametrize("body,ok,reps", [
    ('{"reps": 5}', True, 5),
    ('  {"reps": 5} trailing text', True, 5),
    ('{"REPS": 5, "reps": 7}', True, 7),
    ('{"Reps": 9}', True, 9),
    ('{"reps": null}', True, 0),
    ('{}', True, 0),
    (' null', True, 0),
    ('nul', False, None),
    ('{"reps": "5"}', False, None),
    ('{"reps": 1.5}', False, None),
    ('{"reps": 1e2}', False, None),
    ('{"reps": true}', False, None),
    ('{"reps": 99999999999999999999}', False, None),
    ('{"reps": NaN}', False, None),
    ('{"source": 5}', False, None),
    ('{"reps": 5', False, None),
    ('[1, 2]', False, None),
    ('', False, None),
    (None, False, None),
    ('{"other": [1, {"x": 2.5}], "reps": 3}', True, 3),
])
def test_rep_body_rules(body, ok, reps):
    got = decode_one(body, REP_FIELDS)
    assert got["ok"] is ok
    if ok:
        assert got["reps"] == reps and got["source"] == ""


def test_null_body_is_refused_at_sign_up_only(spark):
    """The bodies are made up for the test."""
    calls = log(spark, [(i, i, "POST", "/x", 7, None, "null") for i in (1, 2)])
    users = table(spark, "users", [(7, "caller", T0)])
    assert outcomes(I.validate_rep_payloads(calls)) == {1: "invalid reps", 2: "invalid reps"}
    assert outcomes(I.register_users(calls, users)) == {1: "invalid JSON", 2: "invalid JSON"}
    screened = {r.req_id: (r.token, r.outcome) for r in I.screen_tokens(calls).collect()}
    assert screened[1] == ("", "token is required")
    asked = I.submit_friend_requests(calls, users, table(spark, "friendships", []),
                                     table(spark, "friend_requests", []))
    assert outcomes(asked)[1] == "username must be 3-32 characters with no spaces"


def test_auth_body_keeps_name_text():
    got = decode_one('{"username": "  Zoë  ", "password": "x"}', AUTH_FIELDS)
    assert got["ok"] and got["username"] == "  Zoë  "


def log(spark, rows):
    """Rows: (req_id, seconds, method, path, user_id, device_token, body); made up for the test."""
    data = [(r[0], T0 + dt.timedelta(seconds=r[1]), "10.0.0.1:5", r[2], r[3], r[4], r[5], r[6])
            for r in rows]
    return I.unique_calls(spark.createDataFrame(data, TABLES["api_requests"]))


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def outcomes(df):
    return {r.req_id: r.outcome for r in df.collect()}


def test_token_hash_matches_known_value(spark):
    # "test-token" is a made-up token for the test.
    got = spark.range(1).select(F.sha2(F.lit("test-token"), 256)).first()[0]
    assert got == "4c5dc9b7708905f77f5e5d16316b5dfb425e68cb326dcd55a860e90a7707031e"


def test_rep_submissions(spark):
    # Tokens and bodies below, broken ones included, are made up for the test.
    tokens = table(spark, "device_tokens", [
        (1, 7, "4c5dc9b7708905f77f5e5d16316b5dfb425e68cb326dcd55a860e90a7707031e", T0)])
    calls = log(spark, [
        (1, 1, "POST", "/api/reps", 3, None, '{"reps": 0}'),
        (2, 2, "POST", "/api/reps", 3, None, '{"reps": 1}'),
        (3, 3, "POST", "/api/reps", 3, None, '{"reps": 1000}'),
        (4, 4, "POST", "/api/reps", 3, None, '{"reps": 1001}'),
        (5, 5, "POST", "/api/reps", 0, " test-token\t", '{"reps": 4, "source": "device"}'),
        (6, 6, "POST", "/api/reps", 0, "nope", '{"reps": 4}'),
        (7, 7, "POST", "/api/reps", 0, "   ", '{"reps": 4}'),
        (8, 8, "POST", "/api/reps", 0, "nope", 'broken'),
    ])
    out = {r.req_id: r for r in I.ingest_reps(calls, tokens).collect()}
    assert [out[i].outcome for i in range(1, 9)] == [
        "invalid reps", "created", "created", "invalid reps", "created",
        "invalid device token", "missing device token", "invalid device token"]
    assert (out[5].user_id, out[5].reps, out[5].source, out[5].scope) == (7, 4, "device", "")
    reps = table(spark, "rep_sessions", [(2, 3, 1, None, None, T0)])
    snapshot = I.append_reps(reps, I.ingest_reps(calls, tokens))
    assert sorted(r.id for r in snapshot.collect()) == [2, 3, 5]


def test_sign_ups(spark):
    users = table(spark, "users", [(1, "taken", T0)])
    calls = log(spark, [
        (10, 1, "POST", "/api/auth/register", 0, None, '{"username": " newname "}'),
        (11, 2, "POST", "/api/auth/register", 0, None, '{"username": "newname"}'),
        (12, 3, "POST", "/api/auth/register", 0, None, '{"username": "Taken"}'),
        (13, 4, "POST", "/api/auth/register", 0, None, '{"username": "taken"}'),
        (14, 5, "POST", "/api/auth/register", 0, None, '{"username": "ab"}'),
        (15, 6, "POST", "/api/auth/register", 0, None, '{"username": 5}'),
    ])
    out = {r.req_id: r for r in I.register_users(calls, users).collect()}
    assert [out[i].outcome for i in range(10, 16)] == [
        "created", "username already taken", "created", "username already taken",
        "username must be at least 3 characters", "invalid JSON"]
    assert out[10].username == "newname" and out[10].user_id == 10


def test_device_tokens(spark):
    # Device tokens below are made up for the test.
    good = "AbcdefGhijklmnop12"
    existing = table(spark, "device_tokens", [(1, 9, None, T0)]).withColumn(
        "token_hash", F.sha2(F.lit("OwnedByNineXXXXX1"), 256))
    calls = log(spark, [
        (20, 1, "POST", "/api/device-tokens/register", 0, None, f'{{"token": "{good}"}}'),
        (21, 2, "POST", "/api/device-tokens/register", 4, None, f'{{"token": "{good}"}}'),
        (22, 3, "POST", "/api/device-tokens/register", 4, None, f'{{"token": "{good}"}}'),
        (23, 4, "POST", "/api/device-tokens/register", 5, None, f'{{"token": "{good}"}}'),
        (24, 5, "POST", "/api/device-tokens/register", 5, None, '{"token": "short1A"}'),
        (25, 6, "POST", "/api/device-tokens/register", 5, None, '{"token": "alllowercaseletters"}'),
        (26, 7, "POST", "/api/device-tokens/register", 5, None, '{"token": "  "}'),
        (27, 8, "POST", "/api/device-tokens/register", 5, None, '{"token": "OwnedByNineXXXXX1"}'),
        (28, 9, "POST", "/api/device-tokens/register", 9, None, '{"token": "OwnedByNineXXXXX1"}'),
    ])
    out = outcomes(I.register_tokens(I.screen_tokens(calls), existing))
    assert [out[i] for i in range(20, 29)] == [
        "not logged in", "created", "already yours", "token is already linked to another user",
        "token must be between 16 and 256 characters",
        "token must contain a mix of character types (uppercase, lowercase, digits)",
        "token is required", "token is already linked to another user", "already yours"]


def test_friend_requests(spark):
    users = table(spark, "users", [(1, "alice", T0), (2, "bobby", T0), (3, "carol", T0)])
    friendships = table(spark, "friendships", [(1, 3, T0), (3, 1, T0)])
    requests = table(spark, "friend_requests", [])
    calls = log(spark, [
        (30, 1, "POST", "/api/friends", 1, None, '{"username": "bobby"}'),
        (31, 2, "POST", "/api/friends", 2, None, '{"username": "alice"}'),
        (32, 3, "POST", "/api/friends", 1, None, '{"username": "bobby"}'),
        (33, 4, "POST", "/api/friends", 1, None, '{"username": "carol"}'),
        (34, 5, "POST", "/api/friends", 1, None, '{"username": "alice"}'),
        (35, 6, "POST", "/api/friends", 1, None, '{"username": "no one"}'),
        (36, 7, "POST", "/api/friends", 1, None, '{"username": "nobody"}'),
        (37, 8, "POST", "/api/friends", 0, None, '{"username": "bobby"}'),
    ])
    out = outcomes(I.submit_friend_requests(calls, users, friendships, requests))
    assert [out[i] for i in range(30, 38)] == [
        "created", "this user already sent you a friend request", "friend request already sent",
        "already friends", "cannot send a friend request to yourself",
        "username must be 3-32 characters with no spaces", "user does not exist",
        "not logged in"]


def test_resolve_and_add_friendships(spark):
    requests = table(spark, "friend_requests", [
        (100, 1, 2, "pending", T0, None), (101, 3, 1, "pending", T0, None),
        (102, 2, 3, "denied", T0, T0)])
    calls = log(spark, [
        (40, 1, "POST", "/api/friends/requests/100/accept", 1, None, None),
        (41, 2, "POST", "/api/friends/requests/100/accept", 2, None, None),
        (42, 3, "POST", "/api/friends/requests/100/accept", 2, None, None),
        (43, 4, "POST", "/api/friends/requests/101/deny", 3, None, None),
        (44, 5, "DELETE", "/api/friends/requests/101", 3, None, None),
        (45, 6, "POST", "/api/friends/requests/abc/deny", 3, None, None),
        (46, 7, "POST", "/api/friends/requests/999/accept", 3, None, None),
        (47, 8, "POST", "/api/friends/requests/102/accept", 3, None, None),
        (48, 9, "POST", "/api/friends/requests/+101/deny", 1, None, None),
    ])
    resolved = I.resolve_friend_requests(calls, requests)
    out = outcomes(resolved)
    assert [out[i] for i in range(40, 49)] == [
        "not authorized to accept this request", "accepted", "friend request already handled",
        "friend request not found", "cancelled", "invalid request id", "friend request not found",
        "friend request already handled", "friend request not found"]
    new = {r.id: (r.status, r.responded_at is not None)
           for r in I.apply_resolutions(requests, resolved).collect()}
    assert new == {100: ("accepted", True), 101: ("cancelled", True), 102: ("denied", True)}
    edges = sorted((r.user_id, r.friend_user_id) for r in
                   I.add_friendships(table(spark, "friendships", []), resolved).collect())
    assert edges == [(1, 2), (2, 1)]


def test_unfriend(spark):
    users = table(spark, "users", [(1, "alice", T0), (2, "bob by", T0)])
    friendships = table(spark, "friendships", [(1, 2, T0), (2, 1, T0)])
    calls = log(spark, [
        (50, 1, "DELETE", "/api/friends/bob%20by", 1, None, None),
        (51, 2, "DELETE", "/api/friends/alice", 2, None, None),
        (52, 3, "DELETE", "/api/friends/%20", 2, None, None),
        (53, 4, "DELETE", "/api/friends/alice", 0, None, None),
    ])
    result, remaining = I.remove_friendships(calls, users, friendships)
    assert [outcomes(result)[i] for i in range(50, 54)] == [
        "removed", "friend not found in your list", "missing username", "not logged in"]
    assert remaining.count() == 0


def test_erase_cascades(spark):
    tables = {
        "users": table(spark, "users", [(1, "a", T0), (2, "b", T0)]),
        "rep_sessions": table(spark, "rep_sessions", [(1, 1, 5, None, None, T0),
                                                      (2, 2, 5, None, None, T0)]),
        "device_tokens": table(spark, "device_tokens", [(1, 1, "h1", T0)]),
        "refresh_tokens": table(spark, "refresh_tokens", [(1, 1, "r1", T0, None, T0, None)]),
        "friendships": table(spark, "friendships", [(1, 2, T0), (2, 1, T0)]),
        "friend_requests": table(spark, "friend_requests", [(1, 2, 1, "pending", T0, None)]),
    }
    calls = log(spark, [(60, 1, "DELETE", "/api/profiles/me", 1, None, None),
                        (61, 2, "DELETE", "/api/profiles/me", 1, None, None),
                        (62, 3, "DELETE", "/api/profiles/me", 9, None, None)])
    result, new = I.erase_users(calls, tables)
    assert [outcomes(result)[i] for i in (60, 61, 62)] == [
        "deleted", "profile not found", "profile not found"]
    assert {k: v.count() for k, v in new.items()} == {
        "users": 1, "rep_sessions": 1, "device_tokens": 0, "refresh_tokens": 0,
        "friendships": 0, "friend_requests": 0}


def test_audit_finds_each_rule(spark):
    tables = {
        "users": table(spark, "users", [(1, "a", T0), (1, "b", T0), (2, "a", T0)]),
        "rep_sessions": table(spark, "rep_sessions", [(5, 9, -1, None, None, T0)]),
        "device_tokens": table(spark, "device_tokens", [(1, 1, "h", T0), (2, 1, "h", T0)]),
        "refresh_tokens": table(spark, "refresh_tokens", [(1, 1, None, T0, None, T0, None)]),
        "friendships": table(spark, "friendships", [(1, 1, T0)]),
        "friend_requests": table(spark, "friend_requests", [
            (1, 1, 2, "pending", T0, None), (2, 2, 1, "pending", T0, None),
            (3, 1, 2, "Accepted", T0, None)]),
    }
    found = {(r.table_name, r.rule, r.row_key) for r in I.audit_constraints(tables).collect()}
    assert {("users", "duplicate_key", "1"), ("users", "duplicate_username", "1"),
            ("users", "duplicate_username", "2"), ("rep_sessions", "missing_user", "5"),
            ("rep_sessions", "negative_reps", "5"), ("device_tokens", "duplicate_token_hash", "1"),
            ("refresh_tokens", "null", "1"), ("friendships", "self_edge", "1,1"),
            ("friend_requests", "bad_status", "3"),
            ("friend_requests", "duplicate_pending_pair", "1"),
            ("friend_requests", "duplicate_pending_pair", "2")} <= found


def test_half_a_character_in_a_body_is_replaced():
    from repflow.functions.jsonbody import REP_FIELDS, decode_one

    found = decode_one('{"reps": 5, "source": "a\\ud83dbc"}', REP_FIELDS)  # made-up broken text
    assert found["ok"] and found["source"] == "a�bc"
