"""Bulk application of API calls to the social tables.

Each operator applies one kind of call, from the request log, to one snapshot
of the tables and returns an outcome per call; the ``apply_*`` helpers also
return the new snapshot. Calls are ordered by ``(ts, req_id)`` and a call sees
the effect of earlier ones. Because every rule here depends on earlier calls
only through "the first successful call for the same key", the order is
resolved with one grouped ``min`` per key (``(ts, req_id)`` of the winner) and a
join back, never with a global sort or a loop over calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repflow.functions.jsonbody import (
    AUTH_FIELDS,
    FRIEND_FIELDS,
    REP_FIELDS,
    TOKEN_FIELDS,
    decode_body,
)
from repflow.functions.text import strip_unicode

FRIEND_STATUSES = ["pending", "accepted", "denied", "cancelled"]


def order_key() -> Column:
    """Call order: time, then request id."""
    return F.struct(F.col("ts"), F.col("req_id"))


def unique_calls(api_requests: DataFrame) -> DataFrame:
    """One row per ``req_id`` (re-shipped rows are exact copies) plus the bare path."""
    return api_requests.dropDuplicates(["req_id"]).withColumn(
        "route", F.regexp_extract(F.col("path"), r"^[^?]*", 0)
    )


def calls_to(api_requests: DataFrame, method: str, route_regex: str) -> DataFrame:
    """Calls of one kind, once each. Copies are equal, so the filter comes first and
    reaches the scan; only the calls that remain are shuffled."""
    route = F.regexp_extract(F.col("path"), r"^[^?]*", 0)
    return unique_calls(api_requests.filter((F.col("method") == method) & route.rlike(route_regex)))


def _first_per(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Mark the earliest row (by ``(ts, req_id)``) of each key group with ``flag``."""
    winners = df.groupBy(*keys).agg(F.min(order_key()).getField("req_id").alias("_win"))
    return df.join(winners, keys, "left").withColumn(
        flag, F.coalesce(F.col("_win") == F.col("req_id"), F.lit(False))
    ).drop("_win")


# -- rep submissions ------------------------------------------------------------------

def attribute_submissions(calls: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """A logged-in call belongs to its user; otherwise the trimmed device
    token's SHA-256 must match a registered token."""
    token = strip_unicode("device_token")
    owners = device_tokens.select(F.col("token_hash").alias("_hash"),
                                  F.col("user_id").alias("_owner"))
    keyed = calls.withColumn("_tok", token).withColumn(
        "_hash_in", F.when(F.col("user_id") <= 0, F.sha2(F.col("_tok"), 256)))
    joined = keyed.join(owners, keyed["_hash_in"] == owners["_hash"], "left")
    logged_in = F.col("user_id") > 0
    outcome = (
        F.when(logged_in, F.lit("ok"))
        .when(F.col("_tok").isNull() | (F.col("_tok") == ""), F.lit("missing device token"))
        .when(F.col("_owner").isNull(), F.lit("invalid device token"))
        .otherwise(F.lit("ok"))
    )
    user = F.when(logged_in, F.col("user_id")).when(outcome == "ok", F.col("_owner"))
    return joined.select("req_id", user.cast("bigint").alias("user_id"), outcome.alias("outcome"),
                         "ts", "body")


def validate_rep_payloads(calls: DataFrame) -> DataFrame:
    """Decode the body; reps (0 when absent) must be within 1..1000."""
    body = decode_body(F.col("body"), REP_FIELDS)
    decoded = calls.withColumn("_b", body)
    ok_json = F.col("_b.ok")
    reps = F.col("_b.reps")
    outcome = (
        F.when(~ok_json, F.lit("invalid JSON"))
        .when((reps < 1) | (reps > 1000), F.lit("invalid reps"))
        .otherwise(F.lit("ok"))
    )
    ok = outcome == "ok"
    return decoded.select(
        "req_id",
        F.when(ok, reps).cast("int").alias("reps"),
        F.when(ok, F.col("_b.source")).alias("source"),
        F.when(ok, F.col("_b.scope")).alias("scope"),
        outcome.alias("outcome"),
    )


def ingest_reps(calls: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """Outcome per submission: attribution rejection, else payload rejection,
    else ``created`` with the values to append."""
    attributed = attribute_submissions(calls, device_tokens)
    checked = validate_rep_payloads(calls.select("req_id", "body")).select(
        "req_id", "reps", "source", "scope", F.col("outcome").alias("_payload"))
    joined = attributed.join(checked, "req_id", "left")
    outcome = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(F.col("_payload") != "ok", F.col("_payload"))
        .otherwise(F.lit("created"))
    )
    created = outcome == "created"
    return joined.select(
        "req_id",
        F.when(created, F.col("user_id")).alias("user_id"),
        F.when(created, F.col("reps")).alias("reps"),
        F.when(created, F.col("source")).alias("source"),
        F.when(created, F.col("scope")).alias("scope"),
        outcome.alias("outcome"),
        "ts",
    )


def append_reps(rep_sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New ``rep_sessions`` snapshot: created calls become rows (id = req_id);
    ids already present are not added again, so a rerun adds nothing."""
    new = outcomes.filter(F.col("outcome") == "created").select(
        F.col("req_id").alias("id"), "user_id", "reps", "scope", "source",
        F.col("ts").alias("created_at"))
    new = new.join(rep_sessions.select("id"), "id", "left_anti")
    return rep_sessions.unionByName(new)


# -- sign-ups ---------------------------------------------------------------------------

def register_users(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Trimmed names of at least 3 bytes; a name equal to an existing user's or
    to one created by an earlier call is taken (case matters)."""
    decoded = calls.withColumn("_b", decode_body(F.col("body"), AUTH_FIELDS, null_body=False)).withColumn(
        "username", F.when(F.col("_b.ok"), strip_unicode(F.col("_b.username"))))
    existing = users.select(F.col("username"), F.lit(True).alias("_exists")).distinct()
    joined = decoded.join(existing, "username", "left")
    candidate = F.col("_b.ok") & (F.octet_length("username") >= 3) & F.col("_exists").isNull()
    ranked = _first_per(joined.withColumn("_cand", candidate).filter("_cand"), ["username"],
                        "_first").select("req_id", "_first")
    out = joined.join(ranked, "req_id", "left")
    outcome = (
        F.when(~F.col("_b.ok"), F.lit("invalid JSON"))
        .when(F.octet_length("username") < 3, F.lit("username must be at least 3 characters"))
        .when(F.coalesce(F.col("_first"), F.lit(False)), F.lit("created"))
        .otherwise(F.lit("username already taken"))
    )
    return out.select(
        "req_id", "username",
        F.when(outcome == "created", F.col("req_id")).alias("user_id"),
        outcome.alias("outcome"), "ts",
    )


def append_users(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    new = outcomes.filter(F.col("outcome") == "created").select(
        F.col("user_id").alias("id"), "username", F.col("ts").alias("created_at"))
    return users.unionByName(new.join(users.select("id"), "id", "left_anti"))


# -- device tokens ----------------------------------------------------------------------

def screen_tokens(calls: DataFrame) -> DataFrame:
    """Login, JSON, presence, 16..256 bytes and two of upper/lower/digit."""
    decoded = calls.withColumn("_b", decode_body(F.col("body"), TOKEN_FIELDS))
    logged_in = F.col("user_id") != 0
    token = F.when(logged_in & F.col("_b.ok"), strip_unicode(F.col("_b.token")))
    classes = (
        F.col("_t").rlike(r"\p{Lu}").cast("int") + F.col("_t").rlike(r"\p{Ll}").cast("int")
        + F.col("_t").rlike(r"\p{Nd}").cast("int")
    )
    size = F.octet_length("_t")
    outcome = (
        F.when(~logged_in, F.lit("not logged in"))
        .when(~F.col("_b.ok"), F.lit("invalid JSON"))
        .when(F.col("_t") == "", F.lit("token is required"))
        .when((size < 16) | (size > 256), F.lit("token must be between 16 and 256 characters"))
        .when(classes < 2, F.lit(
            "token must contain a mix of character types (uppercase, lowercase, digits)"))
        .otherwise(F.lit("ok"))
    )
    return decoded.withColumn("_t", token).select(
        "req_id", "user_id", F.col("_t").alias("token"), outcome.alias("outcome"), "ts")


def register_tokens(screened: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """Insert by hash: ``created`` for a new hash (first call wins), else
    ``already yours`` or ``token is already linked to another user``."""
    ok = screened.filter(F.col("outcome") == "ok").withColumn(
        "token_hash", F.sha2(F.col("token"), 256))
    owners = device_tokens.groupBy("token_hash").agg(F.min("user_id").alias("_owner"))
    firsts = ok.groupBy("token_hash").agg(F.min(F.struct("ts", "req_id", "user_id")).alias("_f"))
    judged = ok.join(owners, "token_hash", "left").join(firsts, "token_hash", "left")
    creator = F.col("_f.user_id")
    outcome = (
        F.when(F.col("_owner").isNotNull() & (F.col("_owner") == F.col("user_id")),
               F.lit("already yours"))
        .when(F.col("_owner").isNotNull(), F.lit("token is already linked to another user"))
        .when(F.col("_f.req_id") == F.col("req_id"), F.lit("created"))
        .when(creator == F.col("user_id"), F.lit("already yours"))
        .otherwise(F.lit("token is already linked to another user"))
    )
    decided = judged.select("req_id", "token_hash", outcome.alias("_new"))
    return screened.join(decided, "req_id", "left").select(
        "req_id", "user_id", "token_hash",
        F.coalesce("_new", "outcome").alias("outcome"), "ts")


def append_tokens(device_tokens: DataFrame, outcomes: DataFrame) -> DataFrame:
    new = outcomes.filter(F.col("outcome") == "created").select(
        F.col("req_id").alias("id"), "user_id", "token_hash", F.col("ts").alias("created_at"))
    return device_tokens.unionByName(new.join(device_tokens.select("id"), "id", "left_anti"))


# -- friend requests --------------------------------------------------------------------

def _pair(a: Column, b: Column) -> tuple[Column, Column]:
    return F.least(a, b).alias("_lo"), F.greatest(a, b).alias("_hi")


def bad_friend_name(name: Column) -> Column:
    """Whether a friend call's name can't be anyone's."""
    size = F.octet_length(name)
    return (size < 3) | (size > 32) | name.rlike("[ \t\r\n]")


def submit_friend_requests(calls: DataFrame, users: DataFrame, friendships: DataFrame,
                           requests: DataFrame) -> DataFrame:
    """The server's checks in order, then a new pending request.

    A pending request (existing or created by an earlier call) between the
    same two users makes later calls ``already sent`` or ``already received``
    depending on who sent it; the first valid call on a pair without one
    creates it.
    """
    decoded = calls.withColumn("_b", decode_body(F.col("body"), FRIEND_FIELDS)).withColumn(
        "_name", F.when(F.col("_b.ok"), strip_unicode(F.col("_b.username"))))
    targets = users.select(F.col("username").alias("_name"), F.col("id").alias("_target"))
    named = decoded.join(targets, "_name", "left")
    lo, hi = _pair(F.col("user_id"), F.col("_target"))
    named = named.select("*", lo, hi)
    friend_pairs = friendships.select(*_pair(F.col("user_id"), F.col("friend_user_id"))).distinct(
    ).withColumn("_friends", F.lit(True))
    pending = requests.filter(F.col("status") == "pending").select(
        *_pair(F.col("sender_user_id"), F.col("receiver_user_id")), F.col("sender_user_id")
    ).groupBy("_lo", "_hi").agg(F.min("sender_user_id").alias("_pending_sender"))
    full = named.join(friend_pairs, ["_lo", "_hi"], "left").join(pending, ["_lo", "_hi"], "left")

    pre = (
        F.when(F.col("user_id") == 0, F.lit("not logged in"))
        .when(~F.col("_b.ok"), F.lit("invalid JSON"))
        .when(bad_friend_name(F.col("_name")),
              F.lit("username must be 3-32 characters with no spaces"))
        .when(F.col("_target").isNull(), F.lit("user does not exist"))
        .when(F.col("_target") == F.col("user_id"),
              F.lit("cannot send a friend request to yourself"))
        .when(F.col("_friends").isNotNull(), F.lit("already friends"))
    )
    full = full.withColumn("_pre", pre)
    valid = full.filter(F.col("_pre").isNull() & F.col("_pending_sender").isNull())
    firsts = valid.groupBy("_lo", "_hi").agg(
        F.min(F.struct("ts", "req_id", "user_id")).alias("_f"))
    judged = full.join(firsts, ["_lo", "_hi"], "left")
    sender = F.coalesce(F.col("_pending_sender"), F.col("_f.user_id"))
    outcome = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_pending_sender").isNull() & (F.col("_f.req_id") == F.col("req_id")),
              F.lit("created"))
        .when(sender == F.col("user_id"), F.lit("friend request already sent"))
        .otherwise(F.lit("this user already sent you a friend request"))
    )
    return judged.select(
        "req_id",
        F.when(F.col("user_id") > 0, F.col("user_id")).alias("sender_user_id"),
        F.col("_target").alias("receiver_user_id"),
        outcome.alias("outcome"),
        "ts",
    )


def append_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    new = outcomes.filter(F.col("outcome") == "created").select(
        F.col("req_id").alias("id"), "sender_user_id", "receiver_user_id",
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp").alias("responded_at"))
    return requests.unionByName(new.join(requests.select("id"), "id", "left_anti"))


REQUEST_ROUTE = r"^/api/friends/requests/([^/]+)(/accept|/deny)?$"


def resolution() -> tuple[Column, Column]:
    """What a call on a friend request wants, and the request's id (NULL if it isn't one)."""
    action = (
        F.when(F.col("route").endswith("/accept"), F.lit("accept"))
        .when(F.col("route").endswith("/deny"), F.lit("deny"))
        .otherwise(F.lit("cancel"))
    )
    id_text = strip_unicode(F.regexp_extract(F.col("route"), REQUEST_ROUTE, 1))
    parsed = F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint"))
    return action, F.when(parsed > 0, parsed)


def resolve_friend_requests(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Accept, deny (receiver) and cancel (sender) of pending requests.

    The first authorised call on a pending request wins; later ones find it
    handled (accept says so, deny and cancel say not found).
    """
    action, request_id = resolution()
    base = calls.withColumn("action", action).withColumn("request_id", request_id)
    reqs = requests.select(
        F.col("id").alias("_rid"), F.col("sender_user_id").alias("_sender"),
        F.col("receiver_user_id").alias("_receiver"), F.col("status").alias("_status"))
    joined = base.join(reqs, base["request_id"] == reqs["_rid"], "left").drop("_rid")
    role_ok = F.when(F.col("action") == "cancel", F.col("_sender") == F.col("user_id")).otherwise(
        F.col("_receiver") == F.col("user_id"))
    eligible = (F.col("user_id") != 0) & F.col("request_id").isNotNull() & F.col(
        "_status").isNotNull() & role_ok & (F.col("_status") == "pending")
    marked = joined.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    winners = marked.filter("_eligible").groupBy("request_id").agg(
        F.min(order_key()).getField("req_id").alias("_win"))
    full = marked.join(winners, "request_id", "left")
    wins = F.col("_win") == F.col("req_id")
    done = {"accept": "accepted", "deny": "denied", "cancel": "cancelled"}
    success = F.when(F.col("action") == "accept", F.lit(done["accept"])).when(
        F.col("action") == "deny", F.lit(done["deny"])).otherwise(F.lit(done["cancel"]))
    outcome = (
        F.when(F.col("user_id") == 0, F.lit("not logged in"))
        .when(F.col("request_id").isNull(), F.lit("invalid request id"))
        .when(F.coalesce(wins, F.lit(False)), success)
        .when(F.col("action") != "accept", F.lit("friend request not found"))
        .when(F.col("_status").isNull(), F.lit("friend request not found"))
        .when(F.col("_receiver") != F.col("user_id"),
              F.lit("not authorized to accept this request"))
        .otherwise(F.lit("friend request already handled"))
    )
    return full.select("req_id", "request_id", "action", outcome.alias("outcome"), "ts",
                       F.col("_sender").alias("sender_user_id"),
                       F.col("_receiver").alias("receiver_user_id"))


def apply_resolutions(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """New ``friend_requests`` snapshot with the winning calls' status and time."""
    changes = outcomes.filter(F.col("outcome").isin("accepted", "denied", "cancelled")).select(
        F.col("request_id").alias("id"), F.col("outcome").alias("_new_status"),
        F.col("ts").alias("_at"))
    joined = requests.join(changes, "id", "left")
    return joined.select(
        "id", "sender_user_id", "receiver_user_id",
        F.coalesce("_new_status", "status").alias("status"), "created_at",
        F.when(F.col("_new_status").isNotNull(), F.col("_at")).otherwise(
            F.col("responded_at")).alias("responded_at"),
    )


def add_friendships(friendships: DataFrame, resolved: DataFrame) -> DataFrame:
    """Both directions of each accepted request; existing directed rows stay."""
    accepted = resolved.filter(F.col("outcome") == "accepted")
    both = accepted.select(
        F.explode(F.array(
            F.struct(F.col("sender_user_id").alias("user_id"),
                     F.col("receiver_user_id").alias("friend_user_id")),
            F.struct(F.col("receiver_user_id").alias("user_id"),
                     F.col("sender_user_id").alias("friend_user_id")),
        )).alias("_e"), "ts", "req_id",
    ).select("_e.user_id", "_e.friend_user_id", "ts", "req_id")
    first = both.groupBy("user_id", "friend_user_id").agg(
        F.min(order_key()).getField("ts").alias("created_at"))
    new = first.join(friendships.select("user_id", "friend_user_id"),
                     ["user_id", "friend_user_id"], "left_anti")
    return friendships.unionByName(new)


FRIEND_ROUTE = r"^/api/friends/([^/]+)$"


def unfriended_name() -> Column:
    """The trimmed name that an unfriend call's path ends with, without percent escapes."""
    raw = F.replace(F.regexp_extract(F.col("route"), FRIEND_ROUTE, 1), F.lit("+"), F.lit("%2B"))
    return strip_unicode(F.try_url_decode(raw))


def remove_friendships(calls: DataFrame, users: DataFrame, friendships: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Unfriend by name: delete both directions between caller and the named user.

    Returns ``(outcomes, new friendships)``. The first call on a pair that has
    an edge removes it; later calls on the pair find nothing.
    """
    base = calls.withColumn("_name", unfriended_name())
    targets = users.select(F.col("username").alias("_name"), F.col("id").alias("_target"))
    named = base.join(targets, "_name", "left")
    named = named.select("*", *_pair(F.col("user_id"), F.col("_target")))
    edge_pairs = friendships.select(*_pair(F.col("user_id"), F.col("friend_user_id"))).distinct(
    ).withColumn("_has_edge", F.lit(True))
    full = named.join(edge_pairs, ["_lo", "_hi"], "left")
    eligible = (F.col("user_id") != 0) & (F.col("_name") != "") & F.col("_has_edge").isNotNull()
    marked = full.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    winners = marked.filter("_eligible").groupBy("_lo", "_hi").agg(
        F.min(order_key()).getField("req_id").alias("_win"))
    judged = marked.join(winners, ["_lo", "_hi"], "left")
    outcome = (
        F.when(F.col("user_id") == 0, F.lit("not logged in"))
        .when(F.col("_name").isNull() | (F.col("_name") == ""), F.lit("missing username"))
        .when(F.coalesce(F.col("_win") == F.col("req_id"), F.lit(False)), F.lit("removed"))
        .otherwise(F.lit("friend not found in your list"))
    )
    outcomes = judged.select("req_id", "user_id", outcome.alias("outcome"), "_lo", "_hi", "ts")
    removed = outcomes.filter(F.col("outcome") == "removed").select("_lo", "_hi")
    keyed = friendships.select("*", *_pair(F.col("user_id"), F.col("friend_user_id")))
    remaining = keyed.join(removed, ["_lo", "_hi"], "left_anti").select(*friendships.columns)
    return outcomes.drop("_lo", "_hi"), remaining


# -- account erasure --------------------------------------------------------------------

CASCADE = {
    "rep_sessions": ["user_id"],
    "device_tokens": ["user_id"],
    "refresh_tokens": ["user_id"],
    "friendships": ["user_id", "friend_user_id"],
    "friend_requests": ["sender_user_id", "receiver_user_id"],
}


def erase_users(calls: DataFrame, tables: dict[str, DataFrame]
                ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the calling users and cascade through every table referring to them.

    Returns ``(outcome per call, new snapshots)``; the first call of an
    existing user is ``deleted``, any other ``profile not found``.
    """
    users = tables["users"]
    asked = calls.filter(F.col("user_id") > 0)
    known = asked.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    firsts = known.groupBy("user_id").agg(F.min(order_key()).getField("req_id").alias("_win"))
    outcome = calls.join(firsts, "user_id", "left").select(
        "req_id", "user_id",
        F.when(F.col("user_id") <= 0, F.lit("not logged in"))
        .when(F.col("_win") == F.col("req_id"), F.lit("deleted"))
        .otherwise(F.lit("profile not found")).alias("outcome"),
    )
    gone = firsts.select(F.col("user_id").alias("_gone")).distinct()
    new = {"users": users.join(gone, users["id"] == gone["_gone"], "left_anti")}
    for name, cols in CASCADE.items():
        df = tables[name]
        for c in cols:
            df = df.join(gone, df[c] == gone["_gone"], "left_anti")
        new[name] = df
    return outcome, new


# -- constraint audit -------------------------------------------------------------------

REQUIRED = {
    "users": ["id", "username", "created_at"],
    "rep_sessions": ["id", "user_id", "reps", "created_at"],
    "device_tokens": ["id", "user_id", "token_hash", "created_at"],
    "friendships": ["user_id", "friend_user_id", "created_at"],
    "friend_requests": ["id", "sender_user_id", "receiver_user_id", "status", "created_at"],
    "refresh_tokens": ["id", "user_id", "token_hash", "expires_at", "created_at"],
}
USER_REFS = {
    "rep_sessions": ["user_id"],
    "device_tokens": ["user_id"],
    "refresh_tokens": ["user_id"],
    "friendships": ["user_id", "friend_user_id"],
    "friend_requests": ["sender_user_id", "receiver_user_id"],
}


def _row_key(table: str) -> Column:
    if table == "friendships":
        return F.concat_ws(",", F.col("user_id").cast("string"),
                           F.col("friend_user_id").cast("string"))
    return F.col("id").cast("string")


def _report(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     _row_key(table).alias("row_key"))


def _duplicates(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    dup = df.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")
    return _report(df.join(dup, cols, "left_semi"), table, rule)


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row breaking a key, uniqueness, not-null, reference, check or
    pending-pair rule, as ``(table_name, rule, row_key)``."""
    parts = []
    ids = tables["users"].select(F.col("id").alias("_uid")).distinct()
    for table, df in tables.items():
        key = ["user_id", "friend_user_id"] if table == "friendships" else ["id"]
        parts.append(_duplicates(df.filter(F.col(key[0]).isNotNull()), table, key, "duplicate_key"))
        any_null = None
        for c in REQUIRED[table]:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        parts.append(_report(df.filter(any_null), table, "null"))
        for c in USER_REFS.get(table, []):
            orphans = df.filter(F.col(c).isNotNull()).join(ids, df[c] == ids["_uid"], "left_anti")
            parts.append(_report(orphans, table, "missing_user"))
    users = tables["users"]
    parts.append(_duplicates(users.filter(F.col("username").isNotNull()), "users", ["username"],
                             "duplicate_username"))
    for table in ["device_tokens", "refresh_tokens"]:
        df = tables[table].filter(F.col("token_hash").isNotNull())
        parts.append(_duplicates(df, table, ["token_hash"], "duplicate_token_hash"))
    parts.append(_report(tables["rep_sessions"].filter(F.col("reps") < 0), "rep_sessions",
                         "negative_reps"))
    reqs = tables["friend_requests"]
    parts.append(_report(reqs.filter(F.col("status").isNotNull() & ~F.col("status").isin(
        *FRIEND_STATUSES)), "friend_requests", "bad_status"))
    fr = tables["friendships"]
    parts.append(_report(fr.filter(F.col("user_id") == F.col("friend_user_id")), "friendships",
                         "self_edge"))
    parts.append(_report(reqs.filter(F.col("sender_user_id") == F.col("receiver_user_id")),
                         "friend_requests", "self_edge"))
    pend = reqs.filter(F.col("status") == "pending").select(
        "*", *_pair(F.col("sender_user_id"), F.col("receiver_user_id")))
    parts.append(_duplicates(pend.filter(F.col("_lo").isNotNull()), "friend_requests",
                             ["_lo", "_hi"], "duplicate_pending_pair"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
