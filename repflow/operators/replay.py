"""Replay of a request log in true order, as joins instead of a loop over calls.

Every call has a position in the log. What a call can meet -- an account and its name, a
device token, a friend request, a friendship -- exists from one position (``since``) until
another (``until``), and a call sees it if ``since < at <= until``. Two facts make these
intervals computable in bulk:

* When a thing would end is known before it is known whether it came into being: a token
  ends with its owner's account, a request with its first valid answer, a friendship with
  the next unfriend call of the two.
* A name, a token or a pair of users is free or held. Of the calls that want it, the first
  one after its release gets it. ``holders`` finds these in turns, one for each time that
  the same thing changes hands again; each turn is a grouped minimum.

A call by an account that no longer exists can't insert rows: the database refuses them, and
the caller gets 'server error'. All rows of the tables exist before the first call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repflow.functions.jsonbody import AUTH_FIELDS, FRIEND_FIELDS, decode_body
from repflow.functions.text import strip_unicode
from repflow.operators import ingest as I
from repflow.operators.keyed import carry_last
from repflow.operators.ranking import with_global_position

NEVER = (1 << 63) - 1
ROUTES = {
    "register": [("POST", r"^/api/auth/register$")],
    "device_token": [("POST", r"^/api/device-tokens/register$")],
    "reps": [("POST", r"^/api/reps$")],
    "friend_request": [("POST", r"^/api/friends$")],
    "resolve_request": [("POST", r"^/api/friends/requests/[^/]+/(accept|deny)$"),
                        ("DELETE", r"^/api/friends/requests/[^/]+$")],
    "unfriend": [("DELETE", I.FRIEND_ROUTE)],
    "delete_profile": [("DELETE", r"^/api/profiles/me$")],
}


def cut(df: DataFrame) -> DataFrame:
    """Store a step in the checkpoint folder, so that later steps read it."""
    return df.checkpoint(eager=True)


def seen(since: str = "since", until: str = "until") -> Column:
    return (F.col(since) < F.col("at")) & (F.col("at") <= F.col(until))


def as_of(calls: DataFrame, lives: DataFrame, key: str) -> DataFrame:
    """``calls`` with ``life``: the row of ``lives`` with their ``key`` that they see, or NULL.

    Lives of a key don't overlap, so it is the last one that began.
    """
    began = lives.select(key, F.col("since").alias("at"), F.struct(*lives.columns).alias("_life"))
    asking = calls.select(key, "at", F.struct(*calls.columns).alias("_call"))
    found = carry_last(asking.unionByName(began, allowMissingColumns=True), key, "at", "_life", "life")
    life = F.when(seen("life.since", "life.until"), F.col("life"))
    return found.where("_call is not null").select("_call.*", life.alias("life"))


def next_after(rows: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``next``, the first position after ``at`` in ``events`` of their ``key``."""
    coming = events.select(key, (-F.col("at")).alias("_back"), F.col("at").alias("_event"))
    asking = rows.select(key, (-F.col("at")).alias("_back"), F.struct(*rows.columns).alias("_row"))
    found = carry_last(asking.unionByName(coming, allowMissingColumns=True), key, "_back", "_event",
                       "next")
    return found.where("_row is not null").select("_row.*", F.coalesce("next", F.lit(NEVER)).alias("next"))


def holders(wishes: DataFrame, taken: DataFrame, key: str) -> DataFrame:
    """Which ``wishes`` (``key``, ``at``, ``until``, ``id``) are granted.

    A key in ``taken`` is held until ``until``. The first wish after a release holds the key
    until its own ``until``.
    """
    granted, free = [], taken.select(key, F.col("until").alias("_free"))
    while True:
        wishes = cut(wishes.join(free, key, "left").where("_free is null or at > _free").drop("_free"))
        first = cut(wishes.groupBy(key).agg(F.min(F.struct("at", "until", "id")).alias("w"))
                    .select(key, "w.*"))
        if first.isEmpty():
            break
        granted.append(first)
        free = first.select(key, F.col("until").alias("_free"))
    result = wishes.select(key, "at", "until", "id")
    for first in granted:
        result = result.unionByName(first)
    return result


def named_lives(accounts: DataFrame) -> DataFrame:
    return accounts.select("name", "since", "until", F.col("id").alias("holder"))


def with_caller(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """``alive``: whether the calling account exists; ``leaves``: when it ends."""
    known = accounts.select(F.col("id").alias("user_id"), "since", F.col("until").alias("leaves"))
    return calls.join(known, "user_id", "left").withColumn(
        "alive", F.coalesce(seen("since", "leaves"), F.lit(False))).drop("since")


def replay_accounts(signups: DataFrame, leaving: DataFrame, users: DataFrame
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes of sign-ups and deletions, and every account's ``id``, ``name`` and life."""
    body = decode_body(F.col("body"), AUTH_FIELDS, null_body=False)
    read = cut(signups.withColumn("_b", body).select(
        "req_id", "at", F.col("_b.ok").alias("ok"), strip_unicode(F.col("_b.username")).alias("name")))
    valid = read.where("ok and octet_length(name) >= 3")
    born = users.select("id", F.col("username").alias("name"), F.lit(0).cast("bigint").alias("since")
                        ).unionByName(valid.select(F.col("req_id").alias("id"), "name",
                                                   F.col("at").alias("since")))
    ends = (born.join(leaving.select(F.col("user_id").alias("id"), "at"), "id").where("at > since")
            .groupBy("id", "since").agg(F.min("at").alias("until")))
    born = cut(born.join(ends, ["id", "since"], "left").withColumn(
        "until", F.coalesce("until", F.lit(NEVER))))
    taken = born.where("since = 0").groupBy("name").agg(F.max("until").alias("until"))
    created = holders(born.where("since > 0").withColumnRenamed("since", "at"), taken, "name")
    accounts = cut(born.where("since = 0").unionByName(created.withColumnRenamed("at", "since")))

    outcome = (F.when(~F.col("ok"), "invalid JSON")
               .when(F.octet_length("name") < 3, "username must be at least 3 characters")
               .when(F.col("id").isNotNull(), "created").otherwise("username already taken"))
    signed = read.join(created.select("at", "id"), "at", "left").select(
        "req_id", outcome.alias("outcome"))
    left = leaving.join(accounts.select(F.col("until").alias("at"), "id"), "at", "left").select(
        "req_id", F.when(F.col("user_id") <= 0, "not logged in")
        .when(F.col("id").isNotNull(), "deleted").otherwise("profile not found").alias("outcome"))
    return signed, left, accounts


def replay_tokens(calls: DataFrame, tokens: DataFrame, accounts: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Outcomes of token registrations, and every token's hash, owner and life."""
    read = I.screen_tokens(calls).join(calls.select("req_id", "at"), "req_id").withColumn(
        "token_hash", F.when(F.col("outcome") == "ok", F.sha2("token", 256)))
    read = cut(with_caller(read, accounts))
    ends = accounts.select(F.col("id").alias("user_id"), "until")
    first = tokens.join(ends, "user_id", "left").groupBy("token_hash").agg(F.min(F.struct(
        F.lit(0).cast("bigint").alias("since"), F.coalesce("until", F.lit(NEVER)).alias("until"),
        F.col("user_id").alias("owner"))).alias("t")).select("token_hash", "t.*")
    wishes = read.where("outcome = 'ok' and alive").select(
        "token_hash", "at", F.col("leaves").alias("until"), F.struct("req_id", "user_id").alias("id"))
    created = holders(wishes, first, "token_hash")
    lives = cut(first.withColumn("id", F.lit(None).cast("bigint")).unionByName(created.select(
        "token_hash", F.col("at").alias("since"), "until", F.col("id.user_id").alias("owner"),
        F.col("id.req_id").alias("id"))))
    asked = as_of(read.where("outcome = 'ok'").select("token_hash", "at", "req_id", "user_id"),
                  lives, "token_hash").join(
        created.select("at", F.lit(True).alias("new")), "at", "left")
    judged = asked.select("req_id", F.when(F.col("new"), "created")
                          .when(F.col("life.owner") == F.col("user_id"), "already yours")
                          .when(F.col("life").isNotNull(), "token is already linked to another user")
                          .otherwise("server error").alias("outcome"))
    refused = read.where("outcome != 'ok'").select("req_id", "outcome")
    return refused.unionByName(judged), lives


def replay_reps(calls: DataFrame, tokens: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcomes of rep submissions, with the values of the rows they create."""
    token = strip_unicode("device_token")
    keyed = with_caller(calls, accounts).select(
        "req_id", "at", "ts", "user_id", "alive", token.alias("token"),
        F.when(F.col("user_id") <= 0, F.sha2(token, 256)).alias("token_hash"))
    sent = keyed.where("token_hash is not null")
    owned = as_of(sent, tokens, "token_hash").select(
        *sent.columns, F.col("life.owner").alias("owner")).unionByName(
        keyed.where("token_hash is null").withColumn("owner", F.lit(None).cast("bigint")))
    checked = I.validate_rep_payloads(calls.select("req_id", "body")).withColumnRenamed(
        "outcome", "payload")
    logged_in = F.col("user_id") > 0
    outcome = (F.when(~logged_in & (F.coalesce("token", F.lit("")) == ""), "missing device token")
               .when(~logged_in & F.col("owner").isNull(), "invalid device token")
               .when(F.col("payload") != "ok", F.col("payload"))
               .when(logged_in & ~F.col("alive"), "server error").otherwise("created"))
    return owned.join(checked, "req_id").select(
        "req_id", "ts", F.when(logged_in, F.col("user_id")).otherwise(F.col("owner")).alias("user_id"),
        "reps", "source", "scope", outcome.alias("outcome"))


def pair(one: str, two: str) -> Column:
    return F.struct(F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).alias("pair")


def replay_friends(asking: DataFrame, answering: DataFrame, parting: DataFrame, accounts: DataFrame,
                   friendships: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Outcomes of all calls on requests and friendships, and what these become."""
    names = named_lives(accounts)
    ends = accounts.select("id", "until")

    def with_death(df: DataFrame, one: str, two: str) -> DataFrame:
        """``death``: when the first of two accounts ends."""
        for name, side in (("_one", one), ("_two", two)):
            df = df.join(ends.select(F.col("id").alias(side), F.col("until").alias(name)), side, "left")
        return df.withColumn("death", F.coalesce(F.least("_one", "_two"), F.lit(NEVER))).drop(
            "_one", "_two")

    body = decode_body(F.col("body"), FRIEND_FIELDS)
    asked = asking.withColumn("_b", body).select(
        "req_id", "at", "ts", "user_id", F.col("_b.ok").alias("ok"),
        strip_unicode(F.col("_b.username")).alias("name"))
    asked = with_caller(as_of(asked, names, "name"), accounts).withColumn(
        "receiver", F.col("life.holder"))
    refusal = (F.when(F.col("user_id") == 0, "not logged in").when(~F.col("ok"), "invalid JSON")
               .when(I.bad_friend_name(F.col("name")), "username must be 3-32 characters with no spaces")
               .when(F.col("receiver").isNull(), "user does not exist")
               .when(F.col("receiver") == F.col("user_id"),
                     "cannot send a friend request to yourself")
               .when(~F.col("alive"), "server error"))
    asked = cut(asked.select("req_id", "at", "ts", "user_id", "receiver", pair("user_id", "receiver"),
                             F.least("leaves", "life.until").alias("death"), refusal.alias("refusal")))

    # All requests there are or can come to be, with their first valid answer.
    old = with_death(requests.select(
        "id", F.col("sender_user_id").alias("sender"), F.col("receiver_user_id").alias("receiver"),
        "status", F.lit(0).cast("bigint").alias("since")), "sender", "receiver")
    wished = asked.where("refusal is null").select(
        F.col("req_id").alias("id"), F.col("user_id").alias("sender"), "receiver",
        F.lit("pending").alias("status"), F.col("at").alias("since"), "death")
    possible = old.unionByName(wished)
    action, request_id = I.resolution()
    answers = cut(answering.select("req_id", "at", "ts", "user_id", action.alias("action"),
                                   request_id.alias("id")))
    by = F.when(F.col("action") == "cancel", F.col("sender")).otherwise(F.col("receiver"))
    first = (answers.join(possible, "id").where((F.col("user_id") == by) & (F.col("status") == "pending")
                                                & (F.col("at") > F.col("since")) & (F.col("at") < F.col("death")))
             .groupBy("id").agg(F.min(F.struct("at", "action", "ts")).alias("answer")))
    possible = cut(possible.join(first, "id", "left").withColumn("pair", pair("sender", "receiver")))

    # Friendships there are or can come to be, until the next unfriend call of the two.
    ways = parting.select("req_id", "at", "user_id", I.unfriended_name().alias("name"))
    ways = cut(as_of(ways, names, "name").select(
        "req_id", "at", "user_id", "name", pair("user_id", "life.holder")))
    was = with_death(friendships.select("user_id", "friend_user_id"), "user_id", "friend_user_id").groupBy(
        pair("user_id", "friend_user_id")).agg(F.min("death").alias("death"))
    bonds = (possible.where("answer.action = 'accept'")
             .select("pair", F.col("answer.at").alias("at"), "death", "id")
             .unionByName(was.select("pair", F.lit(0).cast("bigint").alias("at"), "death",
                                     F.lit(None).cast("bigint").alias("id"))))
    bonds = cut(next_after(bonds, ways.where("pair.low is not null and pair.high is not null"), "pair")
                .select("pair", F.col("at").alias("since"), F.least("next", "death").alias("until"), "id"))

    # A pair is held by a pending request and then by the friendship that it leads to.
    held = possible.where("status = 'pending'").join(
        bonds.where("id is not null").select("id", F.col("until").alias("bond")), "id", "left").select(
        "pair", "since", "id", F.coalesce("bond", F.least("answer.at", "death")).alias("until"))
    taken = held.where("since = 0").select("pair", "until").unionByName(
        bonds.where("id is null").select("pair", "until")).groupBy("pair").agg(
        F.max("until").alias("until"))
    created = holders(held.where("since > 0").withColumnRenamed("since", "at"), taken, "pair")
    real = cut(possible.where("since = 0").unionByName(
        possible.where("since > 0").join(created.select("id"), "id", "left_semi")))
    lives = cut(bonds.where("id is null").unionByName(
        bonds.join(real.select("id"), "id", "left_semi")))

    # What the calls that were turned down met.
    open_ = asked.where("refusal is null").select("req_id", "at", "user_id", "pair").join(
        created.select(F.col("id").alias("req_id")), "req_id", "left_anti")
    pending = real.where("status = 'pending'").select(
        "pair", "since", F.least("answer.at", "death").alias("until"), "sender")
    met = as_of(as_of(open_, lives, "pair").withColumn("friends", F.col("life").isNotNull()).drop("life"),
                pending, "pair")
    sent = (
        asked.where("refusal is not null").select("req_id", F.col("refusal").alias("outcome"))
        .unionByName(created.select(F.col("id").alias("req_id"), F.lit("created").alias("outcome")))
        .unionByName(met.select("req_id", F.when(F.col("friends"), "already friends").when(
            F.col("life.sender") == F.col("user_id"), "friend request already sent").otherwise(
            "this user already sent you a friend request").alias("outcome"))))

    there = answers.join(real.select("id", "since", "death", "receiver", "answer"), "id", "left")
    exists = F.coalesce(seen("since", "death"), F.lit(False))
    done = F.when(F.col("answer.at") == F.col("at"), F.col("action"))
    resolved = there.select("req_id", (
        F.when(F.col("user_id") == 0, "not logged in").when(F.col("id").isNull(), "invalid request id")
        .when(done == "accept", "accepted").when(done == "deny", "denied")
        .when(done == "cancel", "cancelled")
        .when((F.col("action") != "accept") | ~exists, "friend request not found")
        .when(F.col("receiver") != F.col("user_id"), "not authorized to accept this request")
        .otherwise("friend request already handled")).alias("outcome"))
    over = lives.select(F.col("until").alias("at"), "pair", F.lit(True).alias("ended")).distinct()
    parted = ways.join(over, ["at", "pair"], "left").select("req_id", (
        F.when(F.col("user_id") == 0, "not logged in")
        .when(F.coalesce("name", F.lit("")) == "", "missing username")
        .when(F.col("ended"), "removed").otherwise("friend not found in your list")).alias("outcome"))

    status = F.when(F.col("answer").isNull(), F.col("status")).otherwise(F.element_at(F.create_map(
        *map(F.lit, ("accept", "accepted", "deny", "denied", "cancel", "cancelled"))), F.col("answer.action")))
    made = requests.select("id", "created_at", "responded_at").unionByName(asked.select(
        F.col("req_id").alias("id"), F.col("ts").alias("created_at")), allowMissingColumns=True)
    left_requests = real.where(F.col("death") == NEVER).join(made, "id").select(
        "id", F.col("sender").alias("sender_user_id"), F.col("receiver").alias("receiver_user_id"),
        status.alias("status"), "created_at",
        F.coalesce("answer.ts", "responded_at").alias("responded_at"))

    lasting = lives.where(F.col("until") == NEVER)
    kept = friendships.withColumn("pair", pair("user_id", "friend_user_id")).join(
        lasting.where("id is null").select("pair"), "pair", "left_semi").select(friendships.columns)
    both = lasting.join(real.select("id", "answer"), "id").select(F.explode(F.array(
        F.struct(F.col("pair.low").alias("user_id"), F.col("pair.high").alias("friend_user_id"),
                 F.col("answer.ts").alias("created_at")),
        F.struct(F.col("pair.high").alias("user_id"), F.col("pair.low").alias("friend_user_id"),
                 F.col("answer.ts").alias("created_at")))).alias("way")).select("way.*")
    added = both.join(kept, ["user_id", "friend_user_id"], "left_anti")
    return {"friend_request": sent, "resolve_request": resolved, "unfriend": parted,
            "friend_requests": left_requests, "friendships": kept.unionByName(added)}


def replay(log: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Outcome per state-changing call (``req_id, kind, outcome``) and the tables after the log.

    ``tables`` holds the six social tables as they were before the first call.
    """
    calls = with_global_position(I.unique_calls(log), [F.col("ts"), F.col("req_id")], "at")

    def of(kind: str) -> DataFrame:
        match = F.lit(False)
        for method, route in ROUTES[kind]:
            match = match | ((F.col("method") == method) & F.col("route").rlike(route))
        return calls.where(match)

    users = tables["users"]
    outcomes = {}
    outcomes["register"], outcomes["delete_profile"], accounts = replay_accounts(
        of("register"), of("delete_profile"), users)
    outcomes["device_token"], tokens = replay_tokens(
        of("device_token"), tables["device_tokens"], accounts)
    submitted = outcomes["reps"] = cut(replay_reps(of("reps"), tokens, accounts))
    friends = replay_friends(
        of("friend_request"), of("resolve_request"), of("unfriend"), accounts, tables["friendships"],
        tables["friend_requests"])
    outcomes |= {kind: friends[kind] for kind in ("friend_request", "resolve_request", "unfriend")}

    gone = accounts.where(F.col("until") != NEVER).select(F.col("id").alias("user_id"))
    when = calls.select(F.col("req_id").alias("id"), F.col("ts").alias("created_at"))
    new_reps = submitted.where("outcome = 'created'").select(
        F.col("req_id").alias("id"), "user_id", "reps", "scope", "source", F.col("ts").alias("created_at"))
    new_tokens = tokens.where("id is not null").select("id", F.col("owner").alias("user_id"), "token_hash")
    new_users = accounts.where("since > 0").select("id", F.col("name").alias("username"))
    final = {
        "users": users.unionByName(new_users.join(when, "id")).join(
            gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "rep_sessions": tables["rep_sessions"].unionByName(new_reps).join(gone, "user_id", "left_anti"),
        "device_tokens": tables["device_tokens"].unionByName(new_tokens.join(when, "id")).join(
            gone, "user_id", "left_anti"),
        "refresh_tokens": tables["refresh_tokens"].join(gone, "user_id", "left_anti"),
        "friendships": friends["friendships"], "friend_requests": friends["friend_requests"],
    }
    result = None
    for kind in ROUTES:
        part = outcomes[kind].select("req_id", F.lit(kind).alias("kind"), "outcome")
        result = part if result is None else result.unionByName(part)
    return result, {name: final[name].select(tables[name].columns) for name in tables}
