"""Request-log jobs: apply API calls to the social tables in bulk.

Each job reads the request log and the current table exports, returns one
outcome row per call and writes the changed tables as new snapshots (a new
folder per run; inputs are never modified).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.operators import ingest as I
from repflow.schemas import SOCIAL_TABLES
from repflow.session import workspace_path
from repflow.sources.tables import load_table, load_tables

REPS_ROUTE = r"^/api/reps$"
REGISTER_ROUTE = r"^/api/auth/register$"
TOKEN_ROUTE = r"^/api/device-tokens/register$"
FRIENDS_ROUTE = r"^/api/friends$"
RESOLVE_POST_ROUTE = r"^/api/friends/requests/[^/]+/(accept|deny)$"
RESOLVE_DELETE_ROUTE = r"^/api/friends/requests/[^/]+$"
PROFILE_ROUTE = r"^/api/profiles/me$"


def write_snapshot(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write a table snapshot to a fresh folder and return it read back."""
    path = workspace_path(spark, "snapshots", table)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _calls(spark: SparkSession, data_dir: str, method: str, route: str) -> DataFrame:
    return I.calls_to(load_table(spark, data_dir, "api_requests"), method, route)


def _resolve_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load_table(spark, data_dir, "api_requests")
    return I.calls_to(log, "POST", RESOLVE_POST_ROUTE).unionByName(
        I.calls_to(log, "DELETE", RESOLVE_DELETE_ROUTE))


# -- rep submissions --------------------------------------------------------------------

def attribute_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _calls(spark, data_dir, "POST", REPS_ROUTE)
    out = I.attribute_submissions(calls, load_table(spark, data_dir, "device_tokens"))
    return out.select("req_id", "user_id", "outcome")


def validate_rep_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_rep_payloads(_calls(spark, data_dir, "POST", REPS_ROUTE))


def ingest_rep_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per submission; created rows are appended to a new rep_sessions snapshot."""
    calls = _calls(spark, data_dir, "POST", REPS_ROUTE)
    outcomes = I.ingest_reps(calls, load_table(spark, data_dir, "device_tokens"))
    path = workspace_path(spark, "ingest", "outcomes")
    outcomes.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    write_snapshot(spark, I.append_reps(load_table(spark, data_dir, "rep_sessions"), stored),
                   "rep_sessions")
    return stored.select("req_id", "user_id", "reps", "source", "scope", "outcome")


# -- sign-ups and tokens ------------------------------------------------------------------

def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = _calls(spark, data_dir, "POST", REGISTER_ROUTE)
    users = load_table(spark, data_dir, "users")
    outcomes = I.register_users(calls, users).cache()
    write_snapshot(spark, I.append_users(users, outcomes), "users")
    return outcomes.select("req_id", "username", "user_id", "outcome")


def screen_device_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    out = I.screen_tokens(_calls(spark, data_dir, "POST", TOKEN_ROUTE))
    return out.select("req_id", "user_id", "token", "outcome")


def register_device_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = load_table(spark, data_dir, "device_tokens")
    screened = I.screen_tokens(_calls(spark, data_dir, "POST", TOKEN_ROUTE))
    outcomes = I.register_tokens(screened, tokens).cache()
    write_snapshot(spark, I.append_tokens(tokens, outcomes), "device_tokens")
    return outcomes.select("req_id", "user_id", "token_hash", "outcome")


# -- friend graph -------------------------------------------------------------------------

def submit_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "friendships", "friend_requests")
    calls = _calls(spark, data_dir, "POST", FRIENDS_ROUTE)
    outcomes = I.submit_friend_requests(calls, t["users"], t["friendships"],
                                        t["friend_requests"]).cache()
    write_snapshot(spark, I.append_requests(t["friend_requests"], outcomes), "friend_requests")
    return outcomes.select("req_id", "sender_user_id", "receiver_user_id", "outcome")


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.resolve_friend_requests(_resolve_calls(spark, data_dir),
                                     load_table(spark, data_dir, "friend_requests"))


def resolve_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = _resolved(spark, data_dir).cache()
    requests = load_table(spark, data_dir, "friend_requests")
    write_snapshot(spark, I.apply_resolutions(requests, outcomes), "friend_requests")
    return outcomes.select("req_id", "request_id", "action", "outcome")


def add_accepted_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    friendships = load_table(spark, data_dir, "friendships")
    return write_snapshot(spark, I.add_friendships(friendships, _resolved(spark, data_dir)),
                          "friendships")


def remove_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "friendships")
    calls = _calls(spark, data_dir, "DELETE", I.FRIEND_ROUTE)
    outcomes, remaining = I.remove_friendships(calls, t["users"], t["friendships"])
    outcomes = outcomes.cache()
    write_snapshot(spark, remaining, "friendships")
    return outcomes.select("req_id", "user_id", "outcome")


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade account deletions; writes all six snapshots and the per-call
    outcomes, returns row counts before and after per table."""
    tables = load_tables(spark, data_dir, *SOCIAL_TABLES)
    calls = _calls(spark, data_dir, "DELETE", PROFILE_ROUTE)
    outcomes, new = I.erase_users(calls, tables)
    outcomes.write.mode("errorifexists").parquet(workspace_path(spark, "erase", "outcomes"))
    # A row of zeros for each table, so that empty tables are reported too.
    sides = spark.createDataFrame([(name, 0, 0) for name in SOCIAL_TABLES],
                                  "table_name string, _before int, _after int")
    for name in SOCIAL_TABLES:
        after = write_snapshot(spark, new[name], name)
        both = tables[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_before"),
                                   F.lit(0).alias("_after")).unionByName(
            after.select(F.lit(name).alias("table_name"), F.lit(0).alias("_before"),
                         F.lit(1).alias("_after")))
        sides = sides.unionByName(both)
    return sides.groupBy("table_name").agg(
        F.sum("_before").cast("bigint").alias("rows_before"),
        F.sum("_after").cast("bigint").alias("rows_after"),
    )


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.audit_constraints(load_tables(spark, data_dir, *SOCIAL_TABLES))
