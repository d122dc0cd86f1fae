"""Leaderboard, profile and friend-graph jobs over the social tables.

``as_of`` defaults to the newest submission, and rows created after it are
ignored, so a job over a table export answers as the server would have at
that moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.functions.text import strip_unicode
from repflow.functions.timecols import as_utc
from repflow.operators import social as L
from repflow.operators.ranking import with_global_position
from repflow.session import workspace_path
from repflow.sources.tables import load_table, load_tables

DEFAULT_WINDOW = "month"
DEFAULT_VIEWER = 1
SHORT_WINDOWS = ["30s", "minute"]


def _as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None) -> dt.datetime:
    return as_utc(as_of) if as_of else L.default_as_of(load_table(spark, data_dir, "rep_sessions"))


def window_totals(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW,
                  as_of: dt.datetime | None = None) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "rep_sessions")
    return L.window_totals(t["users"], t["rep_sessions"], _as_of(spark, data_dir, as_of), window)


def daily_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
                   ) -> DataFrame:
    reps = load_table(spark, data_dir, "rep_sessions")
    return L.daily_activity(reps, _as_of(spark, data_dir, as_of))


def current_streaks(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
                    ) -> DataFrame:
    reps = load_table(spark, data_dir, "rep_sessions")
    return L.current_streaks(reps, _as_of(spark, data_dir, as_of))


def founders(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    tokens = load_table(spark, data_dir, "device_tokens")
    return L.founders(tokens, _as_of(spark, data_dir, as_of))


def global_leaderboard(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW,
                       as_of: dt.datetime | None = None) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "rep_sessions", "device_tokens")
    return L.leaderboard(t["users"], t["rep_sessions"], t["device_tokens"],
                         _as_of(spark, data_dir, as_of), window)


def friends_leaderboard(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW,
                        as_of: dt.datetime | None = None) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "rep_sessions", "device_tokens", "friendships")
    when = _as_of(spark, data_dir, as_of)
    board = L.leaderboard_with_ids(t["users"], t["rep_sessions"], t["device_tokens"], when, window)
    return L.friends_leaderboard(board, t["users"], t["friendships"], when)


def global_leaderboard_windows(spark: SparkSession, data_dir: str,
                               as_of: dt.datetime | None = None) -> DataFrame:
    """The global board for the last 30 seconds and the last minute, with places."""
    when = _as_of(spark, data_dir, as_of)
    boards = [
        with_global_position(global_leaderboard(spark, data_dir, key, when), L.board_order())
        .select(F.lit(key).alias("window_key"), "position", *L.BOARD_COLUMNS)
        for key in SHORT_WINDOWS
    ]
    return boards[0].unionByName(boards[1])


def friends_leaderboard_windows(spark: SparkSession, data_dir: str,
                                as_of: dt.datetime | None = None) -> DataFrame:
    """Every viewer's friends board for the last 30 seconds and the last minute."""
    when = _as_of(spark, data_dir, as_of)
    boards = [
        friends_leaderboard(spark, data_dir, key, when)
        .select(F.lit(key).alias("window_key"), "viewer_id", *L.BOARD_COLUMNS)
        for key in SHORT_WINDOWS
    ]
    return boards[0].unionByName(boards[1]).orderBy("window_key", "viewer_id", *L.board_order())


def profile_lookup(spark: SparkSession, data_dir: str, viewer_id: int = DEFAULT_VIEWER,
                   username: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """One profile card for a name as typed; no row for an unknown name or no viewer.

    White space around the name is dropped. Without a name, the card is that of the user
    with the lowest id above the viewer's.
    """
    t = load_tables(spark, data_dir, "users", "rep_sessions", "device_tokens", "friendships")
    if username is None:
        found = t["users"].where(F.col("id") > viewer_id).orderBy("id").select("username").first()
    else:
        found = spark.range(1).select(strip_unicode(F.lit(username))).first()
    name = found[0] if found and viewer_id else ""
    users = t["users"].where(F.lit(bool(name)))
    return L.profiles(users, t["rep_sessions"], t["device_tokens"], t["friendships"],
                      _as_of(spark, data_dir, as_of), viewer_id, name)


def leaderboard_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rank_and_badge(global_leaderboard(spark, data_dir))


def friend_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None
                  ) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "friendships")
    return L.friend_counts(t["users"], t["friendships"], _as_of(spark, data_dir, as_of))


def user_profiles(spark: SparkSession, data_dir: str, viewer_id: int = DEFAULT_VIEWER,
                  as_of: dt.datetime | None = None) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "rep_sessions", "device_tokens", "friendships")
    return L.profiles(t["users"], t["rep_sessions"], t["device_tokens"], t["friendships"],
                      _as_of(spark, data_dir, as_of), viewer_id)


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "friendships")
    return L.friend_lists(t["users"], t["friendships"])


def pending_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir, "users", "friend_requests")
    return L.pending_requests(t["users"], t["friend_requests"])


def export_leaderboard_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Write the board as JSON lines in board order and return ``(position, json)``."""
    lines = L.feed_lines(global_leaderboard(spark, data_dir))
    out_dir = out_dir or workspace_path(spark, "feeds", "leaderboard")
    lines.orderBy("position").select("json").write.mode("errorifexists").text(out_dir)
    return lines.orderBy("position")


def export_profile_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Write every profile card as one JSON line and return ``(username, json)``."""
    cards = L.profile_json(user_profiles(spark, data_dir)).select("username", "json")
    out_dir = out_dir or workspace_path(spark, "feeds", "profiles")
    cards.orderBy("username").select("json").write.mode("errorifexists").text(out_dir)
    return cards


def export_friends_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Write every user's friends page as one JSON line and return ``(user_id, json)``."""
    t = load_tables(spark, data_dir, "users", "friendships", "friend_requests")
    pages = L.friends_json(t["users"], t["friendships"], t["friend_requests"])
    out_dir = out_dir or workspace_path(spark, "feeds", "friends")
    pages.orderBy("user_id").select("json").write.mode("errorifexists").text(out_dir)
    return pages
