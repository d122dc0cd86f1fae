"""Leaderboards and the friend graph: calendar rules, small cases and reference SQL."""

import datetime as dt
import json
import os

import pytest

from compare import assert_same, data_root
from repflow.functions.timecols import month_cutoff, window_cutoff
from repflow.plans import social, social_sql
from repflow.schemas import TABLES

UTC = dt.timezone.utc


def test_window_cutoffs():
    as_of = dt.datetime(2026, 1, 9, 12, 0, tzinfo=UTC)
    assert window_cutoff(as_of, "minute") == dt.datetime(2026, 1, 9, 11, 59, tzinfo=UTC)
    assert window_cutoff(as_of, "30s") == dt.datetime(2026, 1, 9, 11, 59, 30, tzinfo=UTC)
    assert window_cutoff(as_of, "month") == dt.datetime(2025, 12, 9, 12, 0, tzinfo=UTC)
    assert window_cutoff(as_of, "year") == window_cutoff(as_of, "month")
    assert month_cutoff(dt.datetime(2026, 3, 31, 8, 30)) == dt.datetime(2026, 3, 3, 8, 30)


def reps_table(spark, rows):
    return spark.createDataFrame(
        [(i, u, n, None, None, t) for i, (u, n, t) in enumerate(rows)], TABLES["rep_sessions"])


def test_badges_positions_are_unique(spark, sf001):
    out = social.leaderboard_badges(spark, sf001).collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    assert all((r.streak_badge or "").endswith("d streak") or r.streak_badge is None for r in out)


SQL = {
    "window_totals": social_sql.WINDOW_TOTALS,
    "daily_activity": social_sql.DAILY_ACTIVITY,
    "current_streaks": social_sql.CURRENT_STREAKS,
    "founders": social_sql.FOUNDERS,
    "global_leaderboard": social_sql.GLOBAL_LEADERBOARD,
    "friends_leaderboard": social_sql.FRIENDS_LEADERBOARD,
    "leaderboard_badges": social_sql.LEADERBOARD_BADGES,
    "friend_counts": social_sql.FRIEND_COUNTS,
    "user_profiles": social_sql.USER_PROFILES,
    "friend_lists": social_sql.FRIEND_LISTS,
    "pending_friend_requests": social_sql.PENDING_FRIEND_REQUESTS,
}
ORDERED = {"founders", "global_leaderboard", "friends_leaderboard", "leaderboard_badges",
           "pending_friend_requests"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same(getattr(social, name)(spark, data_dir), data_dir, SQL[name],
                       ordered=name in ORDERED) > 0


def test_short_boards_and_profile_lookup(spark, sf001):
    board = social.global_leaderboard_windows(spark, sf001).collect()
    totals = {key: {r.username: r.total_reps for r in board if r.window_key == key}
              for key in ("30s", "minute")}
    assert totals["30s"].keys() == totals["minute"].keys()
    assert all(n <= totals["minute"][name] for name, n in totals["30s"].items())
    assert sorted(r.position for r in board if r.window_key == "30s") == list(
        range(1, len(totals["30s"]) + 1))
    assert social.friends_leaderboard_windows(spark, sf001).count() >= len(board)
    name = social.profile_lookup(spark, sf001).collect()[0].username
    found = social.profile_lookup(spark, sf001, username=f" {name}\t").collect()
    assert [r.username for r in found] == [name] and not found[0].is_self
    assert social.profile_lookup(spark, sf001, username="no such user").count() == 0
    assert social.profile_lookup(spark, sf001, viewer_id=0, username=name).count() == 0
