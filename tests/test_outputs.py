"""Written outputs: capture CSV round trip, leaderboard feed, stage tables, log replay."""

import datetime as dt
import glob
import json
import os
import tempfile
from repflow.plans import replay, sensor, social
from repflow.schemas import TABLES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_feed_lines_are_valid_json_in_board_order(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    out = social.export_leaderboard_feed(spark, sf001, f"{folder}/feed")
    files = sorted(glob.glob(f"{folder}/feed/part-*"))
    lines = [ln for f in files for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == out.count() > 0
    board = [(r.username, r.total_reps) for r in social.global_leaderboard(spark, sf001).collect()]
    decoded = [json.loads(ln) for ln in lines]
    assert [(d["username"], d["totalReps"]) for d in decoded] == board
    assert list(decoded[0]) == ["username", "totalReps", "streakDays", "isFounder"]


def test_stage_tables_reload_from_both_layouts(spark, sf001):
    counts = {(r.stage, r.format): r.rows for r in sensor.store_stage_tables(spark, sf001).collect()}
    for stage in ["prepared_samples", "windows", "rep_runs"]:
        assert counts[(stage, "parquet")] == counts[(stage, "csv")]
    assert counts[("prepared_samples", "parquet")] > 0


def test_stage_reader_requires_time_axis(spark):
    from repflow.sources.stages import read_stage, write_stage
    path = os.path.join(tempfile.mkdtemp(prefix="stage-", dir="/tmp"), "x.csv")
    write_stage(spark.createDataFrame([(1, 2.0)], "a int, b double"), path, "csv")
    try:
        read_stage(spark, path)
    except ValueError as err:
        assert "t_s" in str(err)
    else:
        raise AssertionError("a stage without t_s must be refused")


def test_replay_orders_kinds_by_call_time(spark):
    # Calls made up for the test: a sign-up, a token registration, then device
    # submissions before and after the token exists.
    token = "ReplayToken12345AB"
    log = spark.createDataFrame([
        (101, T0, "1.1.1.1:1", "POST", "/api/auth/register", 0, None, '{"username": "newbie"}'),
        (102, T0 + dt.timedelta(seconds=1), "1.1.1.1:1", "POST", "/api/reps", 0, token,
         '{"reps": 5}'),
        (103, T0 + dt.timedelta(seconds=2), "1.1.1.1:1", "POST", "/api/device-tokens/register", 1,
         None, f'{{"token": "{token}"}}'),
        (104, T0 + dt.timedelta(seconds=3), "1.1.1.1:1", "POST", "/api/reps", 0, token,
         '{"reps": 6}'),
        (105, T0 + dt.timedelta(seconds=4), "1.1.1.1:1", "DELETE", "/api/profiles/me", 1, None, None),
    ], TABLES["api_requests"])
    tables = {name: spark.createDataFrame([], TABLES[name]) for name in
              ["rep_sessions", "device_tokens", "friendships", "friend_requests",
               "refresh_tokens"]}
    tables["users"] = spark.createDataFrame([(1, "owner", T0)], TABLES["users"])
    outcomes, final = replay.replay(log, tables)
    got = {r.req_id: r.outcome for r in outcomes.collect()}
    assert got == {101: "created", 102: "invalid device token", 103: "created", 104: "created",
                   105: "deleted"}
    assert [r.username for r in final["users"].collect()] == ["newbie"]
    assert final["rep_sessions"].count() == 0
    assert final["device_tokens"].count() == 0
