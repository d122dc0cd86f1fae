"""Plan shape: the properties the jobs rely on to scale."""

import re

from repflow.plans import sensor, social
from repflow.sources.captures import load_device_events, load_samples


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_chain_shuffles_only_by_recording(spark, sf001):
    prepared = sensor.prepare_plan(load_samples(spark, sf001), load_device_events(spark, sf001))
    text = plan_text(prepared)
    exchanges = re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)"
                           r"\(?([^,\)]*)", text)
    hashed = [key for kind, key in exchanges if kind == "hashpartitioning"]
    assert hashed and all(key.startswith("session_id") for key in hashed), exchanges
    assert not [e for e in exchanges if e[0] != "hashpartitioning"], exchanges


def test_leaderboard_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(social.global_leaderboard(spark, sf001))
    scans = [ln for ln in text.splitlines() if "rep_sessions.parquet" in ln]
    assert scans
    assert any("PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in ln
               for ln in scans)
    for ln in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", ln).group(1)
        assert "scope" not in schema and "source" not in schema and "id:" not in schema.replace(
            "user_id:", "")
