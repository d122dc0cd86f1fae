"""The job that replays the whole request log against the social tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repflow.operators.replay import replay
from repflow.plans.ingest import write_snapshot
from repflow.schemas import SOCIAL_TABLES
from repflow.session import workspace_path
from repflow.sources.tables import load_table, load_tables


def replay_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in order, write the final snapshots of all six tables and
    return the outcome of every state-changing call."""
    tables = load_tables(spark, data_dir, *SOCIAL_TABLES)
    outcomes, final = replay(load_table(spark, data_dir, "api_requests"), tables)
    path = workspace_path(spark, "replay", "outcomes")
    outcomes.write.mode("errorifexists").parquet(path)
    for name in SOCIAL_TABLES:
        write_snapshot(spark, final[name], name)
    return spark.read.parquet(path)
