"""Typed scans of the exported tables and logs (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repflow.schemas import TABLES
from repflow.session import configure


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The explicit schema keeps column types stable across exports and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    configure(spark)
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, data_dir, n) for n in names}
