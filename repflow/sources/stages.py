"""Store and reload intermediate stages (prepared samples, windows, reps).

A stored stage is the lineage cut between the cleaning job and the jobs that
reuse it (window building, detection, training). Parquet keeps types; CSV is
the interchange layout. Readers choose the format by extension and refuse a
samples stage without ``t_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` as ``parquet`` or ``csv`` (with header)."""
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")
    return path


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None,
               require: tuple[str, ...] = ("t_s",)) -> DataFrame:
    """Read a stage by its extension (``.csv`` or Parquet otherwise).

    CSV stages are read with ``schema`` when given; every column in
    ``require`` must be present, else a ``ValueError`` names the missing ones.
    """
    if path.rstrip("/").endswith(".csv"):
        reader = spark.read.option("header", "true")
        df = reader.schema(schema).csv(path) if schema is not None else reader.option(
            "inferSchema", "true").csv(path)
    else:
        df = spark.read.parquet(path)
    missing = [c for c in require if c not in df.columns]
    if missing:
        raise ValueError(f"stage at {path} lacks required columns {missing}")
    return df
