"""Global 1-based positions in a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the sort, each row is tagged with its
partition and a per-partition increasing id, the tagged table is checkpointed
(so the ids are fixed even if a task is re-run), and a table with one row per
partition supplies the running offsets. That table has as many rows as there
are partitions, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repflow.session import checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (no shared places).

    ``order`` must be a total order (break every tie), or positions of tied
    rows are arbitrary.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    per_part = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    pos = (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, pos).drop(
        "_pid", "_mid", "_m0", "_off"
    )
