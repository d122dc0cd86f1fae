"""Reading corpus tables, storing intermediate ones, and splitting rows by id."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from repflow.session import configure, workspace_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and gives the planner the table's true size.
    """
    path = workspace_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor`` (a NULL id counts as '')."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Texts well compressed, for a shuffle that carries them whole; NULL stays NULL."""
    pack = zstandard.ZstdCompressor().compress
    return pd.Series([None if text is None else pack(text.encode("utf-8", "replace"))
                      for text in texts], dtype=object)


def unpacked(packs: pd.Series) -> list[str | None]:
    """The texts that ``packed`` compressed."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [None if pack is None else unpack(pack).decode() for pack in packs]
