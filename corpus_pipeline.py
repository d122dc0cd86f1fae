"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame; all but the last keep the columns of ``documents``. ``run`` applies them to the
exported ``documents`` table and stores each step's result for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table, stored
from repflow.llm.near_duplicates import drop_near_duplicates
from repflow.llm.packing import pack
from repflow.llm.private_data import mask_private_data
from repflow.llm.quality import keep_good
from repflow.llm.repeats import remove_repeats


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after the text has changed."""
    return docs.withColumn("n_chars", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint"))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere too."""
    return _measured(remove_repeats(docs))


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _measured(mask_private_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 2048 ids."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeats", repeats),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
