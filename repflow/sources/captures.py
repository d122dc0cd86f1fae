"""Capture files: raw samples and device event logs of each recording.

The capture logger writes one samples CSV and one ``.events.csv`` per
recording. The exported ``samples`` and ``device_events`` tables hold the same
rows with the source file in ``file_name``; both layouts are read here into
the same typed shape, keyed by the recording id taken from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.functions.text import parse_number, recording_id
from repflow.schemas import CHANNELS, TABLES
from repflow.sources.tables import load_table

SAMPLE_CSV_DDL = ("host_ts STRING, device_ts_s STRING, tof_mm STRING, ax STRING, ay STRING, "
                  "az STRING, gx STRING, gy STRING, gz STRING")
EVENT_CSV_DDL = "host_ts STRING, device_ts_ms STRING, event STRING, value STRING, state STRING"


def read_samples(samples: DataFrame) -> DataFrame:
    """Samples with ``session_id`` from the file name; values unchanged."""
    return samples.select(
        recording_id("file_name").alias("session_id"), "host_ts", "device_ts_s", *CHANNELS
    )


def read_device_events(events: DataFrame) -> DataFrame:
    """Event rows with ``session_id`` from the file name (the stem keeps
    ``.events``, so a log without ``session<digits>`` is its own id)."""
    return events.select(
        recording_id("file_name").alias("session_id"),
        "host_ts", "device_ts_ms", "event", "value", "state",
    )


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_samples(load_table(spark, data_dir, "samples"))


def load_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_device_events(load_table(spark, data_dir, "device_events"))


def _source_file() -> Column:
    """The file a row was read from, without the escapes that Spark puts into its path."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _csv_text(spark: SparkSession, path_glob: str, ddl: str) -> DataFrame:
    return (
        spark.read.option("header", "true").option("mode", "PERMISSIVE")
        .option("ignoreCorruptFiles", "true").option("enforceSchema", "false")
        .schema(ddl).csv(path_glob)
        .withColumn("file_name", _source_file())
    )


def read_sample_csv(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read capture sample CSVs (skipping ``*.events.csv``) into the
    ``samples`` table layout. Unparseable numbers and times become NULL."""
    raw = _csv_text(spark, path_glob, SAMPLE_CSV_DDL).filter(
        ~F.col("file_name").endswith(".events.csv")
    )
    schema = TABLES["samples"]
    return raw.select(
        "file_name",
        F.col("host_ts").try_cast("timestamp_ntz").alias("host_ts"),
        *[F.col(c).try_cast("double").alias(c) for c in ["device_ts_s", *CHANNELS]],
    ).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_event_csv(spark: SparkSession, path_glob: str, events_only_folder: bool = False
                   ) -> DataFrame:
    """Read capture event CSVs into the ``device_events`` table layout.

    Event logs are the ``*.events.csv`` files among the captures; with
    ``events_only_folder`` every file matched is an event log (a folder the
    capture writer filled with event logs only).
    """
    raw = _csv_text(spark, path_glob, EVENT_CSV_DDL)
    if not events_only_folder:
        raw = raw.filter(F.col("file_name").endswith(".events.csv"))
    return raw.select(
        "file_name",
        F.col("host_ts").try_cast("timestamp_ntz").alias("host_ts"),
        F.col("device_ts_ms").try_cast("bigint").alias("device_ts_ms"),
        "event",
        F.col("value").try_cast("double").alias("value"),
        "state",
    ).filter(F.col("event").isNotNull())


def _capture_rows(files: DataFrame, events: bool) -> DataFrame:
    """``file_name``, ``header`` and ``fields`` of each data line in the text ``files``.

    A capture holds one recording, which the device ends after a minute, so a file is
    read as one row and split there; each file's own first line names its columns.
    """
    mine = F.col("_metadata.file_name").endswith(".events.csv")  # other files aren't opened
    # The header is taken first, or each line would come with a copy of the whole file.
    return (
        files.where(mine if events else ~mine)
        .select(_source_file().alias("file_name"), F.split("value", "\r?\n").alias("lines"))
        .select("file_name", F.transform(F.split(F.col("lines")[0], ","), lambda c: F.trim(c))
                .alias("header"), F.slice("lines", 2, F.size("lines")).alias("rest"))
        .select("file_name", "header", F.explode("rest").alias("line"))
        .where("line != ''").select("file_name", "header", F.split("line", ",", -1).alias("fields")))


def read_capture_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Samples and events of a tree of capture files, with ``session_id``.

    Files ending in ``.events.csv`` are event logs, all others hold samples. Columns are
    matched by name, in any order; one that a file lacks, and a number or time that can't be
    read, is missing. Empty files, files with a header only, and event logs without an
    ``event`` column add nothing.
    """
    def field(name: str) -> Column:
        return F.get("fields", F.array_position("header", name).cast("int") - 1)

    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    host = field("host_ts").try_cast("timestamp_ntz").alias("host_ts")
    samples = _capture_rows(files, events=False).select(
        "file_name", host, *(parse_number(field(c)).alias(c) for c in ["device_ts_s", *CHANNELS]))
    events = _capture_rows(files, events=True).select(
        "file_name", host, F.trim(field("device_ts_ms")).try_cast("bigint").alias("device_ts_ms"),
        field("event").alias("event"), parse_number(field("value")).alias("value"),
        field("state").alias("state")).where("event != ''")
    return read_samples(samples), read_device_events(events)
