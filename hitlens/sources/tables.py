"""Parquet inputs, read with explicit schemas so no file is sampled for inference.

Every table lives at ``{folder}/{name}.parquet``.  Column selection and
filters applied later reach the Parquet scan, so a job reads only the
columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.BinaryType()),
    ]
)

EVENT_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WINDOW_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("hit_count", T.LongType()),
        T.StructField("byte_total", T.LongType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("n", T.IntegerType()),
    ]
)

SCHEMAS = {
    "access_lines": ACCESS_LINES,
    "event_messages": EVENT_MESSAGES,
    "window_updates": WINDOW_UPDATES,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files of one input's layout under ``path``.

    A folder that receives new files is read incrementally; each trigger
    takes at most ``max_files_per_trigger`` files, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_stored(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table where it lies, be it a folder of files or a single one.

    A single file is picked by its name in ``folder``, as streams read folders only.
    """
    table = table_path(folder, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_table(spark, table, name, max_files_per_trigger)
    return spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", path.getName()).parquet(folder)


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")


def window_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "window_updates")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")
