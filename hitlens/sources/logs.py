"""Raw access-log text files, batch or streaming.

Spark's text source hands each line over as its undecoded bytes, so casting
the value to binary and decoding it as Latin-1 recovers the original
characters exactly (reading it as UTF-8 would garble bytes above 0x7F).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import latin1


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, text`` for every line of the log files under ``path``."""
    raw = spark.read.text(path)
    return raw.select(F.input_file_name().alias("file_name"), latin1(F.col("value").cast("binary")).alias("text"))


def stream_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming counterpart of :func:`read_log_files` over a landing folder."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(path)
    return raw.select(F.input_file_name().alias("file_name"), latin1(F.col("value").cast("binary")).alias("text"))
