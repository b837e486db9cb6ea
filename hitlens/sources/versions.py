"""Day-partitioned tables that are replaced as a whole, or day by day.

A table folder holds ``base=B/version=V/day=D``. Replacing the table starts a
new base; replacing some of its days adds a version with just these days to the
newest base. A version counts from the moment Spark has put its ``_SUCCESS``
marker there, after all of its files. Readers take the newest base that counts
and each day's newest version in it, so they never see half a write, nor rows of
a table that has been replaced.

One job at a time may write a table. Superseded versions stay where they are, so
that running readers can finish; removing them is left to a retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()] if files.exists(path) else []


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    return sorted(int(f.removeprefix(f"{name}=")) for f in subfolders(spark, folder) if f.startswith(f"{name}="))


def versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of the newest base's versions, oldest first; empty before the first write."""
    for base in reversed(_numbers(spark, table, "base")):
        folders = [f"{table}/base={base}/version={v}" for v in _numbers(spark, f"{table}/base={base}", "version")]
        written = [f for f in folders if is_written(spark, f)]
        if written:
            return written
    return []


def _write(rows: DataFrame, folder: str, sort: tuple[str, ...], partitions: tuple[str, ...]) -> None:
    """One file for a quiet day, and several for a busy one, sorted so that lookups skip row groups."""
    rows.hint("rebalance", *partitions).sortWithinPartitions(*partitions, *sort).write.partitionBy(*partitions).parquet(folder)


def replace_table(rows: DataFrame, table: str, *sort: str, partitions: tuple[str, ...] = ("day",)) -> None:
    """Make ``rows`` the whole content of ``table``."""
    taken = _numbers(rows.sparkSession, table, "base")
    _write(rows, f"{table}/base={taken[-1] + 1 if taken else 0}/version=0", sort, partitions)


def replace_days(rows: DataFrame, table: str, *sort: str) -> None:
    """Make ``rows`` the whole content of the days they hold; other days keep theirs."""
    current = versions(rows.sparkSession, table)
    if not current:
        return replace_table(rows, table, *sort)
    base = current[-1].rpartition("/")[0]
    _write(rows, f"{base}/version={_numbers(rows.sparkSession, base, 'version')[-1] + 1}", sort, ("day",))


def read_current(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's current rows; no rows before the first write."""
    current = versions(spark, table)
    paths = current
    if len(current) > 1:
        days = {day: f"{folder}/{day}" for folder in current for day in subfolders(spark, folder) if day.startswith("day=")}
        paths = list(days.values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, base int, version int").option("basePath", table).parquet(*paths).drop("base", "version")
