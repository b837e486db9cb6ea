"""Idempotent micro-batch sink, snapshot compaction and last-write-wins readers.

Each micro-batch writes its rows to ``<folder>/batch_id=N`` (a replayed
batch overwrites its own folder).  Readers take the value of the largest
batch id per key.  So that reads do not grow with the number of batches,
:func:`snapshot` folds everything up to the newest batch into
``<folder>_snapshots/upto=N``; readers then combine the newest snapshot
with only the batches written after it (pruned by ``batch_id``).  Old
batch folders and snapshots stay in place for the operator's retention
policy to remove.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``folder/batch_id=N``, replacing an earlier attempt."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All written micro-batches with their ``batch_id``; empty before the first batch."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def write_source_batches(rows: DataFrame, folder: str, micro_batch: int) -> None:
    """Write rows of many source batches as ``folder/written=N``, replacing an earlier attempt.

    The rows of one source ``batch_id`` lie together in one file. A folder for
    each would cost more time than its few rows.
    """
    whole = rows.repartition("batch_id").dropDuplicates().sortWithinPartitions("batch_id")
    whole.write.mode("overwrite").parquet(f"{folder}/written={micro_batch}")


def read_source_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of every source ``batch_id`` as last written; earlier copies are left out whole."""
    stored = spark.read.schema(f"{schema}, written bigint").parquet(folder)
    last = stored.groupBy(F.col("batch_id").alias("_batch")).agg(F.max("written").alias("_last"))
    current = F.col("batch_id").eqNullSafe(F.col("_batch")) & (F.col("written") == F.col("_last"))
    return stored.join(last, current).drop("_batch", "_last", "written")


def latest(rows: DataFrame, key: tuple[str, ...], values: tuple[str, ...], keep_batch: bool = False) -> DataFrame:
    """The values of the largest ``batch_id`` for each key (a partial aggregate)."""
    kept = (*values, "batch_id") if keep_batch else values
    packed = F.struct(*[F.col(v) for v in kept])
    agg = rows.groupBy(*key).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
    return agg.select(*key, *[F.col(f"_v.{v}").alias(v) for v in kept])


def _snapshots(folder: str) -> str:
    return f"{folder}_snapshots"


def newest_snapshot(spark: SparkSession, folder: str) -> int | None:
    """Largest ``upto`` among the snapshot folders (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_snapshots(folder))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) if ids else None


def current(spark: SparkSession, folder: str, schema: str, key: tuple[str, ...], values: tuple[str, ...], keep_batch: bool = False) -> DataFrame:
    """Latest value per key: the newest snapshot plus the batches written after it."""
    rows = read_batches(spark, folder, schema)
    upto = newest_snapshot(spark, folder)
    if upto is not None:
        snap = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{_snapshots(folder)}/upto={upto}")
        rows = snap.unionByName(rows.filter(F.col("batch_id") > F.lit(upto)))
    return latest(rows, key, values, keep_batch)


def snapshot(spark: SparkSession, folder: str, schema: str, key: tuple[str, ...], values: tuple[str, ...]) -> int | None:
    """Fold every written batch into a new snapshot; returns its ``upto`` batch id.

    Safe to run while the stream writes: batches after the chosen ``upto``
    stay outside the snapshot and readers still see them.
    """
    rows = read_batches(spark, folder, schema)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    merged = current(spark, folder, schema, key, values, keep_batch=True).filter(F.col("batch_id") <= F.lit(upto))
    merged.write.mode("overwrite").parquet(f"{_snapshots(folder)}/upto={upto}")
    return upto
