"""Shards of near equal size by longest-processing-time scheduling.

Documents with equal texts form a group and stay together. Groups go, largest
first, to the shard that holds the fewest bytes so far; a heap finds it. Groups
that hold less than 1 / UNITS of all bytes are first joined into at most UNITS
bundles by text hash, so a table of any size gives the heap at most 2 * UNITS
units, and no unit made of small groups weighs much. A group larger than a
shard's fair share has a shard to itself, and the others share the rest evenly.

A null text counts as the empty one. Repeated ids keep all their rows. Columns
other than doc_id and text play no part. An empty table gives an empty result.
"""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import ensure_checkpoint_dir

UNITS = 1 << 15


def schedule(sizes: list[int], shards: int) -> list[int]:
    """Shard of each unit; sizes come in falling order."""
    heap, placed = [(0, shard) for shard in range(shards)], []
    for size in sizes:
        load, shard = heap[0]
        placed.append(shard)
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard, and slot: the row's place in its shard, by ascending doc_id.

    ``size`` is the text's length in UTF-8 bytes plus one.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
    ).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    floor = (groups.agg(F.sum("size")).first()[0] or 0) / UNITS
    large = F.col("size") >= floor
    bundle = F.pmod("group", F.lit(UNITS))
    units = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("unit")).agg(
        F.sum("size").alias("size")).orderBy(F.desc("size"), "large", "unit").toArrow()
    placed = units.append_column("shard", pa.array(schedule(units["size"].to_pylist(), shards), pa.int32()))
    shard_of = spark.createDataFrame(placed.select(["large", "unit", "shard"]))
    own = shard_of.where("large").select(F.col("unit").alias("group"), F.col("shard").alias("own"))
    shared = shard_of.where("not large").select(F.col("unit").alias("bundle"), F.col("shard").alias("shared"))
    dealt = rows.withColumn("bundle", bundle).join(F.broadcast(own), "group", "left").join(
        F.broadcast(shared), "bundle", "left")
    return _numbered(dealt.select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))


def _numbered(dealt: DataFrame) -> DataFrame:
    """Add the slot of each row, though a shard's rows lie in many tasks.

    Rows are sorted over all tasks; a table with one row per task and shard
    tells where each task's piece of a shard begins.
    """
    order = ["shard", "doc_id", "text_crc32"]
    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dealt.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    pieces = rows.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        "shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(shifts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot"))
