"""Helpers shared by the corpus operators: text UDFs, skew-safe joins, components."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.session import ensure_checkpoint_dir

#: A key holding this share of the rows or more is joined by broadcast, so at
#: most 1 / HOT_SHARE keys are ever broadcast.
HOT_SHARE = 0.001


def text_udf(make: Callable, rows_at_once: int = 0, **fields: str):
    """A column function from text to a struct of the given fields (name=type).

    ``make()`` runs once per task and returns a function from a list of texts
    (None for null) to a list of tuples in field order. ``rows_at_once`` bounds
    the results a task holds; without it they are those of one Arrow batch.
    """
    names = list(fields)

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = make()
        for texts in batches:
            step = rows_at_once or max(len(texts), 1)
            for at in range(0, max(len(texts), 1), step):
                rows = score([t if isinstance(t, str) else None for t in texts.iloc[at:at + step]])
                yield pd.DataFrame(rows, columns=names)

    return apply


def remainder(column: str, modulus: int):
    """crc32 of the id as text, modulo ``modulus``: a stable fold number."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def training_sample(rows: DataFrame, limit: int, label: str, column: str = "text") -> DataFrame:
    """Of each ``label``, all rows or a repeatable share of about ``limit``, picked by text hash.

    Rare labels thus stay whole in any table. ``weight`` is the number of rows
    that a picked one stands for.
    """
    large = rows.groupBy(label).count().where(F.col("count") > limit).collect()
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(limit / n)) for value, n in large], F.lit(1.0))
    picked = rows.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < share * 1_000_000) if large else rows
    return picked.withColumn("weight", 1 / share)


def hot_join(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Inner join on ``key`` that spreads popular keys over all tasks.

    ``lookup`` holds one row per key and the number of matching rows in
    ``n_rows``. Popular keys are few by definition, so they are broadcast;
    the others meet in a shuffle.
    """
    total = lookup.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    floor = max(int(total * HOT_SHARE), 100)
    hot = F.broadcast(lookup.where(F.col("n_rows") >= floor))
    rest = lookup.where(F.col("n_rows") < floor)
    on = list(key)
    return rows.join(hot, on).unionByName(rows.join(hot.select(on), on, "left_anti").join(rest, on))


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``size`` items under the given links."""
    roots = np.arange(size)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        step = roots.copy()
        for ends in (left, right, roots[left], roots[right]):
            np.minimum.at(step, ends, low)
        step = step[step]
        if np.array_equal(step, roots):
            break
        roots = step
    return roots


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node reachable.

    ``links`` has long columns ``node`` and ``root``. Large-star and small-star
    steps alternate until the links form stars around their smallest nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("node != root").distinct().checkpoint()
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _star(both, F.col("root") > F.col("node"))
        down = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        edges = _star(down, F.lit(True), keep_centre=True)
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges
        mark = seen


def _star(edges: DataFrame, side, keep_centre: bool = False) -> DataFrame:
    """Link the neighbours of each node to the smallest of them."""
    lowest = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("low"), F.count("*").alias("n_rows")
    ).checkpoint()
    moved = hot_join(edges.where(side), lowest, "node").select(
        F.col("root").alias("node"), F.col("low").alias("root")
    )
    if keep_centre:
        moved = moved.unionByName(lowest.select("node", F.col("low").alias("root")))
    return moved.where("node != root").distinct().checkpoint()


def with_component(rows: DataFrame, key: str, row_id: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``row_id`` among rows whose keys are linked."""
    keys = rows.groupBy(F.col(key).alias("node")).agg(
        F.min(row_id).alias("first_id"), F.count("*").alias("n_rows")
    )
    rooted = keys.join(components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    ).checkpoint()
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_keys"))
    named = hot_join(
        rooted.select("node", "root", F.col("n_rows").alias("n_members")),
        groups.withColumnRenamed("n_keys", "n_rows"), "root",
    ).select(F.col("node").alias(key), "component_id", F.col("n_members").alias("n_rows"))
    return hot_join(rows, named.checkpoint(), key).drop("n_rows")
