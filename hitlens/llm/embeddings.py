"""Exact near-duplicate vectors by a metric range join.

Unit vectors are dealt to the cell of their nearest pivot. By the triangle
inequality only vectors near a cell's boundary can link into it. The cells of a
label are laid in a row, which is cut into pieces of bounded size. Two pieces
meet in one block, to which each sends the vectors that can link into the
other. A vector is thus copied once per piece in its reach, not once per cell.

Vectors that are null, zero, not finite, or without a label link with nothing.
Equal vectors are compared once and counted as often as they occur.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import hot_join, local_roots, with_component
from hitlens.session import ensure_checkpoint_dir, release_shuffles

MIN_COSINE = 0.93
#: Pivots per job; a fixed number, so the broadcast pivot matrix is bounded.
PIVOTS = 32
#: Vectors of one piece, and of either side of what a block compares at once.
PIECE, TILE = 32768, 1024


def _unit(vectors) -> np.ndarray:
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, radius: float):
    """Home cell first, then every cell whose boundary lies within the radius."""
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-18))

    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        squared = 2 - 2 * _unit(vectors) @ pivots.T
        home = squared.argmin(axis=1)
        gap = (squared - squared[np.arange(len(home)), home][:, None]) / (2 * between[home])
        return pd.Series([[h, *(c for c in np.flatnonzero(g <= radius + 1e-6) if c != h)] for h, g in zip(home, gap)])

    return cells


def _blocks(classes: DataFrame, cells) -> DataFrame:
    """Each vector with its ``piece``, once for every block (label, i, j) of two pieces that it may link in."""
    layout = classes.select("label", cells("embedding")[0].alias("cell")).groupBy("label", "cell").agg(
        F.count("*").alias("n")
    ).groupBy("label").agg(F.collect_list(F.struct("cell", "n")).alias("held"), F.sum("n").alias("n_rows")).select(
        "label", "n_rows",
        F.expr(f"transform(sequence(0, {PIVOTS}), c -> aggregate(filter(held, h -> h.cell < c), 0L, (s, h) -> s + h.n))").alias("starts"))
    # An empty cell counts as one vector long, so that rounding at a boundary cannot lose a vector.
    ends = "greatest(starts[c + 1], starts[c] + 1)"
    laid = hot_join(classes, layout.checkpoint(), "label").withColumn("cells", cells("embedding")).withColumn(
        "spans", F.expr(f"transform(cells, c -> struct(starts[c] as low, {ends} as high))"))
    return laid.select(
        "label", "node", "embedding", "copies",
        F.expr(f"(spans[0].low + pmod(xxhash64(node), spans[0].high - spans[0].low)) div {PIECE}").alias("piece"),
        F.explode(F.expr(
            f"array_distinct(flatten(transform(spans, s -> sequence(s.low div {PIECE}, (s.high - 1) div {PIECE}))))")).alias("other"),
    ).select("label", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "piece", "node", "embedding", "copies")


def _join_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links and smallest linked node of every vector that links to another piece, or within its own."""
    rows = rows.sort_values("node", ignore_index=True)
    nodes, copies, piece = (rows[name].to_numpy() for name in ("node", "copies", "piece"))
    i, j = rows["i"].iloc[0], rows["j"].iloc[0]
    units, left, right = _unit(rows["embedding"]), np.flatnonzero(piece == i), np.flatnonzero(piece == j)
    counts, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for at in range(0, len(left), TILE):
        for to in range(at if i == j else 0, len(right), TILE):
            ours, theirs = left[at:at + TILE], right[to:to + TILE]
            near = units[ours] @ units[theirs].T >= MIN_COSINE
            if i == j and at == to:
                near = np.triu(near, 1)
            if near.any():
                a, b = np.nonzero(near)
                a, b = ours[a], theirs[b]
                np.add.at(counts, a, copies[b])
                np.add.at(counts, b, copies[a])
                roots = local_roots(len(nodes), roots[a], roots[b])[roots]
    linked = counts > 0
    return pd.DataFrame({"node": nodes[linked], "root": nodes[roots[linked]], "links": counts[linked]})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label", usable.alias("usable"))
    keyed = rows.where("usable").withColumn("node", F.xxhash64("label", "embedding", F.reverse("embedding")))
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    classes = keyed.groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.first("label").alias("label"), F.count("*").alias("copies")
    ).checkpoint()
    release_shuffles(spark)
    picked = classes.orderBy(F.xxhash64("node"), "node").limit(PIVOTS).collect()
    if not picked:
        return alone.withColumn("kept", F.lit(True))
    cells = _cells(_unit([r["embedding"] for r in picked]), float(np.sqrt(2 - 2 * MIN_COSINE)))
    found = _blocks(classes, cells).groupBy("label", "i", "j").applyInPandas(
        _join_block, "node long, root long, links long"
    ).checkpoint()
    release_shuffles(spark)
    counts = classes.select("node", "copies").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n_rows"))
    linked = hot_join(keyed.select("vec_id", "node"), counts.checkpoint(), "node").drop("n_rows").checkpoint()
    named = with_component(linked, "node", "vec_id", found.select("node", "root"))
    return named.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )
