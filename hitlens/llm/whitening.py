"""Whitening of embeddings from a covariance weighted by multiplicity.

Components are turned into whole numbers, and equal vectors are grouped: each
distinct vector enters the covariance once, weighted by its copies (or by one),
is whitened once, and is joined back to its rows.

Vectors that are null or empty, or hold a null, a non-finite or a number beyond
2**50, are dropped. So are those whose length isn't the most frequent one. A
direction without variance gives no component; if all vectors are equal, there
are no rows. Repeated ids keep all their rows, and other columns play no part.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import hot_join
from hitlens.session import ensure_checkpoint_dir

COMPONENTS = 8
#: Whole-number grid: steps per unit, and an offset that keeps values positive.
STEPS, OFFSET = 1024, 100_000
#: Variance below this share of the total is rounding noise.
NO_VARIANCE = 1e-12


def _summed(rows: DataFrame, kind: str, values: Callable) -> np.ndarray:
    """Sum of ``values(vectors, weights)``, flattened, over all rows of (vector, weight)."""
    def part(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + values(np.stack(batch["vector"]), batch["weight"].to_numpy())
        flat = np.ravel(total)
        yield pd.DataFrame({"at": np.arange(len(flat)), "value": flat.astype(np.int64 if kind == "long" else float)})

    parts = rows.mapInPandas(part, f"at int, value {kind}")
    return parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy()


def _covariance(rows: DataFrame, n: int, centre: Callable) -> np.ndarray:
    """Covariance of the centred vectors, each counted ``weight`` times."""
    def gram(vectors, weights):
        centred = centre(vectors)
        return (centred * weights[:, None]).T @ centred / n

    flat = _summed(rows, "double", gram)
    side = int(len(flat) ** 0.5)
    return flat.reshape(side, side)


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    One row per vector and component. ``n`` is the number of vectors fitted:
    all, or the distinct ones without ``count_copies``. ``deviation`` is the
    squared distance to the mean times n squared, null where no long holds it.
    ``explained`` is the component's share of the variance, ``identity_error``
    the largest difference of the whitened vectors' covariance from the identity.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    grid = F.transform("embedding", lambda c: F.when(F.abs(c) < 2.0 ** 50, F.floor(c.cast("double") * STEPS) + OFFSET))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.select("vec_id", grid.alias("vector")).where(usable)
    distinct = rows.groupBy("vector").agg(F.count("*").alias("n_rows")).withColumn(
        "weight", F.col("n_rows") if count_copies else F.lit(1).cast("long")).checkpoint()
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(
        F.sum("weight").alias("n"), F.sum("n_rows").alias("n_rows")).orderBy(F.desc("n_rows"), "length").first()
    length, n = (lengths["length"], lengths["n"]) if lengths else (0, 0)
    distinct = distinct.where(F.size("vector") == length)
    sums = _summed(distinct, "long", lambda x, weights: weights @ x) if n else np.zeros(0, np.int64)
    covariance = _covariance(distinct, n, lambda x: (n * x - sums) / n) if n else np.zeros((0, 0))
    values, directions = np.linalg.eigh(covariance)
    total = values.sum()
    chosen = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * total]
    scaled = directions[:, chosen] / np.sqrt(values[chosen])

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(found: pd.Series) -> pd.DataFrame:
        if not len(found):
            return pd.DataFrame({"deviation": pd.Series(dtype="Int64"), "whitened": pd.Series(dtype=object)})
        away = n * np.stack(found) - sums
        exact = pd.Series((away * away).sum(axis=1), dtype="Int64")
        fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
        return pd.DataFrame({"deviation": exact.where(fits), "whitened": list(away / n @ scaled)})

    done = distinct.select("vector", "weight", "n_rows", project("vector").alias("p")).select(
        "vector", "weight", "n_rows", "p.*").checkpoint()
    error = 0.0
    if chosen:
        fitted = done.select(F.col("whitened").alias("vector"), "weight")
        mean = _summed(fitted, "double", lambda z, weights: weights @ z) / n
        error = float(np.abs(_covariance(fitted, n, lambda z: z - mean) - np.eye(len(chosen))).max())
    shares = F.array(*[F.lit(float(values[i] / total)) for i in chosen]).cast("array<double>")
    joined = hot_join(rows, done.select("vector", "n_rows", "deviation", "whitened"), "vector")
    return joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
