"""Toxic passages as maximal scoring segments of token log-odds.

Each token scores its log-odds between toxic and other texts under a Dirichlet
prior; a linear scan finds every maximal segment of positive total. The best
segment's score is set against the extreme-value law of chance segments in a
text of that length, and a logistic curve turns the result into a probability.

Null and empty texts have no segment and get the score of a text without one.
Without labels of both kinds every text scores 0.
"""

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import text_udf, training_sample
from hitlens.session import fresh_folder

#: The model is fitted on about this many toxic and as many other texts.
TRAINING_TEXTS = 50_000
#: Total weight of the Dirichlet prior, in words.
PRIOR = 1000.0
#: Standard errors by which a word's toxic texts must differ from chance to tell anything.
MIN_Z = 3.5
#: Score of a token that tells nothing.
NEUTRAL = -0.2
#: Toxic from this score on.
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def segments(scores: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, total) of a text.

    ``scores`` lists the positions of telling tokens and their scores; every
    position between them scores ``neutral``.
    """
    found, total, previous = [], 0.0, -1
    for position, score in scores:
        total += neutral * (position - previous - 1)
        previous, before = position, total
        total += score
        if score <= 0:
            continue
        # Entries: first, last, running total before the segment and at its end.
        entry = (position, position, before, total)
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= entry[2]:
                at = found[at][4]
            if at < 0 or found[at][3] >= entry[3]:
                found.append((*entry, at))
                break
            entry = (found[at][0], entry[1], found[at][2], entry[3])
            del found[at:]
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _telling(text: str | None, weights: dict) -> tuple[int, list[tuple[int, float]]]:
    words = _WORD.findall((text or "").lower())
    return len(words), [(i, weights[w]) for i, w in enumerate(words) if w in weights]


def _excess(text: str | None, weights: dict, rate: float) -> float:
    """Best segment on the extreme-value scale: rate * score - ln(length)."""
    n, telling = _telling(text, weights)
    best = max((s for _, _, s in segments(telling)), default=0.0)
    return max(-20.0, min(60.0, rate * best - math.log(n + 1)))


def train(docs: DataFrame, labels: DataFrame) -> dict:
    """Token weights, extreme-value rate and logistic curve from (doc_id, text) and (doc_id, toxic)."""
    # The sample's bound lets its ids be broadcast, so no other text moves; its texts are stored once.
    picked = training_sample(
        labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct(), TRAINING_TEXTS, "toxic", "doc_id")
    folder = fresh_folder(docs.sparkSession, "toxicity")
    docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic", "weight").write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    words = sample.select("toxic", F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    counts = words.groupBy("word").agg(
        F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")
    )
    bad, good = counts.agg(F.coalesce(F.sum("bad"), F.lit(0.0)), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if not bad or not good:
        return {"weights": {}, "rate": 1.0, "curve": None}
    prior = PRIOR * (F.col("bad") + F.col("good")) / (bad + good)
    odds = F.log((F.col("bad") + prior) / (bad + PRIOR - F.col("bad") - prior)) - F.log(
        (F.col("good") + prior) / (good + PRIOR - F.col("good") - prior))
    # Toxic texts expected to hold the word by chance; half a text is allowed for rounding.
    chance = (F.col("bad") + F.col("good")) * bad / (bad + good)
    surprise = (F.abs(F.col("bad") - chance) - 0.5) / F.sqrt(chance + 0.5)
    telling = counts.withColumn("odds", odds).where(surprise >= MIN_Z).toPandas()
    weights = dict(zip(telling["word"], telling["odds"]))
    # The rate solves sum(share * exp(rate * score)) = 1 over the tokens of other texts.
    share = np.r_[telling["good"] / good, 1 - telling["good"].sum() / good]
    score = np.r_[telling["odds"], NEUTRAL]
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if share @ np.exp(np.minimum(rate * score, 700)) < 1 else (low, rate)
    rate = min(low, 3.0)
    excess = text_udf(lambda: lambda texts: [(_excess(t, weights, rate),) for t in texts], x="double")
    # Weights restore the share of toxic texts, which the curve's probabilities depend on.
    bins = sample.select("toxic", "weight", F.round(excess("text")["x"], 1).alias("x")).groupBy("x", "toxic").agg(
        F.sum("weight").alias("count")).toPandas()
    return {"weights": weights, "rate": rate, "curve": _logistic(*(bins[c].to_numpy(float) for c in ("x", "toxic", "count")))}


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by damped Newton steps with a small ridge."""
    design, beta = np.c_[x / 10, np.ones(len(x))], np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * beta
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(beta[0]) / 10, 0.0), float(beta[1])


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Add struct ``toxicity``: score, and the passages as word ranges with their scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, rate, curve = (shared.value[k] for k in ("weights", "rate", "curve"))

        def rate_text(text):
            if curve is None:
                return 0.0, []
            z = curve[0] * _excess(text, weights, rate) + curve[1]
            n, telling = _telling(text, weights)
            passages = [
                {"first": first, "last": last, "total": total}
                for first, last, total in segments(telling) if rate * total > math.log(n + 1)
            ]
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z)))), passages

        return lambda texts: [rate_text(t) for t in texts]

    rated = text_udf(make, score="double", passages="array<struct<first:int,last:int,total:double>>")
    return docs.withColumn("toxicity", rated("text"))
