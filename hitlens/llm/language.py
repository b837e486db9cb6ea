"""Language identification: multinomial naive Bayes over hashed character n-grams.

Null texts and texts without a letter are ``und`` with score 0. With no
labelled text to learn from, every text is ``und``.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import text_udf, training_sample

BUCKETS = 1 << 14
MAX_GRAM = 3
#: The model is fitted on about this many labelled texts of each language.
TRAINING_TEXTS = 20_000
_OTHER = re.compile(r"[\W\d_]+")
_SLICE = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """Occurrences of each bucket of hashed 1- to 3-grams in the lower-cased letters."""
    letters = np.frombuffer((" " + _OTHER.sub(" ", text.lower()) + " ").encode("utf-32-le"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(letters), _SLICE):
        for size in range(1, MAX_GRAM + 1):
            part = letters[at:at + _SLICE + size - 1]
            mixed = np.full(max(len(part) - size + 1, 0), size, np.uint32)
            for i in range(size):
                mixed = (mixed ^ part[i:i + len(mixed)]) * np.uint32(0x01000193)
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed % BUCKETS, minlength=BUCKETS)
    return counts


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their (bucket, language) log-probabilities from (text, lang)."""
    sample = training_sample(texts.where("text is not null and lang is not null").select("text", "lang"), TRAINING_TEXTS, "lang")

    def count(batches):
        sums = {}
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    rows = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    totals = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(totals, (rows["bucket"].to_numpy(int), np.searchsorted(langs, rows["lang"]) if langs else []), rows["n"])
    return langs, np.log(totals / totals.sum(axis=0)) if langs else totals


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add struct ``language``: lang_pred and score (posterior, flat prior)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        langs, logs = shared.value

        def score(text):
            if not langs or text is None or not any(map(str.isalpha, text)):
                return "und", 0.0
            counts = gram_counts(text)
            used = np.flatnonzero(counts)
            total = counts[used] @ logs[used]
            best = int(total.argmax())
            return langs[best], float(1 / np.exp(total - total[best]).sum())

        return lambda texts: [score(t) for t in texts]

    return docs.withColumn("language", text_udf(make, lang_pred="string", score="double")("text"))
