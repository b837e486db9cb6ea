"""Ranked lexical search by pipelined term partitioning.

Every term belongs to one owner stage, by the share of documents that hold it,
rare terms first. Items travel in bundles, one for each block of documents: a
stage meets its bundles in a cogroup, adds the integer contributions of its own
terms to their sparse document accumulators, and hands them on. An accumulator
is dropped only if the later stages can't lift its document into the best of its
block any more, so the result is exact. The best of all blocks meet at the end.

Null texts hold no terms, and neither an item without terms nor an unmatched one
has results. Rows of the same item_id form one item with the terms of all. Every
document row is ranked for itself. Null ids stand before all others.
"""

import re
from collections import Counter
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import fresh_folder

TOP = 50
#: Shares of the documents from which on a term belongs to the next stage.
STAGE_SHARES = (0.001, 0.01, 0.1)
#: Items of a bundle and documents of a block, on average: they bound a group of the cogroup.
BUNDLE_ITEMS, BLOCK_DOCUMENTS = 256, 4096
#: Stands for a null id on the way.
NO_ID = -(1 << 63)
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_OWNED = "bundle long, block long, row long, doc long, term long, gain long, stage int"
_STATE = ("bundle long, block long, item array<long>, term array<long>, stage array<int>, most array<long>, "
          "found_item array<long>, found_row array<long>, found_doc array<long>, found_score array<long>")


def terms_of(text: str | None) -> list[str]:
    """The text's terms in order, A-Z lower-cased."""
    return _TERM.findall((text or "").encode().translate(_LOWER).decode())


def _postings(batches):
    """One row per document and distinct term; ``first`` marks one of each document."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            docs = batch.iloc[at:at + 256]
            counts = [Counter(terms_of(text)) for text in docs["text"]]
            sizes = [len(c) for c in counts]
            first = np.zeros(sum(sizes), bool)
            first[(np.cumsum(sizes) - sizes)[np.array(sizes, int) > 0]] = True
            yield pd.DataFrame({
                "row": np.repeat(docs["row"].to_numpy(), sizes), "doc": np.repeat(docs["doc"].to_numpy(), sizes),
                "length": np.repeat([sum(c.values()) for c in counts], sizes), "first": first,
                "term": list(chain.from_iterable(counts)), "tf": list(chain.from_iterable(c.values() for c in counts)),
            })


def _add_stage(stage: int, top: int):
    """Adds one owner stage's contributions to a bundle's accumulators."""
    last = stage == len(STAGE_SHARES)

    def add(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if not len(bundles):
            return bundles
        state = bundles.iloc[0]
        items, item = np.unique(state["item"], return_inverse=True)
        known = np.r_[state["found_row"], postings["row"]].astype(np.int64)
        rows, first = np.unique(known, return_index=True)
        docs = np.r_[state["found_doc"], postings["doc"]].astype(np.int64)[first]
        scores = np.zeros((len(items), len(rows)), np.int64)
        scores[np.searchsorted(items, state["found_item"]), np.searchsorted(rows, state["found_row"])] = state["found_score"]
        postings = postings.sort_values("term")
        terms, gains = postings["term"].to_numpy(), postings["gain"].to_numpy()
        columns = np.searchsorted(rows, postings["row"])
        owned = np.flatnonzero(state["stage"] == stage)
        starts, ends = (np.searchsorted(terms, state["term"][owned], side) for side in ("left", "right"))
        for i, start, end in zip(item[owned], starts, ends):
            scores[i, columns[start:end]] += gains[start:end]
        later = np.zeros(len(items), np.int64)
        np.add.at(later, item[state["stage"] > stage], state["most"][state["stage"] > stage])
        keep = scores > 0
        if len(rows) > top:
            bar = np.partition(scores, -top, axis=1)[:, -top]
            keep &= scores + later[:, None] >= bar[:, None]
        i, j = np.nonzero(keep)
        if last:
            # Equal scores at the bar go to the smallest ids.
            order = np.lexsort((docs[j], -scores[i, j], i))
            i, j = i[order], j[order]
            chosen = np.arange(len(i)) - np.searchsorted(i, i) < top
            i, j = i[chosen], j[chosen]
        found = {"found_item": items[i], "found_row": rows[j], "found_doc": docs[j], "found_score": scores[i, j]}
        return pd.DataFrame([{**state, **found}])

    return add


def _known(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``top`` best documents with a score above 0.

    ``docs`` holds (doc_id, text), ``items`` holds (item_id, text).
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "search")
    words = F.pandas_udf(lambda texts: texts.map(lambda text: sorted(set(terms_of(text)))), "array<string>")
    items.select(_known("item_id").alias("item"), F.explode(words("text")).alias("word")).distinct().write.parquet(f"{folder}/items")
    wanted = spark.read.parquet(f"{folder}/items")
    wanted.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    texts = docs.select(F.monotonically_increasing_id().alias("row"), _known("doc_id").alias("doc"), "text")
    postings = texts.mapInPandas(_postings, "row long, doc long, length long, first boolean, term string, tf long")
    postings.withColumnRenamed("term", "word").join(terms, "word", "left").where("first or term is not null").drop(
        "word").write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    n_docs, n_terms = postings.where("first").agg(F.count("*"), F.sum("length")).first()
    blocks = -(-n_docs // BLOCK_DOCUMENTS)
    gain = F.expr(f"(1000000000 * tf) div (1000 * tf + 20 * (50 + (50 * length * {n_docs}L) div {n_terms or 1}L))")
    postings = postings.where("term is not null").select(
        "row", "doc", "term", F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1))).alias("block"), gain.alias("gain"))

    held = postings.groupBy("term").agg(F.count("*").alias("df"), F.max("gain").alias("gain"))
    weight = F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    stage = sum((F.col("df") >= share * n_docs).cast("int") for share in STAGE_SHARES)
    held.select("term", weight.alias("weight"), stage.alias("stage"), (weight * F.col("gain")).alias("most")).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")
    n_items = wanted.select("item").distinct().count()
    plan = wanted.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(max(-(-n_items // BUNDLE_ITEMS), 1)))).join(
        terms, "word").join(weights, "term")
    postings.join(plan.select("bundle", "term", "weight", "stage").distinct(), "term").select(
        "bundle", "block", "stage", "row", "doc", "term", (F.col("gain") * F.col("weight")).alias("gain")
    ).write.partitionBy("stage").parquet(f"{folder}/owned")

    none = F.array().cast("array<long>")
    state = plan.groupBy("bundle").agg(F.collect_list(F.struct("item", "term", "stage", "most")).alias("t")).select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block"),
        *[F.col(f"t.{name}").alias(name) for name in ("item", "term", "stage", "most")],
        *[none.alias(name) for name in ("found_item", "found_row", "found_doc", "found_score")])
    for number in range(len(STAGE_SHARES) + 1):
        mine = spark.read.schema(_OWNED).parquet(f"{folder}/owned").where(F.col("stage") == number).drop("stage")
        state = state.groupBy("bundle", "block").cogroup(mine.groupBy("bundle", "block")).applyInPandas(
            _add_stage(number, top), _STATE)
    found = state.select(F.explode(F.arrays_zip("found_item", "found_doc", "found_score")).alias("f")).select("f.*")
    best = Window.partitionBy("found_item").orderBy(F.desc("found_score"), "found_doc")
    missing = F.lit(NO_ID)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.nullif("found_item", missing).alias("item_id"), "rank", F.nullif("found_doc", missing).alias("doc_id"),
        F.col("found_score").alias("score"))
