"""The corpus operators applied to whole tables: each takes (spark, folder)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import (
    bpe, decontaminate, embeddings, language, repeats, search, shards, simhash, token_store, toxicity, urls, warc, whitening,
)
from hitlens.llm.common import remainder
from hitlens.session import fresh_folder

#: Verdicts by host suffix and path prefix.
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
END_OF_TEXT = 2
SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.digests(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> dict:
    """Model learned from the labelled documents outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(remainder("doc_id", 3) != 1)
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = toxicity.score(_table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page URL."""
    return urls.judge(_table(spark, folder, "pages"), URL_RULES)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in a newly written token store."""
    out = fresh_folder(spark, "tokens")
    token_store.write(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT, out)
    return token_store.checksums(token_store.read(spark, out))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as repeats of earlier ones."""
    return repeats.digests(repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, folder, "benchmark"))
    n_hit = F.size("leaks.hits").cast("long")
    return found.select(
        "doc_id", "leaks.n_words", n_hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(remainder("doc_id", 4) != 2))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "language.*")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and conversion records of every page, taken as a captured response."""
    responses = _table(spark, folder, "pages").select(
        "page_id", warc.record_id(F.col("page_id"), F.col("url")).alias("record_id"), F.col("url").alias("target_uri"),
        F.lit("2025-09-01T00:00:00Z").alias("date"),
        F.concat(F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length("html").cast("string")).alias("http_headers"),
        F.col("html").alias("body"),
    )
    return warc.derive(responses)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the shards hold near equal numbers of bytes."""
    dealt = shards.assign(_table(spark, folder, "documents"), SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the leading whitened components."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
