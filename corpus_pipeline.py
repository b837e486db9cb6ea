"""Cleans a document table for language-model training, stage by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import bpe, decontaminate, queries, repeats, simhash, toxicity
from hitlens.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    scored = toxicity.score(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity.score") < toxicity.THRESHOLD).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; those with nothing left go."""
    cleaned = repeats.remove_repeats(docs, whole_characters=True)
    changed = F.col("repeats.n_removed") > 0
    emptied = changed & (F.col("repeats.n_removed") == F.col("repeats.n_bytes"))
    text = F.when(changed, F.col("repeats.kept").cast("string")).otherwise(F.col("text"))
    return cleaned.where(~emptied).withColumn("text", text).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("repeats")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks.hits") == 0).drop("leaks")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    coded = bpe.encode_decode(docs.select("doc_id", "text"), queries.tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "bpe.ids", "bpe.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each written before the next reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
