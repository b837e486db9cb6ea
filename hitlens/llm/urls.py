"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features of the URL only and learn from the URLs that a
rule decides. Everything is built from DataFrame functions. A URL that is null
or has no ``://`` has an empty host and path and is judged by the trees. If the
rules decide no URL, or all alike, the trees are left out and their verdict is
that of the decided URLs, or allow.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import training_sample

#: The trees are fitted on about this many allowed and as many blocked URLs.
TRAINING_URLS = 50_000
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_rate", "suffix_share"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """ASCII-lower-cased host and verbatim path."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """Longest rule that fits a host and path, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(
        (c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0))
    return pages.select(
        "*", F.length(url).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_ratio"), entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page."""
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = _lexical(split.select("*", rule.alias("rule"), verdict.alias("ruling")))
    # Picked by page, so that a URL on very many pages can't fill the sample.
    known = training_sample(ruled.where("ruling is not null"), TRAINING_URLS, "ruling", "page_id").withColumn(
        "label", (F.col("ruling") == "block").cast("double"))
    # The sample bounds the number of suffixes.
    rates = known.groupBy("suffix").agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("blocked"))
    total, blocked = rates.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    columns = ["page_id", "host", "path", "rule"]
    if blocked in (0, total):
        only = "block" if total and blocked else "allow"
        return ruled.select(*columns, F.coalesce("ruling", F.lit(only)).alias("verdict"))
    base = blocked / total
    rates = F.broadcast(rates.select(
        "suffix", ((F.col("blocked") + 10 * base) / (F.col("n") + 10)).alias("suffix_rate"),
        (F.col("n") / total).alias("suffix_share")))

    def vectors(rows: DataFrame) -> DataFrame:
        full = rows.join(rates, "suffix", "left").fillna({"suffix_rate": base, "suffix_share": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(full)

    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(
        vectors(known).select("features", "label", "weight"))
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return trees.transform(vectors(ruled)).select(*columns, F.coalesce("ruling", guess).alias("verdict"))
