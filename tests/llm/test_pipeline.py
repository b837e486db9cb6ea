import random

import corpus_pipeline
from hitlens.llm import queries


def test_each_stage_takes_effect_and_clean_documents_stay(spark, data_root, tmp_path):
    # Made-up documents beside the given ones: a near copy, a benchmark passage and a shared passage.
    source, dice = f"{data_root}/sf0.01", random.Random(8)

    def words(n):
        return " ".join("".join(dice.choices("bcdfglmnprst", k=3)) + dice.choice("aeiou") for _ in range(n))

    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    first = 10 + docs.agg({"doc_id": "max"}).first()[0]
    base, shared, item = words(400), words(80), words(40)
    made = [base, base + " end", words(30) + " " + item + " " + words(30), words(90) + " " + shared, shared + " " + words(90)]
    planted = spark.createDataFrame(
        [(first + i, text, "en", "made", len(text)) for i, text in enumerate(made)], docs.schema)
    docs.unionByName(planted).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.unionByName(spark.createDataFrame([(-1, item)], benchmark.schema)).write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    # The vocabulary marks word ends, and its decoder puts a space between tokens.
    left = {
        r["doc_id"]: r["decoded"].replace(" ", "").replace("</w>", " ").strip()
        for r in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {i for i in range(5) if first + i in left} == {0, 3, 4}
    assert left[first] == base
    assert shared in left[first + 3] and shared not in left[first + 4]
    flagged = {r["doc_id"] for r in queries.toxic_documents(spark, str(tmp_path)).where("predicted = 1").collect()}
    assert flagged and not flagged & set(left)
