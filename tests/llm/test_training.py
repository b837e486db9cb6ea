"""Models learned from tables in which one label is rare; all texts are made up."""

from hitlens.llm import language, toxicity


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 50)
    made = [(f"the house number {i} of {chr(97 + i % 26)}", "en") for i in range(2000)] + [("zwölf süße Äpfel", "de")]
    langs, _ = model = language.train(spark.createDataFrame(made, "text string, lang string"))
    assert langs == ["de", "en"]
    found = language.predict(spark.createDataFrame([("süße Äpfel",)], "text string"), model).first()
    assert found["language"]["lang_pred"] == "de"


def test_texts_without_letters_have_no_language(spark):
    made = [("the house", "en"), ("die Äpfel", "de"), ("½ ² 7", "de")]
    model = language.train(spark.createDataFrame(made, "text string, lang string"))
    texts = spark.createDataFrame([("½ ²",), ("12 _ -",), ("",), (None,)], "text string")
    assert {tuple(r["language"]) for r in language.predict(texts, model).collect()} == {("und", 0.0)}


def test_rare_toxic_texts_are_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 200)
    made = [(i, f"a calm text number {i}", 0) for i in range(4000)] + [(4000 + i, f"you grobble {i}", 1) for i in range(20)]
    made = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.train(made.drop("toxic"), made.drop("text"))
    found = toxicity.score(spark.createDataFrame([("you grobble",), ("a calm text",)], "text string"), model).collect()
    assert found[0]["toxicity"]["score"] > toxicity.THRESHOLD > found[1]["toxicity"]["score"]
