"""URL rules and WARC derivatives on small rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from hitlens.llm import queries, urls, warc
from hitlens.llm.common import training_sample


def test_rules_decide_before_the_trees(spark):
    made = [
        (1, "http://Shop.EXAMPLE.com/en/a?x=1", "example.com/en/", "block"),
        (2, "https://www.example.com/en/a#b", "www.example.com/en/", "allow"),
        (3, "http://notexample.com/en/", "com/", "allow"),
        (4, "http://a.net/fr/1", "net/fr/", "block"),
        (5, "http://a.com", None, None),
        (6, "no scheme", None, None),
        (7, None, None, None),
        (7, None, None, None),
    ]
    pages = spark.createDataFrame([(*m[:2], "clash") for m in made], "page_id long, url string, host string")
    found = sorted(urls.judge(pages, queries.URL_RULES).collect(), key=lambda r: r["page_id"])
    assert [r["rule"] for r in found] == [m[2] for m in made]
    assert all(r["verdict"] == m[3] or m[3] is None and r["verdict"] in ("allow", "block") for r, m in zip(found, made))
    assert (found[0]["host"], found[0]["path"]) == ("shop.example.com", "/en/a")
    assert (found[5]["host"], found[6]["path"]) == ("", "")


def test_one_url_on_most_pages(spark, monkeypatch):
    monkeypatch.setattr(urls, "TRAINING_URLS", 200)
    made = ["http://a.com/"] * 3000 + [f"http://b{i}.net/fr/{i}" for i in range(300)] + [f"http://c{i}.org/{i}" for i in range(50)]
    found = urls.judge(spark.createDataFrame(list(enumerate(made)), "page_id long, url string"), queries.URL_RULES).collect()
    assert {(r["rule"], r["verdict"]) for r in found if r["rule"]} == {("com/", "allow"), ("net/fr/", "block")}
    assert len(found) == len(made)


def test_sample_is_bounded_per_label(spark):
    made = spark.createDataFrame([(i, "same", "a" if i % 10 else "b") for i in range(5000)], "id long, text string, label string")
    sizes = {r["label"]: (r["n"], r["w"]) for r in training_sample(made, 300, "label", "id").groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    assert all(200 < n < 400 for n, _ in sizes.values())
    assert 3500 < sizes["a"][1] < 5500 and 350 < sizes["b"][1] < 650


def test_no_urls(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES).count() == 0


def test_derivatives_refer_to_their_response(spark):
    html = "<title>T</title><script>no()</script><p>a &amp; b</p><!-- no -->c"
    made = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", "Server: x", html), ("<urn:uuid:2>", None, None, None, None)]
    responses = spark.createDataFrame(made, "record_id string, target_uri string, date string, http_headers string, body string")
    found = {(r["refers_to"], r["warc_type"]): r for r in warc.derive(responses).collect()}
    assert len(found) == 4
    text, about = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text["content"] == "T\na & b\nc"
    assert "Server: x" in about["content"] and hashlib.sha256(html.encode()).hexdigest() in about["content"]
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text["record"]
    head, _, body = text["record"].partition("\r\n\r\n")
    assert f"Content-Length: {len(text['content'])}" in head and body == text["content"] + "\r\n\r\n"
    assert found["<urn:uuid:2>", "conversion"]["content"] == ""


def test_character_references_are_decoded_once(spark):
    made = [
        ("<p>&copy; A &middot; caf&#233; &#xe9;</p>", "\u00a9 A \u00b7 caf\u00e9 \u00e9"),
        ("&lt;b&gt; a&nbsp;&nbsp;b &amp;copy; &amp;lt;", "<b> a b &copy; &lt;"),
        (None, None),
    ]
    pages = spark.createDataFrame(made, "html string, plain string")
    assert all(r["text"] == r["plain"] for r in pages.select("plain", warc.plain_text(pages["html"]).alias("text")).collect())
