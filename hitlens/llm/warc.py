"""WARC derivatives: linked metadata and plain-text conversion records.

Each response gives one metadata record (source headers and digest) and one
conversion record (the page as plain text). Both name their response in
``WARC-Refers-To``. A null body counts as empty; null headers as none.
Repeated responses give repeated records.
"""

from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _decoded(texts: pd.Series) -> pd.Series:
    """Texts with each named or numeric character reference decoded once."""
    return texts.map(unescape, na_action="ignore")


def plain_text(html: Column) -> Column:
    """Visible text: no scripts, styles, comments or tags; one line per block."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)<(br|/p|/div|/h[1-6]|/li|/tr|/title)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", " ")
    text = F.pandas_udf(_decoded, "string")(text)
    text = F.regexp_replace(text, r"[ \t\r\f\u00a0]+", " ")
    return F.btrim(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def record_id(*parts: Column) -> Column:
    """A record identifier derived from its parts, so reruns give the same one."""
    name = F.md5(F.to_json(F.array(*[p.cast("string") for p in parts])))
    return F.regexp_replace(name, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response (record_id, target_uri, date, http_headers, body).

    Returns warc_type, record_id, refers_to, target_uri, payload_digest,
    source_digest, content and the whole ``record`` in WARC/1.1 form.
    """
    body = F.coalesce("body", F.lit(""))
    source = F.concat(F.lit("sha256:"), F.sha2(body, 256))
    headers = F.coalesce("http_headers", F.lit(""))
    fields = F.concat(F.lit("source-digest: "), source, F.lit("\r\n"), headers)
    derived = responses.select(
        "*", source.alias("source_digest"), F.explode(F.array(
            F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("kind"), fields.alias("content")),
            F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain").alias("kind"), plain_text(body).alias("content")),
        )).alias("made"))
    rows = derived.select(
        "made.*", record_id(F.col("record_id"), F.col("made.warc_type")).alias("record_id"),
        F.col("record_id").alias("refers_to"), "target_uri", "date", "source_digest",
        F.concat(F.lit("sha256:"), F.sha2("made.content", 256)).alias("payload_digest"))
    named = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "payload_digest", "Content-Type": "kind",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in named.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))
    record = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length, F.lit(""), F.col("content"), F.lit(""), F.lit(""))
    return rows.withColumn("record", record).drop("kind", "date")
