"""Answering a whole table of lookup requests with joins.

Totals of ranges are differences of running sums per subject, so no row is built
per request and window. Requests for the window rows themselves meet the series
by a bucketed range join: each distinct request range is expanded into the UTC
days it covers (clipped to the days the series holds), and requests meet series
rows by equality on ``(series, subject, day)`` before the exact
``from <= window_start <= to`` test.  Nothing is broadcast whose size is not
bounded.

Identical requests under different ids are answered once and the answer is
joined back to every id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.isotime import literal_instant
from hitlens.functions.windows import utc_day
from hitlens.operators.metrics import ip_leaderboard
from hitlens.operators.requests import DAY_TOOL, RANGE_TOOLS, SERIES_OF_TOOL, TOP_TOOL

PARAM = ("series", "subject", "from_ts", "to_ts")


def _series_of_tool():
    expr = F.lit(None).cast("string")
    for tool, series in SERIES_OF_TOOL.items():
        expr = F.when(F.col("tool") == tool, F.lit(series)).otherwise(expr)
    return expr


def range_requests(valid: DataFrame) -> DataFrame:
    """``request_id, tool, series, subject, from_ts, to_ts`` of valid range requests."""
    return valid.filter(F.col("tool").isin(*RANGE_TOOLS)).select(
        "request_id", "tool", _series_of_tool().alias("series"), "subject", "from_ts", "to_ts"
    )


def day_bounds(series: DataFrame) -> tuple[date, date] | None:
    """First and last UTC day holding a window (two scalars on the driver).

    The days are computed by Spark in the session zone (UTC), so the
    driver's own time zone plays no part.
    """
    day = utc_day(F.col("window_start"))
    row = series.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row is None or row.lo is None:
        return None
    return row.lo, row.hi


def _day_buckets(params: DataFrame, bounds: tuple[date, date]) -> DataFrame:
    lo_day = F.greatest(F.to_date("from_ts"), F.lit(bounds[0]))
    hi_day = F.least(F.to_date("to_ts"), F.lit(bounds[1]))
    days = F.when(lo_day <= hi_day, F.sequence(lo_day, hi_day, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return params.select(*PARAM, F.explode(days).alias("day"))


def _matches(params: DataFrame, series: DataFrame, bounds: tuple[date, date] | None) -> DataFrame:
    """Series rows inside each distinct request range: ``PARAM..., window_start, hit_count, byte_total``.

    Both sides meet on ``(series, subject, day)``; adaptive execution picks
    the join by the measured bytes of each side.
    """
    keyed = series.select("series", "subject", "window_start", "hit_count", "byte_total", utc_day(F.col("window_start")).alias("day"))
    if bounds is None:
        return params.join(keyed.limit(0), on=["series", "subject"], how="inner").select(
            *PARAM, "window_start", "hit_count", "byte_total"
        )
    joined = _day_buckets(params, bounds).join(keyed, on=["series", "subject", "day"], how="inner")
    return joined.filter((F.col("window_start") >= F.col("from_ts")) & (F.col("window_start") <= F.col("to_ts"))).select(
        *PARAM, "window_start", "hit_count", "byte_total"
    )


def _range_sums(params: DataFrame, series: DataFrame, spans: dict[str, tuple], settings: Settings) -> DataFrame:
    """Hits, bytes and windows of each distinct request range, for every named ``(from, to)`` span.

    A sum over a range is the difference of two running sums of its subject:
    the one at its last window, less the one before its first. Only the window
    starts that ranges begin or end at are looked up, so the rows of a subject
    are bounded by time, however many requests name it. Output: ``PARAM`` and
    ``<span>_hits, <span>_bytes, <span>_windows``, 0 where no window lies inside.
    """
    micros = settings.window_minutes * 60_000_000

    def edge(instant, sign, span):
        at = instant - F.pmod(instant, F.lit(micros))
        return F.struct(at.alias("at"), F.lit(sign).alias("sign"), F.lit(span).alias("span"))

    edges = params.select(*PARAM, F.inline(F.array(*[
        side for span, (frm, to) in spans.items()
        for side in (edge(F.unix_micros(frm) - 1, -1, span), edge(F.unix_micros(to), 1, span))])))
    key = ["series", "subject", "at"]
    marks = edges.select(*key).distinct().select(
        *key, F.lit(True).alias("mark"), *[F.lit(0).cast("bigint").alias(c) for c in ("hits", "bytes", "windows")])
    rows = series.join(params.select("series", "subject").distinct(), ["series", "subject"], "left_semi").select(
        "series", "subject", F.unix_micros("window_start").alias("at"), F.lit(False).alias("mark"),
        F.col("hit_count").alias("hits"), F.coalesce("byte_total", F.lit(0)).alias("bytes"), F.lit(1).cast("bigint").alias("windows"))
    so_far = Window.partitionBy("series", "subject").orderBy("at", "mark").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.unionByName(marks).select(
        *key, "mark", *[F.sum(c).over(so_far).alias(c) for c in ("hits", "bytes", "windows")]).where("mark")
    return edges.join(sums, key).groupBy(*PARAM).agg(*[
        F.sum(F.when(F.col("span") == span, F.col("sign") * F.col(c)).otherwise(0)).alias(f"{span}_{c}")
        for span in spans for c in ("hits", "bytes", "windows")])


def _range_rows(valid: DataFrame, series: DataFrame, bounds, settings: Settings) -> DataFrame:
    """``request_id, tool``, ``PARAM``, window values and ``row_no``, newest first, up to the row cap."""
    reqs = range_requests(valid)
    m = _matches(reqs.select(*PARAM).distinct(), series, bounds)
    w = Window.partitionBy(*PARAM).orderBy(F.col("window_start").desc())
    kept = m.withColumn("row_no", F.row_number().over(w)).filter(F.col("row_no") <= settings.range_row_cap)
    return reqs.join(kept, on=list(PARAM), how="inner").select(
        "request_id", "tool", "subject", "row_no", "window_start", F.col("hit_count").alias("value"),
        F.when(F.col("series") == "path", F.col("byte_total")).alias("byte_total"))


def bulk_range_rows(valid: DataFrame, series: DataFrame, bounds=None, settings: Settings = DEFAULTS) -> DataFrame:
    """``request_id, window_start, value, byte_total``: the newest ``range_row_cap`` windows per request."""
    return _range_rows(valid, series, bounds, settings).select("request_id", "window_start", "value", "byte_total")


def _answer(span: str) -> list:
    """Public columns of one span's sums."""
    found = F.col(f"{span}_windows") > 0
    return [
        F.when(found, F.col(f"{span}_hits")).alias("total"),
        F.when(found & (F.col("series") == "path"), F.col(f"{span}_bytes")).alias("total_bytes"),
        F.col(f"{span}_windows").alias("windows_aggregated"),
    ]


def bulk_range_totals(valid: DataFrame, series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``request_id, total, total_bytes, windows_aggregated``; requests with no window get no row."""
    reqs = range_requests(valid)
    asked = {"own": (F.col("from_ts"), F.col("to_ts"))}
    sums = _range_sums(reqs.select(*PARAM).distinct(), series, asked, settings).where("own_windows > 0")
    return reqs.join(sums, on=list(PARAM), how="inner").select("request_id", *_answer("own"))


def bulk_widen_empty(valid: DataFrame, series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Totals per range request; an empty range is answered over the default range instead.

    ``request_id, widened, total, total_bytes, windows_aggregated``.  A
    request still empty after widening has null totals and 0 windows. Both
    ranges are summed in the same pass.
    """
    reqs = range_requests(valid)
    spans = {
        "own": (F.col("from_ts"), F.col("to_ts")),
        "wide": (literal_instant(settings.default_from), literal_instant(settings.default_to)),
    }
    answered = reqs.join(_range_sums(reqs.select(*PARAM).distinct(), series, spans, settings), on=list(PARAM), how="inner")
    widened = F.col("own_windows") == 0
    own, wide = (F.struct(*_answer(span)) for span in spans)
    return answered.select("request_id", widened.alias("widened"), F.when(widened, wide).otherwise(own).alias("a")).select(
        "request_id", "widened", "a.*")


def _ranked(valid: DataFrame, leaderboard: DataFrame) -> DataFrame:
    reqs = valid.filter(F.col("tool") == TOP_TOOL).select("request_id", F.col("window_ts").alias("window_start"), "n_final")
    joined = reqs.join(leaderboard, on="window_start", how="inner").filter(F.col("rank") <= F.col("n_final"))
    return joined.select("request_id", "client_ip", "request_count", "rank")


def answer_sums(valid: DataFrame, series: DataFrame, leaderboard: DataFrame, anomalies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``request_id, tool, answer_rows, total, total_bytes`` of every valid request that has an answer.

    ``answer_rows`` counts the windows, clients or anomalies that answer it,
    and ``total`` adds up their counts.
    """
    ranges = bulk_range_totals(valid, series, settings).select(
        "request_id", F.col("windows_aggregated").alias("answer_rows"), "total", "total_bytes")
    no_bytes = F.lit(None).cast("bigint").alias("total_bytes")
    tops = _ranked(valid, leaderboard).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answer_rows"), F.sum("request_count").alias("total")).select("*", no_bytes)
    days = bulk_day_anomalies(valid, anomalies).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answer_rows"), F.sum("value").alias("total")).select("*", no_bytes)
    sums = ranges.unionByName(tops).unionByName(days)
    return valid.select("request_id", "tool").join(sums, "request_id").select("request_id", "tool", "answer_rows", "total", "total_bytes")


def bulk_top_ips(valid: DataFrame, ip_series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``request_id, client_ip, request_count, rank`` for every valid top-N request.

    Each window's leaderboard is cut to the largest allowed n before the
    join, so a busy window meets its requests with at most that many rows.
    """
    return _ranked(valid, ip_leaderboard(ip_series, max_rank=settings.max_top_n))


def bulk_day_anomalies(valid: DataFrame, anomalies: DataFrame) -> DataFrame:
    """``request_id, window_start, metric, subject, value, threshold`` per valid anomaly-day request."""
    reqs = valid.filter(F.col("tool") == DAY_TOOL).select("request_id", F.col("day_date").alias("day"))
    joined = reqs.join(anomalies, on="day", how="inner")
    return joined.select("request_id", "window_start", "metric", "subject", "value", "threshold")


def _numbered_anomalies(anomalies: DataFrame) -> DataFrame:
    """Add ``row_no``: the anomaly's place in its day, newest window first, then by metric and subject.

    Anomalies are numbered within their window. A day has few windows, so a
    small table says how many anomalies the later ones hold.
    """
    sizes = anomalies.groupBy("day", "window_start").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("day").orderBy(F.col("window_start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("day", "window_start", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("before"))
    inside = Window.partitionBy("day", "window_start").orderBy("metric", "subject")
    return anomalies.withColumn("at", F.row_number().over(inside)).join(before, ["day", "window_start"]).withColumn(
        "row_no", (F.col("at") + F.col("before")).cast("int")).drop("at", "before")


def answer_rows(valid: DataFrame, series: DataFrame, anomalies: DataFrame, bounds=None, settings: Settings = DEFAULTS) -> DataFrame:
    """Every answer row of every valid request in one layout, numbered in the order of its lookup.

    ``request_id, row_no, tool, window_start, subject, value, byte_total,
    metric, threshold``; what a lookup doesn't give is null.
    """
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    ranges = _range_rows(valid, series, bounds, settings).select(
        "request_id", "row_no", "tool", "window_start", "subject", "value", "byte_total", null("string", "metric"), null("bigint", "threshold"))
    ip = series.filter(F.col("series") == "ip").select(F.col("subject").alias("client_ip"), "window_start", F.col("hit_count").alias("request_count"))
    tops = bulk_top_ips(valid, ip, settings).join(valid.select("request_id", "tool", "window_ts"), "request_id").select(
        "request_id", F.col("rank").alias("row_no"), "tool", F.col("window_ts").alias("window_start"), F.col("client_ip").alias("subject"),
        F.col("request_count").alias("value"), null("bigint", "byte_total"), null("string", "metric"), null("bigint", "threshold"))
    days = valid.filter(F.col("tool") == DAY_TOOL).select("request_id", "tool", F.col("day_date").alias("day"))
    flagged = days.join(_numbered_anomalies(anomalies), "day").select(
        "request_id", "row_no", "tool", "window_start", "subject", "value", null("bigint", "byte_total"), "metric", "threshold")
    return ranges.unionByName(tops).unionByName(flagged)


def bulk_answers(validated: DataFrame, series: DataFrame, ip_series: DataFrame, anomalies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One summary row per request: how it was routed and answered.

    ``request_id, tool, error, widened, answer_rows, total, total_bytes,
    windows_aggregated``.  Invalid requests carry their error and no
    answer; range requests carry their (possibly widened) totals and the
    number of window rows returned; top-N and anomaly requests carry the
    number of rows returned.
    """
    valid = validated.filter(F.col("error").isNull())
    widened = bulk_widen_empty(valid, series, settings)
    tops = bulk_top_ips(valid, ip_series, settings).groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))
    days = bulk_day_anomalies(valid, anomalies).groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = tops.unionByName(days)
    returned = F.when(F.col("widened"), 0).otherwise(F.least("windows_aggregated", F.lit(settings.range_row_cap)))
    out = (
        validated.select("request_id", "tool", "error")
        .join(widened, on="request_id", how="left")
        .join(counts, on="request_id", how="left")
    )
    return out.select(
        "request_id",
        "tool",
        "error",
        "widened",
        F.when(F.col("error").isNull(), F.coalesce("n_rows", returned, F.lit(0))).cast("bigint").alias("answer_rows"),
        "total",
        "total_bytes",
        "windows_aggregated",
    )
