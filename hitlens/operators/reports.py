"""Reports over request events: traffic behind anomalies, days, client sessions, unusual windows, audits.

Events are first added up per key, inside each task, and only these sums are
compared or ranked. So neither a busy day nor a busy client is ever one group of
raw events.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import status_class, utc_day, window_start
from hitlens.operators import anomalies as anom
from hitlens.operators.metrics import TABLE_OF_SERIES
from hitlens.session import ensure_checkpoint_dir

#: Tasks among which the counts behind one anomaly are dealt.
JOIN_PARTS = 64


def anomaly_traffic(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``window_start, metric, subject, path, requests, clients, byte_total`` of every flagged window.

    The log is parsed once, into counts per window, client, status class and
    path. The anomalies come from these counts, and then pick the counts that
    they are made of.
    """
    ensure_checkpoint_dir(events.sparkSession)
    counts = events.select(
        window_start(F.col("event_time"), settings).alias("window_start"), "client_ip",
        status_class(F.col("status")).alias("status_class"), "path", "bytes",
    ).groupBy("window_start", "client_ip", "status_class", "path").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes")).checkpoint()
    flagged = anom.window_anomalies(
        counts.groupBy("window_start", "client_ip").agg(F.sum("n").alias("request_count")),
        counts.groupBy("window_start", "status_class").agg(F.sum("n").alias("count")),
        settings.ip_floor, settings.status_floor,
    ).select("window_start", "metric", "subject").checkpoint()
    # There are only so many windows in a day, however much traffic they hold.
    inside = counts.join(F.broadcast(flagged.select("window_start").distinct()), "window_start", "left_semi")
    spike = F.concat(F.lit("status_"), F.col("status_class"), F.lit("_spike"))
    subjects = inside.select("window_start", "client_ip", "path", "n", "bytes", F.inline(F.array(
        F.struct(F.lit(anom.IP_SPIKE).alias("metric"), F.col("client_ip").alias("subject")),
        F.struct(spike.alias("metric"), F.col("status_class").alias("subject")))))
    key = ["window_start", "metric", "subject"]
    # What is flagged is busy by definition, so the counts of one anomaly meet it in many tasks.
    part = F.pmod(F.xxhash64("path", "client_ip"), F.lit(JOIN_PARTS)).alias("part")
    parts = flagged.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(JOIN_PARTS - 1).cast("bigint"))).alias("part"))
    return subjects.select("*", part).join(parts, [*key, "part"]).groupBy(*key, "path").agg(
        F.sum("n").alias("requests"), F.count_distinct("client_ip").alias("clients"), F.sum("bytes").alias("byte_total"))


def daily_traffic(events: DataFrame) -> DataFrame:
    """One row per UTC day: requests, bytes, distinct clients, errors, busiest path and busiest client.

    Of equally busy paths or clients, the first by code point is named.
    """
    keys = F.inline(F.array(
        F.struct(F.lit("path").alias("kind"), F.col("path").alias("name")),
        F.struct(F.lit("client").alias("kind"), F.col("client_ip").alias("name"))))
    counts = events.select(utc_day(F.col("event_time")).alias("day"), "status", "bytes", keys).groupBy("day", "kind", "name").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.count_if(status_class(F.col("status")) == "4xx").alias("client_errors"),
        F.count_if(status_class(F.col("status")) == "5xx").alias("server_errors"))

    def of(kind: str, value):
        return F.when(F.col("kind") == kind, value)

    first = F.struct((-F.col("n")).alias("n"), "name")
    days = counts.groupBy("day").agg(
        *[F.sum(of("client", F.col(c))).alias(c) for c in ("n", "bytes", "client_errors", "server_errors")],
        F.count(of("client", F.lit(1))).alias("clients"),
        F.min(of("path", first)).alias("path"), F.min(of("client", first)).alias("client"))
    return days.select(
        "day", F.col("n").alias("requests"), F.col("bytes").alias("byte_total"), "clients", "client_errors", "server_errors",
        F.col("path.name").alias("busiest_path"), (-F.col("path.n")).alias("path_requests"),
        F.col("client.name").alias("busiest_client"), (-F.col("client.n")).alias("client_requests"))


def client_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client: events at most ``gap_minutes`` after the one before belong together.

    Two events in one stretch of that length always do, so events are added up
    per client and stretch first. Only the ends of stretches are then compared,
    in order of time, and a client has few of those however busy it is.
    """
    ensure_checkpoint_dir(events.sparkSession)
    micros = gap_minutes * 60_000_000
    time = F.unix_micros("event_time")
    # Orders events by time, then by line; a number keeps the aggregation free of sorting.
    place = time.cast("decimal(19,0)") * F.lit(Decimal(10**19)) + F.col("line_id")
    stretches = events.select(
        "client_ip", F.floor((time - F.pmod(time, F.lit(micros))) / micros).alias("stretch"), "path", "bytes", time.alias("time"),
        place.cast("decimal(38,0)").alias("place"),
    ).groupBy("client_ip", "stretch", "path").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.min("time").alias("start"),
        F.max("time").alias("end"), F.min("place").alias("first"), F.max("place").alias("last")).checkpoint()
    by_time = Window.partitionBy("client_ip").orderBy("stretch")
    opens = F.coalesce(F.col("start") - F.lag("end").over(by_time) > micros, F.lit(True))
    sessions = stretches.groupBy("client_ip", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).withColumn(
        "opened", F.when(opens, F.col("start"))).select(
        "client_ip", "stretch", F.last("opened", ignorenulls=True).over(by_time).alias("session"))
    pages = stretches.join(sessions, ["client_ip", "stretch"]).groupBy("client_ip", "session", "path").agg(
        F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max("end").alias("end"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    return pages.groupBy("client_ip", "session").agg(
        F.max("end").alias("end"), F.sum("n").alias("requests"), F.sum("bytes").alias("byte_total"), F.count("*").alias("paths"),
        F.min_by("path", "first").alias("entry_path"), F.max_by("path", "last").alias("exit_path"),
    ).select(
        "client_ip", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "requests", "byte_total", "paths", "entry_path", "exit_path")


def unusual_windows(series: DataFrame, least: int = 20, factor: int = 5, reach: int = 72, settings: Settings = DEFAULTS) -> DataFrame:
    """Windows with at least ``least`` requests and ``factor`` times the subject's usual number.

    Usual is the mean of the ``reach`` windows before and after; windows
    without requests count as 0. Output: ``series, subject, window_start,
    value, surrounding``, the last being the sum over these other windows.
    """
    at = F.unix_seconds("window_start")
    near = reach * settings.window_minutes * 60
    around = Window.partitionBy("series", "subject").orderBy(at).rangeBetween(-near, near)
    return series.select(
        "series", "subject", "window_start", F.col("hit_count").alias("value"),
        (F.sum("hit_count").over(around) - F.col("hit_count")).alias("surrounding"),
    ).where((F.col("value") >= least) & (2 * reach * F.col("value") >= factor * F.col("surrounding")))


def compare_windows(stored: DataFrame, recount: DataFrame) -> DataFrame:
    """Windows on which stored counts and a recount disagree.

    ``stored`` names its series by table, ``recount`` by series. ``finding`` is
    ``missing`` (recounted only), ``surplus`` (stored only) or ``different``.
    Bytes are compared for paths only, null counting as 0.
    """
    table = F.lit(None).cast("string")
    for name, of in TABLE_OF_SERIES.items():
        table = F.when(F.col("series") == name, F.lit(of)).otherwise(table)
    key = ["series", "subject", "window_start"]
    left = stored.select(*key, F.col("hit_count").alias("stored_hits"), F.col("byte_total").alias("stored_bytes"), F.lit(True).alias("is_stored"))
    right = recount.select(
        table.alias("series"), "subject", "window_start", F.col("hit_count").alias("recount_hits"),
        F.col("byte_total").alias("recount_bytes"), F.lit(True).alias("is_counted"))
    bytes_differ = (F.col("series") == TABLE_OF_SERIES["path"]) & (
        F.coalesce("stored_bytes", F.lit(0)) != F.coalesce("recount_bytes", F.lit(0)))
    finding = F.when(F.col("is_stored").isNull(), "missing").when(F.col("is_counted").isNull(), "surplus").when(
        ~F.col("stored_hits").eqNullSafe(F.col("recount_hits")) | bytes_differ, "different")
    return left.join(right, key, "full").withColumn("finding", finding).where("finding is not null").select(
        *key, "finding", "stored_hits", "recount_hits", "stored_bytes", "recount_bytes")
