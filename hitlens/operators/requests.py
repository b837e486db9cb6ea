"""Typed lookup requests: normalise the arguments, then validate them.

A request table holds ``request_id, metric, subject, from, to, day, n`` as
typed by users.  Normalisation maps the metric to a lookup and types the
arguments; validation gives every bad request the message of the first rule
it breaks.  Both are plain column expressions over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.isotime import literal_instant, parse_arg_instant, parse_day
from hitlens.operators import arguments as args

# Lookup behind each request metric (exact, case-sensitive names).
TOOL_OF_METRIC = {
    "hits_for_path": "count_hits",
    "ip_volume": "ip_volume",
    "status_distribution": "status_distribution",
    "top_ips": "top_ips",
    "anomalies": "list_anomalies",
}
RANGE_TOOLS = ("count_hits", "ip_volume", "status_distribution")
TOP_TOOL = "top_ips"
DAY_TOOL = "list_anomalies"

# Series each range lookup reads.
SERIES_OF_TOOL = {"count_hits": "path", "ip_volume": "ip", "status_distribution": "status"}


def _tool():
    expr = F.lit(None).cast("string")
    for metric, tool in TOOL_OF_METRIC.items():
        expr = F.when(F.col("metric") == metric, F.lit(tool)).otherwise(expr)
    return expr


def normalise(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Typed arguments of every request.

    Output: ``request_id, tool, subject, from_ts, to_ts, window_ts,
    day_date, n_final`` plus the raw ``from, to, day, n`` texts (kept so
    validation can tell a missing argument from an invalid one).  Missing
    range bounds take the default range; a null or zero ``n`` becomes the
    default n.  Fields a lookup does not use are null.
    """
    tool = F.col("tool")
    is_range = tool.isin(*RANGE_TOOLS)
    frm = parse_arg_instant(F.col("from"))
    to = parse_arg_instant(F.col("to"))
    staged = requests.select("request_id", "metric", "subject", "from", "to", "day", "n", _tool().alias("tool"))
    return staged.select(
        "request_id",
        "tool",
        "subject",
        F.when(is_range, F.when(F.col("from").isNull(), literal_instant(settings.default_from)).otherwise(frm)).alias("from_ts"),
        F.when(is_range, F.when(F.col("to").isNull(), literal_instant(settings.default_to)).otherwise(to)).alias("to_ts"),
        F.when(tool == TOP_TOOL, frm).alias("window_ts"),
        F.when(tool == DAY_TOOL, parse_day(F.col("day"))).alias("day_date"),
        F.when(
            tool == TOP_TOOL,
            F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit(settings.default_top_n)).otherwise(F.col("n")),
        )
        .cast("int")
        .alias("n_final"),
        "metric",
        "from",
        "to",
        "day",
        "n",
    )


def _is_ipv4(text):
    in_range = F.forall(F.split(text, r"\."), lambda group: F.coalesce(group.try_cast("int") <= args.MAX_IPV4_GROUP, F.lit(False)))
    return text.rlike(args.IPV4_GROUPS) & in_range


def error_message(settings: Settings = DEFAULTS):
    """Column with the first failing rule's message, null for a valid request.

    Expects the columns of :func:`normalise`.
    """
    tool = F.col("tool")
    subject = F.col("subject")
    is_range = tool.isin(*RANGE_TOOLS)
    missing = (
        (is_range & subject.isNull())
        | ((tool == TOP_TOOL) & F.col("from").isNull())
        | ((tool == DAY_TOOL) & F.col("day").isNull())
    )
    return (
        F.when(tool.isNull(), F.lit(args.MSG_UNKNOWN_METRIC))
        .when(missing, F.lit(args.MSG_MISSING))
        .when((tool == "count_hits") & subject.rlike(args.BLANK_PATTERN), F.lit(args.MSG_BLANK_PATH))
        .when((tool == "ip_volume") & ~_is_ipv4(subject), F.lit(args.MSG_BAD_IP))
        .when((tool == "status_distribution") & ~subject.rlike(args.STATUS_CLASS_PATTERN), F.lit(args.MSG_BAD_STATUS))
        .when(is_range & F.col("from_ts").isNull(), F.lit(args.MSG_BAD_FROM))
        .when(is_range & F.col("to_ts").isNull(), F.lit(args.MSG_BAD_TO))
        .when(is_range & (F.col("to_ts") < F.col("from_ts")), F.lit(args.MSG_TO_BEFORE_FROM))
        .when((tool == TOP_TOOL) & F.col("window_ts").isNull(), F.lit(args.MSG_BAD_WINDOW))
        .when((tool == TOP_TOOL) & ~F.col("n_final").between(1, settings.max_top_n), F.lit(args.MSG_BAD_N))
        .when((tool == DAY_TOOL) & F.col("day_date").isNull(), F.lit(args.MSG_BAD_DAY))
    )


def validate(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalised requests with an ``error`` column."""
    return normalise(requests, settings).withColumn("error", error_message(settings))


def valid_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalised requests that break no rule."""
    return validate(requests, settings).filter(F.col("error").isNull())
