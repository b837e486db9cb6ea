"""The continuous jobs: window metrics with spikes, and ingest accounting.

Metrics job: usable events -> 5-minute watermark on event time -> one
stateful aggregation of every (window, series, subject) -> ``update``
output -> ``foreachBatch`` that writes the changed rows and the spikes they
raise.  Rows carry whole-window totals kept in the state store, so a
window spread over many micro-batches is counted whole, and a spike spread
over batches is still flagged.  State for a window is dropped once the
watermark passes its end; later events for it are dropped and show up as
the difference between usable and counted events.

Accounting job: a running count of lines or messages per outcome.

Both jobs checkpoint offsets and state under the given checkpoint folder
and can be stopped and restarted from it without losing or double counting
events: a micro-batch replayed after a failure overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlens.config import DEFAULTS, Settings
from hitlens.functions.windows import utc_day
from hitlens.operators import anomalies as anom
from hitlens.operators import metrics
from hitlens.streaming import upsert

SERIES_UPDATES = "series_updates"
ANOMALY_UPDATES = "anomaly_updates"
OUTCOME_UPDATES = "outcome_updates"
CLOSED_WINDOWS = "closed_windows"

SERIES_SCHEMA = "series string, subject string, window_start timestamp, hit_count bigint, byte_total bigint"
ANOMALY_SCHEMA = "day date, window_start timestamp, metric string, subject string, value bigint, threshold bigint"
OUTCOME_SCHEMA = "outcome string, lines bigint"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    State is open windows times distinct keys, and paths carry query
    strings; RocksDB keeps it off the JVM heap and checkpoints it
    incrementally.  The provider is fixed when a checkpoint is created.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def windowed_counts(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stateful whole-window counts of a streaming event frame.

    ``events`` needs ``event_time, path, client_ip, status, bytes``; rows
    with a null event time must already be removed.
    """
    marked = events.withWatermark("event_time", settings.watermark)
    rows = metrics.series_rows(marked.select("event_time", "path", "client_ip", "status", "bytes"), with_totals=True)
    counts = rows.groupBy(F.window("event_time", settings.window).alias("window"), "series", "subject").agg(
        F.count(F.lit(1)).alias("hit_count"), F.sum("bytes").alias("byte_total")
    )
    return counts.select(
        "series",
        "subject",
        F.col("window.start").alias("window_start"),
        "hit_count",
        F.when(F.col("series") == metrics.PATH, F.col("byte_total")).alias("byte_total"),
    )


def _metrics_sink(store: str, settings: Settings, after_batch: Callable[[int], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upsert.write_batch(rows, f"{store}/{SERIES_UPDATES}", batch_id)
            flagged = anom.series_anomalies(rows, settings.ip_floor, settings.status_floor)
            upsert.write_batch(flagged, f"{store}/{ANOMALY_UPDATES}", batch_id)
        finally:
            rows.unpersist()
        if after_batch is not None:
            after_batch(batch_id)

    return write


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; its stateful operators get ``state_partitions`` partitions.

    A stateful query fixes its partition count (``spark.sql.shuffle.partitions``
    at first start) in its checkpoint, so it is chosen once for the expected
    state size rather than taken from whatever the session holds.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_metrics(
    events: DataFrame,
    store: str,
    checkpoint: str,
    settings: Settings = DEFAULTS,
    trigger: str = "available_now",
    name: str | None = None,
    state_partitions: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the metrics job writing under ``store``; ``after_batch`` gets the id of each written micro-batch."""
    sink = _metrics_sink(store, settings, after_batch)
    writer = windowed_counts(events, settings).writeStream.outputMode("update").foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _start(events.sparkSession, _trigger(writer, trigger), state_partitions)


def start_closed_windows(
    events: DataFrame, out: str, checkpoint: str, settings: Settings = DEFAULTS, trigger: str = "available_now", state_partitions: int | None = None
) -> StreamingQuery:
    """Emit each window's final counts once, after the watermark closes it (``append`` mode).

    The file sink commits each batch exactly once through its own log.
    Windows still open when the input ends stay in the state store until
    later events move the watermark past them.
    """
    closed = windowed_counts(events, settings).filter(F.col("series") != metrics.EVENTS)
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _start(events.sparkSession, _trigger(writer, trigger), state_partitions)


def start_upserts(counts: DataFrame, folder: str, checkpoint: str, trigger: str = "available_now", state_partitions: int | None = None) -> StreamingQuery:
    """Write the changed rows of a running count after each micro-batch; a replayed batch overwrites its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(batch, folder, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(counts.sparkSession, _trigger(writer, trigger), state_partitions)


def start_accounting(outcomes: DataFrame, store: str, checkpoint: str, trigger: str = "available_now", state_partitions: int | None = 1) -> StreamingQuery:
    """Running count per ``outcome`` (no watermark: every row counts once).

    The state holds a handful of outcome keys, so one state partition is
    enough; counts are combined inside each task before the shuffle.
    """
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    return start_upserts(counts, f"{store}/{OUTCOME_UPDATES}", checkpoint, trigger, state_partitions)


def start_file_sink(rows: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", trigger: str = "available_now") -> StreamingQuery:
    """Stateless rows appended to files; the sink's log makes each row appear once."""
    writer = rows.writeStream.outputMode("append").format(fmt).option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; on a failure stop the others and re-raise."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


# Readers of the stored output ------------------------------------------------


SERIES_KEY, SERIES_VALUES = ("series", "subject", "window_start"), ("hit_count", "byte_total")
ANOMALY_KEY, ANOMALY_VALUES = ("window_start", "metric", "subject"), ("day", "value", "threshold")
OUTCOME_KEY, OUTCOME_VALUES = ("outcome",), ("lines",)


def stored_series(spark: SparkSession, store: str) -> DataFrame:
    """Current ``series, subject, window_start, hit_count, byte_total`` (last write per key)."""
    return upsert.current(spark, f"{store}/{SERIES_UPDATES}", SERIES_SCHEMA, SERIES_KEY, SERIES_VALUES)


def stored_anomalies(spark: SparkSession, store: str) -> DataFrame:
    """Current anomalies: ``day, window_start, metric, subject, value, threshold``."""
    cur = upsert.current(spark, f"{store}/{ANOMALY_UPDATES}", ANOMALY_SCHEMA, ANOMALY_KEY, ANOMALY_VALUES)
    return cur.select("day", "window_start", "metric", "subject", "value", "threshold")


def stored_outcomes(spark: SparkSession, store: str, outcomes: tuple[str, ...]) -> DataFrame:
    """``outcome, lines`` with every listed outcome present (0 when never seen)."""
    cur = upsert.current(spark, f"{store}/{OUTCOME_UPDATES}", OUTCOME_SCHEMA, OUTCOME_KEY, OUTCOME_VALUES)
    expected = spark.createDataFrame([(o,) for o in outcomes], "outcome string")
    return expected.join(cur, on="outcome", how="left").select("outcome", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def snapshot_store(spark: SparkSession, store: str) -> dict[str, int | None]:
    """Fold the micro-batch output of a store into snapshots (run periodically, e.g. hourly)."""
    return {
        SERIES_UPDATES: upsert.snapshot(spark, f"{store}/{SERIES_UPDATES}", SERIES_SCHEMA, SERIES_KEY, SERIES_VALUES),
        ANOMALY_UPDATES: upsert.snapshot(spark, f"{store}/{ANOMALY_UPDATES}", ANOMALY_SCHEMA, ANOMALY_KEY, ANOMALY_VALUES),
        OUTCOME_UPDATES: upsert.snapshot(spark, f"{store}/{OUTCOME_UPDATES}", OUTCOME_SCHEMA, OUTCOME_KEY, OUTCOME_VALUES),
    }
