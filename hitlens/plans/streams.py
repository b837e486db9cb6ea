"""Continuous jobs run over the input tables, read as streams.

Each function runs a streaming job with an ``availableNow`` trigger until the
input is consumed and returns the stored result read back. Tables are streamed
where they lie. Only the jobs that need several arrivals, to stop between two or
to close windows, land their input in parts first. The same ``hitlens.streaming``
jobs run unchanged against a live landing folder or message topic with a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.config import DEFAULTS, Settings
from hitlens.functions import clf
from hitlens.functions import events as ev
from hitlens.operators import anomalies as anom
from hitlens.operators import bulk, decode, ingest, metrics, parse, requests
from hitlens.operators.compaction import compact
from hitlens.plans.backfill import read_series
from hitlens.session import ensure_checkpoint_dir, fresh_folder, use_utc
from hitlens.sources.replay import chunk_bounds, replay_to_folder
from hitlens.sources.stored import DECODED_MESSAGES, MESSAGES, read_written
from hitlens.sources.tables import lookup_requests, read_table, stream_stored, stream_table
from hitlens.streaming import jobs, lines, tables, upsert

MESSAGE_OUTCOMES = ("usable", ev.UNDECODABLE, ev.BAD_TIME)
UPDATES_WITH_BATCH = "series string, subject string, window_start timestamp, hit_count bigint, byte_total bigint, batch_id bigint"


class Run:
    """Folders of one streaming run: landing input, stored output, checkpoints.

    A job that needs several arrivals gets them in the landing folder, each as
    ``files`` files, and takes one per micro-batch.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.root = fresh_folder(spark, label)
        self.landing = f"{self.root}/landing"
        self.store = f"{self.root}/store"
        self.tables = f"{self.root}/tables"
        self.files = max(1, spark.sparkContext.defaultParallelism)
        # State partitions sized for a replayed table, not the session default.
        self.state_partitions = self.files
        jobs.prefer_rocksdb_state(spark)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _land(spark: SparkSession, data_dir: str, table: str, order_col: str, run: Run, chunks: int) -> None:
    """Replay ``table`` into the run's landing folder as ``chunks`` arrivals."""
    rows = read_table(spark, data_dir, table)
    replay_to_folder(rows, run.landing, order_col, chunk_bounds(rows, order_col, chunks), files_per_chunk=run.files)


def _stream(spark: SparkSession, run: Run, table: str) -> DataFrame:
    """Streaming read of the run's landing folder, one arrival per micro-batch."""
    return stream_table(spark, run.landing, table, max_files_per_trigger=run.files)


def message_events(messages: DataFrame) -> DataFrame:
    """Usable decoded events of a (streaming) message frame."""
    return decode.decode_messages(messages).filter(F.col("event_time").isNotNull())


def message_outcomes(messages: DataFrame) -> DataFrame:
    """``outcome`` of every message: usable, undecodable or bad_time."""
    d = decode.decode_messages(messages)
    return d.select(F.coalesce(decode.message_outcome(), F.lit("usable")).alias("outcome"))


def line_outcomes(log: DataFrame) -> DataFrame:
    """``outcome`` of every line: accepted or its reject reason."""
    return parse.classify_lines(log).select(parse.outcome().alias("outcome"))


def run_message_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> Run:
    """Run the metrics and accounting jobs over the message table, read as a stream where it lies."""
    use_utc(spark)
    run = Run(spark, "stream-metrics")
    src = stream_stored(spark, data_dir, "event_messages")
    m = jobs.start_metrics(message_events(src), run.store, run.checkpoint("metrics"), settings, state_partitions=run.state_partitions)
    a = jobs.start_accounting(message_outcomes(src), run.store, run.checkpoint("accounting"))
    jobs.run_to_end(m, a)
    return run


def run_message_tables(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> Run:
    """Run the metrics job over the message table and keep the five result tables current."""
    use_utc(spark)
    run = Run(spark, "stream-tables")
    events = message_events(stream_stored(spark, data_dir, "event_messages"))
    jobs.run_to_end(tables.start(
        events, run.store, run.tables, run.checkpoint("metrics"), settings, state_partitions=run.state_partitions))
    return run


def _series_of(spark: SparkSession, run: Run, series: str) -> DataFrame:
    """Current stored rows of one series of a run."""
    return jobs.stored_series(spark, run.store).filter(F.col("series") == series)


def stream_access_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Whole-window counts of the three series, read from the tables that the continuous job writes."""
    run = run_message_tables(spark, data_dir, settings)
    return read_series(spark, {name: f"{run.tables}/{name}" for name in metrics.TABLE_OF_SERIES.values()})


def stream_path_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Hits and bytes per path and window kept by the continuous job."""
    run = run_message_metrics(spark, data_dir, settings)
    return metrics.series_table(_series_of(spark, run, metrics.PATH), "metrics_by_path")


def stream_ip_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Requests per client IP and window kept by the continuous job."""
    run = run_message_metrics(spark, data_dir, settings)
    return metrics.series_table(_series_of(spark, run, metrics.IP), "metrics_by_ip")


def stream_status_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Requests per status class and window kept by the continuous job."""
    run = run_message_metrics(spark, data_dir, settings)
    return metrics.series_table(_series_of(spark, run, metrics.STATUS), "metrics_by_status")


def stream_top_ips(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The leaderboard table that the continuous job writes: one row per window and IP."""
    run = run_message_tables(spark, data_dir, settings)
    return tables.read_table(spark, run.tables, tables.LEADERBOARD).drop("day")


def stream_anomalies(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Spikes at their current counts, read from the anomaly table that the continuous job writes by day."""
    run = run_message_tables(spark, data_dir, settings)
    return tables.read_table(spark, run.tables, tables.ANOMALIES).select(*anom.ANOMALY_COLUMNS)


def stream_answer_requests(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Number and sum of the answer rows of every valid lookup request.

    The continuous job writes its tables from the message stream; the requests
    are then answered from these tables alone.
    """
    run = run_message_tables(spark, data_dir, settings)
    return answer_from_tables(lookup_requests(spark, data_dir), run.tables, settings)


def answer_from_tables(asked: DataFrame, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """``request_id, tool, answer_rows, total, total_bytes`` of the requests that ``folder``'s tables answer."""
    spark = asked.sparkSession
    ensure_checkpoint_dir(spark)
    valid = requests.valid_requests(asked, settings).checkpoint(eager=True)
    series = read_series(spark, {name: f"{folder}/{name}" for name in metrics.TABLE_OF_SERIES.values()})
    board, flagged = (tables.read_table(spark, folder, name) for name in (tables.LEADERBOARD, tables.ANOMALIES))
    return bulk.answer_sums(valid, series, board, flagged, settings)


def stream_late_drops(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """``usable, counted, dropped``: usable events against events the windows counted."""
    run = run_message_metrics(spark, data_dir, settings)
    outcomes = jobs.stored_outcomes(spark, run.store, MESSAGE_OUTCOMES)
    usable = outcomes.filter(F.col("outcome") == "usable").select(F.lit("usable").alias("kind"), F.col("lines").alias("n"))
    counted = _series_of(spark, run, metrics.EVENTS).select(F.lit("counted").alias("kind"), F.col("hit_count").alias("n"))
    totals = usable.unionByName(counted).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "usable", F.col("n"))), F.lit(0)).cast("bigint").alias("usable"),
        F.coalesce(F.sum(F.when(F.col("kind") == "counted", F.col("n"))), F.lit(0)).cast("bigint").alias("counted"),
    )
    return totals.select("usable", "counted", (F.col("usable") - F.col("counted")).alias("dropped"))


def stream_closed_windows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Final counts of the windows the watermark has closed, each emitted once."""
    use_utc(spark)
    run = Run(spark, "stream-closed")
    _land(spark, data_dir, "event_messages", "timestamp", run, chunks=4)
    src = _stream(spark, run, "event_messages")
    q = jobs.start_closed_windows(message_events(src), f"{run.store}/closed", run.checkpoint("closed"), settings, state_partitions=run.state_partitions)
    jobs.run_to_end(q)
    return spark.read.schema(jobs.SERIES_SCHEMA).parquet(f"{run.store}/closed")


def stream_resume_after_stop(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, chunks: int = 4) -> DataFrame:
    """Run the metrics job on the first arrival only, stop, then resume from the checkpoint.

    The first run sees one file and ends after its first micro-batch; the
    remaining files arrive afterwards and the restarted job (same
    checkpoint, same store) consumes them.
    """
    use_utc(spark)
    run = Run(spark, "stream-resume")
    messages = read_table(spark, data_dir, "event_messages")
    bounds = chunk_bounds(messages, "timestamp", chunks)
    replay_to_folder(messages, run.landing, "timestamp", bounds, last=0, files_per_chunk=run.files)
    src = _stream(spark, run, "event_messages")
    jobs.run_to_end(jobs.start_metrics(message_events(src), run.store, run.checkpoint("metrics"), settings, state_partitions=run.state_partitions))
    replay_to_folder(messages, run.landing, "timestamp", bounds, first=1, files_per_chunk=run.files)
    src = _stream(spark, run, "event_messages")
    jobs.run_to_end(jobs.start_metrics(message_events(src), run.store, run.checkpoint("metrics"), settings, state_partitions=run.state_partitions))
    s = jobs.stored_series(spark, run.store)
    return s.filter(F.col("series").isin(*metrics.SERIES)).select("series", "subject", "window_start", "hit_count", "byte_total")


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages written by a file sink (each message exactly once)."""
    use_utc(spark)
    run = Run(spark, "stream-decode")
    src = stream_stored(spark, data_dir, "event_messages")
    rows = decode.decode_messages(src).select(*decode.DECODED_COLUMNS)
    jobs.run_to_end(jobs.start_file_sink(rows, f"{run.store}/decoded", run.checkpoint("decoded")))
    return read_written(spark, f"{run.store}/decoded", DECODED_MESSAGES).select(*decode.DECODED_COLUMNS)


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream micro-batch window rows into the idempotent sink; read the last write per key.

    Each source batch arrives whole inside one file and is stored whole, so a
    replayed source batch replaces its earlier copy (identical copies collapse).
    """
    use_utc(spark)
    run = Run(spark, "stream-upsert")
    updates = read_table(spark, data_dir, "window_updates")
    for_files = updates.repartitionByRange(4, "batch_id")
    for_files.write.mode("append").parquet(run.landing)
    src = stream_table(spark, run.landing, "window_updates", max_files_per_trigger=1)

    def write(batch: DataFrame, micro_batch: int) -> None:
        upsert.write_source_batches(batch, f"{run.store}/updates", micro_batch)

    q = (
        src.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", run.checkpoint("upsert"))
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(q)
    stored = upsert.read_source_batches(spark, f"{run.store}/updates", UPDATES_WITH_BATCH)
    return compact(stored).select("series", "subject", "window_start", "day", "hit_count", "byte_total")


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running outcome counts over the log replayed as a stream of line files."""
    use_utc(spark)
    run = Run(spark, "stream-ingest")
    src = stream_stored(spark, data_dir, "access_lines")
    jobs.run_to_end(jobs.start_accounting(line_outcomes(src), run.store, run.checkpoint("accounting")))
    return jobs.stored_outcomes(spark, run.store, clf.OUTCOMES)


def stream_log_lines_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The three window series kept current over raw lines arriving as files."""
    use_utc(spark)
    run = Run(spark, "stream-lines")
    src = stream_stored(spark, data_dir, "access_lines")
    events = parse.parse_events(src)
    m = jobs.start_metrics(events, run.store, run.checkpoint("metrics"), settings, state_partitions=run.state_partitions)
    a = jobs.start_accounting(line_outcomes(src), run.store, run.checkpoint("accounting"))
    jobs.run_to_end(m, a)
    s = jobs.stored_series(spark, run.store)
    return s.filter(F.col("series").isin(*metrics.SERIES)).select("series", "subject", "window_start", "hit_count", "byte_total")


def stream_replay_log_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines arriving as files turned into keyed JSON messages, with skip counts.

    The message file sink and the accounting state both checkpoint, so a
    stop and restart neither repeats nor skips a line.
    """
    use_utc(spark)
    run = Run(spark, "stream-replay")
    src = stream_stored(spark, data_dir, "access_lines")
    msgs = ingest.to_messages(parse.parse_events(src))
    q1 = jobs.start_file_sink(msgs, f"{run.store}/messages", run.checkpoint("messages"), fmt="json")
    q2 = jobs.start_accounting(line_outcomes(src), run.store, run.checkpoint("accounting"))
    jobs.run_to_end(q1, q2)
    return spark.read.schema(MESSAGES).json(f"{run.store}/messages")


def stream_future_dated_lines(
    spark: SparkSession, data_dir: str, future_from: str = DEFAULTS.default_to, settings: Settings = DEFAULTS
) -> DataFrame:
    """Window counts over the log as a stream, with lines dated from ``future_from`` on set aside.

    The run's ``set_aside_and_dropped`` table says how many lines were
    future-dated and how many were dropped as late.
    """
    use_utc(spark)
    run = Run(spark, "stream-future")
    jobs.run_to_end(*lines.start_setting_aside(
        stream_stored(spark, data_dir, "access_lines"), future_from, run.store, run.checkpoint("lines"), settings,
        state_partitions=run.state_partitions))
    lines.set_aside_and_dropped(spark, run.store).write.parquet(f"{run.tables}/set_aside_and_dropped")
    return lines.all_windows(spark, run.store, settings)


def stream_ingest_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of accepted and rejected lines per log file."""
    use_utc(spark)
    run = Run(spark, "stream-files")
    jobs.run_to_end(lines.start_file_counts(
        stream_stored(spark, data_dir, "access_lines"), run.store, run.checkpoint("files"), state_partitions=run.state_partitions))
    return lines.file_counts(spark, run.store)
