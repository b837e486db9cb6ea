"""Continuous jobs over log lines; small logs are made up for the tests."""

from hitlens.plans import access_log, streams
from hitlens.sources.tables import ACCESS_LINES, stream_table
from hitlens.streaming import jobs, lines


def _land(spark, folder, first_id, *times):
    made = [
        (first_id + i, "web/access.log.01", f'198.51.100.7 - - [{t} +0000] "GET /a HTTP/1.0" 200 10'.encode())
        for i, t in enumerate(times)]
    spark.createDataFrame(made, ACCESS_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_future_lines_make_no_other_line_late(spark, tmp_path):
    root, day = str(tmp_path), "02/Sep/2025"
    arrivals = [
        [f"{day}:10:01:00", "05/Mar/2031:00:00:01"],
        [f"{day}:10:02:00", f"{day}:10:31:00", "05/Mar/2031:00:00:02"],
        [f"{day}:10:32:00"],
        [f"{day}:10:03:00", f"{day}:10:33:00", "01/Oct/2025:00:00:00"],
    ]

    def run():
        log = stream_table(spark, f"{root}/landing", "access_lines", max_files_per_trigger=1)
        jobs.run_to_end(*lines.start_setting_aside(log, "2025-10-01T00:00:00Z", f"{root}/store", f"{root}/checkpoint"))

    for i, times in enumerate(arrivals):
        _land(spark, f"{root}/landing", i * 10, *times)
        if i % 2:
            run()
    paths = lines.all_windows(spark, f"{root}/store").where("series = 'path'").collect()
    # Of the ordinary lines, only the one of 10:03 comes after its window was closed.
    assert sorted((r.window_start.strftime("%Y-%m-%d %H:%M"), r.hit_count, r.byte_total) for r in paths) == [
        ("2025-09-02 10:00", 2, 20), ("2025-09-02 10:30", 3, 30), ("2025-10-01 00:00", 1, 10), ("2031-03-05 00:00", 2, 20)]
    assert tuple(lines.set_aside_and_dropped(spark, f"{root}/store").first()) == (3, 1)


def test_whole_log_in_one_batch_equals_batch_counts(spark, odd):
    found = sorted(tuple(r) for r in streams.stream_future_dated_lines(spark, odd).collect())
    assert found == sorted(tuple(r) for r in access_log.window_series(spark, odd).collect())


def test_counts_per_file_over_batches_and_restarts(spark, tmp_path, odd):
    rows = sorted(tuple(r) for r in access_log.ingest_accounting(spark, odd).collect())
    assert sorted(tuple(r) for r in streams.stream_ingest_by_file(spark, odd).collect()) == rows
    root = str(tmp_path)
    for part in range(2):
        spark.read.parquet(f"{odd}/access_lines.parquet").where(f"line_id % 2 = {part}").repartition(2).write.mode("append").parquet(f"{root}/landing")
        log = stream_table(spark, f"{root}/landing", "access_lines", max_files_per_trigger=1)
        jobs.run_to_end(lines.start_file_counts(log, f"{root}/store", f"{root}/checkpoint", state_partitions=2))
    assert sorted(tuple(r) for r in lines.file_counts(spark, f"{root}/store").collect()) == rows
