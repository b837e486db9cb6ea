"""Physical-plan properties that matter at scale."""

from hitlens.plans import access_log, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_hot_paths(spark, sf001):
    for df in (
        access_log.parse_clf_events(spark, sf001),
        access_log.path_window_metrics(spark, sf001),
        access_log.ip_leaderboard(spark, sf001),
        requests.request_validation(spark, sf001),
    ):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = _plan(access_log.path_window_metrics(spark, sf001))
    read = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "line:binary" in read and "file_name" not in read


def test_key_filter_runs_before_the_shuffle(spark, sf001):
    p = _plan(access_log.path_range_lookup(spark, sf001))
    before_shuffle = p.split("Exchange hashpartitioning")[1]
    assert "/shop/index.html" in before_shuffle
    assert "partial_count" in p


def test_top_n_is_limited_before_the_shuffle(spark, sf001):
    p = _plan(access_log.top_ips_every_window(spark, sf001, n=5))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_regex_is_evaluated_once(spark, sf001):
    p = _plan(access_log.parse_clf_events(spark, sf001))
    assert p.count("regexp_replace(regexp_replace") == 1
