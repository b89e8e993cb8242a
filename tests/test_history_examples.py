"""Tests for the trend queries and simple models, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from fleetvitals.history import index_advice, queries
from fleetvitals.models.queries import cpu_anomalies, growth_forecast
from tests.comparison import assert_rows
from tests.tables import NOON, after, make_partial_rows


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_io_latency_handles_unchanged_and_reset_counters(ask):
    snapshots = [
        (0, 10, 50),
        (0, 8, 60),
        (1, 10, 60),
        (2, None, 70),
        (3, 14, 80),
        (4, 20, 79),
    ]
    rows = make_partial_rows(
        "collected_at database_name file_no num_of_reads io_stall_read_ms num_of_writes io_stall_write_ms",
        *(
            (after(days=day), "d", 1, reads, stall, 2, 6)
            for day, reads, stall in snapshots
        ),
    )
    expected = [
        (1, 0, False, 0, 0, None, None),
        (3, 1, False, 4, 0, 5.0, None),
        (4, 3, True, 20, 2, 3.95, 3.0),
    ]
    assert_rows(
        ask(queries.io_latency_intervals, file_io_stats=rows),
        [
            ("S1", "d", 1, after(days=day), after(days=prev_day), *rest)
            for day, prev_day, *rest in expected
        ],
    )


def test_storage_by_month_forward_fills_missing_months(ask):
    january = datetime(2024, 1, 31, 23, 59, 59)
    march = datetime(2024, 3, 1)
    sizes = [
        (january, "ROWS", 5.0),
        (january, "ROWS", 5.0),
        (march, "LOG", 2.0),
        (after(days=40), "ROWS", None),
    ]
    rows = make_partial_rows(
        "database_name file_no collected_at type_desc size_mb",
        *(("d", 1, *row) for row in sizes),
    )
    months = [(1, 0, 5.0, 0.0), (2, 1, 5.0, 0.0), (3, 0, 0.0, 2.0)]
    expected = [
        (date(2024, month, 1), name, 1, *rest)
        for month, *rest in months
        for name in ("INS1", None)
    ]
    assert_rows(ask(queries.storage_by_month, file_io_stats=rows), expected)


def test_costly_statements_deduplicates_plans_and_breaks_ties_by_fingerprint(ask):
    stats = [
        ("GET  'it''s' FROM t1", 4),
        ("GET  'it''s' FROM t1", 5),
        ("get 12 from T1 ", 2),
        (None, 99),
        ("z", None),
    ]
    rows = make_partial_rows(
        "query_text total_worker_time",
        *stats,
        *((letter, 1) for letter in "abcdefghij"),
    )
    tied_rows = [
        ("INS1", rank, letter, 1, 1, 1)
        for rank, letter in enumerate("abcdefghi", start=2)
    ]
    assert_rows(
        ask(queries.costly_statements, query_stats=rows),
        [("INS1", 1, "get ? from t1", 7, 2, 1), *tied_rows],
    )


def test_regression_requires_two_prior_collections_and_twice_their_median(ask):
    costs = [(0, 1), (1, 10), (2, 11), (2, 99), (3, 19), (4, None), (5, 0)]
    rows = make_partial_rows(
        "query_text collected_at avg_worker_time",
        *(("q", after(days=day), cost) for day, cost in costs),
    )
    expected = [("S1", None, "q", after(days=2), 11, 2, 5.5, 2.0)]
    assert_rows(ask(queries.statement_regressions, query_stats=rows), expected)


def test_frequent_statements_require_at_least_half_percent_of_rows(ask):
    rows = make_partial_rows(
        "query_text", *[("common",)] * 397, ("edge 1",), ("EDGE 2",), ("rare",), (None,)
    )
    assert_rows(
        ask(queries.frequent_statements, query_stats=rows),
        [("common", 397, 1, 400), ("edge ?", 2, 1, 400)],
    )


def test_statement_pairs_with_identical_word_sets_are_spread_across_partitions(
    ask, as_if_large, everything_is_hot
):
    rows = make_partial_rows(
        "query_text", *(("select from" + ";" * i,) for i in range(60))
    )
    pairs_df = ask(queries.similar_statements, query_stats=rows)
    assert pairs_df.count() == 60 * 59 // 2 and largest_task_share(pairs_df) < 0.4


def test_index_advice_ranking_keeps_ties_at_cutoff(ask):
    advice = [(f"t{i}", "[a]", 100.0 - i) for i in range(49)]
    advice += [
        ("x", "[b], [a]", 2.0),
        ("x", "[a], [b]", 1.0),
        ("y", None, 2.001),
        ("z", None, 1.0),
        ("n", None, None),
    ]
    rows = make_partial_rows("table_path equality_columns index_advantage", *advice)
    result_df = ask(queries.index_advice_ranking, index_advice=rows).filter(
        "advice_rank > 49"
    )
    assert_rows(
        result_df,
        [
            ("INS1", "S1", "x", ["a", "b"], [], 1, 2.0, 50),
            ("INS1", "S1", "y", [], [], 1, 2.0, 50),
        ],
    )


def test_covered_index_is_merged_into_every_covering_index(ask):
    advice = [
        ("[a]", None, "[b], [z]"),
        ("[b], [a]", None, None),
        ("[a]", "[c]", None),
        (None, None, "[q]"),
    ]
    columns = "table_path equality_columns inequality_columns included_columns"
    rows = make_partial_rows(columns, *(("t", *row) for row in advice))
    expected = [
        ("S1", "t", ["a", "b"], [], ["z"], 1),
        ("S1", "t", ["a"], ["c"], ["b", "z"], 1),
    ]
    assert_rows(ask(queries.merged_index_advice, index_advice=rows), expected)


def test_covering_pairs_sharing_one_column_are_spread_across_partitions(
    spark, as_if_large, everything_is_hot
):
    key_set_exprs = (
        "array('a') AS equality_set",
        "array_remove(array(string(id)), '0') AS inequality_set",
    )
    other_exprs = "'S' AS server_name", "'t' AS table_path", "array('z') AS included"
    candidates_df = spark.range(80).selectExpr(*key_set_exprs, *other_exprs)
    assert largest_task_share(index_advice._find_covering_pairs(candidates_df)) < 0.4


def test_backup_gap_must_exceed_one_and_a_half_times_median_interval(ask):
    finish_times = [after(seconds=second) for second in (0, 0, 10, 20, 30, 45, 61)] + [
        None
    ]
    rows = make_partial_rows(
        "database_name finished_at",
        *(("d", finished_at) for finished_at in finish_times),
    )
    result_df = ask(queries.backup_gaps, backup_sets=rows)
    assert_rows(
        result_df, [("S1", "d", after(seconds=45), after(seconds=61), 16, 10.0)]
    )


def test_adjacent_backups_do_not_overlap_and_earliest_peak_is_reported(ask):
    runs = [
        ("a", 10, 10),
        ("b", 20, 10),
        ("b", 20, 3),
        ("c", 18, 3),
        ("d", 40, 5),
        ("e", 40, 5),
    ]
    runs += [("f", 40, 0), (None, 9, 9)]
    rows = make_partial_rows(
        "database_name finished_at elapsed_sec",
        *((db, after(seconds=end), sec) for db, end, sec in runs),
    )
    assert_rows(
        ask(queries.backup_concurrency, backup_sets=rows),
        [("INS1", 5, 2, after(seconds=15), 25, 8)],
    )


def test_backup_to_data_size_uses_inclusive_as_of_join(ask):
    backups = [
        ("d", after(seconds=-1), 1),
        ("d", NOON, 2),
        ("d", NOON, 3),
        ("d", after(days=9), None),
    ]
    sizes = [
        ("d", "ROWS", 1, 4.0),
        ("d", "ROWS", 1, 4.0),
        ("d", "ROWS", 2, 2.0),
        ("d", "LOG", 3, 9.0),
    ]
    result_df = ask(
        queries.backup_to_data_size,
        backup_sets=make_partial_rows(
            "database_name finished_at uncompressed_mb", *backups
        ),
        file_io_stats=make_partial_rows(
            "database_name type_desc file_no size_mb", *sizes
        ),
    )
    expected = [
        (*backups[0], None, None, None),
        (*backups[2], NOON, 6.0, 0.5),
        (*backups[3], NOON, 6.0, None),
    ]
    assert_rows(result_df, [("S1", *row) for row in expected])


def test_cpu_percentiles_are_not_interpolated(ask):
    samples = [*enumerate([0, *range(2, 20), 100]), (5, 1), (50, 101), (51, None)]
    rows = make_partial_rows(
        "event_time sql_cpu", *((after(minutes=minute), cpu) for minute, cpu in samples)
    )
    assert_rows(
        ask(queries.cpu_percentiles, cpu_samples=rows),
        [("INS1", 1, 20, 14.45, 10, 19, 100)],
    )


def test_backup_interval_includes_start_and_excludes_end(ask):
    backups = [("a", after(minutes=2), 120), ("b", NOON, 60)]
    samples = [(0, 10), (0, 20), (1, 40), (2, 7), (3, None)]
    result_df = ask(
        queries.cpu_during_backups,
        backup_sets=make_partial_rows(
            "database_name finished_at elapsed_sec", *backups
        ),
        cpu_samples=make_partial_rows(
            "event_time sql_cpu",
            *((after(minutes=minute), cpu) for minute, cpu in samples),
        ),
    )
    assert_rows(result_df, [("S1", "a", after(minutes=2), 2, 30.0, 40, 7.0)])


def test_growth_forecast_requires_three_points_and_can_be_negative(ask):
    points = [
        (1, 0, 10.0),
        (1, 0, 1.0),
        (1, 0.5, 9.0),
        (1, 2, 6.0),
        (2, 0, 1.0),
        (2, 1, 2.0),
        (2, 2, None),
    ]
    rows = [("d", file_no, after(days=day), size) for file_no, day, size in points]
    result_df = ask(
        growth_forecast,
        file_io_stats=make_partial_rows(
            "database_name file_no collected_at size_mb", *rows
        ),
    )
    assert_rows(result_df, [("S1", "d", 1, 3, 6.0, -2.0, -174.0)])


def test_cpu_anomaly_requires_thirty_prior_samples_and_score_above_six(ask):
    recent = [(1, 16), (2, 17), (2, 3), (3, None)]
    by_server = {
        "S1": [(-n, 10) for n in range(30)] + recent,
        "S2": [(-n, 10) for n in range(29)] + recent,
    }
    rows = [
        (server, after(minutes=minute), cpu)
        for server, samples in by_server.items()
        for minute, cpu in samples
    ]
    result_df = ask(
        cpu_anomalies,
        cpu_samples=make_partial_rows("server_name event_time sql_cpu", *rows),
    )
    assert_rows(result_df, [("S1", after(minutes=2), 17, 10.0, 1.0, 7.0)])
