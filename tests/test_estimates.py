"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import multimode

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetvitals.health.queries import approx_column_cardinality
from fleetvitals.history.queries import approx_elapsed_quantiles
from fleetvitals.ingest.exports import check_exports, list_exports
from fleetvitals.models import queries
from fleetvitals.models.backup_duration import predict_backup_durations
from fleetvitals.models.missing_index import predict_missing_indexes
from fleetvitals.models.section_guess import predict_sections
from fleetvitals.models.wait_profiles import cluster_workbooks
from fleetvitals.operators.evaluation import observe_sums
from fleetvitals.sql_definitions import assemble_sql, definition
from tests.comparison import assert_rows, run_sql
from tests.tables import after

LATER_DATE = date(2024, 4, 1)


@pytest.fixture(params=["sample_fleet", "awkward_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_cardinality_is_within_tolerance(spark, fleet):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(definition("exact_column_cardinality"), fleet)[1]
    }
    estimates = approx_column_cardinality(spark, fleet).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_values, n_distinct = exact_counts[row[:2]]
        assert row.n_values == n_values
        assert 1 <= row.approx_distinct <= n_values
        assert abs(row.approx_distinct - n_distinct) <= max(0.05 * n_distinct, 2)


def test_approx_quantiles_are_within_rank_tolerance(spark, fleet):
    query = "SELECT date_trunc('month', collected_at)::DATE, avg_elapsed_time AS t FROM query_stats WHERE t >= 0"
    elapsed_times = run_sql(query, fleet)[1]
    estimates = approx_elapsed_quantiles(spark, fleet).collect()
    assert {row.month_start for row in estimates} == {None, *dict(elapsed_times)}
    for row in estimates:
        values = sorted(
            value for month, value in elapsed_times if row.month_start in (None, month)
        )
        assert row.n_values == len(values)
        tolerance = 0.002 * len(values) + 1
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            first_rank = bisect_left(values, estimate) + 1
            last_rank = bisect_right(values, estimate)
            assert (
                first_rank - tolerance
                <= quantile * len(values)
                <= last_rank + tolerance
            )


def test_backup_duration_model_outperforms_median_baseline(spark, sample_fleet):
    predictions = queries.backup_duration_model(spark, sample_fleet).toPandas()
    query = "SELECT median(elapsed_sec) FROM backup_sets WHERE finished_at < '2024-05-01' AND elapsed_sec > 0"
    [(median_sec,)] = run_sql(query, sample_fleet)[1]
    model_error, baseline_error = (
        np.log(y_pred / predictions.elapsed_sec).abs().median()
        for y_pred in (predictions.predicted_sec, median_sec)
    )
    assert len(predictions) > 150
    assert model_error < baseline_error / 3


def test_backup_model_does_not_train_on_holdout_durations(make):
    def backup(days: int, seconds: int, **overrides) -> dict:
        sizes = {"uncompressed_mb": 10, "compressed_mb": 5}
        return {
            "database_name": "d",
            "finished_at": after(days=days),
            "elapsed_sec": seconds,
            **sizes,
            **overrides,
        }

    holdout = [
        backup(60, 9999),
        backup(61, 1, server_name="new"),
        backup(62, -1),
        backup(63, 5, compressed_mb=None),
    ]
    for train, expected_sec in (([], None), ([backup(0, 50)] * 2, 50.0)):
        predictions = predict_backup_durations(
            make.table("backup_sets", train + holdout), LATER_DATE
        )
        assert_rows(
            predictions.select("elapsed_sec", "predicted_sec"),
            [(9999, expected_sec), (1, expected_sec)],
        )


def test_missing_index_model_exceeds_auc_threshold(spark, sample_fleet):
    scores = queries.missing_index_model(spark, sample_fleet).toPandas()
    positive, negative = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    assert scores.probability.between(0, 1).all()
    assert (np.sign(positive[:, None] - negative).mean() + 1) / 2 > 0.8


@pytest.mark.parametrize(
    ("labels", "probability"), [([], None), ([0, 0], 0.0), ([0, 1], 1.0)]
)
def test_missing_index_model_handles_insufficient_training_data(
    make, labels, probability
):
    rows = [
        {"query_text": "select 1", "has_missing_index": label, "avg_logical_reads": -5}
        for label in labels
    ]
    rows.append(
        {"query_text": "", "has_missing_index": 1, "collected_at": after(days=60)}
    )
    assert_rows(
        predict_missing_indexes(make.table("query_stats", rows), LATER_DATE).select(
            "label", "probability"
        ),
        [(1, probability)],
    )


def test_scores_statements_in_session_with_observed_metrics(spark, make):
    observed_df, observation = observe_sums(spark.range(3), n_rows=F.lit(1))
    observed_df.collect()
    assert observation.get == {"n_rows": 3}
    rows = [
        {
            "query_text": text,
            "has_missing_index": label,
            "avg_logical_reads": reads,
            "collected_at": after(days=days),
        }
        for text, label, reads in (("select 1", 0, 1), ("select 2", 1, 100_000))
        for days in (0, 60)
    ]
    scores = predict_missing_indexes(make.table("query_stats", rows), LATER_DATE)
    assert_rows(scores.select("label", F.round("probability", 1)), [(0, 0.0), (1, 1.0)])


def test_wait_clusters_have_low_inertia_and_correct_centroid_distances(spark, fleet):
    columns, rows = run_sql(definition("wait_times"), fleet)
    waits = pd.DataFrame(rows, columns=columns)
    seconds = waits.pivot(
        index="workbook_id", columns="wait_type", values="seconds"
    ).fillna(0)
    profiles = seconds.div(seconds.sum(axis=1), axis=0)
    actual = (
        queries.wait_profile_clusters(spark, fleet)
        .toPandas()
        .set_index("workbook_id")
        .sort_index()
    )

    assert list(actual.index) == list(profiles.index)
    assert [
        members.min() for members in actual.groupby("cluster_id").groups.values()
    ] == sorted(set(actual.cluster_id))
    assert actual.cluster_id.nunique() == 4
    squared_distances = (
        (profiles - profiles.groupby(actual.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(actual.distance, np.sqrt(squared_distances), atol=1e-9)
    assert (
        squared_distances.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(("n_profiles", "n_clusters"), [(0, 0), (2, 2), (140, 4)])
def test_equal_wait_profiles_share_a_cluster(make, n_profiles, n_clusters):
    sheets = {
        (2 * profile + copy, "Top Waits"): [
            ["WaitType", "Wait_Sec"],
            [f"type {profile}", str(copy + 1)],
            [" ", "9"],
        ]
        for profile in range(n_profiles)
        for copy in range(2)
    }
    clusters = dict(
        cluster_workbooks(make.sheets(sheets))
        .select("workbook_id", "cluster_id")
        .collect()
    )
    assert len(set(clusters.values())) == n_clusters
    assert all(
        clusters[2 * profile] == clusters[2 * profile + 1]
        for profile in range(n_profiles)
    )


def test_clustering_separates_profiles_differing_only_in_rare_wait_types(make):
    common_waits = [[f"common {i}", "3"] for i in range(140)]
    sheets = {
        (n, "Top Waits"): [
            ["WaitType", "Wait_Sec"],
            *common_waits,
            [f"rare {n % 4}", "8"],
        ]
        for n in range(40)
    }
    assert_rows(
        cluster_workbooks(make.sheets(sheets)), [(n, n % 4, 0.0) for n in range(40)]
    )


def test_clustering_groups_equal_proportions_and_separates_near_matches(make):
    seconds = [("1", "2"), ("0.1", "0.2"), ("1000000000.00001", "2000000000")]
    sheets = {
        (n, "Top Waits"): [["WaitType", "Wait_Sec"], ["a", a], ["b", b]]
        for n, (a, b) in enumerate(seconds)
    }
    assert_rows(
        cluster_workbooks(make.sheets(sheets)).drop("distance"),
        [(0, 0), (1, 0), (2, 2)],
    )


def test_renamed_exports_get_most_frequent_section_for_their_header(spark, fleet):
    exports_sql = """-- uses: checked_exports, export_lineage
        SELECT file_id, section, header, file_id IN (SELECT file_id FROM export_lineage)
        FROM checked_exports WHERE reason IS NULL"""
    sections_by_header = defaultdict(list)
    unlabelled_headers = {}
    for file_id, section, header, is_labelled in run_sql(
        assemble_sql(exports_sql), fleet
    )[1]:
        if is_labelled:
            sections_by_header[frozenset(header)].append(section)
        else:
            unlabelled_headers[file_id] = frozenset(header)
    predictions = dict(
        queries.section_from_header(spark, fleet).drop("named_section").collect()
    )
    assert predictions and predictions.keys() == unlabelled_headers.keys()
    for file_id, columns in unlabelled_headers.items():
        assert columns not in sections_by_header or predictions[file_id] in multimode(
            sections_by_header[columns]
        )
        assert (predictions[file_id] is None) == all(
            map(columns.isdisjoint, sections_by_header)
        )


def test_sections_are_predicted_from_headers_only(make):
    train = [
        ("Disks", b"mount,size"),
        ("Disks", b"size,mount"),
        ("Typo", b"mount,size"),
        ("Tables", b"name,size,rows"),
    ]
    files = {
        f"A/H{i}$S-DQ-1-{section}-{'1' * 18}.csv": header
        for i, (section, header) in enumerate(train)
    }
    files |= {
        "A/Tables.csv": b"size,mount",
        "A/near.csv": b"rows,name,size,extra",
        "A/alien.csv": b"x",
        "A/bad.csv": b"",
    }
    predictions = predict_sections(check_exports(list_exports(make.files(files))))
    assert_rows(
        predictions.drop("file_id"),
        [("Tables", "Disks"), ("near", "Tables"), ("alien", None)],
    )
