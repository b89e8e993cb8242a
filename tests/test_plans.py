"""Tests for the query plan properties that the jobs rely on at scale."""

import re
from datetime import date

from pyspark.sql import functions as F

from fleetvitals.health.queries import database_load
from fleetvitals.history.queries import statement_regressions
from fleetvitals.ingest.consolidate import consolidate, refresh
from fleetvitals.ingest.exports import list_exports
from fleetvitals.ingest.lineage import get_latest_records
from fleetvitals.ingest.merge import parse_exports
from fleetvitals.ingest.queries import (
    classify_files,
    export_lineage,
    infer_types,
    scan_csv,
)
from fleetvitals.ingest.typed_sections import read_section
from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.operators.sheets import summarize_sheets
from fleetvitals.plans.shipped import FULL_REPORT
from fleetvitals.plans.specs import ChartSpec, TableSpec
from fleetvitals.reports.end_to_end import (
    load_workbooks,
    refresh_health_check,
    run_health_check,
)
from fleetvitals.reports.queries import cpu_usage_chart
from fleetvitals.sources.tables import read_table
from tests.comparison import assert_rows, find_plan_nodes, plan_of, recorded_plans
from tests.faults import corrupt_files
from tests.tables import after


def test_chart_pushes_down_filter_and_limit_before_single_shuffle(spark, sample_fleet):
    plan = plan_of(cpu_usage_chart(spark, sample_fleet))
    assert "EqualTo(sheet_name,CPU Usage by Database)" in plan
    assert "row_number(), 11, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_file_name_queries_prune_file_bytes_column(spark, sample_fleet):
    for query in (classify_files, export_lineage):
        assert "file_bytes" not in plan_of(query(spark, sample_fleet))


def test_scan_csv_parses_once_without_hash_partitioning(spark, sample_fleet):
    plan = plan_of(scan_csv(spark, sample_fleet))
    assert plan.count("_read_batch(") == 1
    assert "hashpartitioning" not in plan


def test_consolidation_parses_once_without_shuffling_or_sorting_raw_bytes(
    spark, sample_fleet, tmp_path, as_if_large
):
    with recorded_plans() as plans:
        plans.append(
            plan_of(
                consolidate(
                    read_table(spark, sample_fleet, "export_files"), str(tmp_path)
                ).grid()
            )
        )
    assert sum(plan.count("_read_batch(") for plan in plans) == 1
    nodes = [node for plan in plans for node in find_plan_nodes(plan, "Exchange|Sort")]
    assert nodes and not any("file_bytes" in node for node in nodes)


def test_export_sizes_for_layout_are_computed_without_parsing(spark, sample_fleet):
    parsed_df = parse_exports(
        list_exports(read_table(spark, sample_fleet, "export_files"))
    )
    assert not find_plan_nodes(
        plan_of(parsed_df.groupBy("section", "piece").sum("n_bytes")), "ArrowEvalPython"
    )


def test_records_are_shuffled_once_on_write_and_never_on_read(
    spark, sample_fleet, tmp_path, as_if_large
):
    def count_record_shuffles(plans: list[str]) -> int:
        exchanges = [
            node for plan in plans for node in find_plan_nodes(plan, r"\w*Exchange")
        ]
        return sum(
            bool(re.search(r"\b(records|cells|texts|_fetched)#", node))
            for node in exchanges
        )

    with recorded_plans() as write_plans:
        store = consolidate(
            read_table(spark, sample_fleet, "export_files"),
            str(tmp_path),
            target_file_bytes=50_000,
        )
    assert count_record_shuffles(write_plans) == 1
    refresh(store, read_table(spark, sample_fleet, "export_changes"))
    sheets_df = load_workbooks(store, FULL_REPORT).sheet_rows
    read_dfs = (
        store.rows(),
        store.of_instance("INS0000000FARM").grid(),
        read_section(store, "Volume Info"),
        sheets_df,
    )
    assert count_record_shuffles(list(map(plan_of, read_dfs))) == 0
    assert not find_plan_nodes(plan_of(summarize_sheets(sheets_df)), "ArrowEvalPython")


def test_health_check_fetches_records_once_and_compares_only_selected_cells(
    make, tmp_path
):
    files_df = make.files(
        {f"{name}/Disks.csv": b"mount,gb\nX:,7" for name in ("INS1", "INS2")}
    )
    templates = make.templates(
        dict.fromkeys(
            ["INS1.docx", "INS2.docx"], [("body", "<table>"), ("body", "<pie>")]
        )
    )
    specs = [TableSpec(1, "<table>", "Disks"), ChartSpec(2, "<pie>", "Disks")]
    job_args = templates, specs, date(2024, 1, 2), str(tmp_path)
    with recorded_plans() as plans:
        baseline = run_health_check(files_df, *job_args)
    assert (
        sum(
            "fetch(" in node
            for plan in plans
            for node in find_plan_nodes(plan, "ArrowEvalPython")
        )
        == 1
    )

    changes_df = make.table(
        "export_changes", [(1, "INS2", "Disks.csv", after(days=1), b"mount,gb\nX:,8")]
    )
    diff_df = refresh_health_check(changes_df, *job_args).cells_changed_since(baseline)
    corrupt_files(tmp_path.glob("reports/cells/*/*.parquet"))
    assert_rows(
        diff_df.select("new.workbook_id", "old.cell_text", "new.cell_text"),
        [("INS2", "7", "8")],
    )


def test_small_sections_are_profiled_without_shuffling_a_row_per_column(
    make, tmp_path, as_if_large
):
    files_df = make.files({f"INS{i}/Disks.csv": b"mount,gb\nX:,7" for i in range(12)})
    with recorded_plans() as plans:
        consolidate(files_df, str(tmp_path), target_file_bytes=1)
    assert not [
        node
        for plan in plans
        for node in find_plan_nodes(plan, "Exchange")
        if "bit_and" in node
    ]


def test_fan_out_join_shuffles_payload_once(spark, as_if_large):
    left_df = spark.range(9).selectExpr("id % 2 AS key", "id AS payload")
    right_df = spark.range(2).toDF("key")
    exchanges = find_plan_nodes(
        plan_of(fan_out_join(left_df, right_df, ["key"], ["payload"])), "Exchange"
    )
    assert sum("payload#" in node for node in exchanges) == 1


def test_type_inference_parses_files_once(spark, sample_fleet):
    with recorded_plans() as plans:
        infer_types(spark, sample_fleet)
    assert sum(len(find_plan_nodes(plan, "ArrowEvalPython")) for plan in plans) == 1


def test_get_latest_records_does_not_shuffle_or_sort_raw_bytes(
    spark, sample_fleet, as_if_large
):
    exports_df = list_exports(read_table(spark, sample_fleet, "export_files"))
    nodes = find_plan_nodes(
        plan_of(
            get_latest_records(exports_df, {"Table Sizes": {"name": "Table Name"}})
        ),
        "Exchange|Sort",
    )
    assert nodes and not any("file_bytes" in node for node in nodes)


def test_statement_regressions_uses_no_python_udfs(spark, sample_fleet):
    assert not find_plan_nodes(
        plan_of(statement_regressions(spark, sample_fleet)), r"\w*(Python|Arrow|Pandas)"
    )


def test_database_load_reuses_exchange(spark, sample_fleet, as_if_large):
    shares_df = database_load(spark, sample_fleet)
    shares_df.collect()
    assert "ReusedExchange" in plan_of(shares_df)


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark, as_if_large):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 200, id, -1) AS key", "xxhash64(id) AS value"
    )
    with_max_df = with_group_aggregates(df, ["key"], greatest=F.max("value"))
    result_df = with_max_df.groupBy("key").agg(
        F.count_if(F.col("value") < F.col("greatest"))
    )
    assert dict(result_df.collect())[-1] == 19_799
    assert "skew=true" in plan_of(result_df)
