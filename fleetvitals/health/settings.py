"""Detect configuration settings that are outliers in the fleet or have changed since the last collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import workbook_name
from fleetvitals.functions.values import to_integer
from fleetvitals.ingest.exports import select_named_fields, filter_by_section
from fleetvitals.operators.evaluation import run_concurrently
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.sheets import select_sheet_columns
from fleetvitals.sources.storage import materialize

_SECTION = "Configuration Values"
_FIELDS = {"setting_name": "name", "setting_value": "value_in_use"}


def find_setting_outliers(sheet_rows: DataFrame) -> DataFrame:
    """Return each workbook's setting values that differ from the setting's most common value across workbooks."""
    settings = _distinct_settings(
        select_sheet_columns(sheet_rows, _SECTION, **_FIELDS), "workbook_id"
    )
    value_counts = settings.groupBy(*_FIELDS).agg(F.count("*").alias("n_same"))
    mode_value = F.min_by("setting_value", F.struct(-F.col("n_same"), "setting_value"))
    modes = value_counts.groupBy("setting_name").agg(mode_value.alias("usual_value"))
    workbook_counts = settings.groupBy("setting_name").agg(
        F.count_distinct("workbook_id").alias("n_workbooks")
    )
    value_stats = lookup(
        value_counts, modes.join(workbook_counts, "setting_name"), ["setting_name"]
    )
    outliers = value_stats.filter("setting_value != usual_value")
    return settings.join(outliers, list(_FIELDS)).select(
        "workbook_id", *_FIELDS, "usual_value", "n_same", "n_workbooks"
    )


def find_changed_settings(
    exports: DataFrame, workbook_files: DataFrame, sheet_rows: DataFrame
) -> DataFrame:
    """Return settings whose values differ between an instance's exports and its previous workbook.

    Only instances with settings in both sources are compared, so a missing file is not reported as a change.
    """
    exported_settings = select_named_fields(
        filter_by_section(exports, _SECTION), "instance_name", **_FIELDS
    )
    new_settings, old_settings = run_concurrently(
        exports.sparkSession,
        lambda: _distinct_settings(exported_settings, "instance_name"),
        lambda: _distinct_settings(
            select_sheet_columns(sheet_rows, _SECTION, **_FIELDS), "workbook_id"
        ),
    )
    matched_instances = (
        new_settings.select(
            "instance_name", workbook_name(F.col("instance_name")).alias("file_name")
        )
        .distinct()
        .join(workbook_files, "file_name")
        .join(old_settings.select("workbook_id").distinct(), "workbook_id")
        .select("instance_name", "workbook_id")
    )
    old_values = lookup(
        old_settings, matched_instances, ["workbook_id"]
    ).withColumnRenamed("setting_value", "old")
    new_values = lookup(
        new_settings, matched_instances, ["instance_name"]
    ).withColumnRenamed("setting_value", "new")
    change_kind = (
        F.when(F.size("old_values") == 0, "added")
        .when(F.size("new_values") == 0, "removed")
        .otherwise("changed")
    )
    return (
        old_values.unionByName(new_values, allowMissingColumns=True)
        .groupBy("instance_name", "setting_name")
        .agg(
            *(
                F.sort_array(F.collect_set(side)).alias(f"{side}_values")
                for side in ("old", "new")
            )
        )
        .filter("old_values != new_values")
        .withColumn("change_kind", change_kind)
    )


def _distinct_settings(records: DataFrame, key_col: str) -> DataFrame:
    value = to_integer(F.col("setting_value")).alias("setting_value")
    return materialize(
        records.select(key_col, "setting_name", value).dropna().distinct(), "settings"
    )
