"""The output of the report job: five tables in one folder.

    templates/  every template with its report name and workbook, or the reason it was skipped
    blocks/     each report's paragraphs and tables in document order, with the charts they contain
    cells/      the text grid of every table displayed in a report, clustered by workbook
    slices/     the slices of every chart, clustered by workbook
    outcomes/   the outcome of each spec in each report

A report belongs to the ``revision`` that last built it. Many templates can share a workbook, so a revision stores
cells and slices once per workbook and spec. They are joined at read time to the blocks that display them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.operators.evaluation import run_concurrently
from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.lookups import lookup
from fleetvitals.reports import pairing
from fleetvitals.reports.resolution import FAILURE_STATUSES, ITEM_KEYS
from fleetvitals.sources.job_output import ExpiryResult, JobOutput
from fleetvitals.sources.revisions import drop_superseded
from fleetvitals.sources.storage import materialize

# Tombstone ``reason`` that marks a report as deleted because its template is no longer listed.
WITHDRAWN = "withdrawn"

_STORED_ITEM_KEYS = ["revision", *ITEM_KEYS]
_CELL_KEYS = ["template_id", "block_pos", "sub_pos", "row_pos", "col_pos"]


def get_report_output(spark: SparkSession, folder: str) -> JobOutput:
    """Return the ``JobOutput`` that manages the report revisions in a folder."""
    return JobOutput(
        spark, folder, "report", [table.name for table in fields(StoredReports)]
    )


def expire_reports(spark: SparkSession, folder: str) -> ExpiryResult:
    """Expire the revisions that are not the latest to build, skip or withdraw any report."""
    output = get_report_output(spark, folder)
    active_revisions = []
    if revisions := output.revisions():
        latest_per_report = (
            output.read("templates", revisions)
            .groupBy("report_name")
            .agg(F.max("revision").alias("revision"))
        )
        active_revisions = latest_per_report.agg(F.collect_set("revision")).first()[0]
    return output.expire(active_revisions)


@dataclass(frozen=True)
class StoredReports:
    """A point-in-time snapshot of the reports in a folder, with derived views. Later runs do not affect it."""

    templates: DataFrame
    blocks: DataFrame
    cells: DataFrame
    slices: DataFrame
    outcomes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StoredReports":
        """Read the reports as of the last completed run."""
        output = get_report_output(spark, folder)
        revisions = output.revisions()
        stored = cls(
            *run_concurrently(
                spark,
                *(partial(output.read, table, revisions) for table in output.tables),
            )
        )
        is_active = ~F.col("reason").eqNullSafe(WITHDRAWN)
        if len(revisions) == 1:
            return replace(stored, templates=stored.templates.filter(is_active))
        rebuilt = stored.templates.filter(F.col("revision") > revisions[0])
        templates, blocks, outcomes = (
            drop_superseded(table, rebuilt, ["report_name"])
            for table in (stored.templates, stored.blocks, stored.outcomes)
        )
        templates = templates.filter(is_active)
        cells, slices = (
            _semi_join(df, templates, ["revision", "workbook_id"])
            for df in (stored.cells, stored.slices)
        )
        return cls(templates, blocks, cells, slices, outcomes)

    def report(self, report_name: str) -> "StoredReports":
        """Return a single report, keyed by its template's file name, with only the cells and slices it displays."""
        matches_name = F.col("report_name") == report_name
        template = self.templates.filter(
            matches_name & F.col("reason").isNull()
        ).first()
        if template is None:
            raise KeyError(f"There is no report {report_name!r}.")
        is_current = F.col("revision") == template.revision
        matches_workbook = F.col("workbook_id") == template.workbook_id
        filtered_tables = {
            name: getattr(self, name).filter(is_current & matches_name)
            for name in ("templates", "blocks", "outcomes")
        }
        single_report = replace(self, **filtered_tables)
        return replace(
            single_report,
            cells=_semi_join(
                self.cells.filter(is_current & matches_workbook),
                single_report._table_places(),
                ["spec_id"],
            ),
            slices=_semi_join(
                self.slices.filter(is_current & matches_workbook),
                single_report._chart_places(),
                ["spec_id"],
            ),
        )

    def outdated(self, pairs: DataFrame) -> DataFrame:
        """Return the new or changed rows of ``pairs``, plus a ``WITHDRAWN`` tombstone for each removed template."""
        stored_pairs = self.templates.select(*pairs.columns)
        tombstones = stored_pairs.join(pairs, "report_name", "left_anti").withColumn(
            "reason", F.lit(WITHDRAWN)
        )
        join_keys = [
            "report_name",
            "template_id",
            "template_version",
            "workbook_id",
            "workbook_version",
            "reason",
        ]
        return lookup(
            pairs, stored_pairs.select(*join_keys), join_keys, "left_anti"
        ).unionByName(tombstones)

    def skipped_templates(self) -> DataFrame:
        """Return the templates that produced no report, with the reason."""
        return pairing.get_skipped_templates(self.templates)

    def failed_specs(self) -> DataFrame:
        """Return the specs that failed to resolve against a report's workbook."""
        return self.outcomes.filter(F.col("outcome").isin(*FAILURE_STATUSES))

    def shown_cells(self) -> DataFrame:
        """Join every table cell to each report position that displays it."""
        return fan_out_join(
            self.cells, self._table_places(), _STORED_ITEM_KEYS, ["row_pos", "col_pos"]
        )

    def shown_slices(self) -> DataFrame:
        """Join every chart slice to each report paragraph that displays it."""
        return fan_out_join(
            self.slices, self._chart_places(), _STORED_ITEM_KEYS, ["pos"]
        )

    def outcome_sizes(self) -> DataFrame:
        """Return the outcomes with ``n_items``, the number of cells or slices the spec added to the report."""
        n_items = F.col("n_placed") * F.zeroifnull("count")
        return (
            lookup(self.outcomes, self._sizes(), _STORED_ITEM_KEYS, "left")
            .withColumn("n_items", n_items)
            .drop("count")
        )

    def block_sizes(self) -> DataFrame:
        """Return the blocks with ``n_cells`` and ``n_slices``, the counts of their stored table cells and chart slices."""
        block_keys = ["template_id", "doc_region", "block_pos", "sub_pos"]
        spec_id = F.explode(
            F.array_compact(F.array_append("charts.spec_id", F.col("table.spec_id")))
        ).alias("spec_id")
        item_counts = lookup(
            self.blocks.select(*block_keys, "revision", "workbook_id", spec_id),
            self._sizes(),
            _STORED_ITEM_KEYS,
        )
        with_counts = self.blocks.join(
            item_counts.groupBy(*block_keys).agg(F.sum("count").alias("count")),
            block_keys,
            "left",
        )
        n_items = F.zeroifnull("count")
        is_table = F.col("table").isNotNull()
        count_columns = {
            "n_cells": F.when(is_table, n_items).otherwise(0),
            "n_slices": F.when(is_table, 0).otherwise(n_items),
        }
        return with_counts.withColumns(count_columns).drop("count")

    def sizes(self) -> DataFrame:
        """Return one row per report with its counts of paragraphs, displayed cells, cell code points and slices."""
        cells = self.cells.select(
            *_STORED_ITEM_KEYS,
            F.lit(1).alias("n_cells"),
            F.length("cell_text").alias("n_chars"),
        )
        slices = self.slices.select(*_STORED_ITEM_KEYS, F.lit(1).alias("n_slices"))
        items = cells.unionByName(slices, allowMissingColumns=True)
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_cells", "n_chars", "n_slices")
        ]
        spec_ids = F.array_compact(
            F.array_append("charts.spec_id", F.col("table.spec_id"))
        )
        placements = self.blocks.select(
            "*", F.posexplode_outer(spec_ids).alias("place", "spec_id")
        )
        is_paragraph = (F.col("sub_pos") == 0) & (F.zeroifnull("place") == 0)
        with_totals = lookup(
            placements,
            items.groupBy(*_STORED_ITEM_KEYS).agg(*totals),
            _STORED_ITEM_KEYS,
            "left",
        )
        report_sizes = with_totals.groupBy("report_name").agg(
            F.count_if(is_paragraph).alias("n_paragraphs"), *totals
        )
        return (
            pairing.get_paired_templates(self.templates)
            .join(report_sizes, "report_name", "left")
            .fillna(0, report_sizes.columns[1:])
        )

    def cells_changed_since(self, previous: "StoredReports") -> DataFrame:
        """Return the table cells that were added, removed, or changed text or workbook since a previous snapshot.

        ``old`` and ``new`` are structs of (workbook_id, placeholder, cell_text), or null. Only rebuilt reports are compared.
        """

        def get_rebuilt_cells(
            snapshot: StoredReports, other: StoredReports, struct_name: str
        ) -> DataFrame:
            build_keys = ["report_name", "revision"]
            rebuilt = materialize(
                snapshot.templates.join(other.templates, build_keys, "left_anti"),
                "rebuilt-reports",
            )
            in_revisions = F.col("revision").isin(
                rebuilt.agg(F.collect_set("revision")).first()[0]
            )
            cells = _semi_join(
                snapshot.cells.filter(in_revisions),
                rebuilt,
                ["revision", "workbook_id"],
            )
            blocks = _semi_join(
                snapshot.blocks.filter(in_revisions & F.col("table").isNotNull()),
                rebuilt,
                build_keys,
            )
            # shown_cells() scans both tables twice, so materialize the filtered rows first.
            displayed = replace(
                snapshot,
                blocks=materialize(blocks, "table-blocks"),
                cells=materialize(cells, "table-cells"),
            ).shown_cells()
            return displayed.select(
                *_CELL_KEYS,
                F.struct("workbook_id", "placeholder", "cell_text").alias(struct_name),
            )

        tasks = partial(get_rebuilt_cells, previous, self, "old"), partial(
            get_rebuilt_cells, self, previous, "new"
        )
        old_cells, new_cells = run_concurrently(self.cells.sparkSession, *tasks)
        joined = old_cells.join(new_cells, _CELL_KEYS, "full")
        return joined.filter(
            "NOT (old.cell_text <=> new.cell_text AND old.workbook_id <=> new.workbook_id)"
        )

    def _table_places(self) -> DataFrame:
        placement_columns = [
            "template_id",
            "report_name",
            "block_pos",
            "sub_pos",
            "revision",
            "workbook_id",
        ]
        return self.blocks.filter(F.col("table").isNotNull()).select(
            *placement_columns, "table.spec_id", "table.placeholder"
        )

    def _chart_places(self) -> DataFrame:
        placement_columns = [
            "template_id",
            "report_name",
            "block_pos",
            "revision",
            "workbook_id",
        ]
        return self.blocks.select(*placement_columns, F.inline("charts"))

    def _sizes(self) -> DataFrame:
        return (
            self.cells.select(*_STORED_ITEM_KEYS)
            .union(self.slices.select(*_STORED_ITEM_KEYS))
            .groupBy(*_STORED_ITEM_KEYS)
            .count()
        )


def _semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup(left, right.select(*keys).distinct(), keys, "left_semi")
