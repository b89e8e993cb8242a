"""Report job that populates templates with tables and charts from their workbooks and writes the results."""

from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.evaluation import meanwhile, run_concurrently
from fleetvitals.plans.specs import (
    DATE_PLACEHOLDER,
    Spec,
    get_chart_specs,
    get_table_specs,
)
from fleetvitals.reports import pairing, placement
from fleetvitals.reports.charts import build_chart_slices
from fleetvitals.reports.inputs import Templates, Workbooks
from fleetvitals.reports.resolution import ITEM_KEYS, resolve
from fleetvitals.reports.stored import StoredReports, get_report_output
from fleetvitals.reports.tables import table_grids
from fleetvitals.sources.job_output import Revision
from fleetvitals.sources.storage import own_scratch, create_scratch_folder, materialize


class Layout(Enum):
    """Table insertion mode: replace the paragraph and also fill in charts and date, or only append tables after it."""

    REPLACE = "replace"
    APPEND = "append"


@dataclass(frozen=True)
class _ReportDraft:
    """Intermediate report state, with tables placed and chart slices being computed in the background."""

    resolved: DataFrame
    blocks: DataFrame
    slices: Future[DataFrame]


@dataclass(frozen=True)
class ReportJob:
    """Applies one mapping to templates and workbooks for a given run date.

    Existing reports remain readable until their replacements are complete. A spec that fails for a workbook
    is recorded in the outcomes and does not block other specs or reports.
    """

    templates: Templates
    workbooks: Workbooks
    specs: Sequence[Spec]
    run_date: date
    layout: Layout = Layout.REPLACE

    def run(self, output_folder: str) -> StoredReports:
        """Build a report for every template that matches a workbook by name, overwriting all existing reports."""
        pairs = pairing.pair_templates(self.templates.files, self.workbooks.files)
        with get_report_output(pairs.sparkSession, output_folder).new_revision(
            full=True
        ) as revision:
            return self._store(pairs, revision)

    def run_one(
        self, template_name: str, workbook_name: str, output_folder: str
    ) -> StoredReports:
        """Build one report from the given template and workbook, bypassing name matching. Other reports are preserved."""
        templates = self.templates.named(template_name)
        workbooks = self.workbooks.named(workbook_name)
        single_report_job = replace(self, templates=templates, workbooks=workbooks)
        return single_report_job.rebuild(
            pairing.pair_single_template(templates.files, workbooks.files),
            output_folder,
        )

    def rebuild(self, pairs: DataFrame, output_folder: str) -> StoredReports:
        """Upsert or delete the reports listed in ``pairs`` and return all stored reports."""
        output = get_report_output(pairs.sparkSession, output_folder)
        existing_revisions = output.revisions()
        if existing_revisions and _get_workbook_id_type(
            output.read("templates", existing_revisions[:1])
        ) != _get_workbook_id_type(pairs):
            raise ValueError(
                f"Reports from datasets and from workbook files cannot share {output_folder}."
            )
        with output.new_revision(full=not existing_revisions) as revision:
            self._store(pairs, revision)
        return StoredReports.read(pairs.sparkSession, output_folder)

    def preview(self) -> DataFrame:
        """Return the blocks that ``run`` would write, without computing table cells."""
        pairs = pairing.pair_templates(self.templates.files, self.workbooks.files)
        scratch_revision = Revision(
            get_report_output(
                pairs.sparkSession, create_scratch_folder(pairs.sparkSession, "preview")
            ),
            0,
        )
        with own_scratch(pairs.sparkSession), self._draft(
            pairing.get_paired_templates(materialize(pairs, "pairs")), scratch_revision
        ) as draft:
            return self._finish_blocks(draft, scratch_revision)

    @property
    def _specs(self) -> list[Spec]:
        active_specs = (
            self.specs if self.layout is Layout.REPLACE else get_table_specs(self.specs)
        )
        return sorted(active_specs, key=lambda spec: spec.spec_id)

    def _store(self, pairs: DataFrame, revision: Revision) -> StoredReports:
        pairs = revision.write("templates", pairs)
        reports = pairing.get_paired_templates(pairs)

        def write_blocks_and_outcomes() -> tuple[DataFrame, DataFrame]:
            blocks = self._finish_blocks(draft, revision)
            return blocks, revision.write(
                "outcomes", _build_spec_outcomes(reports, draft, blocks)
            )

        def write_cells() -> DataFrame:
            return revision.write("cells", _partition_by_workbook(self._cells(draft)))

        with self._draft(reports, revision) as draft:
            (blocks, outcomes), cells = run_concurrently(
                pairs.sparkSession, write_blocks_and_outcomes, write_cells
            )
        tables = pairs, blocks, cells, draft.slices.result(), outcomes
        return StoredReports(
            *(table.withColumn("revision", F.lit(revision.number)) for table in tables)
        )

    @contextmanager
    def _draft(self, reports: DataFrame, revision: Revision) -> Iterator[_ReportDraft]:
        sheet_rows = self.workbooks.sheet_rows
        resolved = materialize(
            resolve(reports.select("workbook_id").distinct(), sheet_rows, self._specs),
            "resolved",
        )

        def place_tables() -> DataFrame:
            placement_args = self.templates.runs, reports, resolved, self._specs
            if self.layout is Layout.REPLACE:
                blocks = placement.replace_with_tables(*placement_args, self.run_date)
            else:
                blocks = placement.append_tables(*placement_args)
            return (
                materialize(blocks, "blocks")
                if get_chart_specs(self._specs)
                else _write_blocks(blocks, revision)
            )

        def write_slices() -> DataFrame:
            return revision.write(
                "slices",
                _partition_by_workbook(
                    build_chart_slices(sheet_rows, resolved, self._specs)
                ),
            )

        with meanwhile(reports.sparkSession, write_slices) as slices_future:
            yield _ReportDraft(resolved, place_tables(), slices_future)

    def _finish_blocks(self, draft: _ReportDraft, revision: Revision) -> DataFrame:
        """Place charts and write the blocks. With no chart specs, the draft's blocks are final and already written."""
        if chart_specs := get_chart_specs(self._specs):
            return _write_blocks(
                placement.place_charts(
                    draft.blocks, draft.slices.result(), chart_specs
                ),
                revision,
            )
        return draft.blocks

    def _cells(self, draft: _ReportDraft) -> DataFrame:
        placed_tables = draft.blocks.select("workbook_id", "table.spec_id").distinct()
        cells = table_grids(
            self.workbooks.sheet_rows,
            draft.resolved.join(placed_tables, ITEM_KEYS, "left_semi"),
            self._specs,
        )
        if self.layout is Layout.APPEND:
            return cells
        return cells.withColumn(
            "cell_text",
            placement.replace_date_placeholder(F.col("cell_text"), self.run_date),
        )


def _write_blocks(blocks: DataFrame, revision: Revision) -> DataFrame:
    sorted_blocks = blocks.sortWithinPartitions(
        "report_name", "doc_region", "block_pos", "sub_pos"
    )
    return revision.write("blocks", sorted_blocks)


def _partition_by_workbook(df: DataFrame) -> DataFrame:
    """Cluster each workbook's rows into one file, or a few if it is large, so that readers can skip unrelated files."""
    return df.hint("rebalance", "workbook_id").sortWithinPartitions(*ITEM_KEYS)


def _get_workbook_id_type(pairs: DataFrame) -> str:
    return dict(pairs.dtypes)["workbook_id"]


def _build_spec_outcomes(
    reports: DataFrame, draft: _ReportDraft, blocks: DataFrame
) -> DataFrame:
    placed_spec_ids = F.array_compact(
        F.array_append("charts.spec_id", F.col("table.spec_id"))
    )
    placement_counts = (
        blocks.select("template_id", placed_spec_ids.alias("placed"), "mentions")
        .withColumn("spec_id", F.explode(F.array_union("placed", "mentions")))
        .groupBy("template_id", "spec_id")
        .agg(F.count_if(F.array_contains("placed", F.col("spec_id"))).alias("n_placed"))
    )
    non_empty_charts = (
        draft.slices.result()
        .filter(F.col("pos") == 1)
        .select(*ITEM_KEYS, F.lit(True).alias("is_drawn"))
    )
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when((F.col("shape") == "chart") & F.col("is_drawn").isNull(), "empty_chart")
        .when(F.col("n_placed") > 0, "placed")
        .when(F.col("n_placed") == 0, "displaced")
        .otherwise("no_token")
    )
    return (
        draft.resolved.filter(F.col("placeholder") != DATE_PLACEHOLDER)
        .join(non_empty_charts, ITEM_KEYS, "left")
        .join(reports, "workbook_id")
        .join(placement_counts, ["template_id", "spec_id"], "left")
        .select(
            "template_id",
            "report_name",
            *ITEM_KEYS,
            "placeholder",
            outcome.alias("outcome"),
            F.coalesce("n_placed", F.lit(0)).alias("n_placed"),
        )
    )
