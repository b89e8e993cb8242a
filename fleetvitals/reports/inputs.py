"""Report job inputs: templates and workbooks, each represented by a file listing and its content."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.sources.tables import read_table
from fleetvitals.sources.word_documents import load_imported_templates


@dataclass(frozen=True)
class Templates:
    """The ``template_files`` listing and the corresponding ``template_runs``."""

    files: DataFrame
    runs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Templates":
        """Read the latest imported templates from ``data_dir``, falling back to its two template tables."""
        if imported := load_imported_templates(spark, data_dir):
            return cls(imported.files, imported.runs)
        return cls(
            read_table(spark, data_dir, "template_files"),
            read_table(spark, data_dir, "template_runs"),
        )

    def named(self, file_name: str) -> "Templates":
        """Filter to the template with the given file name."""
        return Templates(
            *_select_single_file(self.files, self.runs, "template_id", file_name)
        )


@dataclass(frozen=True)
class Workbooks:
    """The ``workbook_files`` listing and the corresponding ``sheet_rows``."""

    files: DataFrame
    sheet_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Workbooks":
        """Read the ``workbook_files`` and ``sheet_rows`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "workbook_files"),
            read_table(spark, data_dir, "sheet_rows"),
        )

    def named(self, file_name: str) -> "Workbooks":
        """Filter to the workbook with the given file name."""
        return Workbooks(
            *_select_single_file(self.files, self.sheet_rows, "workbook_id", file_name)
        )


def _select_single_file(
    files: DataFrame, content: DataFrame, id_col: str, file_name: str
) -> tuple[DataFrame, DataFrame]:
    file_row = files.filter(F.col("file_name") == file_name).select(id_col).first()
    if file_row is None:
        raise FileNotFoundError(f"No file named {file_name!r}.")
    matches_file_id = F.col(id_col) == file_row[id_col]
    return files.filter(matches_file_id), content.filter(matches_file_id)
