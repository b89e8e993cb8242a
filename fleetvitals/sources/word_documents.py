"""Import a folder of Word templates into the ``template_files`` and ``template_runs`` tables for the report job."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import TEMPLATE_EXTENSION, is_document
from fleetvitals.functions.word_text import extract_word_runs
from fleetvitals.sources.folder_tree import list_files, read_files
from fleetvitals.sources.job_output import JobOutput
from fleetvitals.sources.storage import exists, materialize
from fleetvitals.sources.tables import SCHEMAS

_TABLE_SCHEMAS = {
    "template_files": SCHEMAS["template_files"],
    "template_runs": SCHEMAS["template_runs"],
    "unreadable_templates": "file_name string, modified_at timestamp_ntz, status string, file_bytes binary",
}


class ImportedTemplates(NamedTuple):
    """The output tables of an import. ``unreadable`` templates keep their bytes and have status 'empty' or 'damaged'."""

    files: DataFrame
    runs: DataFrame
    unreadable: DataFrame

    def account(self) -> DataFrame:
        """Return every template's file name and ``status``, with one row per text run, or one row if it has none."""
        runs = self.files.join(self.runs, "template_id", "left").withColumn(
            "status", F.lit("ok")
        )
        readable = runs.select(
            "file_name", "status", *self.runs.drop("template_id").columns
        )
        return readable.unionByName(
            self.unreadable.select("file_name", "status"), allowMissingColumns=True
        )


def import_templates(
    spark: SparkSession, word_folder: str, output_folder: str
) -> ImportedTemplates:
    """Extract and store the text of every template in ``word_folder``, replacing any previous import.

    ``template_id`` is a hash of the file name. An unreadable template is quarantined whole and does not fail the job.
    """
    with get_template_output(spark, output_folder).new_revision(full=True) as revision:
        listing = list_files(
            spark, word_folder, is_document(F.col("file_name"), TEMPLATE_EXTENSION)
        )
        is_readable = F.col("runs").isNotNull()
        content = F.col("file_bytes")
        documents = materialize(
            read_files(listing, word_folder)
            .withColumnRenamed("file_id", "template_id")
            .withColumn("runs", extract_word_runs(content))
            .withColumn("file_bytes", F.when(~is_readable, content)),
            "templates",
        )
        status = (
            F.when(F.length(content) == 0, "empty").otherwise("damaged").alias("status")
        )
        unreadable = documents.filter(~is_readable).select(
            "file_name", "modified_at", status, content
        )
        revision.write(
            "template_files",
            documents.filter(is_readable).select(
                "template_id", "file_name", "modified_at"
            ),
        )
        revision.write(
            "template_runs", documents.select("template_id", F.inline("runs"))
        )
        revision.write("unreadable_templates", unreadable)
    return load_imported_templates(spark, output_folder)


def load_imported_templates(
    spark: SparkSession, folder: str
) -> ImportedTemplates | None:
    """Load the output of the last committed import or repair, if any. Tables that it did not write are empty."""
    output = get_template_output(spark, folder)
    revisions = output.revisions()

    def load_table(name: str) -> DataFrame:
        if exists(spark, output.path(name, revisions[-1])):
            return output.read(name, revisions, _TABLE_SCHEMAS[name]).drop("revision")
        return spark.createDataFrame([], _TABLE_SCHEMAS[name]).limit(0)

    return ImportedTemplates(*map(load_table, _TABLE_SCHEMAS)) if revisions else None


def get_template_output(spark: SparkSession, folder: str) -> JobOutput:
    """Return the versioned output of the template import in ``folder``."""
    return JobOutput(spark, folder, "template_import", _TABLE_SCHEMAS)
