"""Repair templates in which an editor has split a placeholder across multiple text runs.

The date is substituted per run, so a split placeholder is left unfilled. A split placeholder consists of an unclosed
suffix in one run, any number of runs containing only name characters, and a prefix of one more run. Each run therefore
only needs the closest preceding run that contains any other character, which avoids collecting whole paragraphs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import full_match
from fleetvitals.operators.ordering import with_previous
from fleetvitals.operators.slicing import slice_by_position
from fleetvitals.reports.placement import PARAGRAPH_KEYS
from fleetvitals.sources.storage import materialize
from fleetvitals.sources.word_documents import get_template_output

# A placeholder is a name made of these characters in angle brackets, whether or not a spec references it.
_PLACEHOLDER_CHAR = "[A-Za-z0-9_ ]"

_RUN_KEYS = [*PARAGRAPH_KEYS, "run_pos"]


def merge_split_placeholders(template_runs: DataFrame) -> DataFrame:
    """Merge each split placeholder into the run containing its ``<``, counting the merges per run in ``n_joined``.

    All other text stays in its original run, and emptied runs are retained. Each paragraph's full text is unchanged.
    """
    edits = materialize(
        _compute_run_edits(template_runs.select(*_RUN_KEYS, "run_text")), "token-edits"
    )
    remaining_text = F.substr("run_text", F.zeroifnull("n_taken") + 1)
    updated_columns = {
        "run_text": F.concat_ws("", remaining_text, "received"),
        "n_joined": F.isnotnull("received").cast("long"),
    }
    return (
        template_runs.join(edits, _RUN_KEYS, "left")
        .withColumns(updated_columns)
        .select(*_RUN_KEYS, *updated_columns)
    )


def mend_templates(
    template_runs: DataFrame,
    output_folder: str,
    template_files: DataFrame | None = None,
) -> DataFrame:
    """Write and return the repaired runs, overwriting any previous output.

    If ``template_files`` is given, it is written too, so ``Templates.read`` and the report job can use the folder directly.
    """
    with get_template_output(template_runs.sparkSession, output_folder).new_revision(
        full=True
    ) as revision:
        if template_files is not None:
            revision.write("template_files", template_files)
        return revision.write("template_runs", merge_split_placeholders(template_runs))


def _compute_run_edits(runs: DataFrame) -> DataFrame:
    """For each affected run, compute the prefix length to remove (``n_taken``) and the text to append (``received``)."""
    text = F.col("run_text")
    has_only_name_chars = full_match(text, f"{_PLACEHOLDER_CHAR}*+")
    unclosed_suffix = F.regexp_extract(text, rf"<{_PLACEHOLDER_CHAR}*+\z", 0)
    boundary_run = F.when(
        ~has_only_name_chars, F.struct("run_pos", unclosed_suffix.alias("open_end"))
    )
    slicing = slice_by_position(runs, PARAGRAPH_KEYS, F.col("run_pos"))
    continuation_runs = with_previous(
        runs, PARAGRAPH_KEYS, ["run_pos"], slicing, "opener", boundary_run
    ).filter("opener.open_end != ''")

    fragment = F.struct(
        "run_pos",
        F.regexp_extract(text, rf"\A{_PLACEHOLDER_CHAR}*+>?", 0).alias("text"),
    )
    candidates = continuation_runs.groupBy(*PARAGRAPH_KEYS, "opener").agg(
        F.sort_array(F.collect_list(fragment)).alias("parts")
    )
    continuation_text = F.array_join("parts.text", "")
    split_placeholders = candidates.filter(
        full_match(
            F.concat("opener.open_end", continuation_text), f"<{_PLACEHOLDER_CHAR}++>"
        )
    )

    def build_edit(run_pos, n_removed, appended_text):
        return F.struct(
            run_pos.alias("run_pos"),
            n_removed.alias("n_taken"),
            appended_text.alias("received"),
        )

    removals = F.transform(
        "parts",
        lambda part: build_edit(
            part.run_pos, F.length(part.text), F.lit(None).cast("string")
        ),
    )
    edits = split_placeholders.select(
        *PARAGRAPH_KEYS,
        F.inline(
            F.array_append(
                removals,
                build_edit(F.col("opener.run_pos"), F.lit(0), continuation_text),
            )
        ),
    )
    return edits.groupBy(*_RUN_KEYS).agg(
        F.max("n_taken").alias("n_taken"), F.max("received").alias("received")
    )
