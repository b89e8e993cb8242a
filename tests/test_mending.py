"""Tests for merging placeholders that are split across text runs."""

import random
import re
from datetime import date

from fleetvitals.reports.build import ReportJob
from fleetvitals.reports.inputs import Templates
from fleetvitals.reports.mending import merge_split_placeholders, mend_templates
from tests.comparison import assert_rows


def reference_merged_runs(texts: list[str]) -> list[tuple[str, int]]:
    """Move each placeholder into the run where it starts and return (text, merge count) for every run."""
    paragraph = "".join(texts)
    run_indices = [run_index for run_index, text in enumerate(texts) for _ in text]
    n_joined = [0] * len(texts)
    for token in re.finditer("<[A-Za-z0-9_ ]+>", paragraph):
        start_run = run_indices[token.start()]
        n_joined[start_run] += run_indices[token.end() - 1] != start_run
        run_indices[token.start() : token.end()] = [start_run] * len(token[0])
    merged_texts = [""] * len(texts)
    for run_index, char in zip(run_indices, paragraph, strict=True):
        merged_texts[run_index] += char
    return list(zip(merged_texts, n_joined, strict=True))


def test_run_can_end_one_placeholder_and_start_the_next(make):
    paragraphs = [
        ("header", "😀 <col", "", "lect_", "date> <a> <", "b>!"),
        ("body", "<", ">", "<é", "x>", "<open"),
    ]
    merged_df = merge_split_placeholders(
        make.templates({"T.docx": [*paragraphs, ("body", "ed>")]}).runs
    ).orderBy("block_pos", "run_pos")
    texts, n_joined = zip(
        *merged_df.select("run_text", "n_joined").collect(), strict=True
    )
    assert texts == (
        "😀 <collect_date>",
        "",
        "",
        " <a> <b>",
        "!",
        "<",
        ">",
        "<é",
        "x>",
        "<open",
        "ed>",
    )
    assert n_joined == (1, 0, 0, 1, *[0] * 7)


def test_merge_matches_reference_on_random_paragraphs_and_is_idempotent(
    make, everything_is_hot
):
    rng = random.Random(1)

    def generate_run_text() -> str:
        return "".join(
            rng.choices("<>a _\n😀", [4, 4, 6, 2, 1, 1, 1], k=rng.randint(0, 3))
        )

    paragraphs = [
        [generate_run_text() for _ in range(rng.randint(1, 40))] for _ in range(300)
    ]
    merged_df = merge_split_placeholders(
        make.templates({"T.docx": [("body", *texts) for texts in paragraphs]}).runs
    )
    expected = [
        (1, "body", block_pos, run_pos, *result)
        for block_pos, texts in enumerate(paragraphs, start=1)
        for run_pos, result in enumerate(reference_merged_runs(texts), start=1)
    ]
    assert sum(row[-1] for row in expected) > 100
    assert_rows(merged_df, expected)
    assert_rows(
        merge_split_placeholders(merged_df), [(*row[:-1], 0) for row in expected]
    )


def test_report_fills_merged_date_placeholder_in_stored_template(spark, make, tmp_path):
    templates = make.templates(
        {"R_INS1.docx": [("footer", "As of <collect", "_date>.")]}
    )
    for _ in range(2):
        mend_templates(templates.runs, str(tmp_path), templates.files)
    job = ReportJob(
        Templates.read(spark, str(tmp_path)),
        make.workbooks(["INS1.xlsx"], {}),
        [],
        date(2024, 8, 6),
    )
    assert_rows(job.preview().select("block_text"), [("As of 08.2024.",)])


def test_merge_handles_empty_input(make):
    assert merge_split_placeholders(make.templates({}).runs).isEmpty()
