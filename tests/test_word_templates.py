"""Tests for parsing and importing Word templates. All documents, including the corrupt ones, are synthetic."""

import tracemalloc
from random import Random

import pytest

from fleetvitals.functions.word_text import read_runs
from fleetvitals.reports.inputs import Templates
from fleetvitals.sources.word_documents import import_templates
from tests.comparison import assert_rows
from tests.word_files import document, relationships_xml, paragraph_xml, part


def reference_xml(kind: str, relationship_id: str, pages: str = "default") -> str:
    return f'<x:{kind}Reference x:type="{pages}" r:id="{relationship_id}"/>'


def test_extracts_only_direct_runs_and_their_own_text():
    hidden = "<x:r><x:t>hidden</x:t></x:r>"
    marks = '<x:tab/><x:ptab/><x:br/><x:br x:type="page"/><x:cr/><x:noBreakHyphen/><x:instrText>F</x:instrText>'
    nested = f"<x:tbl><x:tr><x:tc>{paragraph_xml('nested')}</x:tc></x:tr></x:tbl>"
    body = (
        f"<x:p><x:hyperlink><x:r><x:t> a </x:t></x:r></x:hyperlink><x:ins>{hidden}</x:ins><x:r>{marks}</x:r></x:p>"
        f"<x:sdt>{paragraph_xml('control')}</x:sdt><x:p/>"
        f"<x:tbl><x:tr><x:tc>{nested}{paragraph_xml('', 'cell')}</x:tc></x:tr></x:tbl>"
    )
    expected = [("body", 1, 1, " a "), ("body", 1, 2, "\t\t\n\n-"), ("body", 2, 1, "")]
    assert read_runs(document(body)) == [
        *expected,
        ("cell", 1, 1, ""),
        ("cell", 1, 2, "cell"),
    ]


def test_default_footers_and_headers_are_deduplicated_in_reference_order():
    first_refs = reference_xml("footer", "b") + reference_xml(
        "footer", "missing", pages="first"
    )
    last_refs = (
        reference_xml("footer", "a")
        + reference_xml("footer", "again")
        + reference_xml("header", "top")
    )
    parts = {
        "text/_rels/main.xml.rels": relationships_xml(
            a="a.xml", b="../b.xml", again="/b.xml", top="top.xml"
        ),
        "text/a.xml": part("ftr", paragraph_xml("ä")).encode("utf-16"),
        "b.xml": part("ftr", paragraph_xml("b")),
        "text/top.xml": part("hdr", paragraph_xml("top")),
        "text/unused.xml": "<not well-formed",
    }
    body = f"<x:p><x:pPr><x:sectPr>{first_refs}</x:sectPr></x:pPr></x:p><x:sectPr>{last_refs}</x:sectPr>"
    runs = read_runs(document(body, parts))
    assert runs == [
        ("body", 1, 1, ""),
        ("footer", 1, 1, "b"),
        ("footer", 2, 1, "ä"),
        ("header", 1, 1, "top"),
    ]


@pytest.mark.parametrize(
    "content",
    [
        document(paragraph_xml("text"))[:-30],
        document(paragraph_xml("checksum")).replace(b"checksum", b"checksun"),
        document("<x:p>"),
        document("", {"text/main.xml": part("document", "")}),
        document("", {"text/main.xml": part("workbook", "<x:body/>")}),
        document("", {"_rels/.rels": relationships_xml(thumbnail="text/main.xml")}),
        document(f"<x:sectPr>{reference_xml('footer', 'gone')}</x:sectPr>"),
    ],
    ids=[
        "cut",
        "checksum",
        "malformed",
        "no body",
        "other format",
        "no main part",
        "no footer",
    ],
)
def test_returns_none_for_corrupt_document(content):
    assert read_runs(content) is None


def test_random_byte_corruption_does_not_raise():
    rng = Random(0)
    intact = document(paragraph_xml("text"))
    for _ in range(3000):
        corrupt = bytearray(intact)
        corrupt[rng.randrange(len(intact))] = rng.randrange(256)
        assert read_runs(bytes(corrupt)) in (None, [("body", 1, 1, "text")])


def test_peak_memory_does_not_scale_with_markup_size():
    drawing = (
        "<x:drawing>" + f'<x:shape x:outline="{"0" * 200}"/>' * 50_000 + "</x:drawing>"
    )
    content = document(f"<x:p><x:r>{drawing}<x:t>caption</x:t></x:r></x:p>")
    tracemalloc.start()
    try:
        runs, (_, peak) = read_runs(content), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert runs == [("body", 1, 1, "caption")]
    assert peak < len(content) / 10


def test_skips_deeply_nested_content_and_reads_following_text():
    nested = "<x:sdt>" * 20_000 + paragraph_xml("deep") + "</x:sdt>" * 20_000
    assert read_runs(document(nested + paragraph_xml("after"))) == [
        ("body", 1, 1, "after")
    ]


def test_import_reports_status_of_every_template_and_overwrites_on_rerun(
    spark, tmp_path
):
    input_dir = tmp_path / "word"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    names = ["_HC_INS2.docx", ".hidden.DOCX", "[a]{b} %20+.docx"]
    for name in [*names, "~$lock.docx", "notes.txt"]:
        (input_dir / name).write_bytes(document(paragraph_xml("old")))
    import_templates(spark, str(input_dir), output_dir)
    new_files = {"blank.docx": document(""), "0.docx": b"", "x.docx": b"x"}
    for name, content in (
        dict.fromkeys(names, document(paragraph_xml("new"))) | new_files
    ).items():
        (input_dir / name).write_bytes(content)

    imported = import_templates(spark, str(input_dir), output_dir)
    without_runs = [
        (*pair, None, None, None, None)
        for pair in zip(new_files, ["ok", "empty", "damaged"], strict=True)
    ]
    assert_rows(
        imported.account(),
        [*((name, "ok", "body", 1, 1, "new") for name in names), *without_runs],
    )
    assert_rows(imported.unreadable.select("file_bytes"), [(b"",), (b"x",)])
    assert Templates.read(spark, output_dir).files.count() == 4
