"""Extract text runs from Word documents stored in a binary column.

Only regions that a report can populate are read: paragraphs in the body, its table cells, and the default footers
and headers. Nested tables, text boxes, content controls, tracked changes and field codes are skipped.

Parts are decompressed and parsed as streams, so memory usage scales with the extracted text rather than the markup.
"""

import io
import lzma
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Office Open XML namespaces.
_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_RELATIONSHIP_ID = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)

# Element paths within a part: each region's container, its paragraphs and runs, and header/footer references.
_CONTAINERS = {
    "body": "/document/body",
    "cell": "/document/body/tbl/tr/tc",
    "footer": "/ftr",
    "header": "/hdr",
}
_PARAGRAPH_PATH = re.compile(
    rf"({'|'.join(_CONTAINERS.values())})/p(?:(?:/hyperlink)?(/r)(/\w+)?)?"
)
_HEADER_FOOTER_REFERENCE = re.compile(
    r"/document/body(?:/p/pPr)?/sectPr/(footer|header)Reference"
)
# All relevant paths are shorter than this, so deeply nested paths can safely be truncated.
_MAX_PATH_CHARS = 100

_SPECIAL_CHARACTERS = {
    f"{_WORD_NAMESPACE}tab": "\t",
    f"{_WORD_NAMESPACE}ptab": "\t",
    f"{_WORD_NAMESPACE}cr": "\n",
    f"{_WORD_NAMESPACE}noBreakHyphen": "-",
}
_RUNS_TYPE = pa.list_(
    pa.struct(
        {
            "doc_region": pa.string(),
            "block_pos": pa.int64(),
            "run_pos": pa.int64(),
            "run_text": pa.string(),
        }
    )
)

# Exceptions raised by truncated, corrupt, encrypted or incomplete archives and by malformed XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


def extract_word_runs(file_bytes: Column) -> Column:
    """Return an array of (doc_region, block_pos, run_pos, run_text), or null if the document is corrupt.

    A paragraph without runs produces one empty run.
    """
    return F.arrow_udf(_read_batch, from_arrow_type(_RUNS_TYPE))(file_bytes)


def _read_batch(documents: pa.Array) -> pa.Array:
    return pa.array([read_runs(document.as_py()) for document in documents], _RUNS_TYPE)


def read_runs(content: bytes) -> list[tuple] | None:
    """Extract the runs of a single document. See ``extract_word_runs`` for the output format."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            regions = _read_regions(archive)
    except _CORRUPT_FILE_ERRORS:
        return None
    return [
        (region, block_pos, run_pos, text)
        for region, paragraphs in regions.items()
        for block_pos, paragraph in enumerate(paragraphs, start=1)
        for run_pos, text in enumerate(paragraph or [""], start=1)
    ]


def _read_regions(archive: zipfile.ZipFile) -> dict[str, list[list[str]]]:
    """Return the paragraphs of each region, with each paragraph as a list of run texts."""
    main_part = [
        part
        for rel_type, part in _read_relationships(archive, "").values()
        if rel_type == "officeDocument"
    ][0]
    paragraphs, header_footer_refs = _read_part(archive, main_part)
    if _CONTAINERS["body"] not in paragraphs:
        raise ValueError("The main part has no body.")
    regions = {
        "body": paragraphs[_CONTAINERS["body"]],
        "cell": paragraphs[_CONTAINERS["cell"]],
    }
    relationships = (
        _read_relationships(archive, main_part) if header_footer_refs else {}
    )
    for region in ("footer", "header"):
        parts = dict.fromkeys(
            relationships[rel_id][1]
            for ref_region, rel_id in header_footer_refs
            if ref_region == region
        )
        regions[region] = [
            runs
            for part in parts
            for runs in _read_part(archive, part)[0][_CONTAINERS[region]]
        ]
    return regions


def _read_part(
    archive: zipfile.ZipFile, part: str
) -> tuple[dict[str, list[list[str]]], list[tuple[str, str]]]:
    """Return the paragraphs per container found, and the (region, relationship id) of each default header or footer."""
    paragraphs = defaultdict(list)
    header_footer_refs = {}
    runs = []
    fragments = []
    for path, element in _iter_elements(archive, part):
        if path_match := _PARAGRAPH_PATH.fullmatch(path):
            container, run, run_child = path_match.groups()
            if run_child:
                if text := _text(element):
                    fragments.append(text)
            elif run:
                runs.append("".join(fragments))
                fragments = []
            else:
                paragraphs[container].append(runs)
                runs = []
        elif path in _CONTAINERS.values():
            paragraphs.setdefault(path, [])
        elif (ref_match := _HEADER_FOOTER_REFERENCE.fullmatch(path)) and element.get(
            f"{_WORD_NAMESPACE}type"
        ) == "default":
            header_footer_refs.setdefault((ref_match[1], element.get(_RELATIONSHIP_ID)))
    return paragraphs, list(header_footer_refs)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``part`` to its (type, target part). An empty ``part`` means the package root."""
    folder, name = posixpath.split(part)
    member_names = set(archive.namelist())

    def resolve_target(target: str) -> str:
        path = posixpath.normpath(posixpath.join("/", folder, target)).lstrip("/")
        return path if path in member_names else unquote(path)

    elements = _iter_elements(archive, posixpath.join(folder, "_rels", f"{name}.rels"))
    rels = (element for path, element in elements if path.count("/") == 2)
    return {
        rel.get("Id"): (
            rel.get("Type", "").rpartition("/")[2],
            resolve_target(rel.get("Target", "")),
        )
        for rel in rels
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str
) -> Iterator[tuple[str, Element]]:
    """Yield (path, element) at each end tag, with children removed. Non-Word tags appear as '*' in the path."""
    ancestors, paths = [], [""]
    with archive.open(part) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                name = (
                    element.tag.removeprefix(_WORD_NAMESPACE)
                    if element.tag.startswith(_WORD_NAMESPACE)
                    else "*"
                )
                ancestors.append(element)
                paths.append(f"{paths[-1]}/{name}"[:_MAX_PATH_CHARS])
            else:
                yield paths.pop(), ancestors.pop()
                if ancestors:
                    ancestors[-1].remove(element)


def _text(element: Element) -> str:
    if element.tag == f"{_WORD_NAMESPACE}t":
        return element.text or ""
    if element.tag == f"{_WORD_NAMESPACE}br":
        return (
            "\n"
            if element.get(f"{_WORD_NAMESPACE}type", "textWrapping") == "textWrapping"
            else ""
        )
    return _SPECIAL_CHARACTERS.get(element.tag, "")
