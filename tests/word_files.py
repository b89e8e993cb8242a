"""Build small Word documents for tests."""

import io
import zipfile
from collections.abc import Mapping

_RELATIONSHIPS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NAMESPACES = f'xmlns:x="http://schemas.openxmlformats.org/wordprocessingml/2006/main" xmlns:r="{_RELATIONSHIPS}"'


def paragraph_xml(*runs: str) -> str:
    return (
        "<x:p>"
        + "".join(f"<x:r><x:rPr/><x:t>{text}</x:t></x:r>" for text in runs)
        + "</x:p>"
    )


def part(root_tag: str, content: str) -> str:
    return f"<x:{root_tag} {_NAMESPACES}>{content}</x:{root_tag}>"


def relationships_xml(**targets: str) -> str:
    """Build relationships XML from target paths keyed by ID. Each ID is also used as the relationship type."""
    elements = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS}/{rel_id}" Target="{path}"/>'
        for rel_id, path in targets.items()
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def document(body: str, other_parts: Mapping[str, str | bytes] | None = None) -> bytes:
    """An uncompressed document whose main part is ``text/main.xml``."""
    base_parts = {"_rels/.rels": relationships_xml(officeDocument="/text/main.xml")}
    base_parts["text/main.xml"] = part("document", f"<x:body>{body}</x:body>")
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, content in {**base_parts, **(other_parts or {})}.items():
            archive.writestr(name, content)
    return buffer.getvalue()
