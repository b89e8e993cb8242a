"""Single-node reference implementations of the queries in DuckDB SQL, which the Spark jobs are tested against.

Each package stores them as ``sql/<name>.sql``. Two conventions keep the files short:

    -- uses: a, b as c    prepends the definitions a and b as the CTEs a and c
    {number: cell}        applies one of the ``_MACROS`` to an expression
"""

import re
from pathlib import Path

_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def _regex_extract_sql(pattern: str) -> str:
    return rf"nullif(regexp_extract(@, '^[ \t]*({pattern})[ \t]*$', 1), '')"


_INTEGER_SQL = _regex_extract_sql("[+-]?[0-9]+")
_NUMBER_SQL = _regex_extract_sql(
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9][0-9]?)?"
)
_TIMESTAMP_SQL = _regex_extract_sql(r"\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d:\d\d [AP]M")

_MACROS = {
    "column": "cells[list_position(header, @)]",
    "spelled": "cells[list_position(spelled, @)]",
    "integer": f"TRY_CAST({_INTEGER_SQL} AS BIGINT)",
    "big_integer": f"TRY_CAST({_INTEGER_SQL} AS DECIMAL(38, 0))",
    "number": f"nullif(nullif(TRY_CAST({_NUMBER_SQL} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)",
    "boolean": "TRY_CAST(regexp_extract(@, '^([Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])$', 1) AS BOOLEAN)",
    "clock": f"try_strptime({_TIMESTAMP_SQL}, '%m/%d/%Y %I:%M:%S %p')",
    "has_text": f"regexp_matches(@, '[^{_WHITE_SPACE}]')",
    "strip": f"regexp_replace(@, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')",
    "ascii_lower": "translate(@, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "ascii_upper": "translate(@, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')",
}
_INNERMOST_MACRO = re.compile(rf"\{{({'|'.join(_MACROS)}): ([^{{}}]+)\}}")


def list_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition file, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition(name: str) -> str:
    """Return the definition ``name`` as a single SQL statement over views named after the input tables."""
    return assemble_sql(list_definition_files()[name].read_text(encoding="utf-8"))


def assemble_sql(sql: str) -> str:
    """Build a single SQL statement by inlining ``-- uses:`` dependencies as CTEs and expanding macros."""
    files, ctes = list_definition_files(), {}

    def collect_dependencies(source: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", source, re.MULTILINE):
            for dependency in line.split(", "):
                name, _, alias = dependency.partition(" as ")
                if (alias or name) not in ctes:
                    body = files[name].read_text(encoding="utf-8")
                    collect_dependencies(body)
                    ctes[alias or name] = body

    collect_dependencies(sql)
    if ctes:
        cte_sql = ",\n".join(
            f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
        )
        sql = f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"
    while _INNERMOST_MACRO.search(sql):
        sql = _INNERMOST_MACRO.sub(
            lambda match: _MACROS[match[1]].replace("@", match[2]), sql
        )
    return sql
