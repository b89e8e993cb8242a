"""Tests for parsing CSV exports. The malformed files are synthetic."""

import io
from random import Random

import pandas as pd

from fleetvitals.ingest.exports import (
    all_records,
    check_exports,
    list_exports,
    select_named_fields,
    read_exports,
    unreadable,
)
from fleetvitals.sources.tables import read_table
from tests.comparison import assert_rows


def parse_records(make, contents: list[bytes]) -> list[list]:
    exports = list_exports(
        make.files({f"I/{i}.csv": content for i, content in enumerate(contents)})
    )
    records_by_file = [[] for _ in contents]
    for row in (
        all_records(read_exports(exports), "file_id").orderBy("record_no").collect()
    ):
        records_by_file[row.file_id - 1].append(row.cells)
    return records_by_file


def test_parses_csv_dialect_edge_cases(make):
    cases = {
        b'a,b\n"D:\\","say ""hi"""': [["a", "b"], ["D:\\", 'say "hi"']],
        b'a,b\r\n"1\r\n2",3\r4,"5\r6"\r': [["a", "b"], ["1\r\n2", "3"], ["4", "5\r6"]],
        b'a,b\n5" disk,"x"y"z"': [["a", "b"], ['5" disk', 'xy"z"']],
        b"\xef\xbb\xbf\n \t\na,b\n\n1\n": [["a", "b"], ["1", None]],
        b'a\n""\n" "\n \n"x\n\n"': [["a"], [None], [" "], ["x\n\n"]],
        b'NULL,b,c\n"NULL",NONE, NA': [["NULL", "b", "c"], [None, "NONE", " NA"]],
        b'a,a,,a.1,"",a': [["a", "a.2", "Unnamed: 2", "a.1", "Unnamed: 4", "a.3"]],
        "a\nx\0y\N{LINE SEPARATOR}z\f".encode(): [["a"], ["x\0y\N{LINE SEPARATOR}z\f"]],
    }
    assert parse_records(make, list(cases)) == list(cases.values())


def test_random_tables_round_trip(make):
    rng = Random(3)

    def random_text() -> str:
        return "".join(rng.choices('ab ,"\\\r\n\tü', k=rng.randint(1, 6)))

    tables = [
        [
            ["x", "y", "z"],
            *([random_text(), random_text(), random_text()] for _ in range(n)),
        ]
        for n in range(30)
    ]
    tables.append([["long"], ['",\n' * 400_000]])
    lines = [
        [",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in table]
        for table in tables
    ]
    assert (
        parse_records(
            make,
            [rng.choice(["\n", "\r", "\r\n"]).join(rows).encode() for rows in lines],
        )
        == tables
    )


def test_parsed_sample_exports_match_pandas(spark, sample_fleet):
    exports = read_exports(
        list_exports(read_table(spark, sample_fleet, "export_files"))
    )
    for file in exports.where("reason IS NULL").collect():
        expected = pd.read_csv(io.BytesIO(file.file_bytes), dtype=str)
        assert file.header == list(expected.columns)
        assert (
            file.records == expected.where(expected.notna(), None).to_numpy().tolist()
        )


def test_reports_first_matching_rejection_reason(make):
    cases = {
        b'a\n1,2\n"\xff': ("encoding", None),
        "a,b".encode("utf-16"): ("encoding", None),
        b"": ("empty", None),
        b"\xef\xbb\xbf \r\n": ("empty", None),
        b'a\n1,2\n"open\n\n': ("open_quote", None),
        b'"a""': ("open_quote", None),
        b"a,b\n1,2,": ("long_record", 1),
        b'a,b\n\n"1\n,",2\n3,4,5\n6,7,8': ("long_record", 2),
    }
    exports = list_exports(
        make.files({f"I/{i}.csv": content for i, content in enumerate(cases)})
    )
    rejected_df = unreadable(check_exports(exports)).select(
        "file_bytes", "reason", "first_bad_record"
    )
    assert_rows(rejected_df, [(content, *error) for content, error in cases.items()])
    assert all_records(read_exports(exports)).isEmpty()


def test_fields_are_resolved_by_name_per_file(make):
    exports = list_exports(
        make.files({"I/1.csv": b"a,b\n1,2", "I/2.csv": b"b,A\n3,4\n5"})
    )
    assert_rows(
        select_named_fields(exports, first="a", second="b"),
        [("1", "2"), (None, "3"), (None, "5")],
    )
