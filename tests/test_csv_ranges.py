"""Tests that splitting a file across tasks matches a whole-file read. The malformed files are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fleetvitals.history.collections import HistoryStore
from fleetvitals.ingest.consolidate import consolidate, consolidate_tree
from fleetvitals.ingest.export_tree import list_export_tree, read_file_splits
from fleetvitals.ingest.exports import (
    FILE_KEY,
    explode_split_records,
    list_exports,
    parse_splits,
)
from fleetvitals.ingest.typed_sections import Field, load_tree_section
from tests.comparison import assert_rows
from tests.tables import TableFactory, write_tree

QUOTE = '"'
EDGE_CASE_FILES = [
    b'a,b\n"1\n2,3\n4,5\n6",7\n8,9',
    b'a,b\n5" disk,x\n"quoted\n""line"",\n",y\n3" tape,z\n',
    b'a\n"closed"then"ordinary\nnext\n',
    b'\xef\xbb\xbf"multi\r\nline\r\nheader",b\r\n1,2\r\n\r\n \t\r\n3,4',
    b'\n\n \n\n\n\n\n\n"late\n\n\n\n\n\n\nheader"\n1\n2\n',
    b"\n\n\n\n\n\n\n\n\n\xef\xbb\xbfname\n\xef\xbb\xbfvalue\n",
    b"\xef\xbb\xbf\xef\xbb\xbfname\nvalue\n",
    b"a,b\r1,2\r3\r4,5,6\r7,8\r9,10,11\r",
    b'a\n1\n2\n3\n"never closed\n4\n5\n',
    b'a\n1,2\n"open\n3\n4\n\xff\n',
    b"only,a,header,without,an,end",
    b" \n\t\n\r\n  \n\n\n\n\n\n\n\n\n\n\n\n\n\n  ",
    "n,text\n1,ééééééééééééééééééééé\n2.5,😀😀😀😀😀😀\nNULL,true\n".encode(),
]


def generate_random_csv(rng: random.Random) -> bytes:
    header = rng.choice(["a,b,c,d,e,f,g,h\n", "a,a,,d\r\n", ""])
    body = rng.choices(
        ['"', '""', ",", "\n", "\r", "\r\n", " ", "1", "é", '","', '"\n'],
        k=rng.randint(0, 50),
    )
    return (header + "".join(body)).encode()


@pytest.fixture(scope="module")
def contents() -> dict[str, bytes]:
    rng = random.Random(1)
    files = EDGE_CASE_FILES + [generate_random_csv(rng) for _ in range(600)]
    return {f"I{i % 7}/{i}-S{i % 31}.csv": content for i, content in enumerate(files)}


@pytest.fixture(scope="module")
def read_whole(spark, tmp_path_factory, contents) -> list[list]:
    store = consolidate(
        TableFactory(spark, tmp_path_factory).files(contents),
        str(tmp_path_factory.mktemp("whole")),
    )
    return [view.collect() for view in get_store_views(store)]


def get_store_views(store) -> list:
    return [
        store.grid(),
        store.sections().drop("revision"),
        store.files().drop("modified_at", "pieces", "stored_in"),
    ]


@pytest.mark.parametrize(("range_bytes", "compacted"), [(1, False), (7, True)])
def test_split_size_does_not_affect_rows_types_or_errors(
    spark, tmp_path, contents, read_whole, range_bytes, compacted
):
    root = write_tree(tmp_path / "tree", contents)
    store = consolidate_tree(spark, root, str(tmp_path / "out"), 20_000, range_bytes)
    if compacted:
        store.compact()
    assert_rows(
        store.files().agg(F.max(F.size("pieces")) > 5, F.count_distinct("reason")),
        [(True, 4)],
    )
    for view, expected in zip(get_store_views(store), read_whole, strict=True):
        assert_rows(view, expected)


def test_large_multiline_csv_is_split_across_tasks_and_data_files(spark, tmp_path):
    statements = [f'SELECT 1,\n"{i}"\nFROM t' for i in range(60_000)] + ["x" * 300_000]
    records = [
        f'{i},"{statement.replace(QUOTE, 2 * QUOTE)}"'
        for i, statement in enumerate(statements)
    ]
    root = write_tree(
        tmp_path / "tree", {"A/S.csv": "\n".join(["n,statement", *records]).encode()}
    )
    store = consolidate_tree(
        spark, root, str(tmp_path / "out"), 100_000, range_bytes=100_000
    )
    assert (
        store.files().select(F.size("pieces")).first()[0] > 20
        and store.ledgers()[0].data_files > 3
    )
    expected = [(i + 1, [str(i), statement]) for i, statement in enumerate(statements)]
    assert_rows(store.rows().select("row_pos", "cells"), expected)
    assert_rows(store.rows({"S": 5000}).select("row_pos", "cells"), expected[:5000])


def test_numbered_splits_match_whole_file_records_and_errors(
    spark, make, tmp_path, contents
):
    root = write_tree(tmp_path / "tree", contents)
    splits = parse_splits(
        list_exports(
            read_file_splits(list_export_tree(spark, root), root, 7, numbered=True)
        )
    )
    unsplit = parse_splits(list_exports(make.files(contents)))
    assert splits.agg(F.max("records_before")).first()[0] > 3
    assert_rows(
        explode_split_records(splits, *FILE_KEY, "header"),
        explode_split_records(unsplit, *FILE_KEY, "header").collect(),
    )
    errors, expected = (
        df.filter("reason IS NOT NULL").select(*FILE_KEY, "reason")
        for df in (splits, unsplit)
    )
    assert_rows(errors, expected.collect())


def test_typed_load_numbers_records_across_splits_and_skips_entire_malformed_file(
    spark, tmp_path
):
    files = {
        "A/S.csv": b'n\n1\n"two\nlines"\n3\n4\n',
        "B/S.csv": b"n\n5\n6\n7\n8,9\n",
        "C/S.csv": b"n\n0",
    }
    root = write_tree(tmp_path / "tree", files | {"A/Other.csv": b"n\n10\n11\n"})
    result = load_tree_section(
        spark,
        root,
        "S",
        [Field("n", "n", "long")],
        str(tmp_path / "out"),
        range_bytes=4,
    )
    valid_df = result.valid.select("instance_name", "record_no", "n")
    assert_rows(valid_df, [("A", 1, 1), ("A", 3, 3), ("A", 4, 4), ("C", 1, 0)])
    assert_rows(result.rejected.select("record_no", "cells"), [(2, ["two\nlines"])])
    assert result.all_records().select("file_id").distinct().count() == 2


def test_history_load_reads_splits_and_reports_each_skipped_file_once(spark, tmp_path):
    def export_path(host: str, day: str = "20240301") -> str:
        return f"INS1/{host}$S-DQ-1-IO Stats By File-{day}1200000000.csv"

    content = "\n".join(["file_id", *map(str, range(101, 121))]).encode()
    files = dict.fromkeys(
        [
            export_path("H"),
            export_path("UNDATED", "20240230"),
            "INS1/IO Stats By File.csv",
        ],
        content,
    )
    history = HistoryStore(spark, str(tmp_path / "history"))
    history.load_tree(
        write_tree(tmp_path / "tree", files | {export_path("BAD"): content + b",1"}),
        range_bytes=10,
    )
    assert_rows(
        history.table("file_io_stats").select("record_no", "file_no"),
        [(n, 100 + n) for n in range(1, 21)],
    )
    assert_rows(
        history.skipped_exports().groupBy("reason").count(),
        [("long_record", 1), ("no_collection_time", 2)],
    )
