"""Check that sections are profiled consistently regardless of file count or header variation."""

from fleetvitals.ingest.catalog import describe_sections
from fleetvitals.ingest.exports import list_exports
from fleetvitals.ingest.merge import parse_exports
from tests.comparison import assert_rows


def test_describes_single_schema_mixed_schema_and_large_sections(
    make, everything_is_hot
):
    files = {
        "A/1-Plain.csv": b"a,b\n1,",
        "A/2-Plain.csv": b"a,b\n.5,",
        "A/3-Plain.csv": b"a,b",
        "A/0-Plain.csv": b"",
        "A/1-Mixed.csv": b"b,a\nx,1",
        "A/2-Mixed.csv": b"a,c\n2,true",
        **{f"A/{i}-Large.csv": b"a\n1" if i else b"z,a\n,x" for i in range(9)},
    }
    sections_df = describe_sections(parse_exports(list_exports(make.files(files))))
    summary_columns = ["first_file", "n_files", "n_rows", "n_chars"]
    assert_rows(
        sections_df.select(
            *summary_columns, "catalog.col_name", "catalog.col_type", "catalog.n_values"
        ),
        [
            ("1-Plain.csv", 3, 2, 3, ["a", "b"], ["double", "empty"], [2, 0]),
            (
                "1-Mixed.csv",
                2,
                2,
                7,
                ["b", "a", "c"],
                ["string", "long", "boolean"],
                [1, 2, 1],
            ),
            ("0-Large.csv", 9, 9, 9, ["z", "a"], ["empty", "string"], [0, 9]),
        ],
    )
