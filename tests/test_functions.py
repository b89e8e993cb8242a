import struct
from datetime import datetime
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetvitals.functions import column_types, file_names, statements, values


@pytest.fixture
def check(make):
    def check_cases(column_fn, cases: dict):
        input_df = make.table("template_files", enumerate(cases))
        assert (
            dict(input_df.select("file_name", column_fn(F.col("file_name"))).collect())
            == cases
        )

    return check_cases


def test_extracts_section_from_file_name(check):
    cases = {
        "H-1$I-DQ-27-Volume Info-202401020304050405.csv": "Volume Info",
        "H$I-db-DQ-70-Overall Index Usage - Reads-202401020304050405.csv": "Reads",
        "H-Top Waits.csv": "Top Waits",
        "H-Top Waits-35.csv": "Top Waits",
        "H-DQ-35-20240102.csv": "DQ",
        "a-1.5-123456.csv": "1.5",
        "a-1.5-12345.csv": "a",
        "a-1.5-١٢٣٤٥٦.csv": "1.5",
        "12-345678.csv": "12",
        "12-34.csv": "34",
        "20240102.csv": "20240102",
        "a--\tb\N{NO-BREAK SPACE}-.csv": "b",
        "- -.csv": "- -",
        "H-Connection Counts by IP Addres v2-123456.csv": "Connection Counts by IP Addres ",
    }
    check(file_names.section_name, cases)


def test_export_origin_matches_longest_database_name(check):
    timestamp = "2" * 18
    cases = {
        f"H-1$S-DQ-1-A - B-{timestamp}.csv": ("H-1\\S", None, "A - B", timestamp),
        f"H$S$2-a-DQ-1-b-DQ-2-T-{timestamp}.csv": (
            "H\\S$2",
            "a-DQ-1-b",
            "T",
            timestamp,
        ),
    }
    check(file_names.export_origin, cases)


def test_numbers_and_booleans_are_parsed_strictly(check):
    invalid = dict.fromkeys(
        [
            "",
            ".",
            "1,204",
            "12%",
            "1d",
            "inf",
            "NaN",
            "7\n",
            "1e100",
            "1" + "0" * 400,
            "٣",
        ]
    )
    check(values.to_number, {"5.": 5.0, " .5\t": 0.5, "+2.5E3": 2500.0, **invalid})
    check(
        values.to_integer,
        {
            "007": 7,
            " +7\t": 7,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "7.0": None,
            **invalid,
        },
    )
    check(
        values.to_boolean,
        {"tRUE": True, "False": False, " true": None, "1": None, "N": None},
    )


def test_parses_12_hour_timestamps(check):
    invalid = dict.fromkeys(
        [
            "2/30/2024 1:00:00 AM",
            "1/1/2024 13:00:00 PM",
            "1/1/2024 1:00:60 AM",
            "1/1/24 1:00:00 AM",
        ]
    )
    cases = {
        "7/4/2024 1:05:09 PM": datetime(2024, 7, 4, 13, 5, 9),
        " 03/10/2024 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "1/2/2024 12:00:00 AM": datetime(2024, 1, 2),
        "7/4/2024 1:05:09 PM +07:00": None,
    }
    check(values.to_clock_time, cases | invalid)


def test_infers_type_of_single_values(check):
    cases = {
        " 0": "long",
        "0" * 30 + "1": "long",
        str(2**63): "decimal",
        "9" * 38: "decimal",
        "9" * 39: "double",
        "9" * 400: "string",
        "-.5": "double",
        "FALSE": "boolean",
        "false ": "string",
        ":": "string",
        "ü": "string",
    }
    check(
        lambda col: column_types.infer_type_name(
            column_types.compatible_type_mask(col)
        ),
        cases,
    )


def test_doubles_are_formatted_with_shortest_round_trip_digits(check):
    rng = Random(5)
    numbers = [
        2e23,
        1e23,
        1e7,
        1e-3,
        9.999e-4,
        0.1 + 0.2,
        2.0**-44,
        -1234567.125,
        12345678.5,
    ]
    numbers += filter(
        isfinite, (struct.unpack("d", rng.randbytes(8))[0] for _ in range(500))
    )
    numbers += (
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 20), 3) or 1.0
        for _ in range(500)
    )
    cases = {
        repr(number): np.format_float_positional(number, trim="0") for number in numbers
    }
    check(
        lambda col: column_types.display(col, F.lit("double")),
        cases | {"-0": "0.0", "22.00": "22.0"},
    )


def test_fingerprint_normalizes_sql_and_masks_literals(check):
    cases = {
        " SELECT  'it''s', 12, t1.c_2\n\tFROM Ü ": "select ?, ?, t1.c_2 from Ü",
        "x = 1.5 AND y = 'a'7 AND z = 'cut": "x = ?.? and y = ?? and z = ?",
        "a" + "''" * 200_000: "a?",
    }
    check(statements.fingerprint, cases)
