"""Generate a small random fleet with nulls, ties, duplicates and malformed text. All data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.tables import write_rows

# Timestamps span the daylight saving gap in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)

INTEGERS = [
    "0",
    "1",
    "1",
    "2",
    "007",
    " +7\t",
    "-3",
    "40",
    "5000",
    "9223372036854775808",
]
NUMBERS = [
    "5.",
    ".5",
    "2.5E3",
    "22.00",
    "-0.0",
    "1e-7",
    "3",
    "0.1234567890123456789",
    "35",
    "12345678.9",
]
NAMES = [
    "Sales",
    "sales",
    "Finance",
    "NONE",
    " nan ",
    "Büro",
    "\U0001f4be",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
FLAGS = ["True", "false", "TRUE", "False"]
TIMESTAMPS = [
    "3/10/2024 2:30:00 AM",
    " 03/09/2024 12:00:01 PM",
    "2/30/2024 1:00:00 AM",
    "1/2/2024 12:15:00 AM",
]
HOSTS = [f"host{number}" for number in range(9)] + [
    "HOST1",
    "\N{NO-BREAK SPACE}host2 ",
    "Äpp",
    "äpp",
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "\N{EM SPACE}",
    "NULL",
    "1,204",
    "12%",
    "1d",
    "inf",
    "1e100",
    "7\n",
    'say "hi"',
    "a\r\nb",
    "D:\\",
]

SECTIONS = {
    "Volume Info": {
        "volume_mount_point": ["d:\\", "D:\\data\\", "E:\\"],
        "Available Size (GB)": NUMBERS,
        "Space Free %": NUMBERS[2:4] * 4 + NUMBERS,
    },
    "File Sizes and Space": {
        "Physical Name": ["D:\\a", "d:\\DATA\\b", "F:\\c"],
        "Total Size in MB": NUMBERS,
        "growth": INTEGERS,
        "is_percent_growth": FLAGS,
    },
    "CPU Usage by Database": {
        "CPU Rank": INTEGERS,
        "Database Name": NAMES,
        "CPU Time (ms)": INTEGERS,
        "CPU Percent": NUMBERS,
    },
    "IO Usage By Database": {
        "I/O Rank": INTEGERS,
        "Database Name": NAMES,
        "Total I/O (MB)": NUMBERS,
        "Total I/O %": NUMBERS,
    },
    "Total Buffer Usage by Database": {
        "Rank": INTEGERS,
        "Database Name": NAMES,
        "Cached Size (MB)": ["0"],
        "Percent": NUMBERS,
    },
    "IO Stats By File": {
        "Database Name": ["as of <collect_date>"],
        "num_of_reads": INTEGERS,
        "io_stall_read_ms": INTEGERS,
    },
    "Connection Counts by IP Address": {
        "client_net_address": NAMES,
        "host_name": HOSTS,
    },
    "Version Info": {"Server Name": [f"{host}\\MAIN" for host in HOSTS]},
    "Top Waits": {"WaitType": NAMES, "Wait_Sec": ["1", "2", "0.5", "0"]},
    "Configuration Values": {"name": NAMES[:3], "value_in_use": INTEGERS},
    "Last Backup By Database": {
        "Database": NAMES,
        "Recovery Model": ["FULL", "full"],
        "Last Full Backup": TIMESTAMPS,
        "Last Log Backup": TIMESTAMPS,
    },
    "SQL Server Agent Jobs": {
        "Job Name": NAMES,
        "Job Enabled": ["1", "01"],
        "Sched Enabled": ["1", "1", "0"],
        "next_run_date": ["20240310", "20240310", "20240230", "0"],
        "next_run_time": ["23000", "23000", "500", "60"],
    },
    "AlwaysOn AG Status": {
        "AG Name": ["g"],
        "database_name": NAMES[:2],
        "is_primary_replica": FLAGS,
        "last_hardened_lsn": ["1" + "0" * 24, "1" + "0" * 23 + "7", "9" * 38],
        "last_commit_time": TIMESTAMPS,
    },
    "Recent Full Backups": {
        "Database Name": NAMES,
        "Uncompressed Backup Size (MB)": INTEGERS,
        "Compression Ratio": NUMBERS,
        "is_copy_only": FLAGS,
        "Backup Finish Date": TIMESTAMPS,
    },
    "Table Sizes": {
        "Schema Name": NAMES[:2],
        "ObjectName": NAMES,
        "RowCount": INTEGERS,
    },
    "Index Fragmentation": {
        "Object Name": NAMES[:2],
        "index_id": ["1", "2"],
        "avg_fragmentation_in_percent": NUMBERS,
        "page_count": ["999", "1000"],
    },
    "Overall Index Usage - Writes": {
        "ObjectName": NAMES[:2],
        "index_id": ["1", "02"],
        "Writes": INTEGERS,
        "Total Reads": ["0", "0", "1"],
    },
    "Top Worker Time Queries": {
        "Database Name": NAMES,
        "Short Query Text": NAMES,
        "Total Worker Time": INTEGERS,
    },
    "Missing Indexes": {
        "index_advantage": NUMBERS,
        "last_user_seek": TIMESTAMPS,
        "Database.Schema.Table": NAMES,
    },
}

STATEMENTS = [
    "SELECT a, b, c, d, e FROM t WHERE x = 1",
    "select  a, b, c, d, e\nfrom t where x = 'it''s'",
    "select a, b, c, d, e, f from t where x = 25",
    "select b, a, c, d, e from t where x = 'cut off",
    "EXEC p2 7up, Ü",
    "exec p2 7up, ü",
    "42",
    None,
]


def write_edge_case_fleet(folder: Path, seed: int) -> None:
    """Generate all input tables and write them to ``folder``."""
    rng = Random(seed)
    tables = {
        **_generate_exports(rng),
        **_generate_workbooks(rng),
        **_generate_templates(rng),
        **_history(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_rows(folder, name, rows)


def _generate_grid(rng: Random, section: str) -> list[list[str | None]]:
    columns = list(SECTIONS[section].items())
    match rng.randrange(12):
        case 0:
            rng.shuffle(columns)
        case 1:
            columns = columns[:-1] or columns
        case 2:
            columns += [columns[0], (f"{columns[0][0]}.1", FLAGS), (None, NAMES)]
    n_rows = rng.choice(
        [0, 1, 2, 3, 3, 5, 5, 12, 12, 55]
        if section not in ("Version Info",)
        else [1, 2]
    )
    malformed_rate = rng.choice([0, 0, 0.15])
    rows = [
        [
            rng.choice(MALFORMED_VALUES if rng.random() < malformed_rate else values)
            for _, values in columns
        ]
        for _ in range(n_rows)
    ]
    return [
        [name for name, _ in columns],
        *(row[:-1] if rng.random() < malformed_rate else row for row in rows),
    ]


def _generate_csv(rng: Random, section: str) -> bytes:
    def format_field(text: str | None) -> str:
        text = text or ""
        is_unquoted = not set(text) & set(",\r\n") and rng.random() < 0.3
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    line_end = rng.choice(["\n", "\r\n", "\r", "\n \t\n"])
    content = line_end.join(
        ",".join(map(format_field, row)) for row in _generate_grid(rng, section)
    ).encode()
    corrupt_variants = [
        b"",
        b"\xef\xbb\xbf\n",
        content + b'\n"open',
        content + b"\n" + b"," * 12,
        content + b"\xff",
    ]
    return rng.choice(
        [content, content + b"\n", b"\xef\xbb\xbf\n" + content] * 15 + corrupt_variants
    )


def _generate_exports(rng: Random) -> dict[str, list]:
    section_by_path = {}
    for _ in range(260):
        section = rng.choice(list(SECTIONS))
        timestamp = rng.choice(["202403100230000000", "202402300000000000"])
        standard_name = f"H-{rng.randrange(2)}$S{rng.choice(['', '-db', '-db', '-a-DQ-1-b'])}-DQ-7-{section}-{timestamp}.csv"
        nonstandard_names = [
            f"_[x]+ü-{section} -35.csv",
            f".{standard_name}",
            f"{standard_name}.bak",
            "---.csv",
            "12-345678.csv",
        ]
        folder = rng.choice(
            ["INS1"] * 6 + ["INS10", "INS10", "INS2", "INS2", "ins2 ", "INS1/old", ""]
        )
        section_by_path[
            folder, rng.choice([standard_name] * 20 + nonstandard_names)
        ] = section
    files = [
        (file_id, *path, START_TIME, _generate_csv(rng, section))
        for file_id, (path, section) in enumerate(section_by_path.items())
    ]
    section_by_path["INS3", "new-Top Waits.csv"] = "Top Waits"
    paths_to_change = [path for path in section_by_path if path[0] != "INS10"][-25:]
    changes = []
    for change_id in range(60):
        path, changed_at = rng.choice(paths_to_change), START_TIME + timedelta(
            hours=rng.randint(-1, 1)
        )
        changes.append(
            (
                change_id,
                *path,
                changed_at,
                rng.choice([None, _generate_csv(rng, section_by_path[path])]),
            )
        )
    return {"export_files": files, "export_changes": changes + changes[:9]}


def _generate_workbooks(rng: Random) -> dict[str, list]:
    instances = [
        "INS1",
        "INS10",
        "INS2",
        "~$INS3",
        "Copy of INS2",
        "INS4",
        "INS5",
        "INSINS6",
    ]
    file_names = [f"{instance}_healthcheck_info.xlsx" for instance in instances] + [
        "INS7.XLSX",
        "INS8.pdf",
    ]
    rows = []
    for workbook_id in range(len(file_names) + 2):
        for section in rng.sample(list(SECTIONS), len(SECTIONS) - 2):
            grid = _generate_grid(rng, section)
            grid[0] = rng.choice([grid[0]] * 15 + [grid[0][:-1], []])
            row_numbers = [
                rng.choice([0] * 20 + [-1]),
                *sorted(rng.sample(range(1, 90), len(grid) - 1)),
            ]
            rows += [
                (workbook_id, section.split("- ")[-1], *row)
                for row in zip(row_numbers, grid, strict=True)
            ]
    return {
        "workbook_files": [
            (*id_and_name, START_TIME + timedelta(days=1))
            for id_and_name in enumerate(file_names)
        ],
        "sheet_rows": rows,
    }


def _generate_templates(rng: Random) -> dict[str, list]:
    specs = []
    for mapping in ("full", "basic", "custom"):
        for index in range(12):
            sheet = rng.choice([*list(SECTIONS)[:6] * 2, None, "Unknown"])
            spec = {"spec_id": len(specs), "mapping_name": mapping, "sheet_name": sheet}
            limit = rng.choice([None, None, 0, 2, 2, -1, -99, 5000])
            if index < 7:
                columns = rng.choice(
                    [None, [], [None], [2, 0, 9], [-1, 0, 0, None], [-5], [9], [1, 2]]
                )
                options = {
                    "column_indexes": columns,
                    "is_transposed": rng.choice([None, False, True]),
                    "max_rows": limit,
                }
                specs.append(
                    spec
                    | options
                    | {"spec_kind": "table", "placeholder": f"<t{index}>"}
                )
            else:
                options = {
                    "label_col": rng.choice([None, 1]),
                    "value_col": rng.choice([None, -1, 2, 3]),
                    "top_n": limit,
                }
                specs.append(
                    spec
                    | options
                    | {"spec_kind": "chart", "placeholder": f"<c{index - 7}>"}
                )
    run_texts = [f"<t{index}>" for index in range(7)] + [
        f"<c{index}>" for index in range(5)
    ] * 3
    run_texts += [
        "<collect_date>",
        "<collect_",
        "date>",
        "<c<c0>1>",
        "<c<c2>3>",
        "<t<t0>1>",
        "<typo>",
        "text ",
        "",
    ] * 2
    keywords = [
        "INS1",
        "INS1_again",
        "INS10",
        "INS2",
        "INS3",
        "INS",
        "INS4",
        "INS6",
        "INS7",
        "INSTALL_INS1",
        "ins1",
    ]
    file_names = [f"HC_{keyword}.docx" for keyword in keywords] + [
        "INS5.DOCX",
        "~$HC_INS1.docx",
        "HC_INS1.txt",
    ]
    runs = [
        (template_id, region, block_pos, run_pos, rng.choice(run_texts))
        for template_id in range(len(file_names) + 1)
        for region, n_blocks in (
            ("body", 14),
            ("cell", 2),
            ("footer", 2),
            ("header", 2),
        )
        for block_pos in range(n_blocks)
        for run_pos in range(rng.randint(1, 3))
    ]
    return {
        "report_specs": specs,
        "template_files": list(enumerate(file_names)),
        "template_runs": runs,
    }


def _history(rng: Random) -> dict[str, list]:
    def generate_rows(n_rows: int, **values_by_column: list) -> list[dict]:
        values_by_column |= {
            "instance_name": ["INS1", "INS1", "INS2"],
            "server_name": ["S1", "S1", "S2", "S3"],
            "collected_at": [
                START_TIME + timedelta(days=days, hours=1)
                for days in (0, 10, 28, 90, 120)
            ],
        }
        rows = [
            {name: rng.choice(values) for name, values in values_by_column.items()}
            for _ in range(n_rows)
        ]
        return rows + rows[: n_rows // 10]

    timestamps = [
        None,
        *(START_TIME + timedelta(minutes=minute) for minute in range(240)),
    ]
    databases = [None, "a", "a", "A", "b"]
    counters = [None, 0, *range(0, 90, 10)]
    column_lists = [
        None,
        "",
        "[a]",
        "[b]",
        "[a], [b]",
        "[b], [a]",
        "[a], [a], [c]",
        "[c], [b], [a]",
        "[x, y], []",
    ]
    return {
        "cpu_samples": generate_rows(
            1500,
            event_time=timestamps,
            sql_cpu=[None, -1, 101, 80, 100, *range(20, 30)],
        )
        + [
            row | {"server_name": "S4"}
            for row in generate_rows(
                300, event_time=timestamps, sql_cpu=[99, *range(5, 20)]
            )
        ],
        "query_stats": generate_rows(
            300,
            database_name=databases,
            query_text=STATEMENTS,
            total_worker_time=counters,
            avg_worker_time=counters,
            avg_elapsed_time=[-1, *counters],
            has_missing_index=[None, 0, 1, 2],
            creation_time=timestamps[:3],
        ),
        "index_advice": generate_rows(
            200,
            table_path=[None, *(f"[d].[s].[t{number}]" for number in range(8))],
            equality_columns=column_lists,
            inequality_columns=[None] * 12 + column_lists,
            included_columns=[*column_lists, "[z]"],
            index_advantage=[None, 0.1, 0.2, 0.3, -1.0],
        ),
        "backup_sets": generate_rows(
            200,
            database_name=databases,
            recovery_model=[None, "FULL", "SIMPLE"],
            uncompressed_mb=counters,
            compressed_mb=counters,
            elapsed_sec=[None, -5, 0, 60, 600, 1200, 604801],
            finished_at=timestamps[::20]
            + [START_TIME + timedelta(days=days, hours=1) for days in (10, 30, 100)],
        ),
        "file_io_stats": generate_rows(
            250,
            database_name=databases,
            file_no=[None, 1, 1, 2],
            type_desc=[None, "ROWS", "ROWS", "LOG", "rows"],
            size_mb=[None, 0.0, 10.5, 10.5, 300.25],
            **dict.fromkeys(
                [
                    "num_of_reads",
                    "num_of_writes",
                    "io_stall_read_ms",
                    "io_stall_write_ms",
                ],
                counters,
            ),
        ),
    }
