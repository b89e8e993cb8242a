"""Built-in report definitions: placeholders, source sheets, column indexes and row limits."""

from fleetvitals.plans.specs import ChartSpec, TableSpec

MAX_TABLE_ROWS = 50

VOLUME_INFO = TableSpec(
    1, "<volume_info>", "Volume Info", (0, 1, 2, 3, 4, 5), transposed=True
)
FILE_SIZE = TableSpec(
    2,
    "<file_size>",
    "File Sizes and Space",
    (0, 1, 2, 3, 4, 5, 7),
    max_rows=MAX_TABLE_ROWS,
)
FILE_IO = TableSpec(3, "<fileio>", "IO Stats By File", max_rows=MAX_TABLE_ROWS)
CONNECTION_COUNT = TableSpec(
    4, "<conn_count>", "Connection Counts by IP Address", max_rows=MAX_TABLE_ROWS
)
CPU_USAGE = TableSpec(
    5, "<cpu_usage>", "CPU Usage by Database", (0, 1, 3), max_rows=MAX_TABLE_ROWS
)
IO_USAGE = TableSpec(
    6, "<io_usage>", "IO Usage By Database", (0, 1, 3), max_rows=MAX_TABLE_ROWS
)
BUFFER_USAGE = TableSpec(
    7,
    "<buffer_usage>",
    "Total Buffer Usage by Database",
    (0, 1, 3),
    max_rows=MAX_TABLE_ROWS,
)
TOP_WORKER = TableSpec(
    8, "<top_worker>", "Top Worker Time Queries", (0, 1, 2, 4), max_rows=MAX_TABLE_ROWS
)
MISSING_INDEX = TableSpec(
    9, "<missing_index>", "Missing Indexes", (2, 5, 6, 7, 9), max_rows=MAX_TABLE_ROWS
)
AGENT_JOB = TableSpec(
    10,
    "<agent_job>",
    "SQL Server Agent Jobs",
    (0, 1, 2, 3, 4, 8, 9),
    max_rows=MAX_TABLE_ROWS,
)
RECENT_BACKUPS = TableSpec(
    11, "<recent_bk>", "Recent Full Backups", (2, 3, 4, 5, 11), max_rows=MAX_TABLE_ROWS
)

CPU_CHART = ChartSpec(
    13,
    "<cpu_usage_chart>",
    "CPU Usage by Database",
    "Chart 1. CPU Usage by Database",
    1,
    3,
)
IO_CHART = ChartSpec(
    14,
    "<io_usage_chart>",
    "IO Usage By Database",
    "Chart 2. IO Usage By Database",
    1,
    3,
)
BUFFER_CHART = ChartSpec(
    15,
    "<buffer_usage_chart>",
    "Total Buffer Usage by Database",
    "Chart 3. Total Buffer Usage by Database",
    1,
    3,
)

BASIC_REPORT = (
    FILE_SIZE,
    FILE_IO,
    CONNECTION_COUNT,
    CPU_USAGE,
    IO_USAGE,
    BUFFER_USAGE,
    TOP_WORKER,
    MISSING_INDEX,
    AGENT_JOB,
    RECENT_BACKUPS,
)
FULL_REPORT = (VOLUME_INFO, *BASIC_REPORT, CPU_CHART, IO_CHART, BUFFER_CHART)

MAPPINGS = {"full": FULL_REPORT, "basic": BASIC_REPORT}
