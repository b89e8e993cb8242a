"""Parse and build the file names of exports, workbooks and templates."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.functions.text import full_match, strip

EXPORT_EXTENSION = ".csv"
WORKBOOK_EXTENSION = ".xlsx"
TEMPLATE_EXTENSION = ".docx"
LOCK_FILE_PREFIX = "~$"
DATASET_SUFFIX = "_healthcheck_info"
KEYWORD_PREFIX = "INS"

# Maximum length of a spreadsheet sheet name.
MAX_SECTION_LENGTH = 31

# <host>$<service>[-<database>]-DQ-<number>-<title>-<18 digits>.csv
_STANDARD_EXPORT_NAME = (
    r"(?s)\A([^$]++)\$([^-]++)(?:-(.+))?-DQ-[0-9]++-(.+)-([0-9]{18})\.csv\z"
)


def is_export(folder: Column, file_name: Column) -> Column:
    """Check whether a file is a non-hidden CSV file in a direct subfolder of the root."""
    return (
        (folder != "")
        & ~folder.contains("/")
        & file_name.endswith(EXPORT_EXTENSION)
        & ~file_name.startswith(".")
    )


def is_document(file_name: Column, extension: str) -> Column:
    """Check whether a file name has the given extension (case-insensitive) and is not an editor's lock file."""
    return file_name.rlike(rf"(?i)\Q{extension}\E\z") & ~file_name.startswith(
        LOCK_FILE_PREFIX
    )


def stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*+\z", "")


def dataset_name(instance_name: Column) -> Column:
    """Return the dataset name for an instance's consolidated exports."""
    return F.concat(instance_name, F.lit(DATASET_SUFFIX))


def workbook_name(instance_name: Column) -> Column:
    """Return the file name of an instance's workbook."""
    return F.concat(dataset_name(instance_name), F.lit(WORKBOOK_EXTENSION))


def section_name(file_name: Column) -> Column:
    """Extract an export's section name, which is the title part of its hyphen-separated file name.

    The title is the part just before a trailing timestamp of six or more digits, unless that part is
    all digits. Otherwise it is the rightmost part that contains a letter. A hyphenated title keeps
    only its last part, so 'Overall Index Usage - Reads' becomes 'Reads'.
    """

    def extract_title(parts: Column) -> Column:
        last = F.try_element_at(parts, F.lit(-1))
        before_timestamp = F.when(
            full_match(last, r"\p{Nd}{6,}"), F.try_element_at(parts, F.lit(-2))
        )
        last_with_letter = F.try_element_at(
            F.filter(parts, lambda part: part.rlike("[A-Za-z]")), F.lit(-1)
        )
        return F.coalesce(
            F.when(before_timestamp.rlike(r"\P{Nd}"), before_timestamp),
            last_with_letter,
            before_timestamp,
            last,
        )

    parts = F.array_remove(F.transform(F.split(stem(file_name), "-"), strip), "")
    return F.substring(
        F.coalesce(bind(parts, extract_title), stem(file_name)), 1, MAX_SECTION_LENGTH
    )


def is_standard_export_name(file_name: Column) -> Column:
    """Check whether the file name can be parsed by ``export_origin``."""
    return file_name.rlike(_STANDARD_EXPORT_NAME)


def export_origin(file_name: Column) -> Column:
    """Parse a standard export name into the struct (server_name, database_name, title, stamp)."""
    # File names cannot contain a slash, so it is a safe delimiter for extracting all four fields in one regex match.
    fields = F.split(
        F.regexp_replace(file_name, _STANDARD_EXPORT_NAME, r"$1\\$2/$3/$4/$5"), "/"
    )
    return bind(
        fields,
        lambda parts: F.struct(
            F.get(parts, 0).alias("server_name"),
            F.when(F.get(parts, 1) != "", F.get(parts, 1)).alias("database_name"),
            F.get(parts, 2).alias("title"),
            F.get(parts, 3).alias("stamp"),
        ),
    )


def instance_keyword(template_name: Column) -> Column:
    """Return the first underscore-separated part of a template's stem that starts with ``KEYWORD_PREFIX``."""
    return F.get(
        F.filter(
            F.split(stem(template_name), "_"),
            lambda part: part.startswith(KEYWORD_PREFIX),
        ),
        0,
    )


def extract_candidate_keywords(file_name: Column) -> Column:
    """Return every distinct substring of a file name that ``instance_keyword`` could return for some template."""
    matches = F.regexp_extract_all(file_name, F.lit(f"(?=({KEYWORD_PREFIX}[^_]*+))"), 1)

    def get_prefixes(match: Column) -> Column:
        lengths = F.sequence(F.lit(len(KEYWORD_PREFIX)), F.length(match))
        return F.transform(lengths, lambda length: F.substring(match, 1, length))

    return F.array_distinct(F.flatten(F.transform(matches, get_prefixes)))


def fallback_report_name(template_name: Column, run_time: datetime) -> Column:
    """Return a timestamped file name to use when a report cannot be written under its default name."""
    return F.concat(
        stem(template_name), F.lit(f"_{run_time:%Y%m%d_%H%M%S}{TEMPLATE_EXTENSION}")
    )
