"""Export lineage: the source server, database and collection time, which merged sections do not retain."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import string_array
from fleetvitals.functions.file_names import export_origin, is_standard_export_name
from fleetvitals.functions.times import decode_packed_timestamp
from fleetvitals.ingest.exports import FILE_KEY, explode_records, read_exports
from fleetvitals.operators.evaluation import compute_once
from fleetvitals.operators.ordering import top_n_per_group

SERVER_KEY = ["instance_name", "server_name"]
DATABASE_KEY = [*SERVER_KEY, "database_name"]


def build_export_lineage(exports: DataFrame) -> DataFrame:
    """Return the origin of each export with a standard name, flagging the latest per server, database and title."""
    origins = _with_origin(exports.select("file_id", "instance_name", "file_name"))
    latest = _latest(origins).select("file_id", F.lit(True).alias("is_latest"))
    is_latest = F.col("is_latest").isNotNull().alias("is_latest")
    return origins.join(latest, "file_id", "left").select(
        "file_id", *DATABASE_KEY, "title", collected_at(), is_latest
    )


def collected_at() -> Column:
    """Parse the ``stamp`` from an export's file name into a timestamp, or null if it is invalid."""
    day = F.substring("stamp", 1, 8).cast("int")
    time_of_day = F.substring("stamp", 9, 6).cast("int")
    return decode_packed_timestamp(day, time_of_day).alias("collected_at")


def filter_by_titles(exports: DataFrame, titles: Collection[str]) -> DataFrame:
    """Filter exports with a standard name to ``titles`` and add their origin. The name predicate is pushed down."""
    candidates = exports.filter(
        reduce(or_, (F.col("file_name").contains(f"-{title}-") for title in titles))
    )
    return _with_origin(candidates).filter(F.col("title").isin(list(titles)))


def get_latest_records(
    exports: DataFrame, fields_by_title: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return the records of each server's or database's latest export for the given titles, in one pass.

    Each title maps column aliases to header names; an alias is null for titles that do not define it.
    If the latest export is unreadable it yields no records; there is no fallback to an older one.
    The latest exports are selected by file name alone, and joined to contents already pruned to the requested fields.
    """
    aliases = list(
        dict.fromkeys(alias for fields in fields_by_title.values() for alias in fields)
    )
    candidates = filter_by_titles(exports, fields_by_title)

    def build_projection(title: str) -> Column:
        # No column has an empty name, so requesting "" yields null.
        return F.when(
            F.col("title") == title,
            string_array([fields_by_title[title].get(alias, "") for alias in aliases]),
        )

    parsed = read_exports(
        candidates, F.coalesce(*map(build_projection, fields_by_title))
    )
    records = explode_records(
        parsed.join(_latest(candidates).select(*FILE_KEY), FILE_KEY),
        *DATABASE_KEY,
        "title",
    )
    field_cols = (
        F.get("cells", index).alias(alias) for index, alias in enumerate(aliases)
    )
    return records.select(*DATABASE_KEY, "title", *field_cols)


def _with_origin(exports: DataFrame) -> DataFrame:
    standard_exports = exports.filter(is_standard_export_name(F.col("file_name")))
    return compute_once(
        standard_exports, origin=export_origin(F.col("file_name"))
    ).select(*exports.columns, "origin.*")


def _latest(origins: DataFrame) -> DataFrame:
    return top_n_per_group(
        origins,
        [*DATABASE_KEY, "title"],
        [F.desc("stamp"), F.desc("file_name")],
        1,
        "age",
    ).drop("age")
