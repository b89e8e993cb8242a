"""Store web pages in WARC files with deduplicated payloads, and retrieve them by URL.

An archive folder contains one WARC file per task (``pages-00000.warc.gz`` and so on) and a ``capture_index``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.capture_index import (
    CAPTURE_SCHEMA,
    search_index,
    url_key,
    write_index,
)
from fleetvitals.llm.shared_files import SharedFolder
from fleetvitals.llm.tasks import (
    Batches,
    map_rows,
    iter_rows,
    get_shuffle_partitions,
    split_batches,
    get_partition_id,
)
from fleetvitals.llm.warc_records import (
    RECORD_SCHEMA,
    build_compressed_record,
    parse_record,
)
from fleetvitals.operators.lookups import lookup, with_group_aggregates
from fleetvitals.sources.storage import materialize

DEFAULT_URL = "about:blank"

_BYTES_PER_READER = 16 << 20


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, lines_per_block: int = 1000
) -> "WebArchive":
    """Write one record per (page_id, url, html) row to a new or empty folder shared by all executors.

    The payload is the full HTML in UTF-8; null is treated as empty. Among rows with the same payload, the one with the
    smallest page_id becomes the response and all others, including its exact duplicates, become revisits. Null IDs sort
    last, and ties are broken by URL. A null or empty URL is stored as ``DEFAULT_URL``; spaces and control characters in
    other URLs are percent-encoded. Empty input produces an empty archive. Other columns are ignored.
    """
    shared = SharedFolder.create(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Iterator[dict]:
        rows = iter_rows(split_batches(batches, "payload"))
        file_name = f"pages-{get_partition_id():05}.warc.gz"
        offset = 0
        if first := next(rows, None):
            with shared.writing(file_name) as file:
                for page in chain([first], rows):
                    length = file.write(build_compressed_record(page, date))
                    yield {
                        "key": page["key"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length

    records = _deduplicate_payloads(pages).withColumn("key", url_key(F.col("url")))
    write_index(
        materialize(map_rows(records, write_partition, CAPTURE_SCHEMA), "captures"),
        folder,
        lines_per_block,
    )
    return WebArchive(pages.sparkSession, folder)


@dataclass(frozen=True)
class WebArchive:
    """Reader for a folder written by ``write_archive``."""

    spark: SparkSession
    folder: str

    def find(self, urls: DataFrame, by_prefix: bool = False) -> DataFrame:
        """Return the captures (key, file, offset, length) that match the ``url`` column, exactly or by prefix.

        URLs with the same ``url_key`` match the same captures. Duplicate input URLs do not duplicate results.
        """
        keys = urls.select(_sanitize_url().alias("url")).select(
            url_key(F.col("url")).alias("key")
        )
        return search_index(keys, self.folder, by_prefix)

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read the captures as ``warc_records.RECORD_SCHEMA`` rows, using range reads ordered by file and offset."""
        shared = SharedFolder.at(self.spark, self.folder)

        def read_records(batches: Batches) -> Iterator[dict]:
            for file_name, rows in groupby(iter_rows(batches), itemgetter("file")):
                with shared.open(file_name) as file:
                    yield from (
                        parse_record(file.read(row["offset"], row["length"]))
                        for row in rows
                    )

        ranges = captures.select("file", "offset", "length")
        offset_bucket = F.floor(F.col("offset") / _BYTES_PER_READER)
        partitioned = ranges.repartition(
            get_shuffle_partitions(self.spark), "file", offset_bucket
        ).sortWithinPartitions("file", "offset")
        return map_rows(partitioned, read_records, RECORD_SCHEMA)

    def pages(self, urls: DataFrame, by_prefix: bool = False) -> DataFrame:
        """Return (page_id, url, html) for each ``find`` match, resolving revisits to the original response's HTML."""
        records = materialize(self.fetch(self.find(urls, by_prefix)), "records")
        revisits = records.filter("record_type = 'revisit'")
        originals = self.fetch(
            self.find(revisits.select(F.col("refers_to_url").alias("url")))
        )
        payloads = originals.select(
            F.col("record_id").alias("refers_to_record"), "payload"
        )
        resolved_revisits = lookup(
            revisits.drop("payload"), payloads, ["refers_to_record"]
        )
        with_payloads = records.filter("record_type = 'response'").unionByName(
            resolved_revisits
        )
        return with_payloads.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )


def _sanitize_url() -> Column:
    """Return the ``url`` column with unsafe characters percent-encoded, so that it fits on a single header line."""
    url = F.make_valid_utf8(
        F.when(F.col("url") != "", F.col("url")).otherwise(DEFAULT_URL)
    )
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(character: Column) -> Column:
        return F.when(
            character.rlike(unsafe_pattern), F.concat(F.lit("%"), F.hex(character))
        ).otherwise(character)

    return F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    ).otherwise(url)


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return response and revisit rows in an order that is stable across task retries. Revisits carry no payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.sha2(payload, 256).alias("sha256"),
        F.col("page_id").cast("long").alias("page_id"),
        _sanitize_url().alias("url"),
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    sort_keys = [F.col("page_id").isNull().alias("lacks_id"), "page_id", "url"]
    first_page = F.min_by(F.struct(*hashed.columns[1:]), F.struct(*sort_keys)).alias(
        "page"
    )
    responses = (
        hashed.groupBy("sha256")
        .agg(first_page)
        .sortWithinPartitions("sha256")
        .select("sha256", "page.*")
    )

    with_row_ids = materialize(
        hashed.drop("payload").withColumn("row", F.monotonically_increasing_id()),
        "payload-digests",
    )
    with_originals = with_group_aggregates(
        with_row_ids, ["sha256"], original=F.min(F.struct(*sort_keys, "row"))
    )
    revisits = with_originals.filter("row != original.row").sortWithinPartitions("row")
    return responses.unionByName(revisits, allowMissingColumns=True)
