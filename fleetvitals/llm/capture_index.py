"""A two-level index from URLs to the byte ranges of their archived records.

    index-00000.cdx.gz    "key file offset length" lines sorted by key, with one gzip member per block of lines
    index-00000.idx       the sparse index: one "first_key offset length" line per block
    index_parts/          one Parquet row per partition (pair of files), holding its key range

A lookup binary-searches the sparse index, reads only the blocks that can contain the key, and binary-searches those.
The index is range-partitioned by key, file and offset, so large hosts and frequently captured URLs do not cause skew.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import ascii_lower
from fleetvitals.llm.shared_files import SharedFolder
from fleetvitals.llm.tasks import (
    Batches,
    map_rows,
    iter_rows,
    get_shuffle_partitions,
    get_partition_id,
)

CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_PART_SCHEMA = pa.schema(
    {"part": pa.int32(), "first_key": pa.string(), "last_key": pa.string()}
)
_REQUEST_SCHEMA = pa.schema({"part": pa.int32(), "key": pa.string()})
_URL_PATTERN = (
    r"(?s)\A(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^#]*)"
)
_entry_key = itemgetter(0)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``https://WWW.Example.com/a?b#c`` -> ``com,example)/a?b``."""
    host, port, path_and_query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(ascii_lower(host), r"\Awww\.", ""), r"\.")
    authority = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, r"\A:(80|443)\z", ""),
    )
    return F.regexp_replace(
        F.concat(authority, F.lit(")/"), F.regexp_replace(path_and_query, r"\A/", "")),
        r"[\x00-\x20]",
        "%20",
    )


def write_index(captures: DataFrame, folder: str, lines_per_block: int) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows. ``index_parts`` is written last and marks the index as complete."""
    shared_folder = SharedFolder.at(captures.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[dict]:
        entries = (tuple(row.values()) for row in iter_rows(batches))
        partition_id = get_partition_id()
        block = list(islice(entries, lines_per_block))
        if not block:
            return
        summary = {"part": partition_id, "first_key": _entry_key(block[0])}
        offset = 0
        with shared_folder.writing(
            f"index-{partition_id:05}.cdx.gz"
        ) as cdx_file, shared_folder.writing(
            f"index-{partition_id:05}.idx"
        ) as idx_file:
            while block:
                length = cdx_file.write(
                    gzip.compress(_encode_lines(block), compresslevel=6, mtime=0)
                )
                idx_file.write(_encode_lines([(_entry_key(block[0]), offset, length)]))
                summary["last_key"], offset = _entry_key(block[-1]), offset + length
                block = list(islice(entries, lines_per_block))
        yield summary

    sorted_captures = (
        captures.select(CAPTURE_SCHEMA.names)
        .repartitionByRange(*CAPTURE_SCHEMA.names)
        .sortWithinPartitions(*CAPTURE_SCHEMA.names)
    )
    map_rows(sorted_captures, write_partition, _PART_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{folder}/index_parts")


def search_index(keys: DataFrame, folder: str, by_prefix: bool = False) -> DataFrame:
    """Return the captures matching column ``key``, exactly or by prefix, once per distinct matching value."""
    spark = keys.sparkSession
    shared_folder = SharedFolder.at(spark, folder)
    # Small enough to collect: one row per task that wrote the index.
    partitions = sorted(
        spark.read.parquet(f"{folder}/index_parts")
        .select("first_key", "last_key", "part")
        .collect()
    )

    def get_key_range(key: str) -> tuple[str, str]:
        return key, key + "\U0010ffff" if by_prefix else key

    def route_keys(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            low, high = get_key_range(row["key"])
            for _, _, partition_id in partitions[
                bisect_left(partitions, low, key=itemgetter(1)) : bisect_right(
                    partitions, high, key=_entry_key
                )
            ]:
                yield {"part": partition_id, "key": row["key"]}

    def find_captures(batches: Batches) -> Iterator[dict]:
        for partition_id, rows in groupby(iter_rows(batches), itemgetter("part")):
            yield from _search_part(
                shared_folder, partition_id, (get_key_range(row["key"]) for row in rows)
            )

    routed = map_rows(keys.select("key").distinct(), route_keys, _REQUEST_SCHEMA)
    routed = routed.repartitionById(
        min(len(partitions) or 1, get_shuffle_partitions(spark)), "part"
    )
    return map_rows(
        routed.sortWithinPartitions("part", "key"), find_captures, CAPTURE_SCHEMA
    )


def _search_part(
    shared_folder: SharedFolder,
    partition_id: int,
    key_ranges: Iterable[tuple[str, str]],
) -> Iterator[dict]:
    sparse_index = _decode_lines(shared_folder.read(f"index-{partition_id:05}.idx"))
    with shared_folder.open(f"index-{partition_id:05}.cdx.gz") as cdx_file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[list[str]]:
            _, offset, length = sparse_index[block_id]
            return _decode_lines(
                gzip.decompress(cdx_file.read(int(offset), int(length)))
            )

        for low, high in key_ranges:
            # Start one block early: a key's captures can begin before the first block that starts with that key.
            first_block = max(bisect_left(sparse_index, low, key=_entry_key) - 1, 0)
            for entries in map(
                read_block,
                range(first_block, bisect_right(sparse_index, high, key=_entry_key)),
            ):
                matches = entries[
                    bisect_left(entries, low, key=_entry_key) : bisect_right(
                        entries, high, key=_entry_key
                    )
                ]
                for key, file, offset, length in matches:
                    yield {
                        "key": key,
                        "file": file,
                        "offset": int(offset),
                        "length": int(length),
                    }


def _encode_lines(entries: Iterable[tuple]) -> bytes:
    return "".join(" ".join(map(str, entry)) + "\n" for entry in entries).encode()


def _decode_lines(content: bytes) -> list[list[str]]:
    return [line.split(" ") for line in content.decode().split("\n")[:-1]]
