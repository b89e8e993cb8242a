"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no search cost. All distinct fingerprints start in one
bucket. An oversized bucket is split by partitioning the bits that vary within it into ``max_distance + 1`` blocks:
two fingerprints within that Hamming distance agree on at least one block, so they still share a smaller bucket.
Splitting repeats until every bucket is small, regardless of skew, and never loses a matching pair. Tasks then search
the buckets with a ``GrayIndex`` and emit a spanning forest rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetvitals.llm.corpus import doc_id, text_or_empty, row_struct
from fleetvitals.llm.gray_index import GrayIndex
from fleetvitals.llm.tasks import Batches, map_batches, split_batches
from fleetvitals.operators.components import connected_components, union_sets
from fleetvitals.operators.lookups import lookup, with_group_aggregates
from fleetvitals.sources.storage import materialize

_SEED = 42
_SHINGLES_PER_STEP = np.iinfo(np.uint16).max

_FINGERPRINT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "row_key": pa.string(), "fingerprint": pa.int64()}
)
_LINK_SCHEMA = pa.schema({"fingerprint": pa.int64(), "linked": pa.int64()})


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates and return one (doc_id, fingerprint, component_id) row per (doc_id, text) row.

    Fingerprints are bigints, and two are linked if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component. ``bucket_size`` only controls how work is
    distributed and never affects the result.

    Texts are never truncated. Null texts and texts without words have fingerprint 0 and are linked like any other.
    Rows with duplicate ids are fingerprinted independently. Rows with null ids are included, but ``component_id`` is
    null only if all ids in the component are. Empty input returns an empty result. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component: the one with the smallest id, with all its columns.

    Null ids sort last. Ties on id are broken by a content hash. The documents are joined only against the keys of
    dropped and duplicated rows, so texts are not shuffled as long as that key set is small.
    """
    members = _assign_components(docs, shingle_words, max_distance, bucket_size)
    survivor_key = F.min_by(
        "row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    )
    keys = with_group_aggregates(
        members.groupBy("component", "doc_id", "row_key").count(),
        ["component"],
        kept_key=survivor_key,
    )
    duplicate_keys = keys.filter("row_key != kept_key OR count > 1").selectExpr(
        "row_key", "row_key = kept_key AS stays"
    )
    duplicate_keys = materialize(duplicate_keys, "near-copies")
    keyed_docs = docs.select(_row_key(), row_struct())
    deduplicated = lookup(keyed_docs, duplicate_keys, ["row_key"], "left_anti")
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        tie_breaker = F.xxhash64(
            F.to_json(F.col("row").withField("text", F.col("row.text").isNull()))
        )
        tied_docs = lookup(keyed_docs, tied_keys, ["row_key"], "left_semi")
        deduplicated = deduplicated.union(
            tied_docs.groupBy("row_key").agg(F.min_by("row", tie_breaker))
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a UTF-8 text, with ASCII letters lowercased.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Label each distinct value of the ``fingerprint`` column with the smallest one in its connected component.

    Returns (fingerprint, component) rows, omitting the smallest fingerprint of each component.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(
            "max_distance must be from 0 to 31; unrelated fingerprints differ in 32 bits."
        )

    def build_spanning_forest(batches: Batches) -> Batches:
        for buckets, simhashes in _rebatch_by_bucket(batches):
            roots = np.arange(len(simhashes))
            for pairs in GrayIndex(simhashes.view(np.uint64), buckets).close_pairs(
                max_distance
            ):
                roots = union_sets(roots, pairs)
            is_linked = simhashes != simhashes[roots]
            yield pa.record_batch(
                [simhashes[is_linked], simhashes[roots[is_linked]]], schema=_LINK_SCHEMA
            )

    bucketed = (
        _bucket_fingerprints(fingerprints, max_distance, bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return connected_components(
        map_batches(bucketed, build_spanning_forest, _LINK_SCHEMA)
    ).toDF("fingerprint", "component")


def _row_key() -> Column:
    """Build a key from the id and the text hash, so rows share it only if they have the same id and text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    ).alias("row_key")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    def add_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            simhashes = pa.array(
                [
                    fingerprint(text, shingle_words)
                    for text in batch["text"].to_pylist()
                ],
                pa.int64(),
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["row_key"], simhashes],
                schema=_FINGERPRINT_SCHEMA,
            )

    texts = docs.select(
        doc_id(), _row_key(), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_batches(texts, add_fingerprints, _FINGERPRINT_SCHEMA), "fingerprints"
    )
    labeled = lookup(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance, bucket_size),
        ["fingerprint"],
        "left",
    )
    return labeled.withColumn("component", F.coalesce("component", "fingerprint"))


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows such that any two fingerprints within ``max_distance`` share a bucket."""
    n_blocks = max_distance + 1
    # Any bucket larger than this has enough varying bits to give each block at least one.
    bucket_size = max(bucket_size, 1 << max_distance)
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(F.lit(0).cast("long").alias("bucket"), "fingerprint")
    )
    small_bucket_dfs = []
    while True:
        members = materialize(members, "buckets")
        oversized = (
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > bucket_size)
        )
        oversized = materialize(
            oversized.select(
                "bucket", _split_bit_mask(F.col("varying"), n_blocks).alias("blocks")
            ),
            "crowded",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, small_bucket_dfs, members)
        small_bucket_dfs.append(members.join(oversized, "bucket", "left_anti"))
        exploded = lookup(members, oversized, ["bucket"]).withColumn(
            "block", F.explode("blocks")
        )
        sub_bucket = F.xxhash64(
            "bucket", "block", F.col("fingerprint").bitwiseAND(F.col("block"))
        )
        members = exploded.select(sub_bucket.alias("bucket"), "fingerprint")


def _split_bit_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_block_mask)


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into (buckets, fingerprints) array pairs so that no bucket spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.concatenate(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        complete, pending = np.split(
            pending, [np.searchsorted(pending[0], pending[0, -1])], axis=1
        )
        yield complete
    yield pending
