"""Exact deduplication of documents that handles skew, where a single text makes up much of the corpus.

Duplicates are aggregated in three stages. Each groups by both the digest and the full text, so a hash collision
never merges different texts:

1. Each task partially aggregates its own duplicates before the shuffle.
2. The partial results are aggregated by digest and salt.
3. The per-salt results are combined for each digest.

Only hot digests are salted. The others are complete after stage 2, so most texts are shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.corpus import doc_id, text_or_empty, row_struct
from fleetvitals.operators.evaluation import compute_once
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

NUM_SALTS = 256

# A digest is a hot key if it occurs in more than 1 in N rows, so fewer than N hot keys are ever broadcast.
HOT_KEY_ONE_IN = 10_000

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def group_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for each (doc_id, text) row. Each group keeps its largest id.

    Texts are compared in full, without normalization; null equals empty. Every row counts towards
    ``group_size``, and all rows with both the kept id and its text are marked as kept. A null id is kept
    only if its group has no other ids. Empty input returns no rows. Other columns are ignored.
    """
    texts = _with_digest(
        docs.select(doc_id(), text_or_empty().alias("text")), digest_fn
    )
    doc_digests = materialize(texts.select("doc_id", "digest"), "digests")
    candidates = texts.withColumnRenamed("doc_id", "keep_id").withColumn(
        "group_size", F.lit(1).cast("long")
    )
    hot_digests = _find_hot_digests(doc_digests, doc_digests.count())
    groups = _aggregate_by_text(
        candidates,
        hot_digests,
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    group_stats = materialize(groups.drop("text"), "copy-groups")

    # A digest with a single group has no collisions, so its rows can be joined on the digest without the text.
    collisions = (
        group_stats.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if collisions.isEmpty():
        joined = lookup(doc_digests, group_stats, ["digest"])
    else:
        by_digest = lookup(
            doc_digests, group_stats.join(collisions, "digest", "left_anti"), ["digest"]
        )
        by_text = lookup(
            texts.join(collisions, "digest", "left_semi"), groups, ["digest", "text"]
        )
        joined = by_digest.unionByName(by_text.drop("text"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, digest_fn: Digest = F.xxhash64) -> DataFrame:
    """Keep exactly one row per ``group_exact_duplicates`` group, with all its columns: the one with the largest id.

    Ties on the id are broken by a hash of the other columns. Texts are compared in full, so a cheap
    non-cryptographic hash is sufficient.
    """
    # The text is already shuffled as the grouping key, so the struct only keeps a stub to distinguish null from empty.
    stubbed_row = F.col("row").withField("text", F.substring("row.text", 1, 0))
    df = _with_digest(
        docs.select(row_struct(), text_or_empty().alias("text")).withColumn(
            "row", stubbed_row
        ),
        digest_fn,
    )
    max_id_row = F.max_by(
        "row", F.struct("row.doc_id", F.xxhash64(F.to_json("row")))
    ).alias("row")
    deduped = _aggregate_by_text(df, _find_hot_digests(df, docs.count()), max_id_row)
    return deduped.select(
        F.col("row").withField("text", F.concat("row.text", "text")).alias("row")
    ).select("row.*")


def _with_digest(df: DataFrame, digest_fn: Digest) -> DataFrame:
    return compute_once(df, digest=digest_fn(F.col("text")))


def _find_hot_digests(df: DataFrame, n_rows: int) -> DataFrame:
    hot_digests = (
        df.groupBy("digest")
        .count()
        .filter(F.col("count") > max(n_rows / HOT_KEY_ONE_IN, 1))
    )
    return F.broadcast(materialize(hot_digests.select("digest"), "frequent-digests"))


def _aggregate_by_text(
    df: DataFrame, hot_digests: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per text, salting hot keys. Re-aggregating partial results must give the same result."""
    unsalted_groups = (
        df.join(hot_digests, "digest", "left_anti")
        .groupBy("digest", "text")
        .agg(*aggregates)
    )
    # Salt by partition id so that each task shuffles only one row per text.
    salted = df.join(hot_digests, "digest", "left_semi").withColumn(
        "salt", F.spark_partition_id() % NUM_SALTS
    )
    salted_groups = salted.groupBy("digest", "salt", "text").agg(*aggregates)
    return unsalted_groups.unionByName(
        salted_groups.groupBy("digest", "text").agg(*aggregates)
    )
