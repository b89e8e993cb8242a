"""Queries that run the corpus operators with default settings on the full tables in a data directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.decontamination import find_contamination
from fleetvitals.llm.exact_dedup import group_exact_duplicates
from fleetvitals.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from fleetvitals.llm.language_id import identify_languages, train_language_model
from fleetvitals.llm.mixing import MixConfig, assign_cyclic_weights, compute_mix_quotas
from fleetvitals.llm.packing import pack_documents
from fleetvitals.llm.positional_index import write_index
from fleetvitals.llm.quality_rules import apply_quality_rules, learn_quality_rules
from fleetvitals.llm.secret_scan import STRONG_KINDS, find_secrets
from fleetvitals.llm.simhash import group_near_duplicates
from fleetvitals.llm.spelling import (
    SpellingConfig,
    group_spellings,
    extract_word_occurrences,
)
from fleetvitals.llm.token_store import write_tokens
from fleetvitals.llm.tokens import TokenModel
from fleetvitals.llm.url_filter import SiteRule, classify_urls
from fleetvitals.llm.web_archive import write_archive
from fleetvitals.sources.storage import create_scratch_folder

SITE_RULES = (
    SiteRule("net", "/", allow=False),
    SiteRule("example.net", "/en/", allow=True),
    SiteRule("example.com", "/de/", allow=False),
    SiteRule("org", "/fr/", allow=True),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(total_share=1.5, max_copies=2)
SEQUENCE_TOKENS = 4096
WINDOW_WORDS = 10
SPELLING_CONFIG = SpellingConfig(min_length=5, min_count=3, min_ratio=2)
INFILLING = InfillingConfig(percent=90, spm_percent=20, seed=1)


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> TokenModel:
    """Load the word-level BPE tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return TokenModel.from_file(path, end_id=1, word_by_word=True)


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language ID training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus(spark, data_dir, "documents")
    classified = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    return classified.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching site rule or terms."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, then read back each one's offset, token count and checksum."""
    store = write_tokens(
        read_corpus(spark, data_dir, "documents"),
        create_scratch_folder(spark, "tokens"),
        load_standard_tokenizer(),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the target for its source."""
    docs = read_corpus(spark, data_dir, "documents")
    quotas = compute_mix_quotas(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    sampled_words = F.col("copies") * F.col("size")
    return quotas.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        docs,
        load_standard_tokenizer(),
        SEQUENCE_TOKENS,
        carry={"ids_crc32": F.crc32("ids")},
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document deduplication retains."""
    return group_exact_duplicates(
        read_corpus(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an indexed web archive, then fetch each page's record metadata through the index."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = write_archive(
        pages, create_scratch_folder(spark, "archive"), datetime.now(UTC)
    )
    records = archive.fetch(archive.find(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest for ``STRONG_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and count each one's words that overlap the benchmark, with a digest of the matched item ids."""
    index = write_index(
        read_corpus(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark, 'index')}/postings",
    )
    contamination = find_contamination(
        index, read_corpus(spark, data_dir, "benchmark"), WINDOW_WORDS
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to a more frequent spelling at edit distance 1, if there is one."""
    return group_spellings(
        extract_word_occurrences(read_corpus(spark, data_dir, "documents")),
        SPELLING_CONFIG,
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(read_corpus(spark, data_dir, "documents"), INFILLING).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form"), INFILLING), 256).alias(
            "restored_sha256"
        ),
    )
