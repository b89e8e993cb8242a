"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--languages en de] [--rejects FOLDER]

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
rows of ``docs`` unchanged, including any extra columns. Every stage returns an empty result for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm import queries as standard
from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.exact_dedup import drop_exact_duplicates
from fleetvitals.llm.language_id import filter_by_language, train_language_model
from fleetvitals.llm.mixing import assign_cyclic_weights, mix_documents
from fleetvitals.llm.packing import pack_documents
from fleetvitals.llm.simhash import drop_near_duplicates
from fleetvitals.session import job_session
from fleetvitals.sources.storage import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **options
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``docs``.

    Training and classification use the full text. Ids are ignored, and duplicate rows get the same result. Ties between
    languages are broken by code point order. ``options`` are passed to ``filter_by_language``.
    """
    return filter_by_language(docs, train_language_model(docs), **options)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, keeping the row with the largest id.

    Texts are compared in full, and null is treated as empty. Null ids rank last.
    Ties on id are broken by a hash of the other columns.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints.

    Fingerprints cover the full text. Texts that are null, empty or have no words form one cluster. Null ids rank last,
    and ties on id are broken by a content hash.
    """
    return drop_near_duplicates(docs, standard.SHINGLE_WORDS, standard.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source, including null, reaches its target share of words.

    Documents are never truncated, and texts that are null or have no words are dropped. Upsampled rows keep their id.
    Ids may be null or non-unique; duplicate rows are sampled individually.
    """
    return mix_documents(
        docs, assign_cyclic_weights(docs, standard.SOURCE_WEIGHTS), standard.MIX_CONFIG
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position in a sequence.

    A null or empty text yields only the end token, and only texts longer than a sequence are split. Duplicate rows and
    rows with null or non-unique ids are each packed in full. Other columns are dropped.
    """
    packed_df = pack_documents(
        docs, standard.load_standard_tokenizer(), standard.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, **language_options) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder, materializing the result of each stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = language_options if stage is keep_known_languages else {}
        docs = materialize_result(
            spark, name, partial(stage, spark, docs, sf_dir, **options)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--languages",
        nargs="+",
        help="keep only these; default: all labelled languages",
    )
    parser.add_argument(
        "--rejects",
        help="a new folder for the id, language and score of each rejected document",
    )
    arguments = parser.parse_args()
    options = {"languages": arguments.languages, "rejects_folder": arguments.rejects}
    run(job_session("corpus-pipeline"), arguments.data, **options).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
