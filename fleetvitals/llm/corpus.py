"""Corpus table reader and the shared column expressions for ids, text, words and full rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``. Each table has at least the following columns:

    ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
    ``benchmark`` (item_id, text).
    """
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Tokenize ``text`` into an ordered array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's intermediate columns."""
    return F.struct("*").alias("row")
