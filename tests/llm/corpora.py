"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "en": ["th", "er", "ing", "and", "wh", "ly", "ou"],
    "de": ["sch", "ung", "ei", "ä", "keit", "zu", "pf"],
    "el": ["κα", "το", "ος", "μη", "λυ", "πρ", "ει"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "salt",
    "size",
    "draw",
    "rank",
    "count",
    "fingerprint",
    "row_key",
    "component",
    "guess",
    "score",
    "ids",
    "length",
    "start",
    "offset",
    "kept",
    "rule",
    "host",
    "hits",
    "spans",
    "key",
    "payload",
    "_text",
    "_draw",
    "n_words",
    "weight",
    "copies",
    "a.b c",
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


LONG_TEXT = generate_text(0, 70_000)

EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(2, 45, "de"), "de", "web"),
    (2, generate_text(1, 60), None, "books"),
    (None, generate_text(3, 30), "en", None),
    (None, generate_text(2, 45, "de"), "de", "Web"),
    (None, None, None, None),
    (3, None, "en", "web"),
    (4, "", "en", "empty"),
    (5, " \t\n\x0b\x0c\r", "de", "books"),
    (6, LONG_TEXT, "en", "books"),
    (7, "12 345 #!?", "en", "web"),
    (
        -8,
        "Ünï\u00a0çode 😀 e\u0301 İİ ΟΔΟΣ\x00 東京\u2003it's <|endoftext|>\x1f",
        "el",
        "ü",
    ),
    (2**63 - 1, "One", "en", "web"),
    (0, "two WORDS", "en", ""),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. ``lang`` and ``source`` default to null."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CONFLICTING_COLUMN_NAMES``, plus a map column, which Spark cannot sort or hash."""
    conflicting_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *conflicting_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def verify_and_drop_passthrough(result: DataFrame) -> list[tuple]:
    """Assert that the passthrough columns are unchanged and return the rows without them."""
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "tags",
    ]
    rows = [tuple(row) for row in result.collect()]
    assert all(row[4:] == (*CONFLICTING_COLUMN_NAMES, {"k": 1}) for row in rows)
    return [row[:4] for row in rows]
