import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.tasks import BYTES_PER_BATCH, map_rows

TEXTS_PER_BATCH = 8


def collect_batch_lengths(
    session: SparkSession, n_texts: int, text_bytes: int
) -> list[int]:
    texts_df = session.range(n_texts, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), text_bytes, "x")
    )
    lengths_df = map_rows(
        texts_df,
        lambda batches: ({"n": len(batch)} for batch in batches),
        pa.schema({"n": pa.int64()}),
    )
    return [row.n for row in lengths_df.collect()]


def test_batches_cover_all_rows_within_size_limit(spark):
    lengths = collect_batch_lengths(
        spark.newSession(), 30, BYTES_PER_BATCH // TEXTS_PER_BATCH
    )
    assert sum(lengths) == 30 and max(lengths) <= TEXTS_PER_BATCH


def test_oversized_texts_use_single_row_batches(spark):
    assert collect_batch_lengths(spark.newSession(), 2, BYTES_PER_BATCH + 1) == [1, 1]


def test_respects_session_batch_size_override(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * BYTES_PER_BATCH)
    assert collect_batch_lengths(session, 30, BYTES_PER_BATCH // TEXTS_PER_BATCH) == [
        30
    ]
